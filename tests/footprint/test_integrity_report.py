from almanac.plans.ratings.quality import ratings_integrity_report
from tests.footprint.large_files import task_memory


def test_task_memory_does_not_grow_with_rating_count(spark, tmp_path):
    small_peak, large_peak = (
        task_memory(spark, ratings_integrity_report, tmp_path, n)
        for n in (100_000, 600_000)
    )
    assert large_peak < 1.5 * small_peak
