from almanac.plans.ratings.breakdowns import publisher_author_totals
from tests.footprint.large_files import task_memory


def test_task_memory_does_not_grow_with_rating_count(spark, tmp_path):
    small_peak, large_peak = (
        task_memory(spark, publisher_author_totals, tmp_path, n)
        for n in (100_000, 600_000)
    )
    assert large_peak < 1.5 * small_peak
