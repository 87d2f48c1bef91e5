from almanac.sources import files
from almanac.sources.scratch import temporary_tables
from almanac.sources.sharing import shared_result, sharing_results


def test_result_is_reused_only_for_same_arguments_within_scope(spark):
    shared_range = shared_result(spark.range)
    with sharing_results():
        with temporary_tables():
            first_df = shared_range(2)
        assert shared_range(2) is first_df and (
            first_df.count(),
            shared_range(3).count(),
        ) == (2, 3)
    assert not files.exists(spark, first_df.inputFiles()[0])
    assert shared_range(2).inputFiles() == []
    with sharing_results():
        assert shared_range(2).count() == 2
