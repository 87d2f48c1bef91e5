"""Check every job's physical plans, and its result against reference SQL, on sample, edge-case and empty tables."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from almanac.jobs import discover_jobs, get_reference_sql
from almanac.sources import catalog
from tests.support import assert_matches_sql, count_spark_jobs, get_physical_plan

JOBS = discover_jobs()
# Jobs without reference SQL have dedicated tests for the sample and edge-case tables.
CASES = [
    (name, tables)
    for tables in ("sample", "awkward", "empty")
    for name, job in JOBS.items()
    if get_reference_sql(job) or tables == "empty"
]

UNSCALABLE_PLAN_PATTERNS = {
    "a join of all rows with all rows": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a window or sort over one partition": r"Sort .*\n.*Exchange SinglePartition",
    "Python called row by row": r"BatchEvalPython",
}


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ], plan


@pytest.fixture(scope="module")
def checks(request, spark, as_if_huge, sample, awkward, empty):
    """Yield a future per selected case, run concurrently because small Spark jobs spend most of their time waiting."""
    setups = {
        "sample": (spark, sample),
        "awkward": (as_if_huge, awkward),
        "empty": (spark, empty),
    }
    original_write = DataFrameWriter.parquet
    original_register = catalog.register_table
    thread_state = threading.local()

    def write_with_plan_check(writer, path):
        assert_scalable(writer._df)
        original_write(writer, path)

    def register_spy(session, table, *args):
        getattr(thread_state, "opened", []).append(table)
        original_register(session, table, *args)

    def run_case(name, tables):
        session, source = setups[tables]
        thread_state.opened = []
        result = JOBS[name](session, source)
        assert len(thread_state.opened) == len(
            set(thread_state.opened)
        ), "opening a table lists it, so a job does that once"
        assert_scalable(result)
        if get_reference_sql(JOBS[name]):
            assert_matches_sql(result, JOBS[name], source)
        else:
            result.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result_and_plans
    ]
    with (
        patch.object(DataFrameWriter, "parquet", write_with_plan_check),
        patch.object(catalog, "register_table", register_spy),
        ThreadPoolExecutor(6) as pool,
    ):
        yield {
            (case["name"], case["tables"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_result_and_plans(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("population_extremes", "EqualTo(continent,Asia)"),
        ("population_extremes", "ReadSchema: struct<continent:string,pop:bigint>"),
        ("country_trend_by_rows", "EqualTo(country,Bulgaria)"),
        ("reader_age_histogram", "ReadSchema: struct<user_id:bigint,age:int>"),
        ("ratings_enriched", "ReadSchema: struct<isbn:string,book_title:string>"),
        ("laureates_regrouped", "laureates:array<struct<firstname:string>>"),
        ("repeat_laureates", "laureates:array<struct<id:bigint>>"),
        ("books_preview", "TakeOrderedAndProject"),
    ],
)
def test_plan_uses_pushdown_and_column_pruning(spark, sample, name, expected):
    assert expected in get_physical_plan(JOBS[name](spark, sample))


@pytest.mark.parametrize(
    "name",
    [
        "life_expectancy_flags",
        "country_name_user_function",
        "laureates_first_names_only",
        "laureates_flattened",
    ],
)
def test_narrow_transformations_do_not_shuffle(spark, sample, name):
    assert "Exchange" not in get_physical_plan(JOBS[name](spark, sample))


def test_best_rated_books_triggers_few_spark_jobs(spark, sample):
    JOBS["catalog_row_counts"](spark, sample)
    assert (
        count_spark_jobs(
            spark, lambda: JOBS["best_rated_books"](spark, sample).collect()
        )
        <= 8
    )
