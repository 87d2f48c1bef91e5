"""Tests for ingesting directories of text files. All input lines, including the malformed ones, are synthetic."""

import json

import pytest

from almanac.sources.catalog import get_or_create_database
from almanac.sources.files import ManagedFolder
from almanac.streaming.prize_exports import parse_prize_lines, prizes_json_load
from almanac.streaming.rating_exports import ratings_text_load
from tests.support import assert_rows_equal, make_df, fetch_sql_rows, stopping

HEADER_LINE = '"User-ID";"ISBN";"Book-Rating"'

LAUREATE_TYPES = {
    "id": 64,
    "firstname": str,
    "surname": str,
    "motivation": str,
    "share": 32,
}
PRIZE_TYPES = {
    "category": str,
    "overAllMotivation": str,
    "year": 32,
    "laureates": [LAUREATE_TYPES],
}


def decode(value, schema):
    """Decode a nullable JSON value, raising if it violates ``schema``. An int in the schema is a signed bit width."""
    match value, schema:
        case None, _:
            return None
        case dict(), dict():
            return tuple(
                decode(value.get(name), field_type)
                for name, field_type in schema.items()
            )
        case list(), [element_type]:
            return [decode(item, element_type) for item in value]
        case int(), int() if not isinstance(value, bool) and -(
            2 ** (schema - 1)
        ) <= value < 2 ** (schema - 1):
            return value
        case str(), _ if schema is str:
            return value
    raise ValueError(f"{value!r} is not of kind {schema}")


def expected_prize(line):
    try:
        prize = decode(json.loads(line or ""), PRIZE_TYPES)
    except ValueError:
        prize = None
    return ("ok", *prize) if prize else ("rejected", None, None, None, None)


@pytest.mark.parametrize("tables", ["awkward", "larger_sample"])
def test_prize_load_matches_strict_json_parser(request, spark, tables):
    source = request.getfixturevalue(tables)
    lines = fetch_sql_rows(source, "SELECT raw_line FROM prize_lines")
    assert_rows_equal(
        prizes_json_load(spark, source), [expected_prize(line) for (line,) in lines]
    )


def test_rejects_lines_that_are_not_a_single_json_object(spark):
    prize = '{"year":1950}'
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        ',"x"]',
        "] junk",
        f",{prize}",
        prize,
        ",",
        " ",
    ]
    lines = [
        f'null,"prize":{prize}',
        f"[{prize}]",
        json.dumps(prize),
        "null",
        "{}",
        *[prize + suffix for suffix in suffixes],
    ]
    parsed_df = parse_prize_lines(make_df(spark, zip(lines), "raw_line string"))
    assert_rows_equal(parsed_df, [(line, *expected_prize(line)) for line in lines])


def test_prize_load_is_idempotent_and_quarantines_malformed_lines(
    spark, empty, tmp_path
):
    exports_dir = tmp_path / "exports"
    output = str(tmp_path / "output")
    exports_dir.mkdir()
    (exports_dir / "prizes.jsonl").write_text(
        '{"year": 1950, "laureates": [{"id": 1}]}\n{"year": 19\n'
    )
    for _ in range(2):
        prizes_json_load(spark, empty, exports=str(exports_dir), output=output)
    database = get_or_create_database(spark, output)
    loaded_df = spark.table(f"{database}.loaded_prizes").select("year", "laureates")
    assert_rows_equal(loaded_df, [(1950, [(1, None, None, None, None)])])
    assert_rows_equal(
        spark.table(f"{database}.loaded_prizes_quarantine"),
        [("prizes.jsonl", '{"year": 19', "rejected", 0)],
    )


def test_rating_files_are_loaded_exactly_once(spark, empty, tmp_path):
    exports_dir = tmp_path / "exports"
    output = str(tmp_path / "output")
    exports_dir.mkdir()

    def run_load():
        return ratings_text_load(spark, empty, exports=str(exports_dir), output=output)

    (exports_dir / "day 1+.csv").write_bytes(
        f'{HEADER_LINE}\r\n"1";"007";"5"\r\n"1";"007";"5"\r\n"2;"0\r8";"5"\n'.encode()
    )
    with stopping(ManagedFolder, "move_to", at_call=2):
        run_load()
    (exports_dir / "day 2.csv").write_text("3;009;\n\n")
    run_load()
    assert run_load().count() == 6

    database = get_or_create_database(spark, output)
    loaded_df = spark.table(f"{database}.loaded_ratings").select(
        "user_id", "isbn", "book_rating"
    )
    assert_rows_equal(loaded_df, [(1, "007", 5), (1, "007", 5), (3, "009", None)])
    assert_rows_equal(
        spark.table(f"{database}.loaded_ratings_quarantine").drop("batch"),
        [("day 1+.csv", '"2;"0\r8";"5"', "bad_user"), ("day 2.csv", "", "bad_shape")],
    )
