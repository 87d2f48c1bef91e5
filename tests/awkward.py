"""Small synthetic tables covering the edge cases and data quality issues that the jobs must handle.

Each table is skewed by one hot key and one large group of duplicate rows.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

START = datetime(2023, 12, 27, 22, tzinfo=UTC)

HOT_BOOK = "0306406152"
HOT_READER = 1
_BOOKS = [HOT_BOOK, "080442957X", *[f"{number:010}" for number in range(2, 40)]]
_MALFORMED_ISBNS = [
    None,
    "",
    "0-306-40615-2",
    "306406152",
    "080442957x",
    " 0000000002",
    "X000000000",
    "12345678901",
    "٣",
]


def country_stats(random: Random) -> list[tuple]:
    countries = ["Bulgaria"] * 6 + [
        "bulgaria",
        "Bulgaria ",
        "Avalara",
        "Éire-Nua",
        "𝐀tlantis",
        "ﬀ",
        "",
        None,
        None,
    ]
    years = [*range(1952, 2008, 5), 2007, 2007, 1953, 1999, 2011, None, None]
    populations = [None, 0, -1, 1_000, 1_000, 2_000, 3_000, 2**62, 2**62 + 1]
    life_expectancies = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -0.35,
        0.25,
        2.675,
        50.0,
        50.0,
    ]
    rows = [
        (
            random.choice(countries),
            random.choice(["Asia", "Asia", "Asia", "asia", "Europe", None]),
            random.choice(years),
            (
                random.choice(populations)
                if random.random() < 0.4
                else random.randrange(1, 9_000)
            ),
            (
                random.choice(life_expectancies)
                if random.random() < 0.25
                else random.randrange(300, 800) / 10
            ),
            (
                random.choice([None, 0.0, math.nan, math.inf])
                if random.random() < 0.1
                else random.uniform(200, 9_000)
            ),
        )
        for _ in range(330)
    ]
    rows += [("Bulgaria", "Europe", 1977, 8_000, 70.5, 900.0)] * 120
    rows += [("Bulgaria", "Europe", 1982, 8_100, 71.0, 950.0)] * 25
    rows += [("Lonely", "Oceania", year, 5, 40.0, 300.0) for year in (-3, 0)]
    rows += [("Blank", None, None, None, None, None), (None,) * 6]
    return rows


def country_revisions(random: Random) -> list[tuple]:
    return [
        (
            revision_id,
            random.choice(["Bulgaria", "Bulgaria", "BULGARIA", "Avalara", "", None]),
            random.choice([1977, 1977, 2007, 2012, None]),
            random.choice([None, 0, random.randrange(9_000)]),
            random.choice([None, math.nan, random.uniform(30, 80)]),
            random.choice([None, None, None, random.uniform(200, 9_000)]),
            START + timedelta(weeks=random.randrange(3)),
        )
        for revision_id in range(90)
    ]


def prizes(random: Random) -> list[tuple]:
    def make_laureate(laureate_id: int | None) -> dict:
        return {
            "id": laureate_id,
            "firstname": random.choice(["Ana", "ana", "Éda", "𝐀da", "ﬀion", "", None]),
            "surname": random.choice(["Rill", None]),
            "motivation": random.choice(['for "quoting"\nacross lines', None]),
            "share": random.choice([0, 1, 2, None]),
        }

    def make_nullable_laureate() -> dict | None:
        return (
            None
            if random.random() < 0.1
            else make_laureate(
                random.choice([7, None, -5, *random.sample(range(300), 3)])
            )
        )

    def make_prize(laureates: list | None) -> tuple:
        category = random.choice(
            ["optics", "optics", "Optics", "optics ", "botany", "", None]
        )
        return (
            category,
            random.choice([None, "jointly"]),
            random.choice([1901, 1909, 1910, 2020, -1, None]),
            laureates,
        )

    rows = [
        make_prize(
            None
            if random.random() < 0.1
            else [make_nullable_laureate() for _ in range(random.randrange(6))]
        )
        for _ in range(90)
    ]
    rows += [
        make_prize([make_laureate(laureate_id), make_laureate(laureate_id + 1)])
        for laureate_id in range(1_000, 1_020)
    ]
    rows += [
        make_prize([make_laureate(laureate_id) for laureate_id in range(2_000, 2_140)]),
        ("unawarded", None, 1950, None),
    ]
    return rows + [make_prize([make_laureate(7), make_laureate(8)])] * 50


def books(random: Random) -> list[tuple]:
    titles = [
        "A Banana Atlas",
        " a  banana\tATLAS\r\n",
        'Été; "à" la\nplage 📚',
        "a" * 2_500,
        "",
        " ",
        None,
    ]
    rows = [
        (
            isbn,
            random.choice(titles),
            random.choice(["Ida Venn", "IDA  VENN", "Ömer Tal", None]),
            random.choice([0, 1999, 2090, None]),
            random.choice(["Kiln Press", "Kiln Press", "kiln press", None]),
        )
        for isbn in [*_BOOKS[:2], *_BOOKS[4:], *_BOOKS[4:9], "unrated", None, None]
    ]
    return rows + [(HOT_BOOK, "The Hit", "Ida Venn", 2001, "Kiln Press")] * 20


def book_users(random: Random) -> list[tuple]:
    locations = [
        "a, b, Norland",
        "a, b,  NORLAND ",
        "a, b, Nörland",
        "norland\t",
        "a, b,",
        "a, b, N/A",
        "",
        None,
    ]
    return [
        (
            user_id,
            random.choice(locations),
            random.choice([None, -1, 0, 29, 29, 30, 35, 231]),
        )
        for user_id in range(1, 100)
    ]


def book_ratings(random: Random) -> list[tuple]:
    def make_rating() -> int | None:
        return random.choice([None, -1, 0, 0, 11, 99, *range(1, 11), *range(1, 11)])

    readers = [*range(1, 70), *range(500, 505), None]
    rows = [
        (reader, isbn, make_rating())
        for reader in readers
        for isbn in _BOOKS[:7]
        if random.random() < 0.75
    ]
    rows += [
        (reader, isbn, make_rating())
        for reader in readers
        for isbn in _BOOKS[7:20]
        if random.random() < 0.4
    ]
    rows += [
        (
            random.choice(readers),
            random.choice(_BOOKS + _MALFORMED_ISBNS),
            make_rating(),
        )
        for _ in range(250)
    ]
    rows += [
        (HOT_READER, isbn, make_rating())
        for isbn in _BOOKS * 8 + [f"rare {number}" for number in range(60)]
    ]
    rows += [
        (reader, isbn, 7)
        for reader in range(2, 23)
        for isbn in ("tied 1", "tied 2", None)
    ]
    return rows + [(2, HOT_BOOK, 9)] * 500 + [(None, None, None)] * 3


def rating_feed(random: Random) -> list[tuple]:
    rows = []
    for event_id in range(420):
        change_type = random.choice(["rate"] * 7 + ["withdraw", "withdraw", "RATE"])
        jitter = timedelta(microseconds=random.choice([0, 0, 1]))
        rated_at = (
            START
            + timedelta(
                days=random.choice([0, 0, 1, 4, 5, 14]),
                minutes=15 * random.randrange(40),
            )
            + jitter
        )
        delay = random.choice(
            [timedelta(0)] * 3
            + [timedelta(hours=1), timedelta(hours=1) + jitter, timedelta(days=9)]
        )
        reader = random.choice(
            [HOT_READER] * 5 + [None, 500, 900, *random.sample(range(2, 14), 6)]
        )
        isbn = random.choice(
            [HOT_BOOK] * 4 + [None, "", "new", *random.sample(_BOOKS[:16], 5)]
        )
        rating = (
            None
            if change_type == "withdraw"
            else random.choice([None, 0, 99, *range(1, 11)])
        )
        rows.append(
            (event_id, reader, isbn, rating, change_type, rated_at, rated_at + delay)
        )
    return rows + random.sample(rows, 30) + [rows[0]] * 100


def rating_lines(_: Random) -> list[tuple]:
    lines = [
        *[
            '"User-ID";"ISBN";"Book-Rating"',
            "User-ID;ISBN;Book-Rating\r",
            '"user-id";"ISBN";"Book-Rating"',
        ],
        *['"1";"0012";"7"'] * 3,
        *[
            '"1";"0012";"7"\r',
            '"1";"0012";"7"\r\r',
            "1;0012;7\n",
            "1\n;0012;7",
            "1;00\r12;07",
            "1;0012;",
            '1;";""',
        ],
        *[
            None,
            "",
            ";;",
            "1;2",
            "1;2;3;4",
            "1,2,3",
            '"1";"a;b";"3"',
            '"1;0012;7',
            '1;"";7',
            '1;""a"";10',
            "1; ;0",
        ],
        *[
            "999999999999999999;x;1",
            "9999999999999999999;x;1",
            "-1;x;1",
            "+1;x;1",
            " 1;x;1",
            "٣;x;1",
            "guest;x;1",
        ],
        *[
            "1;x;11",
            "1;x;010",
            "1;x;-1",
            "1;x;9.5",
            "1;x;ten",
            "1;x;00",
            "1;x;99999999999999999999",
        ],
    ]
    return [
        (line_number, f"export {line_number % 3}.csv", line)
        for line_number, line in enumerate(lines)
    ]


def prize_lines(_: Random) -> list[tuple]:
    laureate = {
        "id": 2**40,
        "firstname": " Éda\n",
        "surname": None,
        "share": 2,
        "age": 3,
    }
    laureates = [laureate, None, {}]
    valid_json = json.dumps(
        {
            "year": 1950,
            "category": "óptics 📚",
            "overAllMotivation": "x",
            "laureates": laureates,
        }
    )
    lines = [
        *[
            valid_json,
            valid_json,
            f"  {valid_json}\r",
            valid_json[:-1],
            valid_json[:-3],
            valid_json + " x",
            valid_json + valid_json,
            valid_json + "}",
            f"[{valid_json}]",
        ],
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            "{}",
            "export interrupted",
            "{'year': 1}",
            '{"year": 1,}',
        ],
        *[
            '{"Year": "x", "fault": 1, "prize": []}',
            '{"laureates": []}',
            '{"laureates": null, "year": null}',
        ],
        *[
            json.dumps({"year": year})
            for year in (
                "1950",
                "",
                1950.0,
                1950.5,
                True,
                [],
                2**31 - 1,
                2**31,
                -(2**31),
            )
        ],
        *[
            json.dumps({"laureates": value})
            for value in ("withheld", "", {}, 3, [3], ["x"], [""], [[]], [{}, 1])
        ],
        *[
            json.dumps({"laureates": [{"id": value}], "year": 1})
            for value in ("1", 1.5, 2**63 - 1, 2**63, {})
        ],
        json.dumps({"laureates": [{"share": 2**31}]}),
    ]
    return list(enumerate(lines))


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate every input table deterministically, with rows in shuffled order."""
    builders = [
        country_stats,
        country_revisions,
        prizes,
        books,
        book_users,
        book_ratings,
        rating_feed,
        rating_lines,
        prize_lines,
    ]
    tables = {
        builder.__name__: builder(Random(builder.__name__)) for builder in builders
    }
    return {name: Random(0).sample(rows, len(rows)) for name, rows in tables.items()}
