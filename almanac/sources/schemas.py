"""Schema definitions for the input tables."""

LAUREATE_SCHEMA = "struct<id: bigint, firstname: string, surname: string, motivation: string, share: int>"

SCHEMAS = {
    "country_stats": "country string, continent string, year int, pop bigint, life_exp double, gdp_percap double",
    "prizes": f"category string, overall_motivation string, year int, laureates array<{LAUREATE_SCHEMA}>",
    "book_ratings": "user_id bigint, isbn string, book_rating int",
    "books": "isbn string, book_title string, book_author string, year_of_publication int, publisher string",
    "book_users": "user_id bigint, user_location string, age int",
    "rating_feed": (
        "event_id bigint, user_id bigint, isbn string, book_rating int, change_type string, "
        "rated_at timestamp, received_at timestamp"
    ),
    "country_revisions": (
        "revision_id bigint, country string, year int, pop bigint, life_exp double, gdp_percap double, "
        "published_at timestamp"
    ),
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "prize_lines": "line_id bigint, raw_line string",
}

# Tables read by the analytics jobs. The other four supply additional records for loads, merges and streams.
CORE_TABLES = ("country_stats", "prizes", "book_ratings", "books", "book_users")

# Maps column names in the upstream exports to the normalized names used by the jobs.
UPSTREAM_COLUMN_NAMES = {
    "lifeExp": "life_exp",
    "gdpPercap": "gdp_percap",
    "overAllMotivation": "overall_motivation",
    "User-ID": "user_id",
    "ISBN": "isbn",
    "Book-Rating": "book_rating",
    "Book-Title": "book_title",
}
