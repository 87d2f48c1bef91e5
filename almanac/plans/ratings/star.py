"""Star schema for ratings: a cleaned fact table whose rows each match exactly one row per dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.isbn import clean_isbn, is_clean_isbn
from almanac.functions.nulls import all_not_null
from almanac.operators.joins import Dimension, enrich, skew_join
from almanac.operators.ordering import top_k_per_group
from almanac.plans.ratings.quality import count_key_occurrences
from almanac.plans.ratings.views import (
    MAX_SCORE,
    RATING_KEY,
    IMPLICIT_RATING,
    aggregate_clustered_by_book,
)
from almanac.sinks.folders import VersionedTable, read_folder
from almanac.sources.scratch import (
    shuffle_file_cleanup,
    materialize,
    temporary_tables,
    resolve_work_folder,
)
from almanac.sources.tables import read_books, read_ratings, read_readers

# Order matters: these are the sort keys that select which catalogue entry to keep for each ISBN.
_BOOK_ATTRIBUTES = ["book_title", "book_author", "year_of_publication", "publisher"]


class ReferentialIntegrityError(ValueError):
    """Raised when a fact row matches zero or multiple rows of a dimension."""


def rating_rejection_reason() -> Column:
    """Return the first validation failure for a rating, or null if it is valid."""
    return (
        F.when(F.isnull("user_id"), "no_reader")
        .when(F.isnull("isbn") | (F.col("isbn") == ""), "no_isbn")
        .when(F.isnull("book_rating"), "no_rating")
        .when(
            ~F.col("book_rating").between(IMPLICIT_RATING, MAX_SCORE),
            "rating_out_of_range",
        )
    )


def find_dirty_ratings(ratings: DataFrame) -> DataFrame:
    """Return invalid ratings with their ``reason``, plus valid ones whose ISBN needs cleaning (null ``reason``)."""
    flagged_ratings = ratings.withColumn("reason", rating_rejection_reason())
    return flagged_ratings.filter(
        all_not_null("reason") | ~is_clean_isbn(F.col("isbn"))
    )


def deduplicate_books(books: DataFrame) -> DataFrame:
    """Keep the first catalogue entry per non-null ISBN, ordered by title, author, year and publisher, nulls last."""
    entries = books.filter(all_not_null("isbn")).select("isbn", *_BOOK_ATTRIBUTES)
    return top_k_per_group(
        entries, ["isbn"], [F.asc_nulls_last(name) for name in _BOOK_ATTRIBUTES], 1
    ).drop("place")


def rating_facts(
    ratings: DataFrame, catalogue: DataFrame, *, irregular: DataFrame | None = None
) -> DataFrame:
    """Build one fact per reader and book, with the highest valid ``book_rating`` and the count ``n_source_rows``.

    An ISBN missing from ``catalogue`` is replaced by its cleaned form if that form has a match. The repair takes
    several passes; pass the materialized ``find_dirty_ratings`` result as ``irregular`` so they scan only those rows.
    """

    def select_valid_ratings(df: DataFrame) -> DataFrame:
        return df.filter(rating_rejection_reason().isNull()).select(
            *RATING_KEY, "book_rating"
        )

    valid_ratings = select_valid_ratings(ratings)
    catalogue_isbns = catalogue.select("isbn")
    # Only ISBNs that need cleaning can be repaired, so all other ratings skip the join.
    is_clean = is_clean_isbn(F.col("isbn"))
    dirty_ratings = select_valid_ratings(
        ratings if irregular is None else irregular
    ).filter(~is_clean)
    unmatched_isbns = (
        dirty_ratings.select("isbn")
        .distinct()
        .join(catalogue_isbns, "isbn", "left_anti")
    )
    cleaned_isbns = materialize(
        unmatched_isbns.withColumn("repaired", clean_isbn(F.col("isbn")))
    )
    isbn_mapping = materialize(
        skew_join(
            cleaned_isbns, catalogue_isbns.toDF("repaired"), "repaired", "left_semi"
        )
    )
    repaired_ratings = skew_join(
        dirty_ratings, isbn_mapping, "isbn", "left"
    ).withColumn("isbn", F.coalesce("repaired", "isbn"))

    def deduplicate_ratings(df: DataFrame) -> DataFrame:
        return df.groupBy(*RATING_KEY).agg(
            F.max("book_rating").alias("book_rating"),
            F.count("*").alias("n_source_rows"),
        )

    return aggregate_clustered_by_book(
        valid_ratings.filter(is_clean).unionByName(repaired_ratings.drop("repaired")),
        deduplicate_ratings,
        like=valid_ratings,
    )


def add_inferred_members(
    dimension: DataFrame, key_counts: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a placeholder with null attributes and a false ``flag_column`` for each ``key`` found only in the facts.

    ``key_counts`` is the result of ``count_key_occurrences`` for the facts and this dimension.
    """
    missing_keys = key_counts.filter("n_listings = 0").select(key)
    placeholders = missing_keys.withColumn(flag_column, F.lit(False))
    return dimension.withColumn(flag_column, F.lit(True)).unionByName(
        placeholders, allowMissingColumns=True
    )


def validate_referential_integrity(
    facts: DataFrame, dimension: DataFrame, key: str
) -> None:
    """Raise ``ReferentialIntegrityError`` unless every fact matches exactly one row of ``dimension``."""
    if (
        violation := count_key_occurrences(facts, dimension, key)
        .filter("n_rows > 0 AND n_listings != 1")
        .orderBy(key)
        .first()
    ):
        raise ReferentialIntegrityError(
            f"The facts with {key} {violation[key]!r} match {violation.n_listings} rows, not one."
        )


def ratings_star_build(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Publish the rating facts and the book and reader dimensions, then read them back and return their join.

    The catalog tables are ``rating_facts``, ``book_dimension`` and ``reader_dimension``. Books and readers without
    ratings are retained; unknown ones become inferred members with ``known_book`` or ``known_reader`` set to false.
    Every rating is either counted in a fact or written to ``rating_quarantine`` with its ``reason``.

    The facts are published last, after referential integrity is validated against each stored dimension.
    Rerunning the job completes an interrupted run.
    """
    output, ratings = resolve_work_folder(spark, output, "star"), read_ratings(
        spark, source
    )

    def publish(name: str, df: DataFrame) -> DataFrame:
        return VersionedTable(spark, output, name).publish(df)

    def publish_dimension(
        name: str, dimension: DataFrame, facts: DataFrame, key: str, flag_column: str
    ) -> DataFrame:
        # Facts with the same key match the same rows, so distinct keys suffice for inferred members and validation.
        key_counts = materialize(
            count_key_occurrences(facts.select(key).distinct(), dimension, key).filter(
                "n_rows > 0"
            )
        )
        published_dimension = publish(
            name, add_inferred_members(dimension, key_counts, key, flag_column)
        )
        validate_referential_integrity(key_counts, published_dimension, key)
        return published_dimension

    fact_table = VersionedTable(spark, output, "rating_facts")
    with temporary_tables(), shuffle_file_cleanup(spark):
        catalogue = materialize(deduplicate_books(read_books(spark, source)))
        accounts = read_readers(spark, source)
        dirty_ratings = materialize(find_dirty_ratings(ratings))
        facts = rating_facts(ratings, catalogue, irregular=dirty_ratings)
        with fact_table.publishing(facts) as staging_path:
            staged_facts = read_folder(spark, staging_path, facts.schema)
            books = publish_dimension(
                "book_dimension", catalogue, staged_facts, "isbn", "known_book"
            )
            readers = publish_dimension(
                "reader_dimension", accounts, staged_facts, "user_id", "known_reader"
            )
            publish("rating_quarantine", dirty_ratings.filter(all_not_null("reason")))
    facts = read_folder(spark, fact_table.path(), facts.schema)

    # Join books last to avoid shuffling titles and authors with every fact row.
    joined = enrich(
        facts,
        Dimension(
            readers.select("user_id", "age", "known_reader"), "user_id", unique=True
        ),
        Dimension(
            books.select("isbn", "book_title", "book_author", "known_book"),
            "isbn",
            unique=True,
        ),
    )
    return joined.select(
        *facts.columns, "book_title", "book_author", "age", "known_book", "known_reader"
    )
