"""Data quality and referential integrity checks for ratings, books and readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.isbn import clean_isbn, has_valid_check_digit
from almanac.functions.nulls import all_not_null
from almanac.operators.joins import skew_join
from almanac.operators.profile import named_counts
from almanac.operators.skew import split_by_hot_keys
from almanac.plans.ratings.views import MAX_SCORE, RATING_KEY, IMPLICIT_RATING
from almanac.settings import estimate_in_memory_partitions
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_books, read_ratings, read_readers


def count_key_occurrences(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Count fact rows (``n_rows``) and dimension rows (``n_listings``) for each non-null key in either table."""
    tagged = facts.select(key, F.lit(True).alias("is_fact")).union(
        dimension.select(key, F.lit(False))
    )
    return (
        tagged.filter(all_not_null(key))
        .groupBy(key)
        .agg(
            F.count_if("is_fact").alias("n_rows"),
            F.count_if(~F.col("is_fact")).alias("n_listings"),
        )
    )


def ratings_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the null, unmatched and duplicate keys that affect ``ratings_enriched``, one row per check."""
    combined = read_ratings(spark, source).select(
        *RATING_KEY, "book_rating", F.lit(True).alias("is_rating")
    )
    for dimension_keys in (
        read_readers(spark, source).select("user_id"),
        read_books(spark, source).select("isbn"),
    ):
        combined = combined.unionByName(
            dimension_keys.withColumn("is_rating", F.lit(False)),
            allowMissingColumns=True,
        )
    count_exprs = {
        "n_rows": F.count_if("is_rating"),
        "n_listings": F.count_if(~F.col("is_rating")),
        "n_null": F.count_if(F.col("is_rating") & F.isnull("book_rating")),
        "n_out_of_range": F.count_if(
            ~F.col("book_rating").between(IMPLICIT_RATING, MAX_SCORE)
        ),
    }

    def count_by_pair(df: DataFrame) -> DataFrame:
        return df.groupBy(*RATING_KEY).agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )

    # Repartition first: nearly all pairs are unique, so map-side aggregation would only buffer each task's input.
    non_hot_rows, hot_rows, _ = split_by_hot_keys(combined, RATING_KEY)
    pair_counts = count_by_pair(
        non_hot_rows.repartition(
            estimate_in_memory_partitions(spark, combined.count()), *RATING_KEY
        )
    )
    if hot_rows is not None:
        pair_counts = pair_counts.unionByName(count_by_pair(hot_rows))
    key_counts = (
        pair_counts.withColumn(
            "is_repeated", all_not_null(*RATING_KEY) & (F.col("n_rows") > 1)
        )
        .groupingSets([["user_id"], ["isbn"]], *RATING_KEY)
        .agg(
            (F.grouping("isbn") == 1).alias("of_reader"),
            (F.grouping("user_id") == 1).alias("of_book"),
            F.count_if("is_repeated").alias("n_repeated"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
    )
    is_reader_group, is_book_group, n_rows, n_listings = map(
        F.col, ["of_reader", "of_book", "n_rows", "n_listings"]
    )
    has_user_id = is_reader_group & all_not_null("user_id")
    has_isbn = is_book_group & all_not_null("isbn")
    return named_counts(
        key_counts,
        null_user=F.sum(F.when(is_reader_group & ~has_user_id, n_rows)),
        null_isbn=F.sum(F.when(is_book_group & ~has_isbn, n_rows)),
        null_rating=F.sum(F.when(is_book_group, F.col("n_null"))),
        rating_out_of_range=F.sum(F.when(is_book_group, F.col("n_out_of_range"))),
        repeated_pair=F.sum(F.when(is_book_group, F.col("n_repeated"))),
        unknown_user=F.sum(F.when(has_user_id & (n_listings == 0), n_rows)),
        idle_user=F.count_if(has_user_id & (n_rows == 0)),
        unknown_isbn=F.sum(F.when(has_isbn & (n_listings == 0), n_rows)),
        unrated_book=F.count_if(has_isbn & (n_rows == 0)),
        repeated_isbn=F.count_if(has_isbn & (n_listings > 1)),
    ).toDF("check_name", "n_found")


def isbn_repair(spark: SparkSession, source: str) -> DataFrame:
    """Normalize rated ISBNs missing from the catalogue, then flag valid check digits and catalogue matches."""
    isbn_counts = materialize(
        count_key_occurrences(
            read_ratings(spark, source), read_books(spark, source), "isbn"
        )
    )
    in_catalogue = F.col("n_listings") > 0
    unmatched = isbn_counts.filter(~in_catalogue).select(
        "isbn", "n_rows", clean_isbn(F.col("isbn")).alias("clean_isbn")
    )
    catalogue_isbns = isbn_counts.filter(in_catalogue).select(
        F.col("isbn").alias("clean_isbn"), F.lit(True).alias("found")
    )
    return skew_join(unmatched, catalogue_isbns, "clean_isbn", "left").select(
        *unmatched.columns,
        has_valid_check_digit(F.col("clean_isbn")).alias("check_ok"),
        all_not_null("found").alias("in_books"),
    )
