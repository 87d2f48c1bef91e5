"""Score prediction and reader age estimation from the stored ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.functions.numeric import clamp
from almanac.models.offsets import fit_bias_model
from almanac.operators.joins import skew_join
from almanac.operators.profile import scalar
from almanac.plans.ratings.views import (
    MAX_SCORE,
    MIN_SCORE,
    MAX_AGE,
    RATING_KEY,
    RATE,
    MIN_AGE,
    aggregate_clustered_by_book,
    is_explicit_rating,
    plausible_age,
    reading_links,
    scored_links,
)
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_feed, read_ratings, read_readers

# Pseudo-counts that shrink the estimates for books and readers with few ratings towards the mean age.
_BOOK_PRIOR = 5
_READER_PRIOR = 2


def score_prediction(
    spark: SparkSession, source: str, *, penalty: float = 2.0, tolerance: float = 5e-4
) -> DataFrame:
    """Predict the explicit scores in the feed for reader-book pairs that have no stored rating.

    The prediction is the global mean plus the reader and book biases, fitted only on the stored ratings
    until every bias is within ``tolerance`` of its optimum. Unseen readers and books have zero bias. The actual
    ``book_rating`` is kept for evaluation.
    """
    edges = materialize(
        aggregate_clustered_by_book(read_ratings(spark, source), scored_links)
    )
    model = fit_bias_model(
        edges.filter(all_not_null("score")),
        *RATING_KEY,
        "score",
        penalty=penalty,
        tolerance=tolerance,
    )

    explicit_events = read_feed(spark, source).filter(
        (F.col("change_type") == RATE)
        & all_not_null(*RATING_KEY)
        & is_explicit_rating()
    )
    deduped_events = explicit_events.select(
        "event_id", *RATING_KEY, "book_rating"
    ).distinct()
    test_events = skew_join(
        deduped_events,
        edges.select(*RATING_KEY),
        RATING_KEY,
        "left_anti",
        like=explicit_events,
    )
    for key, biases in {"isbn": model.items, "user_id": model.raters}.items():
        test_events = skew_join(
            test_events,
            biases.select(key, F.col("offset").alias(f"{key}_offset")),
            key,
            "left",
            like=explicit_events,
        )

    baseline = (MIN_SCORE + MAX_SCORE) / 2 if model.mean is None else model.mean
    prediction = baseline + F.zeroifnull("user_id_offset") + F.zeroifnull("isbn_offset")
    return test_events.select(
        *deduped_events.columns,
        clamp(prediction, MIN_SCORE, MAX_SCORE).alias("predicted_score"),
    )


def reader_age_estimates(
    spark: SparkSession, source: str, *, hold_out_every: int = 5
) -> DataFrame:
    """Estimate each account's age from the ages of other readers who rated the same books.

    Accounts whose id is a multiple of ``hold_out_every`` are flagged ``held_out``. They still get an estimate,
    but their ages are excluded from training so they can be used for evaluation.
    """
    accounts = read_readers(spark, source).withColumn(
        "held_out", F.col("user_id") % hold_out_every == 0
    )
    train_accounts = accounts.filter(~F.col("held_out") & plausible_age().isNotNull())
    mean_age = scalar(train_accounts.agg(F.avg("age"))) or (MIN_AGE + MAX_AGE) / 2
    age_deviations = train_accounts.select(
        "user_id", (F.col("age") - mean_age).alias("excess")
    )

    ratings = read_ratings(spark, source)
    edges = materialize(
        skew_join(
            reading_links(ratings), age_deviations, "user_id", "left", like=ratings
        )
    )
    features = materialize(_build_age_features(edges))
    # Averaging twice shrinks the variance, so rescale by a regression slope fitted on the training ages.
    slope = scalar(features.agg(F.regr_slope("excess", "signal"))) or 0.0
    estimate = clamp(
        mean_age + max(slope, 0.0) * F.zeroifnull("signal"), MIN_AGE, MAX_AGE
    )
    return accounts.join(features, "user_id", "left").select(
        "user_id",
        "age",
        F.zeroifnull("n_books").alias("n_books"),
        "held_out",
        estimate.alias("estimated_age"),
    )


def _build_age_features(edges: DataFrame) -> DataFrame:
    """Compute, per reader, the smoothed mean age deviation of the other readers of their books.

    Book means are leave-one-out: the reader's own ``excess`` is excluded to prevent target leakage.
    """
    book_stats = edges.groupBy("isbn").agg(
        F.zeroifnull(F.sum("excess")).alias("total"), F.count("excess").alias("n_known")
    )
    n_others = F.col("n_known") - all_not_null("excess").cast("int")
    leave_one_out_mean = (F.col("total") - F.zeroifnull("excess")) / (
        n_others + _BOOK_PRIOR
    )
    return (
        skew_join(edges, book_stats, "isbn")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_books"),
            F.max("excess").alias("excess"),
            (F.sum(leave_one_out_mean) / (F.count("*") + _READER_PRIOR)).alias(
                "signal"
            ),
        )
    )
