"""Population comparisons between countries."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from almanac.operators.joins import skew_join
from almanac.operators.ordering import top_k_per_group, with_position
from almanac.operators.pairs import pairwise_differences
from almanac.operators.series import with_bounded_window
from almanac.plans.countries.panel import LAST_YEAR, deduplicate_populations
from almanac.sources.scratch import materialize
from almanac.sources.tables import read_panel


def population_pair_gaps(
    spark: SparkSession, source: str, *, year: int = LAST_YEAR
) -> DataFrame:
    """Return the population difference for every ordered pair of distinct countries in one year.

    The output size is quadratic in that year's row count. ``nearest_population_peer`` and
    ``mean_pair_gap_by_year`` cover the common use cases without generating all pairs.
    """
    return pairwise_differences(
        read_panel(spark, source).filter(F.col("year") == year), "country", "pop"
    )


def nearest_population_peer(spark: SparkSession, source: str) -> DataFrame:
    """Find, for each country and year, the other country closest in population, breaking ties by ascending name.

    Among a year's sorted distinct populations, the nearest peer has the same or an adjacent value, and is one
    of the first two countries by name with that value. Only adjacent values therefore need to be compared.
    """
    populations = materialize(deduplicate_populations(read_panel(spark, source)))
    pop_groups = (
        top_k_per_group(populations, ["year", "pop"], ["country"], 2)
        .groupBy("year", "pop")
        .agg(
            F.min("country").alias("first"),
            F.max(F.when(F.col("place") == 2, F.col("country"))).alias("second"),
        )
    )

    def build_candidate(country: Column, pop: Column) -> Column:
        gap = F.abs(F.col("pop") - pop)
        return F.when(
            country.isNotNull(),
            F.struct(gap.alias("gap"), country.alias("country"), pop.alias("pop")),
        )

    def find_adjacent_peer(window: WindowSpec) -> dict[str, Column]:
        candidates = [
            build_candidate(func("first").over(window), func("pop").over(window))
            for func in (F.lag, F.lead)
        ]
        return {"adjacent": F.least(*candidates)}

    pop_groups = with_bounded_window(
        materialize(pop_groups),
        ["year"],
        ["pop"],
        find_adjacent_peer,
        before=1,
        after=1,
    )
    same_pop_country = F.when(
        F.col("country") == F.col("first"), F.col("second")
    ).otherwise(F.col("first"))
    peer = F.coalesce(build_candidate(same_pop_country, F.col("pop")), "adjacent")
    return skew_join(populations, pop_groups, ["year", "pop"]).select(
        "country",
        "year",
        "pop",
        peer["country"].alias("peer_country"),
        peer["pop"].alias("peer_pop"),
        (F.col("pop") - peer["pop"]).alias("pop_diff"),
    )


def mean_pair_gap_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and maximum pairwise population difference between countries for each year.

    In sorted order, each population is added once per preceding country and subtracted once per following
    country, so the total can be derived from row positions without a self-join. Decimal arithmetic keeps it exact.
    """
    indexed_df = with_position(
        deduplicate_populations(read_panel(spark, source)).drop("country"),
        ["year", "pop"],
        "position",
    )
    pop = F.col("pop").cast("decimal(19, 0)")
    n = F.count("*")
    total_gap = 2 * F.sum(pop * F.col("position")) - (
        F.min("position") + F.max("position")
    ) * F.sum(pop)
    n_pairs = (n.cast("decimal(19, 0)") * (n - 1) / 2).cast("long")
    return (
        indexed_df.groupBy("year")
        .agg(
            n.alias("n_countries"),
            n_pairs.alias("n_pairs"),
            F.try_divide(total_gap.cast("double"), n_pairs).alias("mean_gap"),
            (F.max("pop") - F.min("pop")).alias("max_gap"),
        )
        .filter(F.col("n_countries") >= 2)
    )
