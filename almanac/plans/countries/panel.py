"""Constants and deduplication helpers shared by the country panel jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.nulls import all_not_null
from almanac.functions.numeric import is_finite

# Countries are observed every five years from 1952 to 2007.
FIRST_YEAR = 1952
LAST_YEAR = 2007
YEAR_STEP = 5

# The life expectancy, in years, above which an observation is flagged.
LIFE_EXPECTANCY_THRESHOLD = 50


def deduplicate_populations(panel: DataFrame) -> DataFrame:
    """Return the maximum positive ``pop`` per country and year."""
    valid_df = panel.filter(all_not_null("country", "year") & (F.col("pop") > 0))
    return valid_df.groupBy("country", "year").agg(F.max("pop").alias("pop"))


def deduplicate_life_expectancies(panel: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the maximum finite ``life_exp`` per country, year and ``extra_keys``."""
    keys = [*extra_keys, "country", "year"]
    valid_df = panel.filter(all_not_null(*keys) & is_finite(F.col("life_exp")))
    return valid_df.groupBy(*keys).agg(F.max("life_exp").alias("life_exp"))
