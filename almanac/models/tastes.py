"""Cluster users by item preference, find each group's typical items and generate recommendations.

The cost is linear in the number of user-item interactions: no item pairs are generated, and no user is scored
against the full catalogue.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.models.clusters import fit_clusters
from almanac.models.embedding import spectral_embedding
from almanac.operators.joins import skew_join, materialize_unless_small
from almanac.operators.ordering import top_k_per_group
from almanac.operators.profile import scalar
from almanac.operators.series import with_row_number
from almanac.operators.skew import get_rows_per_slice
from almanac.sources.scratch import materialize

# Smooth each group towards global popularity with this many pseudo-users, so every item has a nonzero affinity.
_PRIOR_USER_COUNT = 20


@dataclass(frozen=True)
class PreferenceModel:
    """A fitted preference model.

    ``members`` has one row per user, with their ``group_id`` and ``degree``. ``counts`` has one row per item and
    group, with the item's user count in that group (``n_users``) and overall (``all_users``).
    """

    links: DataFrame
    user: str
    item: str
    members: DataFrame
    counts: DataFrame

    def typical_items(self, k: int) -> DataFrame:
        """Return each group's top ``k`` items by observed minus expected user count, with their ``lift``."""
        total_interactions = self.members.agg(F.sum("degree")).scalar()
        counts = self._with_group_sizes().withColumn(
            "expected", F.col("n_links") / total_interactions * F.col("all_users")
        )
        excess_users = F.col("n_users") - F.col("expected")
        top_items = top_k_per_group(
            counts, ["group_id"], [excess_users.desc(), self.item], k
        )
        return top_items.withColumn("lift", F.col("n_users") / F.col("expected"))

    def recommend(self, k: int) -> DataFrame:
        """Return each user's top ``k`` unseen items by ``affinity``, or all of them if fewer remain.

        Affinity is the smoothed fraction of the user's group who have the item. Items are ranked once per group,
        and for a user with n items, the top ``k`` unseen items fall within the first n + k ranks.
        """
        popularity = F.col("all_users") / self.members.agg(F.count("*")).scalar()
        affinity = (F.col("n_users") + _PRIOR_USER_COUNT * popularity) / (
            F.col("n_members") + _PRIOR_USER_COUNT
        )
        scored = self._with_group_sizes().select(
            "group_id", self.item, affinity.alias("affinity")
        )
        rankings = with_row_number(
            materialize(scored), ["group_id"], [F.desc("affinity"), self.item], "number"
        )

        max_degree = scalar(self.members.agg(F.max("degree"))) or 0
        rankings = materialize(rankings.filter(F.col("number") <= max_degree + k))
        unseen_ranks = materialize(self._first_gaps(rankings, k))
        max_rank = scalar(unseen_ranks.agg(F.max(F.array_max("numbers")))) or 0
        user_ranks = unseen_ranks.select(
            self.user, "group_id", F.posexplode("numbers").alias("index", "number")
        )
        joined = skew_join(
            user_ranks,
            materialize_unless_small(rankings.filter(F.col("number") <= max_rank)),
            ["group_id", "number"],
        )
        return joined.select(
            self.user, (F.col("index") + 1).alias("place"), self.item, "affinity"
        )

    def _first_gaps(self, rankings: DataFrame, k: int) -> DataFrame:
        """Return the ranks (``numbers``) of each user's first ``k`` unseen items in their group's ranking.

        Ranks are split into ranges so that a user with very many items is spread across several tasks.
        """
        range_size = get_rows_per_slice(rankings.sparkSession)
        max_rank = F.col("degree") + k
        rank_by_group = F.map_from_entries(
            F.collect_list(F.struct("group_id", F.col("number").cast("bigint")))
        )
        item_ranks = materialize(
            rankings.groupBy(self.item).agg(rank_by_group.alias("by_group"))
        )
        rank = F.try_element_at("by_group", "group_id")
        start = F.col("start")
        seen = (
            skew_join(
                skew_join(self.links, self.members, self.user),
                item_ranks,
                self.item,
                like=self.links,
            )
            .filter(rank <= max_rank)
            .groupBy(self.user, (rank - (rank - 1) % range_size).alias("start"))
            .agg(F.collect_list(rank).alias("taken"))
        )
        unseen = F.array_except(
            F.sequence(start, F.least(start + range_size - 1, max_rank)),
            F.coalesce("taken", F.array()),
        )
        top_unseen = F.slice(
            F.sort_array(F.flatten(F.collect_list(F.slice(unseen, 1, k)))), 1, k
        )
        return (
            self.members.withColumn(
                "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(range_size)))
            )
            .join(seen, [self.user, "start"], "left")
            .groupBy(self.user, "group_id")
            .agg(top_unseen.alias("numbers"))
        )

    def _with_group_sizes(self) -> DataFrame:
        sizes = self.members.groupBy("group_id").agg(
            F.count("*").alias("n_members"), F.sum("degree").alias("n_links")
        )
        # Safe to broadcast: the caller sets the number of groups, so this side does not grow with the data.
        return self.counts.join(F.broadcast(sizes), "group_id")


def fit_preference_model(
    interactions: DataFrame, user_col: str, item_col: str, n_groups: int
) -> PreferenceModel:
    """Group users by spectral clustering of a materialised table of distinct user-item interactions."""
    embeddings = spectral_embedding(
        interactions, user_col, item_col, dimensions=n_groups
    )
    axes = embeddings.drop(user_col, "degree").columns
    members = materialize(
        embeddings.select(
            user_col,
            "degree",
            fit_clusters(embeddings, axes, n_groups).alias("group_id"),
        )
    )

    group_counts = F.array(
        *[F.count_if(F.col("group_id") == group_id) for group_id in range(n_groups)]
    )
    items = (
        skew_join(interactions, members, user_col)
        .groupBy(item_col)
        .agg(F.count("*").alias("all_users"), group_counts.alias("counts"))
    )
    counts = materialize(
        items.select(
            item_col, "all_users", F.posexplode("counts").alias("group_id", "n_users")
        )
    )
    return PreferenceModel(interactions, user_col, item_col, members, counts)
