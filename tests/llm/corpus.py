"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

# Column names the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "node",
    "group",
    "digest",
    "rank",
    "draw",
    "count",
    "blob",
    "cut",
    "_carried_0",
    "a.b",
    "c d",
]


def make_random_words(
    seed: Hashable, count: int, letters: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def make_random_text(
    seed: Hashable, count: int, letters: str = string.ascii_lowercase
) -> str:
    return " ".join(make_random_words(seed, count, letters))


def replace_random_words(text: str, seed: Hashable, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), count),
        make_random_words(f"new {seed}", count),
    ):
        words[index] = word
    return " ".join(words)


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), TEXT_SCHEMA)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(rows: DataFrame) -> None:
    table = rows.toArrow()
    assert [set(table[name].to_pylist()) for name in CONFLICTING_COLUMNS] == [
        {name} for name in CONFLICTING_COLUMNS
    ]


def make_ngrams(items: Sequence, width: int) -> set[tuple]:
    return (
        {
            tuple(items[start : start + width])
            for start in range(max(1, len(items) - width + 1))
        }
        if items
        else set()
    )


def word_shingles(text: str | None, width: int) -> set[tuple]:
    return make_ngrams((text or "").encode().lower().split(), width)


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_components[T](
    nodes: Sequence[T], has_edge: Callable[[T, T], bool]
) -> dict[T, T]:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] != components[right] and has_edge(left, right):
            low, high = sorted([components[left], components[right]])
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components
