"""Document fingerprints: the smallest hashes of a text's word shingles (a bottom-k sketch; Broder, 1997)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.batches import iter_text_chunks
from almanac.llm.shingles import word_shingle_sets
from almanac.operators.ordering import top_k_per_group

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketch:
    """Builds and compares fingerprints: ascending arrays of up to ``size`` non-negative 63-bit hashes.

    Estimates are exact below ``size`` shingles. Otherwise, resemblance has a standard error of at most
    ``0.5 / sqrt(size)``, and counts have a relative standard error of about ``1 / sqrt(size)``. Nulls propagate.
    """

    size: int = 64
    shingle_words: int = 5

    def of_text(self, text: Column | str) -> Column:
        """Compute a deterministic fingerprint of the full text, without truncation.

        Text is tokenized on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle is treated
        as a single shingle. Null text or text with no words yields an empty fingerprint.
        """
        size = self.size
        shingle_words = self.shingle_words

        @F.arrow_udf("array<bigint>")
        def fingerprint(texts: pa.Array) -> pa.Array:
            bottom_k = (
                word_shingle_sets(texts[chunk], shingle_words).heads(size)
                for chunk in iter_text_chunks(texts)
            )
            arrays = [
                pa.ListArray.from_arrays(
                    rows.offsets, (rows.values >> 1).view(np.int64)
                )
                for rows in bottom_k
            ]
            return pa.chunked_array(arrays, pa.list_(pa.int64())).combine_chunks()

        return fingerprint(text)

    def merged(self, left: Column, right: Column) -> Column:
        """Return the fingerprint of the union of both shingle sets."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.size)

    def merge_parts(
        self, df: DataFrame, keys: Sequence[str], fingerprint_col: str = "fingerprint"
    ) -> DataFrame:
        """Merge fingerprints grouped by ``keys``, including null keys. Null fingerprints are treated as empty.

        Parts that overlap by ``shingle_words - 1`` words merge to exactly the fingerprint of the full text.
        Each task emits at most ``size`` hashes per key, so a key may have any number of parts.
        """
        key_aliases = [f"key_{position}" for position in range(len(keys))]
        hashes_df = (
            df.select(*keys, F.explode_outer(fingerprint_col))
            .toDF(*key_aliases, "hash")
            .distinct()
        )
        bottom_k_df = top_k_per_group(
            hashes_df, key_aliases, [F.asc_nulls_last("hash")], self.size
        )
        return (
            bottom_k_df.groupBy(*key_aliases)
            .agg(F.sort_array(F.collect_list("hash")))
            .toDF(*keys, fingerprint_col)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of the merged fingerprint in both inputs; 1 if both are empty."""
        union_sketch = self.merged(left, right)
        intersection = F.array_intersect(union_sketch, F.array_intersect(left, right))
        return F.when(left == right, 1.0).otherwise(
            F.array_size(intersection) / F.array_size(union_sketch)
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in ``query`` that also occur in ``reference``; 1 if the query is empty.

        Only query hashes within the reference fingerprint's range are comparable. The result is null if there
        are none, which is likely once the reference text is ``size`` times longer than the query text.
        """
        max_hash = F.coalesce(F.get(reference, self.size - 1), F.lit(_MAX_HASH))
        n_comparable = F.array_size(F.filter(query, lambda value: value <= max_hash))
        fraction = F.try_divide(
            F.array_size(F.array_intersect(query, reference)), n_comparable
        )
        return F.when(
            (F.array_size(query) == 0) & reference.isNotNull(), 1.0
        ).otherwise(fraction)

    def distinct_shingles(self, fingerprint: Column) -> Column:
        """Estimate the distinct shingle count with the unbiased k-minimum-values (KMV) estimator."""
        estimate = (
            (self.size - 1) * float(_MAX_HASH) / F.get(fingerprint, self.size - 1)
        )
        return F.coalesce(estimate, F.array_size(fingerprint).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per hash."""
    return F.array_join(
        F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def fingerprint_from_hex(hex_string: Column) -> Column:
    """Decode a hex string produced by ``fingerprint_to_hex``."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))
