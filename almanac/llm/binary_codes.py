"""Learned binary codes and multi-index hashing for nearest-neighbour search within a shard of vectors.

Codes are the signs of rotated vectors (iterative quantization; Gong and Lazebnik, 2011). Each code is split into
``m`` substrings, with one hash table per substring. A code within Hamming distance ``m * flips + t`` of a query
differs from it by at most ``flips`` bits in one of the first ``t + 1`` substrings, or by fewer in another, so
probing only those buckets retrieves all such codes (Norouzi, Punjani and Fleet, 2012).
"""

from statistics import NormalDist

import numpy as np

from almanac.llm.ragged import sizes_to_offsets, concat_ranges

_SUBSTRING_BITS = 16
_ROTATION_STEPS = 20
_QUERY_BATCH_SIZE = 32
_COMPONENTS_PER_BATCH = 1 << 18


def learn_rotation(sample: np.ndarray, n_bits: int, seed: int) -> np.ndarray:
    """Learn an orthogonal map to ``n_bits`` dimensions that puts normalized sample vectors near hypercube vertices."""
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = _nearest_orthogonal(
        np.random.default_rng(seed).standard_normal((sample.shape[1], n_bits))
    )
    for _ in range(_ROTATION_STEPS):
        # Add the previous rotation to constrain the directions that a small sample does not span.
        rotation = _nearest_orthogonal(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode each vector as a binary code packed into a row of 64-bit words."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.int64)


class MultiIndex:
    """An index of binary codes with one hash table per 16-bit substring."""

    def __init__(self, codes: np.ndarray):
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        substrings = codes.view(np.uint16).T
        self._rows = [substring.argsort(kind="stable") for substring in substrings]
        masks = np.arange(1 << _SUBSTRING_BITS, dtype=np.uint16)
        self._sizes = [
            np.bincount(substring, minlength=len(masks)).astype(np.int32)
            for substring in substrings
        ]
        self._starts = [sizes_to_offsets(sizes) for sizes in self._sizes]
        self._masks = [
            masks[np.bitwise_count(masks) == flips]
            for flips in range(_SUBSTRING_BITS + 1)
        ]

    def probe(
        self, codes: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, matched rows and Hamming distances. Steps 0 to ``r`` find all rows within ``r``."""
        flips, table = divmod(step, len(self._rows))
        buckets = (codes.view(np.uint16)[:, table, None] ^ self._masks[flips]).ravel()
        sizes = self._sizes[table].take(buckets)
        non_empty = np.flatnonzero(sizes)
        rows = self._rows[table].take(
            concat_ranges(
                self._starts[table].take(buckets[non_empty]), sizes[non_empty]
            )
        )
        queries = np.repeat(
            np.arange(len(codes)), sizes.reshape(len(codes), -1).sum(axis=1)
        )
        distances = np.zeros(len(rows), np.int16)
        for query_words, indexed_words in zip(codes.view(np.uint64).T, self._words):
            distances += np.bitwise_count(
                query_words.take(queries) ^ indexed_words.take(rows)
            )
        return queries, rows, distances


class Shard:
    """A shard of vectors with their ids and codes, searched by expanding the Hamming radius around each query.

    Two codes differ in a given bit with probability angle / pi. A query's current k-th best score bounds the
    angle of any better vector, and the search stops at the radius that contains such a vector's code with
    probability ``recall``. All candidates within the radius are scored exactly.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        codes: np.ndarray,
        neighbours: int,
        recall: float,
    ):
        self._ids = ids
        self._vectors = vectors
        self._index = MultiIndex(codes)
        self._bits = 64 * codes.shape[1]
        self._longest = np.linalg.norm(vectors, axis=1).max()
        self._neighbours = neighbours
        self._deviations = NormalDist().inv_cdf(recall)

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, neighbour ids and scores, excluding matches on the query's own id."""
        batches = np.array_split(np.arange(len(ids)), -(-len(ids) // _QUERY_BATCH_SIZE))
        return tuple(
            map(
                np.concatenate,
                zip(
                    *(
                        self._search(ids[idx], vectors[idx], codes[idx])
                        for idx in batches
                    )
                ),
            )
        )

    def _search(
        self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        visited = ids[:, None] == self._ids
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        kth_scores = np.full(len(ids), -np.inf)
        max_scores = np.linalg.norm(vectors, axis=1) * self._longest
        for step in range(self._bits + 1):
            radii = self._radii(kth_scores / max_scores)
            if not len(active := np.flatnonzero(radii >= step)):
                break
            queries, rows, distances = self._index.probe(codes[active], step)
            in_radius = np.flatnonzero(distances <= radii[active].take(queries))
            queries = active[queries[in_radius]]
            rows = rows[in_radius]
            is_new = ~visited[queries, rows]
            queries, rows = queries[is_new], rows[is_new]
            visited[queries, rows] = True
            scores = self._scores(vectors, queries, rows)
            mask = scores >= kth_scores[queries]
            top_k = self._keep_best(
                *map(np.append, top_k, (queries[mask], rows[mask], scores[mask])),
                kth_scores,
            )
        return ids[top_k[0]], self._ids[top_k[1]], top_k[2]

    def _radii(self, cosines: np.ndarray) -> np.ndarray:
        flip_prob = np.arccos(cosines.clip(0, 1)) / np.pi
        radii = np.ceil(
            self._bits * flip_prob
            + self._deviations * np.sqrt(self._bits * flip_prob * (1 - flip_prob))
        )
        # Use the full radius for non-positive scores, which a small-norm vector can beat at any angle.
        return np.where(cosines > 0, radii, self._bits).astype(np.int16)

    def _scores(
        self, vectors: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(rows))
        batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (vectors[queries[batch]] * self._vectors[rows[batch]]).sum(
                axis=1
            )
        return scores

    def _keep_best(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        kth_scores: np.ndarray,
    ) -> tuple:
        """Return the top k rows per query, updating ``kth_scores`` in place for queries that have k results."""
        order = np.lexsort((self._ids[rows], -scores, queries))
        ranks = concat_ranges(1, np.bincount(queries))
        kth_idx = order[ranks == self._neighbours]
        top_k_idx = order[ranks <= self._neighbours]
        kth_scores[queries[kth_idx]] = scores[kth_idx]
        return queries[top_k_idx], rows[top_k_idx], scores[top_k_idx]
