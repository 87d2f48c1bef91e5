"""Arrow rebatching utilities that keep task memory usage independent of partition size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from almanac.llm.ragged import RaggedArray, run_offsets

# Sized so that arrays using eight bytes per character fit in the CPU cache.
CHUNK_BYTES = 1 << 18
BATCH_BYTES = 1 << 23
_BYTES_PER_ROW = 32
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured.

    Spark's default is eight times larger, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def iter_text_chunks(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` each. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    for start, end in pairwise(run_offsets(end_offsets // target_bytes)):
        yield slice(start, end)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Release unused memory so the Arrow and NumPy allocators don't retain their peak usage in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes``."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], target_bytes):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that rows with the same numeric ``key`` share a batch. Input must be sorted by ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, treating nulls as empty. Invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in texts.fill_null("").cast(pa.binary()).to_pylist()
    ]
