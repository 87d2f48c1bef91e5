"""Pack tokenized documents into fixed-length sequences with little padding.

``tokenize_and_split`` tokenizes, ``pack_pieces`` assigns each piece to a sequence, and ``assemble_sequences`` builds
the training rows. Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.columns import select_with_passthrough, restore_columns
from almanac.llm.packing_plan import Slot, plan_slots
from almanac.llm.ragged import sizes_to_offsets, concat_ranges
from almanac.llm.tokens import Encoder, broadcast_tokenizer
from almanac.settings import get_shuffle_partitions
from almanac.sources.scratch import materialize

_ID_BYTES = 4


def tokenize_and_split(
    docs: DataFrame, *, window: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the result every ``window`` tokens.

    Returns one row per piece with its ``doc_id``, ``start`` offset in the document, ``length``, ``ids``, and the
    document's total token count, ``doc_tokens``. A null or empty text yields only the end id. Rows are split
    independently, even if their id is null or duplicated. Other columns are dropped.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast)
        for batch in batches:
            for chunk, ids in encoder.encode(batch["text"]):
                piece_counts = ids.sizes // window + 1
                doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
                starts = concat_ranges(0, piece_counts) * window
                doc_tokens = ids.sizes[doc_indices] + 1
                lengths = np.minimum(doc_tokens - starts, window)
                offsets_buffer = pa.py_buffer(
                    (sizes_to_offsets(lengths) * _ID_BYTES).astype(np.int32)
                )
                data_buffer = pa.py_buffer(
                    np.insert(ids.values, ids.offsets[1:], end_id)
                )
                piece_ids = pa.Array.from_buffers(
                    pa.binary(), len(doc_indices), [None, offsets_buffer, data_buffer]
                )
                yield pa.record_batch(
                    [
                        batch["doc_id"][chunk].take(doc_indices),
                        starts,
                        lengths,
                        piece_ids,
                        doc_tokens,
                    ],
                    column_names,
                )

    column_names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    texts = docs.select("doc_id", F.col("text").cast("string"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def pack_pieces(pieces: DataFrame, *, window: int, depth: int = 3) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. Both start at 0 and have no gaps.

    Enumerates all combinations of up to ``depth`` lengths that fill the window, fits their repeat counts to the
    ``length`` histogram, rounds them, and packs the remaining pieces greedily. Pieces are never split further, so
    lengths that cannot sum to the window (for example, all just over half of it) leave padding.

    Pieces of equal length are ranked by a hash of ``doc_id`` and ``start``; ties are broken arbitrarily. Raises
    ``ValueError`` if a length is null or not between 1 and ``window``. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    piece_hash = F.xxhash64("doc_id", "start")
    staged = materialize(
        select_with_passthrough(pieces, length=F.col("length"), draw=piece_hash)
    )
    # Rank within hash buckets ("strip") to avoid sending all pieces of one length through a single task.
    staged = staged.withColumn(
        "strip", F.pmod("draw", F.lit(get_shuffle_partitions(spark)))
    )
    bucket_counts = materialize(staged.groupBy("length", "strip").count())
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("strip")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "strip").orderBy("draw")) - 1
    )
    ranked = staged.join(
        bucket_counts.withColumn("earlier", bucket_offset), ["length", "strip"]
    )
    ranked = ranked.withColumn("rank", F.col("earlier") + rank_in_bucket)

    slots = np.array(
        plan_slots(_compute_length_histogram(bucket_counts, window), depth), np.int64
    ).reshape(-1, len(Slot._fields))
    plan = spark.createDataFrame(pa.table(dict(zip(Slot._fields, slots.T))))
    assigned = ranked.join(F.broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return restore_columns(
        assigned,
        pieces,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div copies"),
        offset=F.expr("offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(
    packed_pieces: DataFrame, *, window: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``window`` and its piece ``lengths`` in order."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        window * _ID_BYTES,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _compute_length_histogram(bucket_counts: DataFrame, window: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, window), F.col("length")).otherwise(0)
    lengths, counts = (
        column.to_numpy()
        for column in bucket_counts.groupBy(length)
        .agg(F.sum("count"))
        .toArrow()
        .columns
    )
    histogram = np.zeros(window + 1, np.int64)
    histogram[lengths] = counts
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}.")
    return histogram
