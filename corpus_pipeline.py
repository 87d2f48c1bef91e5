"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the location of the source tables. All but
the last return the same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.columns import select_with_passthrough, restore_columns
from almanac.llm.jaccard_join import drop_near_duplicates
from almanac.llm.jobs import build_packing_manifest, read_documents
from almanac.llm.language_id import fit_language_model, with_language
from almanac.llm.line_dedup import drop_repeated_lines
from almanac.llm.mixing import mix_sources
from almanac.llm.shingles import WORD_CHARACTER
from almanac.llm.tokens import token_count
from almanac.sinks.folders import write_if_absent
from almanac.sources import files
from almanac.sources.scratch import temporary_tables, resolve_work_folder

# Keep a document only if one language is more likely than all others combined.
MIN_LANGUAGE_SCORE = 0.5


def _isolate_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only ``columns`` by name, so that columns added by an operator cannot overwrite the others."""
    return select_with_passthrough(docs, **{name: F.col(name) for name in columns})


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Predict ``lang`` with a model trained on the labelled documents, and drop low-confidence rows.

    Texts that are null, empty or contain no letters are dropped. If no document is labelled, all are dropped.
    """
    predictions_df = with_language(
        _isolate_columns(docs, "text"), fit_language_model(docs)
    )
    return restore_columns(
        predictions_df.filter(F.col("score") > MIN_LANGUAGE_SCORE),
        docs,
        lang="lang_pred",
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, recompute ``n_chars`` and drop documents that lose every line."""
    deduped_df = drop_repeated_lines(_isolate_columns(docs, "doc_id", "text"))
    filtered_df = deduped_df.filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(WORD_CHARACTER)
    )
    return restore_columns(
        filtered_df, docs, text="text", n_chars=F.char_length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 80% of the tokens without replacement, dropping the most from the largest sources."""
    token_counts_df = _isolate_columns(docs, "doc_id", "source", "text").withColumn(
        "n_tokens", token_count(spark)
    )
    return restore_columns(
        mix_sources(
            token_counts_df, budget_share=0.8, target_entropy=0.98, max_epochs=1.0
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, returning one row per document chunk."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``<output>/<stage>`` and reading it back.

    Writes are atomic, so rerunning with the same ``output`` executes only the missing stages.
    """
    docs = read_documents(spark, sf_dir)
    output = resolve_work_folder(spark, output, "corpus")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not files.exists(spark, path):
            with temporary_tables():
                write_if_absent(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
