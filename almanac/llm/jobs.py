"""Jobs that apply the corpus operators to a source's tables with production parameters.

``documents`` has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has ``doc_id``
and the flags ``quality`` and ``toxic`` for a subset of documents. ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.jaccard_join import with_components
from almanac.llm.language_id import fit_language_model, with_language
from almanac.llm.line_dedup import drop_repeated_lines
from almanac.llm.mixing import mix_sources
from almanac.llm.neighbours import build_index, find_nearest_neighbours
from almanac.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from almanac.llm.secret_scan import BASE_RULES, BlobLedger
from almanac.llm.tokens import token_count
from almanac.llm.toxicity import fit_chain, with_categories
from almanac.sources.catalog import read_table
from almanac.sources.scratch import materialize, resolve_work_folder

# Tokens per packed sequence, and the token id appended to every document.
_CONTEXT_LENGTH = 2048
_EOS_TOKEN_ID = 1


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw documents table. All columns are nullable, and rows may be duplicated."""
    return read_table(spark, source, "documents")


def source_mixture(
    spark: SparkSession, source: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Build a sampling plan that matches the corpus token count and roughly balances the sources.

    Returns one row each time a document is sampled, up to four times per document.
    """
    n_tokens = token_count(spark, tokenizer_file=tokenizer_file).alias("n_tokens")
    token_counts = materialize(
        read_documents(spark, source).select("doc_id", "source", n_tokens)
    )
    return mix_sources(
        token_counts, budget_share=1.0, target_entropy=0.98, max_epochs=4.0
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding itself, of each embedding whose ``vec_id`` is divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    matches = find_nearest_neighbours(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        neighbours=20,
    )
    return matches.orderBy("query_id", "rank")


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines from each document's ``text`` that are exact or near duplicates of earlier lines in the corpus."""
    return drop_repeated_lines(read_documents(spark, source).select("doc_id", "text"))


def document_secrets(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Scan each document for secrets and return their ``spans``, plus counts and a digest of base rule findings.

    The ledger is persisted in ``output``, so later runs with the same folder scan only new texts.
    """
    ledger = BlobLedger(spark, resolve_work_folder(spark, output, "secret_ledger"))
    scanned = ledger.scan(
        read_documents(spark, source).select("doc_id", "text"), ["doc_id"]
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, source).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = with_language(docs, fit_language_model(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with Jaccard similarity >= 0.9 on three-word shingles."""
    clustered = with_components(
        read_documents(spark, source), shingle_words=3, threshold=0.9
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Predict whether each document is ``toxic`` with a classifier chain that first predicts junk (low-quality text)."""
    docs = read_documents(spark, source).select("doc_id", "text")
    labels = read_table(spark, source, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("junk"), "toxic"
    )
    predictions = with_categories(docs, fit_chain(docs, labels, ["junk", "toxic"]))
    return predictions.select("doc_id", "toxic", "toxic_score", "junk_score")


def packed_documents(
    spark: SparkSession, source: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return build_packing_manifest(
        read_documents(spark, source), tokenizer_file=tokenizer_file
    )


def training_sequences(
    spark: SparkSession,
    source: str,
    *,
    window: int = _CONTEXT_LENGTH,
    end_id: int = _EOS_TOKEN_ID,
    pad_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Build packed, padded token sequences ready for training."""
    pieces = tokenize_and_split(
        read_documents(spark, source),
        window=window,
        end_id=end_id,
        tokenizer_file=tokenizer_file,
    )
    return assemble_sequences(
        pack_pieces(pieces, window=window), window=window, pad_id=pad_id
    )


def build_packing_manifest(
    docs: DataFrame,
    *,
    window: int = _CONTEXT_LENGTH,
    end_id: int = _EOS_TOKEN_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return each document piece's location in the packed sequences, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        docs, window=window, end_id=end_id, tokenizer_file=tokenizer_file
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, window=window)
