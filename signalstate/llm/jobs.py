"""Report jobs that each apply one corpus operator to a directory of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Reports contain digests
instead of large outputs, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from signalstate.folders import Folder
from signalstate.llm.chat import digest_chats, format_chats
from signalstate.llm.decontamination import Decontaminator
from signalstate.llm.embedding_dedup import EmbeddingDuplicates
from signalstate.llm.language import LanguageIdentifier
from signalstate.llm.licenses import LicenseScanner
from signalstate.llm.packing import Packer
from signalstate.llm.repeats import RepeatRemover
from signalstate.llm.secret_scan import KINDS, RULES, SecretScanner
from signalstate.llm.sharding import assign_shards
from signalstate.llm.text_dedup import NearDuplicates
from signalstate.llm.tokenizer import Vocabulary

SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet((Folder(spark, str(data_dir)) / f"{name}.parquet").path)


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language ID training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count (cosine similarity >= 0.95), component and ``kept`` flag."""
    classified_df = EmbeddingDuplicates().classify(
        read_table(spark, data_dir, "embeddings")
    )
    return classified_df.select("vec_id", "n_links", "component_id", "kept")


def audit_chats(turns_df: DataFrame) -> DataFrame:
    """Format conversations and return digests of the decoded result."""
    vocabulary = Vocabulary.load(turns_df.sparkSession)
    return digest_chats(format_chats(turns_df, vocabulary), vocabulary)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document and their locations."""
    return LicenseScanner().scan(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest of the rule-based matches.

    A rule-based span covers the full match, so for an assignment it includes the variable name.
    """
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sort_entry(span: Column) -> Column:
        start = when(span.kind.isin(*RULES), span.match_start).otherwise(span.start)
        formatted = concat_ws(":", span.kind, start, span.end).alias("spelled")
        return struct(start, array_position(lit(list(KINDS)), span.kind), formatted)

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sort_entry)).spelled, ",")

    scanned_df = SecretScanner.bootstrap(docs_df).scan(docs_df)
    return scanned_df.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of nearly equal byte size.

    Balancing by size shifts every boundary when a shard is added, so ``grown_shard`` is null.
    """
    text = coalesce("text", lit(""))
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    assigned_df = assign_shards(
        manifest_df, SHARDS, col("size"), ["text_crc32", "doc_id"]
    )
    return assigned_df.withColumn("grown_shard", lit(None).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked item count and most similar item."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    scored_items = transform(
        "leaks", lambda leak: struct(leak.similarity, leak.item_id)
    )
    best_match = array_max(scored_items)
    scanned_df = Decontaminator().scan(docs_df.select("doc_id", "text"), benchmark_df)
    return scanned_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        best_match.item_id.alias("item_id"),
        coalesce(best_match.similarity, lit(0.0)).alias("similarity"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs_df = read_table(spark, data_dir, "documents")
    model = LanguageIdentifier.fit(docs_df.filter(~held_out()))
    predictions_df = model.predict(docs_df.select("doc_id", "text"))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings duplicated in the corpus."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned_df = RepeatRemover().remove(docs_df)
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "repeats", zero, lambda acc, span: acc + span.end - span.start
    )
    return cleaned_df.select(
        "doc_id",
        (length("remainder") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and report the position of each chunk."""
    chunks_df = Packer(Vocabulary.load(spark)).pack(
        read_table(spark, data_dir, "documents")
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_columns = "sequence_id", "offset"
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (its smallest id) and ``kept`` flag."""
    classified_df = NearDuplicates().classify(read_table(spark, data_dir, "documents"))
    is_canonical = col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    return classified_df.select("doc_id", "class_id", "class_size", is_canonical)
