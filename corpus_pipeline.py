"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns, and each result is materialized in the shared folder before the next stage reads it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from signalstate.folders import materialize, scratch
from signalstate.llm.decontamination import Decontaminator
from signalstate.llm.jobs import held_out, read_table
from signalstate.llm.language import LanguageIdentifier
from signalstate.llm.packing import Packer
from signalstate.llm.secret_scan import SecretScanner
from signalstate.llm.text_dedup import NearDuplicates
from signalstate.llm.tokenizer import Vocabulary

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    The model is trained on the documents' ``lang`` labels; without labels, all rows are dropped.
    """
    return LanguageIdentifier.fit(docs.filter(~held_out())).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return NearDuplicates().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the ``benchmark`` table."""
    return Decontaminator().filter(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped."""
    redacted = SecretScanner.bootstrap(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, checksum and position."""
    return (
        Packer(Vocabulary.load(spark)).pack(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is retained."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark, "corpus-stages") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
