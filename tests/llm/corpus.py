"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi ren tu sa vo ni pel dor ash ib".split(),
    "bb": "sch ung keit ach ber zü pf öl tz ein gen ver".split(),
    "cc": "eau ç ré oi que lle aux é tion ou ier è".split(),
}
# Names that the operators use for helper columns.
CLASHING_COLUMNS = (
    "key",
    "node",
    "row",
    "rank",
    "copies",
    "draw",
    "first",
    "content",
    "size",
    "odd.name",
)


def prose(rng: Random, n_words: int, language: str = "aa") -> str:
    """Generate random text with two to four syllables per word."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = prose(rng, 1, "bb")
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    """Split alphabetic text into lowercase words, matching the operators' tokenization."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and rows."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with helper column names, each set to its own name."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(rows: Sequence) -> None:
    """Assert that the columns added by :func:`with_clashing_columns` are unchanged."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def brute_force_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
