"""Document storage for history and state: JSON Lines, and MongoDB or file-backed collections."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json
from pyspark.sql.types import StructType

from signalstate.folders import Folder
from signalstate.operators.encode import wire_columns
from signalstate.operators.keyed import latest_per_key
from signalstate.payloads import (
    NORMALIZED_PAYLOAD,
    PayloadFormat,
    build_state_payload_format,
)
from signalstate.schemas import ARRIVAL, HISTORY_KEY, STRING, schema
from signalstate.sources.tables import KeyedTable


@dataclass(frozen=True)
class DocumentShape:
    """A document layout: payload fields plus a nested ``_id`` built from the business key."""

    fields: PayloadFormat
    keys: Sequence[str]

    @property
    def schema(self) -> StructType:
        """The declared schema of a document."""
        return schema(
            schema(_id=_wire_schema(self._id_fields)), _wire_schema(self.fields)
        )

    def documents(self, df: DataFrame) -> DataFrame:
        """Convert each row to a document, preserving null key fields in ``_id``."""
        id_column = struct(*wire_columns(self._id_fields)).alias("_id")
        return df.select(id_column, *wire_columns(self.fields))

    @property
    def _id_fields(self) -> PayloadFormat:
        fields_by_column = {field.column: field for field in self.fields}
        return [fields_by_column[key] for key in self.keys]


HISTORY_DOCUMENT = DocumentShape(NORMALIZED_PAYLOAD, HISTORY_KEY)
STATE_DOCUMENT = DocumentShape(build_state_payload_format(), ["did"])


def write_documents(df: DataFrame, doc_schema: DocumentShape, folder: Folder) -> None:
    """Export rows to a new folder as JSON Lines, including null fields."""
    doc_schema.documents(df).write.json(folder.path, ignoreNullFields=False)


def read_documents(doc_schema: DocumentShape, folder: Folder) -> DataFrame:
    """Read exported documents, returning the parsed fields and the raw JSON as ``doc_json``."""
    lines_df = folder.spark.read.text(folder.path).toDF("doc_json")
    parsed_df = lines_df.withColumn(
        "document", from_json("doc_json", doc_schema.schema)
    )
    return parsed_df.select("document.*", "doc_json")


@dataclass(frozen=True)
class DocumentCollection:
    """A MongoDB collection that stream writers can use as a sink in place of a table.

    Requires the MongoDB Spark connector on the classpath. ``options`` are passed to the connector
    and must include ``connection.uri``, ``database`` and ``collection``.
    """

    shape: DocumentShape
    options: Mapping[str, str]

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Upsert whole documents by ``_id``. The write is idempotent, so ``tag`` is ignored."""
        documents_df = self.shape.documents(
            latest_per_key(df, self.shape.keys, ARRIVAL)
        )
        options = {"operationType": "replace", "upsertDocument": True, **self.options}
        documents_df.write.save(format="mongodb", mode="append", **options)


@dataclass(frozen=True)
class DocumentFiles:
    """A file-backed JSON document collection with last-write-wins semantics per ``_id``."""

    shape: DocumentShape
    folder: Folder

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Upsert whole documents by ``_id``."""
        documents_df = self.shape.documents(
            latest_per_key(df, self.shape.keys, ARRIVAL)
        )
        json_columns = (
            to_json(c, {"ignoreNullFields": "false"}) for c in ("_id", struct("*"))
        )
        self._table.upsert(
            documents_df.select(*json_columns).toDF("id_json", "doc_json"), tag
        )

    def read(self) -> DataFrame:
        """Read the documents as typed rows."""
        document = from_json("doc_json", self.shape.schema).alias("document")
        columns = (col("document")[f.name].alias(f.column) for f in self.shape.fields)
        return self._table.read().select(document).select(*columns)

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.folder, schema(id_json=STRING, doc_json=STRING), ["id_json"]
        )


def _wire_schema(fields: PayloadFormat) -> StructType:
    return schema(**{field.name: field.data_type for field in fields})
