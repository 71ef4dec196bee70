"""Decode log records with JSON payloads into typed rows. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    posexplode,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from signalstate.functions import json_text
from signalstate.functions.columns import evaluate_once
from signalstate.functions.numbers import parse_decimal, parse_integer
from signalstate.functions.times import instant
from signalstate.payloads import (
    RAW_PAYLOAD,
    PayloadField,
    PayloadFormat,
    get_payload_columns,
    build_state_payload_format,
)
from signalstate.schemas import (
    DOUBLE,
    ENVELOPE,
    POSITION_COLUMNS,
    REJECTED_RECORD,
    STRING,
    schema,
)
from signalstate.signals import VEHICLE_SIGNALS, Signals

_JSON_WHITESPACE = " \t\r\n"


def decode(records: DataFrame, fields: PayloadFormat = RAW_PAYLOAD) -> DataFrame:
    """Add one typed column per declared field, and ``reason``, which is null for a valid record.

    A valid payload is a strict JSON object whose numeric fields are absent, null or of the declared
    type, quoted or not. Names are case-sensitive and undeclared fields are ignored. A text field
    accepts any JSON value verbatim. An invalid record has nulls in all declared columns and the
    first reason that applies: ``empty``, ``not_object`` or a numeric field's error code.
    """
    raw_fields = col("_text")
    numeric_fields = [field for field in fields if not field.is_text]
    typed = _with_field_text(records, fields).withColumns(
        {field.column: _convert(raw_fields[field.name], field) for field in fields}
    )

    is_blank = coalesce(btrim("payload", lit(_JSON_WHITESPACE)), lit("")) == ""
    reason = when(raw_fields.isNull(), when(is_blank, "empty").otherwise("not_object"))
    for field in numeric_fields:
        parse_failed = raw_fields[field.name].isNotNull() & col(field.column).isNull()
        reason = reason.when(parse_failed, field.fault)

    is_valid = col("reason").isNull()
    return typed.withColumn("reason", evaluate_once(reason)).select(
        *records.columns,
        *(
            when(is_valid, col(name)).alias(name)
            for name in get_payload_columns(fields)
        ),
        "reason",
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid records from :func:`decode`, without the raw payload."""
    return decoded.filter(col("reason").isNull()).drop("payload", "reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid records from :func:`decode`, unchanged, with their rejection reason."""
    return decoded.filter(col("reason").isNotNull()).select(
        REJECTED_RECORD.fieldNames()
    )


def decode_changelog(
    records: DataFrame, signals: Signals = VEHICLE_SIGNALS
) -> DataFrame:
    """Decode each record of a state changelog into a typed row.

    ``record_kind`` is ``state``, ``deleted`` for a tombstone (null payload), or
    ``invalid``.
    """
    fields = build_state_payload_format(signals)
    kind = (
        when(col("payload").isNull(), "deleted")
        .when(col("reason").isNull(), "state")
        .otherwise("invalid")
    )
    return decode(records, fields).select(
        *POSITION_COLUMNS,
        "record_key",
        kind.alias("record_kind"),
        *get_payload_columns(fields),
    )


def recover_rejects(rejects: DataFrame) -> DataFrame:
    """Recover raw events from quarantined records that can be repaired unambiguously.

    Handles single-quoted objects, objects inside an array, a ``timestamp`` sent as an ISO-8601
    string, and decimal commas. ``item_no`` is the zero-based index of an object within its record.
    """
    string_schema = schema(**{field.name: STRING for field in RAW_PAYLOAD})
    objects = from_json(
        "payload", ArrayType(string_schema), {"allowSingleQuotes": "true"}
    )
    items = rejects.select(
        *ENVELOPE.fieldNames(),
        col("reason").alias("rejected_as"),
        posexplode(objects).alias("item_no", "item"),
    )
    item = col("item")
    epoch_ms = coalesce(instant(item["timestamp"]).cast("string"), item["timestamp"])
    # A comma followed by three digits is ambiguous, as it could be a thousands separator.
    float_value = regexp_replace(item["float_value"], r"^(-?\d+),(\d{1,2})$", "$1.$2")
    repaired = to_json(
        item.withField("timestamp", epoch_ms).withField("float_value", float_value)
    )
    events = accepted(decode(items.withColumn("payload", repaired).drop("item")))
    return events.filter(col("did").isNotNull())


def _with_field_text(records: DataFrame, fields: PayloadFormat) -> DataFrame:
    """Add ``_text``, a struct of the declared fields' raw text, or null for non-object payloads."""
    names = [field.name for field in fields]
    text_names = [field.name for field in fields if field.is_text]
    parsed = col("_parsed")
    is_object = json_text.is_object(col("_parsed"))
    maybe_reformatted = is_object & json_text.may_be_reformatted(
        "payload", "_parsed", text_names
    )
    raw_exprs = {
        name: f"nullif(_bare[{index}], '')" for index, name in enumerate(text_names)
    }
    field_exprs = (
        f"coalesce({raw_exprs.get(name, 'NULL')}, _parsed.`{name}`) AS `{name}`"
        for name in names
    )
    raw_fields = expr(f"struct({', '.join(field_exprs)})")
    return (
        records.withColumn("_parsed", json_text.parse_fields(col("payload"), names))
        .withColumn(
            "_bare",
            when(
                maybe_reformatted, json_text.extract_raw_values("payload", text_names)
            ),
        )
        .withColumn("_text", when(is_object, raw_fields))
    )


def _convert(text: Column, field: PayloadField) -> Column:
    if field.is_text:
        return text
    if field.data_type == DOUBLE:
        return parse_decimal(text)
    return parse_integer(text, field.data_type)
