"""State and validation driven by a catalog table, so that a new signal needs no new code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    map_from_entries,
    max_by,
    struct,
    when,
)

from signalstate.folders import materialize
from signalstate.functions.ranking import arrival
from signalstate.functions.readings import slot_value
from signalstate.functions.times import instant, utc_day
from signalstate.operators.joins import join_per_key
from signalstate.operators.sequences import BY_ARRIVAL
from signalstate.schemas import SERIES_KEY, STRING
from signalstate.signals import Signal, Signals


def catalog_signals(catalog: DataFrame) -> list[Signal]:
    """Convert the catalog to a signal list, adding a numeric suffix to duplicate column names.

    The list defines a table's schema, so it is collected to the driver.
    """
    entries = catalog.orderBy("sensor_name").collect()
    signals, used_names = [], {"did"}
    for entry in entries:
        column, suffix = entry.state_column, 1
        while column.lower() in used_names:
            suffix += 1
            column = f"{entry.state_column}_{suffix}"
        used_names.add(column.lower())
        signals.append(Signal(entry.sensor_name, column, entry.value_slot))
    return signals


def latest_catalog_values(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest numeric or text reading by arrival for each vehicle and catalog signal."""
    matched = _with_catalog_values(
        events.filter(col("did").isNotNull()), catalog, "inner"
    )
    readable = matched.filter(
        col("number_value").isNotNull() | col("text_value").isNotNull()
    )
    latest_value = max_by(struct("number_value", "text_value", "row_time"), arrival())
    per_signal = readable.groupBy(*SERIES_KEY, "state_column").agg(
        latest_value.alias("last")
    )
    return per_signal.select(*SERIES_KEY, "state_column", "last.*")


def pivot_signals(values: DataFrame, signals: Signals) -> DataFrame:
    """Pivot the result of :func:`latest_catalog_values` to one typed column per signal.

    Each vehicle's values are collected into one map, so the number of aggregate expressions does
    not grow with the number of signals.
    """
    entry = struct("sensor_name", struct("number_value", "text_value"))
    per_vehicle = values.groupBy("did").agg(
        map_from_entries(collect_list(entry)).alias("held")
    )
    value_map = col("held")
    columns = (
        value_map[signal.sensor][
            "text_value" if signal.data_type == STRING else "number_value"
        ]
        .cast(signal.data_type.simpleString())
        .alias(signal.column)
        for signal in signals
    )
    return per_vehicle.select("did", *columns)


def validate(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first catalog rule that each event violates, or ``ok``."""
    number = col("number_value")
    expected_tag = col("expected_tag")
    verdict = (
        when(col("did").isNull() | col("device_ts").isNull(), "no_key")
        .when(col("value_slot").isNull(), "unknown_sensor")
        .when(number.isNull() & col("text_value").isNull(), "unreadable")
        .when((number < col("min_value")) | (number > col("max_value")), "out_of_range")
        .when(
            expected_tag.isNotNull() & ~expected_tag.eqNullSafe(col("value_type")),
            "wrong_tag",
        )
        .when(instant("event_time").isNull(), "bad_time")
        .otherwise("ok")
    )
    with_rules = _with_catalog_values(events, catalog, "left")
    return with_rules.select(*events.columns, verdict.alias("verdict"))


def report_and_faults(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a validation report and the invalid events.

    The report counts events and vehicles per UTC arrival day, sensor and verdict. Both results
    come from one pass, which aggregates valid events per vehicle and keeps invalid ones separate.
    """
    group_keys = ["utc_day", "sensor_name", "verdict"]
    invalid_event = when(col("verdict") != "ok", struct(*validated.columns))
    keyed = validated.withColumns(
        {"utc_day": utc_day("row_time"), "fault": invalid_event}
    )
    counts = materialize(keyed.groupBy(*group_keys, "did", "fault").count(), "verdicts")
    report = counts.groupBy(group_keys).agg(
        F.sum("count").alias("n_events"), count_distinct("did").alias("n_vehicles")
    )
    return report, counts.filter(col("verdict") != "ok").select("fault.*")


def _with_catalog_values(events: DataFrame, catalog: DataFrame, how: str) -> DataFrame:
    """Join events to the catalog and read each value from the column named by ``value_slot``."""
    slot = col("value_slot")
    number = when(slot == "float_value", slot_value("float_value")).when(
        slot == "int_value", slot_value("int_value")
    )
    text = when(slot == "string_value", slot_value("string_value"))
    entries = catalog.withColumnRenamed("value_type", "expected_tag")
    joined = join_per_key(events, entries, ["sensor_name"], BY_ARRIVAL, how)
    return joined.withColumns({"number_value": number, "text_value": text})
