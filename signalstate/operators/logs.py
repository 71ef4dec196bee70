"""Log maintenance and inspection: re-keying, compaction, retention, profiling and gap detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from signalstate.folders import materialize
from signalstate.functions import json_text
from signalstate.functions.columns import ColumnOrName
from signalstate.operators.decode import decode
from signalstate.operators.joins import join_per_key
from signalstate.operators.keyed import latest_by_arrival
from signalstate.operators.sequences import (
    BY_ARRIVAL,
    Order,
    previous,
    running_count,
    with_running_aggregates,
)
from signalstate.payloads import RAW_PAYLOAD, PayloadFormat
from signalstate.schemas import ARRIVAL, POSITION_COLUMNS

LOG_PARTITIONS = 16


def partition_for_key(
    *key_columns: ColumnOrName, partitions: int = LOG_PARTITIONS
) -> Column:
    """Hash a key to its log partition number."""
    return pmod(xxhash64(*key_columns), lit(partitions)).cast("int")


def rekey_by_device(
    raw_records: DataFrame, partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Build a new log of the valid records, keyed by the vehicle ID in each payload.

    A vehicle's records share one partition; records without a vehicle ID are distributed evenly.
    New offsets increase in arrival order, with gaps. ``source_partition`` and ``source_offset``
    hold the original position. The sort runs before decoding so its sampling pass parses no JSON.
    """
    # Log positions are unique, so a retried task assigns the same IDs.
    numbered = raw_records.orderBy(*ARRIVAL).withColumn(
        "place", monotonically_increasing_id()
    )
    target_partition = when(
        col("did").isNull(), partition_for_key(*POSITION_COLUMNS, partitions=partitions)
    ).otherwise(partition_for_key("did", partitions=partitions))
    valid_records = decode(numbered).filter(col("reason").isNull())
    return valid_records.select(
        target_partition.alias("log_partition"),
        col("place").alias("log_offset"),
        "row_time",
        col("did").alias("record_key"),
        "payload",
        col("log_partition").alias("source_partition"),
        col("log_offset").alias("source_offset"),
    )


def rekey_mapping(rekeyed: DataFrame, order: Order = BY_ARRIVAL) -> DataFrame:
    """Map old to new positions after :func:`rekey_by_device`, with per-vehicle sequence numbers."""
    did = col("record_key")
    return with_running_aggregates(
        rekeyed, ["record_key"], order, place=running_count()
    ).select(
        col("source_partition").alias("log_partition"),
        col("source_offset").alias("log_offset"),
        did.alias("did"),
        when(did.isNotNull(), col("place")).alias("device_seq"),
        col("log_partition").alias("new_partition"),
        col("log_offset").alias("new_offset"),
    )


def compact(records: DataFrame) -> DataFrame:
    """Return the latest record for each key, with the number of records it ``superseded``.

    Keys whose latest record is a tombstone (null payload) are dropped. Payloads are not decoded.
    """
    keyed = records.filter(col("record_key").isNotNull()).withColumn("versions", lit(1))
    latest_records = latest_by_arrival(keyed, ["record_key"])
    active_records = latest_records.filter(col("payload").isNotNull())
    return active_records.withColumn("superseded", col("versions") - 1).drop("versions")


def range_starts(
    records: DataFrame, column: str, records_per_range: int, min_ranges: int = 1
) -> list[int]:
    """Return lower bounds of BIGINT ranges that hold up to about ``records_per_range`` records."""
    num_ranges = max(-(-records.count() // records_per_range), min_ranges)
    fractions, upper_bounds = [
        index / num_ranges for index in range(1, num_ranges)
    ], None
    if fractions:
        quantiles = percentile_approx(
            column, fractions, accuracy=max(100 * num_ranges, 10_000)
        )
        upper_bounds = records.select(quantiles).first()[0]
    return sorted(
        {-(2**63), *(bound + 1 for bound in upper_bounds or () if bound < 2**63 - 1)}
    )


def retention(records: DataFrame, cutoff_ms: int) -> DataFrame:
    """Report the effect of truncating each partition before its first unexpired record.

    Records older than ``cutoff_ms`` are expired. Only a prefix can be removed, or a replay would
    have gaps, so expired records that follow an unexpired one are retained and counted as
    ``overdue_records``. ``start_offset`` is the partition's start offset after truncation.
    """
    offset = col("log_offset")
    is_expired = col("row_time") < cutoff_ms
    start_offset = coalesce(F.min(when(~is_expired, offset)), F.max(offset) + 1).alias(
        "start_offset"
    )
    start_offsets = materialize(
        records.groupBy("log_partition").agg(start_offset), "start-offsets"
    )
    is_retained = offset >= col("start_offset")
    joined = join_per_key(records, start_offsets, ["log_partition"], BY_ARRIVAL)
    return joined.groupBy("log_partition").agg(
        count_if(~is_retained).alias("removed_records"),
        count_if(is_retained).alias("kept_records"),
        count_if(is_retained & is_expired).alias("overdue_records"),
        F.max("start_offset").alias("start_offset"),
        F.min(when(is_retained, col("row_time"))).alias("oldest_row_time"),
    )


def profile(records: DataFrame, *group_by: str) -> DataFrame:
    """Compute size, offset range, time range and key skew per ``group_by`` group and partition."""
    range_aggs = {
        "least_offset": (F.min, "log_offset"),
        "greatest_offset": (F.max, "log_offset"),
        "least_row_time": (F.min, "row_time"),
        "greatest_row_time": (F.max, "row_time"),
    }
    per_key = records.groupBy(*group_by, "log_partition", "record_key").agg(
        count("*").alias("records"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in range_aggs.items()),
    )
    is_null_key = col("record_key").isNull()
    record_count = col("records")
    return per_key.groupBy(*group_by, "log_partition").agg(
        F.sum(record_count).alias("n_records"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in range_aggs.items()),
        F.sum(when(is_null_key, record_count).otherwise(0)).alias("null_keys"),
        count("record_key").alias("distinct_keys"),
        F.max(when(is_null_key, 0).otherwise(record_count)).alias("top_key_records"),
    )


def offset_gaps(records: DataFrame, order: Order = BY_ARRIVAL) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each partition."""
    lagged = with_running_aggregates(
        records,
        ["log_partition"],
        order,
        offset_before=previous("log_offset"),
        row_time_before=previous("row_time"),
    )
    prev_offset = col("offset_before")
    offset = col("log_offset")
    return lagged.filter(prev_offset + 1 < offset).select(
        "log_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("n_missing"),
        "row_time_before",
        col("row_time").alias("row_time_after"),
    )


def audit_keys(events: DataFrame) -> DataFrame:
    """Find vehicles whose records have null or mismatched keys, or span multiple partitions.

    Offsets are only comparable within a partition, so these vehicles' arrival order is unreliable.
    """
    key = col("record_key")
    per_partition = (
        events.filter(col("did").isNotNull())
        .groupBy("did", "log_partition")
        .agg(
            count("*").alias("records"),
            count_if(key.isNull()).alias("keyless"),
            count_if(key != col("did")).alias("miskeyed"),
        )
    )
    by_count_desc = struct(-col("records"), "log_partition")
    per_vehicle = per_partition.groupBy("did").agg(
        F.sum("records").alias("n_records"),
        F.sum("keyless").alias("keyless"),
        F.sum("miskeyed").alias("miskeyed"),
        count("*").alias("n_partitions"),
        min_by("log_partition", by_count_desc).alias("main_partition"),
    )
    return per_vehicle.filter("keyless > 0 OR miskeyed > 0 OR n_partitions > 1")


def profile_fields(
    records: DataFrame, declared_fields: PayloadFormat = RAW_PAYLOAD
) -> DataFrame:
    """Compute the record count and time range for each top-level payload field and JSON type."""
    parsed = records.withColumn(
        "members", json_text.parse_tagged_members(col("payload"))
    )
    entries = parsed.withColumn(
        "entries", json_text.deduplicate_members(col("members"))
    )
    field_name, json_type = json_text.describe_member(col("key"), col("value"))
    # Use inline_outer: with inline, Spark infers a filter on the entries that parses them again.
    return (
        entries.select("row_time", inline_outer("entries"))
        .filter(col("key").isNotNull())
        .select(
            "row_time", field_name.alias("field_name"), json_type.alias("json_kind")
        )
        .groupBy("field_name", "json_kind")
        .agg(
            col("field_name")
            .isin([field.name for field in declared_fields])
            .alias("is_declared"),
            count("*").alias("n_records"),
            F.min("row_time").alias("first_row_time"),
            F.max("row_time").alias("last_row_time"),
        )
    )
