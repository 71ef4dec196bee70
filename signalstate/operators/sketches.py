"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from signalstate.functions.columns import evaluate_once
from signalstate.functions.times import DAY_MS, HOUR_MS, instant, period_start, utc_day
from signalstate.operators.listings import union_with_label
from signalstate.schemas import HISTORY_KEY

# 2**15 registers give distinct counts a standard error of about 0.6%.
HLL_REGISTER_BITS = 15
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Frequent-items sketch error is at most 2.7 / (items tracked) of the input size: 0.033% here.
MAX_TRACKED_KEYS = 8_192
# Small enough that a task keeps all its sketches in memory, avoiding sort-based aggregation.
NUM_KEY_SHARDS = 64


def build_hourly_activity_sketches(events: DataFrame) -> DataFrame:
    """Count events and build HLL sketches of vehicles and history keys per UTC hour of arrival."""
    # Sketches skip empty strings and hashes skip nulls, so hash IDs and add null flags to count both.
    vehicle_hash = when(col("did").isNotNull(), xxhash64("did"))
    history_key_hash = xxhash64(
        *HISTORY_KEY, *(col(name).isNull() for name in HISTORY_KEY)
    )
    return events.groupBy(period_start("row_time", HOUR_MS).alias("hour_start")).agg(
        count("*").alias("n_events"),
        hll_sketch_agg(vehicle_hash, HLL_REGISTER_BITS).alias("vehicles"),
        hll_sketch_agg(history_key_hash, HLL_REGISTER_BITS).alias("history_keys"),
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and history keys per hour, day and overall from hourly sketches."""
    agg_exprs = [
        coalesce(F.sum("n_events"), lit(0)).alias("n_events"),
        hll_sketch_estimate(hll_union_agg("vehicles", True)).alias("approx_vehicles"),
        hll_sketch_estimate(hll_union_agg("history_keys", True)).alias(
            "approx_history_keys"
        ),
    ]
    rollups = {
        grain: sketches.withColumn(
            "period_start", period_start("hour_start", period_ms)
        )
        .groupBy("period_start")
        .agg(*agg_exprs)
        for grain, period_ms in (("hour", HOUR_MS), ("day", DAY_MS))
    }
    overall = sketches.agg(lit(0).alias("period_start"), *agg_exprs)
    return union_with_label("grain", {**rollups, "all": overall})


def estimate_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles for each leg of the pipeline.

    ``uplink`` runs from measurement to gateway, and ``ingest`` from gateway to log.
    """
    received_ts = col("received")
    latency_by_leg = create_map(
        *(lit("uplink"), received_ts - instant("event_time")),
        *(lit("ingest"), col("row_time") - received_ts),
    )
    latencies = (
        events.withColumn("received", evaluate_once(instant("received_time")))
        .select(
            utc_day("row_time").alias("utc_day"),
            explode(latency_by_leg).alias("leg", "delay"),
        )
        .filter(col("delay").isNotNull())
    )
    percents = (50, 95, 99)
    percentiles = percentile_approx(
        "delay", [p / 100 for p in percents], PERCENTILE_ACCURACY
    )
    return latencies.groupBy("utc_day", "leg").agg(
        count("*").alias("n_delays"),
        F.max("delay").alias("max_ms"),
        *(
            percentiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percents)
        ),
    )


def estimate_top_keys(
    records: DataFrame, k: int = 10, max_tracked_keys: int = MAX_TRACKED_KEYS
) -> DataFrame:
    """Estimate the ``k`` most frequent record keys.

    Keys are sharded so that no single task merges the sketches of the whole log. A sketch only
    reports keys whose frequency exceeds its error bound. To fill the result when few qualify, each
    shard also contributes an arbitrary fallback key with a lower-bound count of 1.
    """
    shard = pmod(xxhash64("record_key"), lit(NUM_KEY_SHARDS))
    shard_top_k = call_function(
        "approx_top_k", col("record_key"), lit(k), lit(max_tracked_keys)
    )
    per_shard = (
        records.filter(col("record_key").isNotNull())
        .groupBy(shard)
        .agg(
            shard_top_k.alias("top"),
            F.min("record_key").alias("spare"),
            count("*").alias("size"),
        )
    )
    fallback = struct(col("spare").alias("item"), lit(1).cast("bigint").alias("count"))
    candidates = when(array_contains("top.item", col("spare")), col("top")).otherwise(
        array_append("top", fallback)
    )
    estimates = transform(
        flatten(collect_list(candidates)),
        lambda entry: struct(
            entry["count"].alias("approx_records"), entry["item"].alias("record_key")
        ),
    )
    top_k = F.slice(sort_array(estimates, asc=False), 1, k)
    rank_no = (col("pos") + 1).alias("rank_no")
    return (
        per_shard.agg(top_k.alias("top"), F.sum("size").alias("total_records"))
        .select(posexplode("top"), "total_records")
        .select(rank_no, "col.record_key", "col.approx_records", "total_records")
    )
