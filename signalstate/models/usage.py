"""Cluster vehicles into driving profiles by mean speed and percentage of stationary samples.

Uses k-means (Lloyd's algorithm), initialized from equal-sized groups ordered by speed. Unlike random
initialization, this is deterministic and never gives worse clusters than the initial quantile split.
"""

from collections.abc import Sequence

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    hypot,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from signalstate.folders import materialize
from signalstate.operators.readings import extract_samples
from signalstate.operators.sequences import (
    Order,
    running_count,
    with_running_aggregates,
)
from signalstate.signals import SPEED

logger = logging.getLogger(__name__)

FEATURES = ("mean_speed", "stopped_percent")
MIN_SAMPLES = 10
MAX_ITERATIONS = 100
# Convergence tolerance for cluster centres, in km/h and percentage points.
TOLERANCE = 0.001

Centres = Sequence[tuple[float, ...]]


def speed_profiles(history: DataFrame) -> DataFrame:
    """Compute clustering features for each vehicle with at least ``MIN_SAMPLES`` speed samples."""
    profiles_df = (
        extract_samples(history, [SPEED])
        .groupBy("did")
        .agg(
            count("*").alias("n_samples"),
            avg("reading").alias("mean_speed"),
            (100 * count_if(col("reading") == 0) / count("*")).alias("stopped_percent"),
        )
    )
    return profiles_df.filter(col("n_samples") >= MIN_SAMPLES).drop("n_samples")


def cluster(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no``, numbered from 0 in ascending order of the centres' mean speed."""
    sorted_df = profiles_df.orderBy("mean_speed", "did")
    indexed_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()), "profiles"
    )
    num_vehicles = indexed_df.count()
    if not num_vehicles:
        return indexed_df.select(*profiles_df.columns, lit(0).alias("cluster_no"))

    fleet_df = indexed_df.withColumn("fleet", lit("all"))
    ranked_df = with_running_aggregates(
        fleet_df, ["fleet"], Order("place", 2**16), rank=running_count()
    )
    centres = _compute_centres(
        ranked_df, _equal_size_group(col("rank") - 1, num_vehicles, num_clusters)
    )
    for _ in range(MAX_ITERATIONS):
        prev_centres = centres
        centres = _compute_centres(indexed_df, _nearest_centre(centres))
        if _has_converged(prev_centres, centres):
            break
    else:
        logger.warning(
            "The usage clusters were still moving after %d rounds", MAX_ITERATIONS
        )
    return indexed_df.select(
        *profiles_df.columns, _nearest_centre(centres).alias("cluster_no")
    )


def _equal_size_group(index: Column, num_rows: int, num_groups: int) -> Column:
    """Return the zero-based ntile of ``index``; the first groups get an extra row if needed."""
    base_size, remainder = divmod(num_rows, num_groups)
    large_group_rows = remainder * (base_size + 1)
    return when(index < large_group_rows, floor(index / (base_size + 1))).otherwise(
        remainder + floor((index - large_group_rows) / max(base_size, 1))
    )


def _compute_centres(profiles_df: DataFrame, group: Column) -> Centres:
    means_df = profiles_df.groupBy(group).agg(
        *(avg(name).alias(name) for name in FEATURES)
    )
    return sorted(tuple(row) for row in means_df.select(*FEATURES).collect())


def _nearest_centre(centres: Centres) -> Column:
    speed, stopped = map(col, FEATURES)
    # Pass the centres as one array literal so Spark can reuse its generated code across iterations.
    points = lit([list(centre) for centre in centres])
    distances = transform(
        points, lambda point: hypot(speed - point[0], stopped - point[1])
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _has_converged(prev_centres: Centres, centres: Centres) -> bool:
    return len(prev_centres) == len(centres) and all(
        abs(a - b) < TOLERANCE
        for old, new in zip(prev_centres, centres)
        for a, b in zip(old, new)
    )
