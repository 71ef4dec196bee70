"""Sample selection based on the last *selected* sample, which window functions cannot express.

The selected samples form a chain through their series. A short series is traversed in one pass.
A long one is partitioned into time slices and processed in three steps, with the same result:

1. Each slice is extended with overlap rows (``borrowed``): copies of the earlier samples from
   which the chain could enter it. The chain's exit is computed for each candidate entry.
2. These entry-to-exit links are followed from the first slice to resolve each slice's actual entry.
   Joins double the distance covered per iteration, so no task processes a whole series.
3. Each slice is traversed from its entry.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
)

from signalstate.folders import Store, materialize, scratch
from signalstate.functions.times import HOUR_MS
from signalstate.operators import chain_rules
from signalstate.operators.chain_rules import Deadband, Rule
from signalstate.operators.joins import join_per_key
from signalstate.operators.sequences import SLICE_COLUMN, Order
from signalstate.schemas import BIGINT, BOOLEAN, DOUBLE, schema

# Pickle by value so that executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(chain_rules)

# A series is long once it exceeds a tenth of one core's share of all samples, within these limits.
_MIN_LONG_SAMPLES = 20_000
_MAX_SHORT_SAMPLES = 2_000_000
# Slices are much wider than their overlap, which limits the number of copied rows and links.
CHAIN_ORDER = Order("device_ts", 4 * HOUR_MS)


def follow_chains(
    samples: DataFrame,
    keys: Sequence[str],
    rule: Rule,
    order: Order = CHAIN_ORDER,
    long_series_threshold: int | None = None,
) -> DataFrame:
    """Flag the samples selected by ``rule`` as ``chosen``, starting with the first in each series.

    ``prior_ts`` and ``prior_reading`` come from the last selected sample before each row.
    """
    rows = samples.select(
        *keys, "device_ts", "reading", lit(0).cast(BIGINT).alias("skipped")
    )
    long_series = _find_long_series(rows, keys, long_series_threshold)
    if long_series.isEmpty():
        return _traverse_chains(rows, keys, rule)

    sliced = join_per_key(rows, long_series, keys, order, "left").withColumns(
        {
            SLICE_COLUMN: when(col("_is_long"), order.slice()).otherwise(0),
            "borrowed": lit(False),
        }
    )
    entries = _slice_entry_samples(
        sliced.filter("_is_long").drop("_is_long"), keys, rule, order
    )
    traversed = _traverse_chains(
        sliced.drop("_is_long").unionByName(entries), [*keys, SLICE_COLUMN], rule
    )
    return traversed.filter(~col("borrowed")).drop(SLICE_COLUMN, "borrowed")


def _find_long_series(
    rows: DataFrame, keys: Sequence[str], threshold: int | None
) -> DataFrame:
    """Return the skewed keys that could cause stragglers or OOM errors, flagged ``_is_long``."""
    sizes = materialize(rows.groupBy(*keys).count(), "series-sizes")
    if threshold is None:
        total_samples = sizes.select(F.sum("count")).first()[0] or 0
        samples_per_core = (
            total_samples // rows.sparkSession.sparkContext.defaultParallelism
        )
        threshold = min(
            max(samples_per_core // 10, _MIN_LONG_SAMPLES), _MAX_SHORT_SAMPLES
        )
    return sizes.filter(col("count") > threshold).select(
        *keys, lit(True).alias("_is_long")
    )


def _traverse_chains(rows: DataFrame, group: Sequence[str], rule: Rule) -> DataFrame:
    output_schema = schema(
        rows.schema, chosen=BOOLEAN, prior_ts=BIGINT, prior_reading=DOUBLE
    )
    walk_fn = partial(chain_rules.walk, group=group, rule=rule)
    return _arranged(rows, group).mapInArrow(walk_fn, output_schema).drop("skipped")


def _slice_entry_samples(
    rows: DataFrame, keys: Sequence[str], rule: Rule, order: Order
) -> DataFrame:
    """Return the last sample selected before each slice as an overlap row.

    The first slice of a series has no such row.
    """
    group = [*keys, SLICE_COLUMN]
    if isinstance(rule, Deadband):
        overlap = _overlap_by_time(rows, rule.heartbeat_ms, order)
    else:
        overlap = _overlap_by_rows(rows, keys, rule.max_skipped + 1)
    candidates = rows.unionByName(overlap.withColumn("borrowed", lit(True)))

    link_schema = schema(
        candidates.schema, exit_ts=BIGINT, exit_reading=DOUBLE
    ).toNullable()
    link_fn = partial(chain_rules.link, group=group, rule=rule)
    links = _arranged(candidates, group).mapInArrow(link_fn, link_schema)
    with scratch(rows.sparkSession, "chain-links") as store:
        links = store(links.withColumn("link", monotonically_increasing_id()))
        transitions = store(_slice_transitions(links, keys))
        entries = transitions.join(_reached(transitions, store), "link").withColumn(
            "borrowed", lit(True)
        )
        return materialize(entries.select(rows.columns), "chain-entries")


def _slice_transitions(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each link's exit to an entry of the next slice, with the target link's id in ``to``."""
    restart_links = links.filter(~col("borrowed"))
    series_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    next_slices = restart_links.select(
        *keys,
        SLICE_COLUMN,
        row_number().over(series_window).alias("slice_no"),
        lead(struct(SLICE_COLUMN, "link", "skipped")).over(series_window).alias("next"),
    )
    exits = links.join(next_slices.dropna(), [*keys, SLICE_COLUMN]).select(
        *keys,
        f"next.{SLICE_COLUMN}",
        col("exit_ts").alias("device_ts"),
        col("exit_reading").alias("reading"),
        "link",
        "slice_no",
        "next",
    )
    entry_link = struct(SLICE_COLUMN, "link", "skipped").alias("way_in")
    overlap_links = links.filter("borrowed").select(
        *keys, SLICE_COLUMN, "device_ts", entry_link
    )
    target_link = coalesce("way_in", "next")
    return (
        exits.join(overlap_links, [*keys, SLICE_COLUMN, "device_ts"], "left")
        .withColumns({"to": target_link["link"], "skipped": target_link["skipped"]})
        .drop("next", "way_in")
    )


def _reached(transitions: DataFrame, store: Store) -> DataFrame:
    """Return the links reachable from the first slice of each series, using pointer jumping."""
    n_iterations = (
        (transitions.select(F.max("slice_no")).first()[0] or 1) - 1
    ).bit_length()
    pointers = transitions.select("link", "to", (col("slice_no") == 1).alias("reached"))
    for _ in range(n_iterations):
        next_hops = pointers.select(col("link").alias("to"), col("to").alias("further"))
        reached_targets = pointers.filter("reached").select(
            col("to").alias("link"), lit(True).alias("hit")
        )
        # A pointer past the end gets a unique negative sentinel that matches no link id.
        next_target = coalesce("further", -1 - col("link")).alias("to")
        is_reached = (col("reached") | isnotnull("hit")).alias("reached")
        joined = pointers.join(next_hops, "to", "left").join(
            reached_targets, "link", "left"
        )
        pointers = store(joined.select("link", next_target, is_reached))
    return pointers.filter("reached").select("link")


def _overlap_by_time(rows: DataFrame, overlap_ms: int, order: Order) -> DataFrame:
    """Copy each sample into every later slice that starts within ``overlap_ms`` of it."""
    last_slice = floor((col("device_ts") + overlap_ms) / order.width)
    overlapping = rows.filter(last_slice > col(SLICE_COLUMN))
    return overlapping.withColumn(
        SLICE_COLUMN, explode(sequence(col(SLICE_COLUMN) + 1, last_slice))
    )


def _overlap_by_rows(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Copy the preceding ``count`` samples into each slice, regardless of their age."""
    reverse_rank = row_number().over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(desc("device_ts"))
    )
    tail_rows = rows.withColumn("_from_end", reverse_rank).filter(
        col("_from_end") <= count
    )
    series_window = Window.partitionBy(*keys).orderBy("device_ts")
    sample = struct("device_ts", "reading", "skipped")
    preceding = collect_list(sample).over(series_window.rowsBetween(-count, -1))
    return (
        tail_rows.withColumns(
            {
                "_before": preceding,
                "_opens": lag(SLICE_COLUMN).over(series_window) != col(SLICE_COLUMN),
            }
        )
        .filter("_opens")
        .select(*keys, SLICE_COLUMN, inline("_before"))
    )


def _arranged(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    return rows.repartition(*group).sortWithinPartitions(*group, "device_ts")
