"""Skew-resistant, order-dependent computations per key.

A window partitioned by vehicle creates a straggler task when one vehicle sends a third of all
events. Instead, each key's rows are split into fixed-width slices by time or offset. Windows run
per slice, and only one or two summary rows per slice are combined to propagate results across
slice boundaries. The slice width affects parallelism, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from signalstate.functions.columns import ColumnOrName, as_column
from signalstate.functions.times import HOUR_MS
from signalstate.operators.keyed import SALT, hash_prefixed_keys, with_salt

SLICE_COLUMN = "_slice"
_IS_PROBE = "_is_probe"

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Order:
    """Sort order within a key: a BIGINT ``column`` split into slices of size ``width``.

    An optional INT or BOOLEAN ``tie_breaker`` breaks ties. Both columns must be non-null.
    """

    column: str
    width: int
    tie_breaker: str | None = None

    @property
    def columns(self) -> list[str]:
        """The columns to sort by."""
        return [self.column, self.tie_breaker] if self.tie_breaker else [self.column]

    def slice(self) -> Column:
        """Return the row's slice index, which is non-decreasing in sort order."""
        return expr(f"`{self.column}` div {self.width}")

    def rank_in_slice(self) -> Column:
        """Return a numeric sort key within a slice. Unlike a struct, it allows hash aggregation."""
        if not self.tie_breaker:
            return col(self.column)
        return col(self.column) % self.width * 2**32 + col(self.tie_breaker).cast("int")

    def then(self, tie_breaker: str) -> "Order":
        """Return a copy of this order with the given tie-breaker column."""
        return replace(self, tie_breaker=tie_breaker)


# A slice holds at most 65,536 records per log partition.
BY_ARRIVAL = Order("log_offset", 2**16, "log_partition")
# The history has at most one row per sensor per millisecond, or 3.6 million per sensor in a slice.
BY_DEVICE_TIME = Order("device_ts", HOUR_MS)


@dataclass(frozen=True)
class WindowAggregate:
    """A running aggregate over the preceding rows, or the following rows if ``backward``.

    Applies ``aggregate`` to their values, or takes the nearest non-null value if it is not set.
    """

    value: Column
    inclusive: bool
    aggregate: Aggregate | None = None
    backward: bool = False

    def summary(self, value: Column, rank: Column) -> Column:
        """Return the partial aggregate that reduces a slice to a single value."""
        if self.aggregate:
            return self.aggregate(value)
        select_nearest = min_by if self.backward else max_by
        return select_nearest(value, when(value.isNotNull(), rank))

    def over(
        self, value: Column, group: Sequence[ColumnOrName], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression. Nulls in ``order_by`` sort first in either direction."""
        direction = desc_nulls_first if self.backward else asc_nulls_first
        window = Window.partitionBy(*group).orderBy(*map(direction, order_by))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        agg_expr = (
            self.aggregate(value) if self.aggregate else last(value, ignorenulls=True)
        )
        return agg_expr.over(frame)


def latest(value: ColumnOrName) -> WindowAggregate:
    """Take the last non-null value up to and including the current row."""
    return WindowAggregate(as_column(value), inclusive=True)


def previous(value: ColumnOrName) -> WindowAggregate:
    """Take the last non-null value before the current row."""
    return WindowAggregate(as_column(value), inclusive=False)


def upcoming(value: ColumnOrName) -> WindowAggregate:
    """Take the first non-null value after the current row."""
    return WindowAggregate(as_column(value), inclusive=False, backward=True)


def preceding_max(value: ColumnOrName) -> WindowAggregate:
    """Take the maximum value before the current row."""
    return WindowAggregate(as_column(value), inclusive=False, aggregate=F.max)


def running_count() -> WindowAggregate:
    """Count the rows up to and including the current row."""
    return WindowAggregate(lit(1).cast("bigint"), inclusive=True, aggregate=F.sum)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, /, **aggs: WindowAggregate
) -> DataFrame:
    """Add or replace one column per aggregate, equivalent to a window over each key's ordered rows.

    Each slice is partially aggregated. A window over those results gives every slice a seed row
    that summarizes all preceding slices and sorts first in the slice's own window.
    ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    sliced = _with_input_columns(rows, aggs).withColumn(SLICE_COLUMN, order.slice())
    return _aggregate_within_slices(
        sliced, _compute_slice_seeds(sliced, keys, order, aggs), keys, order, aggs
    )


def as_of_join(
    probes: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    /,
    **aggs: WindowAggregate,
) -> DataFrame:
    """Join each probe to the running aggregates of its key's ``rows`` as of the probe's time.

    Both sides must contain ``keys`` and the ``order`` column; rows that tie with a probe count as
    preceding it. Probes are unioned and sorted with the rows to avoid a range join, and only slices
    containing a probe are fully shuffled. Probes are salted to avoid skew, so a frequently
    requested key and time is evaluated once per salt value.

    All of ``rows`` is aggregated, so prune it first if the probes cover only a few keys.
    """
    keys = list(keys)
    join_keys = [*keys, order.column]
    salted = with_salt(probes)
    probe_keys = salted.select(*join_keys, SALT).dropna().distinct()
    probe_keys = probe_keys.withColumns(
        {SLICE_COLUMN: order.slice(), _IS_PROBE: lit(True)}
    )
    source_rows = _with_input_columns(rows, aggs).select(
        *join_keys, *map(_input_column_name, aggs)
    )
    source_rows = source_rows.withColumns(
        {SLICE_COLUMN: order.slice(), _IS_PROBE: lit(False)}
    )

    def filter_by_probes(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.join(probe_keys.select(columns).distinct(), columns, "left_semi")

    seeds = _compute_slice_seeds(
        source_rows.unionByName(probe_keys, allowMissingColumns=True), keys, order, aggs
    )
    probed_slices = filter_by_probes(source_rows, [*keys, SLICE_COLUMN]).unionByName(
        probe_keys, allowMissingColumns=True
    )
    aggregated = _aggregate_within_slices(
        probed_slices, filter_by_probes(seeds, keys), keys, order.then(_IS_PROBE), aggs
    )
    return salted.join(aggregated.filter(_IS_PROBE), [*join_keys, SALT], "left").drop(
        SALT, _IS_PROBE
    )


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    is_same_run: Callable[[Column, Column], Column],
    /,
    **measures: tuple[Aggregate, Column],
) -> DataFrame:
    """Collapse each key's consecutive rows into one row per maximal run (gaps and islands).

    ``is_same_run(earlier, later)`` receives two adjacent rows as structs of the non-key columns.
    Each run has its ``first`` and ``last`` row, ``n_rows``, ``next_start`` (the order value of the
    next row) and one column per measure. Measure aggregates must be ``min``, ``max`` or ``sum``.

    ``order`` must have no ties. Runs are detected within slices, and then only each slice's first
    and last run are merged across slice boundaries.
    """
    row_struct = struct(*(name for name in rows.columns if name not in keys))
    sliced = rows.select(
        *keys,
        order.slice().alias(SLICE_COLUMN),
        col(order.column).alias("_start"),
        row_struct.alias("first"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    ).repartition(*keys, SLICE_COLUMN)
    partial_runs = sliced.withColumns(
        {
            "last": col("first"),
            "n_rows": lit(1),
            "next_start": lit(None).cast("bigint"),
            "_may_continue": lit(True),
        }
    )
    agg_fns = {name: agg_fn for name, (agg_fn, _) in measures.items()}
    slice_runs = _merge_partial_runs(partial_runs, keys, is_same_run, agg_fns)

    is_first_run = col("_run") == 1
    is_interior_run = ~is_first_run & col("next_start").isNotNull()
    regrouped = slice_runs.withColumns(
        {
            "_may_continue": is_first_run,
            SLICE_COLUMN: when(is_interior_run, col(SLICE_COLUMN)),
        }
    )
    return _merge_partial_runs(regrouped, keys, is_same_run, agg_fns).drop(
        SLICE_COLUMN, "_run", "_start"
    )


def _input_column_name(name: str) -> str:
    return f"_input_{name}"


def _with_input_columns(
    rows: DataFrame, aggs: Mapping[str, WindowAggregate]
) -> DataFrame:
    return rows.withColumns(
        {_input_column_name(name): agg.value for name, agg in aggs.items()}
    )


def _compute_slice_seeds(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Build one seed row per slice, aggregating the key's earlier slices (later, if backward)."""
    aggs_by_input = {_input_column_name(name): agg for name, agg in aggs.items()}
    rank = order.rank_in_slice()
    summaries = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *(
            agg.summary(col(name), rank).alias(name)
            for name, agg in aggs_by_input.items()
        )
    )
    return summaries.withColumns(
        {
            name: replace(agg, inclusive=False).over(col(name), keys, [SLICE_COLUMN])
            for name, agg in aggs_by_input.items()
        }
    )


def _aggregate_within_slices(
    sliced: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggs: Mapping[str, WindowAggregate],
) -> DataFrame:
    aggregated = sliced.unionByName(seeds, allowMissingColumns=True).withColumns(
        {
            name: agg.over(
                col(_input_column_name(name)),
                hash_prefixed_keys([*keys, SLICE_COLUMN]),
                order.columns,
            )
            for name, agg in aggs.items()
        }
    )
    return aggregated.filter(col(order.column).isNotNull()).drop(
        SLICE_COLUMN, *map(_input_column_name, aggs)
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    agg_fns: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge adjacent partial runs that belong to the same run, within each key and slice."""
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_start")
    prev_row = col("_before")
    continues_run = (
        col("_may_continue")
        & prev_row.isNotNull()
        & is_same_run(prev_row, col("first"))
    )
    run_start_count = F.sum(when(continues_run, 0).otherwise(1))
    lag_lead_columns = {
        "_before": lag("last").over(window),
        "next_start": coalesce("next_start", lead("_start").over(window)),
    }
    return (
        partial_runs.withColumns(lag_lead_columns)
        .withColumn(
            "_run",
            run_start_count.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, SLICE_COLUMN, "_run")
        .agg(
            F.min("_start").alias("_start"),
            min_by("first", "_start").alias("first"),
            max_by("last", "_start").alias("last"),
            F.sum("n_rows").alias("n_rows"),
            max_by("next_start", "_start").alias("next_start"),
            *(agg_fn(col(name)).alias(name) for name, agg_fn in agg_fns.items()),
        )
    )
