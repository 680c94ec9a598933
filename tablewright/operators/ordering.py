"""Window functions over a whole table or arbitrarily large groups, without a single-task sort.

A standard window sends each group to one task. This module range-partitions the sort key (group, then
order) into ranges of roughly equal size and evaluates the window on each range independently. State
from other ranges, such as the preceding row count or last non-null value, comes from a summary of the
groups that span a range boundary. The summary has at most two rows per range, so it can be broadcast,
and the table is shuffled only once. Boundaries are literals in the plan, so retried tasks see the same ranges.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    desc,
    expr,
    from_json,
    ifnull,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    rand,
    row_number,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tablewright.functions.columns import (
    JSON_MICROSECONDS,
    ColumnNames,
    as_list,
    quoted_col,
    columns,
    quoted,
)
from tablewright.runtime import core_count

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 1 << 17
SAMPLED_KEYS_PER_RANGE = 30
MIN_SAMPLED_KEYS = 2_000
RANGE = "_range"

SortDirection = Callable[[Column], Column]


def choose_num_ranges(spark: SparkSession, n_rows: int) -> int:
    """Return a power-of-two range count that uses all cores and keeps ranges small enough to sort in one task."""
    target_ranges = max(2, core_count(spark), math.ceil(n_rows / ROWS_PER_RANGE))
    return min(MAX_RANGES, 1 << (target_ranges - 1).bit_length())


class RangeWindow:
    """Builds ordered and per-group window columns that share one shuffle.

    ``order_by`` must be unique within a group. Nulls sort first, and null partition keys form their own group.
    ``keys_like`` is a DataFrame with a similar sort key distribution that is cheaper to sample than ``df``;
    it affects only how balanced the partitions are.

        window = RangeWindow(readings, order_by="taken_at", partition_by="station")
        window.with_columns({"wind": window.last_present(F.col("wind")), "no": window.position()})
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: ColumnNames,
        partition_by: ColumnNames = (),
        keys_like: DataFrame | None = None,
    ):
        self._df = df
        self._keys_like = df if keys_like is None else keys_like
        self._order = as_list(order_by)
        self._group = as_list(partition_by)
        self._order_key = struct(*columns(self._order))
        self._within_range: dict[str, Column] = {}
        self._per_range: dict[str, Column] = {}
        self._across_ranges: dict[str, Column] = {}
        self._piece = Window.partitionBy(RANGE, *columns(self._group))
        # Without groups, the summary (one row per range) is a single window partition. The always-true key
        # makes that explicit and avoids Spark's warning about moving all data to a single partition.
        self._pieces = Window.partitionBy(
            *columns(self._group) or [quoted_col(RANGE) >= 0]
        )
        self._frames = cache(self._make_frames)

    def position(self) -> Column:
        """Return the consecutive, zero-based row number within the group."""
        row_frame, range_frame = self._frames(asc)
        local, offset = self._register(
            row_number().over(row_frame),
            F.count("*"),
            lambda count: F.sum(count).over(range_frame),
        )
        return zeroifnull(offset) + local - 1

    def running_sum(self, value: Column) -> Column:
        """Return the cumulative sum through the current row. ``value`` must not be null."""
        row_frame, range_frame = self._frames(asc)
        local, offset = self._register(
            F.sum(value).over(row_frame),
            F.sum(value),
            lambda total: F.sum(total).over(range_frame),
        )
        return zeroifnull(offset) + local

    def last_present(self, value: Column) -> Column:
        """Forward-fill nulls with the nearest preceding non-null value."""
        return self._nearest_present(value, asc, max_by)

    def next_present(self, value: Column) -> Column:
        """Backward-fill nulls with the nearest following non-null value."""
        return self._nearest_present(value, desc, min_by)

    def following(self, value: Column) -> Column:
        """Return the first non-null value strictly after the current row."""
        return self._nearest_present(value, desc, min_by, through=-1)

    def overall(self, aggregate: Callable[[Column], Column], value: Column) -> Column:
        """Aggregate the value over the row's entire group with ``F.sum``, ``F.min`` or ``F.max``."""
        local, combined = self._register(
            aggregate(value).over(self._piece),
            aggregate(value),
            lambda partial: aggregate(partial).over(self._pieces),
        )
        # Without groups the summary covers every range, so tasks need not buffer rows for a local aggregate.
        return ifnull(combined, local) if self._group else combined

    def count(self) -> Column:
        return self.overall(F.sum, lit(1))

    def mean(self, value: Column) -> Column:
        n_values = self.overall(F.sum, isnotnull(value).cast("long"))
        return try_divide(self.overall(F.sum, value.cast("double")), n_values)

    def first(self, value: Column) -> Column:
        """Return the value from the group's first row, even if it is null."""
        return self.overall(
            F.min, struct(*columns(self._order), value.alias("_value"))
        )["_value"]

    def with_columns(self, expressions: Mapping[str, Column]) -> DataFrame:
        """Return the DataFrame with columns added or replaced by expressions built from this window."""
        key = struct(*columns([*self._group, *self._order]))
        cuts = self._choose_cuts(key)
        ranged_df = _with_range_id(
            self._df, key, [boundary.as_json for boundary in cuts]
        )
        join_keys = {
            f"_piece_{index}": name for index, name in enumerate([RANGE, *self._group])
        }
        summary_df = (
            self._rows_of_cut_groups(ranged_df, cuts)
            .groupBy(*columns(join_keys.values()))
            .agg(*self._per_range.values())
            .toDF(*join_keys.values(), *self._per_range)
            .select(*columns(join_keys.values()), *self._across_ranges.values())
            .toDF(*join_keys, *self._across_ranges)
        )
        join_condition = " AND ".join(
            f"{quoted(name)} <=> {alias}" for alias, name in join_keys.items()
        )
        return (
            ranged_df.repartitionById(len(cuts) + 1, RANGE)
            .withColumns(self._within_range)
            .join(broadcast(summary_df), expr(join_condition), "left")
            .withColumns(dict(expressions))
            .selectExpr(*map(quoted, dict.fromkeys([*self._df.columns, *expressions])))
        )

    def _register(
        self,
        within_range: Column,
        per_range: Column,
        across_ranges: Callable[[Column], Column],
    ) -> tuple[Column, Column]:
        """Register a result's three expressions and return its range-local and cross-range column references."""
        index = len(self._per_range)
        self._within_range[f"_local_{index}"] = within_range
        self._per_range[f"_partial_{index}"] = per_range
        self._across_ranges[f"_carried_{index}"] = across_ranges(
            quoted_col(f"_partial_{index}")
        )
        return quoted_col(f"_local_{index}"), quoted_col(f"_carried_{index}")

    def _nearest_present(
        self,
        value: Column,
        direction: SortDirection,
        last_by: Callable[..., Column],
        through: int = 0,
    ) -> Column:
        row_frame, range_frame = self._frames(direction, through)
        local, carried = self._register(
            last(value, ignorenulls=True).over(row_frame),
            last_by(value, when(isnotnull(value), self._order_key)),
            lambda last_value: last(last_value, ignorenulls=True).over(range_frame),
        )
        return ifnull(local, carried)

    def _make_frames(
        self, direction: SortDirection, through: int = 0
    ) -> tuple[WindowSpec, WindowSpec]:
        """Return the cumulative row frame within a range and the frame over all preceding ranges."""
        row_window = self._piece.orderBy(*map(direction, columns(self._order)))
        range_window = self._pieces.orderBy(direction(quoted_col(RANGE)))
        start = Window.unboundedPreceding
        return row_window.rowsBetween(start, through), range_window.rowsBetween(
            start, -1
        )

    def _choose_cuts(self, key: Column) -> list[Row]:
        """Pick sorted, evenly spaced boundary keys from a bounded sample, each with the hash of its group."""
        keys_df = self._keys_like.select(key.alias("key"))
        n_rows = keys_df.count()
        n_ranges = choose_num_ranges(keys_df.sparkSession, n_rows)
        fraction = max(MIN_SAMPLED_KEYS, SAMPLED_KEYS_PER_RANGE * n_ranges) / max(
            n_rows, 1
        )
        boundaries_sql = f"transform(sequence(1, {n_ranges - 1}), no -> get(keys, int(no / {n_ranges} * n)))"
        group_fields_sql = "".join(f", cut.{quoted(name)}" for name in self._group)
        return (
            keys_df.sample(min(fraction, 1.0), seed=0)
            .selectExpr("sort_array(collect_list(key)) AS keys", "count(*) AS n")
            .selectExpr(f"explode_outer({boundaries_sql}) AS cut")
            .withColumn("as_json", to_json("cut", JSON_MICROSECONDS))
            .selectExpr("as_json", f"xxhash64(0{group_fields_sql}) AS group_hash")
            .collect()
        )

    def _rows_of_cut_groups(self, ranged_df: DataFrame, cuts: list[Row]) -> DataFrame:
        """Filter to groups containing a boundary, since only they can span ranges. Hash collisions are harmless."""
        if not self._group:
            return ranged_df
        hashes = ", ".join(sorted({f"{boundary.group_hash}L" for boundary in cuts}))
        return ranged_df.filter(
            f"xxhash64(0, {', '.join(map(quoted, self._group))}) IN ({hashes})"
        )


class BoundaryWindow(RangeWindow):
    """A ``RangeWindow`` ordered by one integer column, with precomputed range boundaries in ``cuts``.

    The table is neither counted nor sampled. Boundaries must be ascending and define a power-of-two number of ranges.
    """

    def __init__(self, df: DataFrame, order_by: ColumnNames, cuts: Sequence[int]):
        super().__init__(df, order_by)
        self._cuts = cuts

    def _choose_cuts(self, key: Column) -> list[Row]:
        [name] = self._order
        return [Row(as_json=json.dumps({name: boundary})) for boundary in self._cuts]


class PositionWindow(BoundaryWindow):
    """A window ordered by a ``position`` column with values in ``[0, n_positions)``; gaps are allowed.

    Positions are split into equal-width ranges, so each range's row count is bounded by its width.
    """

    def __init__(self, df: DataFrame, position: str, n_positions: int):
        n_ranges = choose_num_ranges(df.sparkSession, n_positions)
        super().__init__(
            df, position, [i * n_positions // n_ranges - 1 for i in range(1, n_ranges)]
        )


def compute_count_and_boundaries(
    df: DataFrame, order_by: str, max_rows: int
) -> tuple[int, list[int]]:
    """Return the row count and ``BoundaryWindow`` boundaries in one pass over a table of at most ``max_rows`` rows."""
    spark = df.sparkSession
    fraction = max(
        MIN_SAMPLED_KEYS, SAMPLED_KEYS_PER_RANGE * choose_num_ranges(spark, max_rows)
    ) / max(max_rows, 1)
    sampled_df = df.select(
        when(rand(seed=0) < fraction, quoted_col(order_by)).alias("key")
    )
    [[n_rows, keys]] = sampled_df.selectExpr(
        "count(*)", "sort_array(collect_list(key))"
    ).collect()
    n_ranges = choose_num_ranges(spark, n_rows)
    return n_rows, [
        keys[i * len(keys) // n_ranges] if keys else 0 for i in range(1, n_ranges)
    ]


def _with_range_id(df: DataFrame, key: Column, cuts: list[str | None]) -> DataFrame:
    """Add the range ID (the number of boundaries below the row's key) by binary search, unrolled for codegen."""
    ranged_df = df.withColumns({"_key": key, RANGE: lit(0)})
    boundaries_type = ArrayType(ranged_df.schema["_key"].dataType)
    stride = len(cuts) + 1
    while stride > 1:
        midpoints_json = (
            "["
            + ", ".join(
                boundary or "null" for boundary in cuts[stride // 2 - 1 :: stride]
            )
            + "]"
        )
        ranged_df = ranged_df.withColumn(
            "_middles",
            from_json(lit(midpoints_json), boundaries_type, JSON_MICROSECONDS),
        )
        ranged_df = ranged_df.withColumn(
            RANGE, expr(f"{RANGE} * 2 + IF(get(_middles, {RANGE}) < _key, 1, 0)")
        )
        stride //= 2
    return ranged_df.drop("_key", "_middles")


def number_rows(
    df: DataFrame,
    order_by: ColumnNames,
    name: str = "row_no",
    partition_by: ColumnNames = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number, over the whole table or within each group."""
    window = RangeWindow(df, order_by, partition_by, keys_like)
    return window.with_columns({name: window.position()})


def head(df: DataFrame, order_by: ColumnNames, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in sort order, for a preview."""
    return df.orderBy(*columns(as_list(order_by))).limit(n)
