"""Exact ordered window functions over a whole table or arbitrarily large groups.

A standard Spark window sorts each group in a single task. This module range-partitions the sort
order instead. Each range is sorted independently, and a summary table with at most two rows per
range carries running sums and lag/lead values across range boundaries. The boundaries are sampled,
but they affect only partitioning: any boundaries give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    negative,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from bookgauge.functions.columns import ColumnOrName, evaluate_once
from bookgauge.functions.tiles import (
    NULL_BUCKET,
    holds_cut,
    magnitude_bucket,
    tile_for_position,
)
from bookgauge.operators.counted import split_into_tiles, with_copies
from bookgauge.operators.joins import get_shuffle_partitions
from bookgauge.sources.scratch import materialize

# Ranges are hash-partitioned, so each partition needs several to balance the load.
RANGES_PER_PARTITION = 8
# Caps the number of range boundaries and the size of every table broadcast in this module.
MAX_RANGES = 32_768
SAMPLED_ROWS_PER_RANGE = 16

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Descending(NamedTuple):
    """A descending sort key on a numeric column."""

    column: str


# Plain column names sort ascending. Nulls sort last in both directions.
Order = Sequence[str | Descending]


class RangePartitionedWindow:
    """A window over a materialized DataFrame, range-partitioned on `by` and then `order`.

    The constructor triggers Spark jobs. `rows` holds the materialized data with helper columns,
    `over` adds window columns to it or to any subset of it, and `finish` drops the helper columns.
    Rows that tie on all sort keys get consecutive positions and may span range boundaries.
    """

    def __init__(self, df: DataFrame, order: Order, by: Sequence[str] = ()) -> None:
        self._by = list(by)
        self._order = [
            *(col for key in order for col in _ascending_sort_keys(key)),
            F.col("_row"),
        ]
        materialized = materialize(df.withColumn("_row", monotonically_increasing_id()))
        self.count = materialized.count()
        sort_cols = [col.alias(f"term_{i}") for i, col in enumerate(self._order)]
        self._key = struct(*self._by, *sort_cols)
        key_type = materialized.select(self._key).schema[0].dataType.toNullable()
        keyed_df = materialized.withColumn("_key", self._key.cast(key_type))
        bounds = _sample_range_bounds(keyed_df, self.count)
        ranged_df = _with_range_id(keyed_df, bounds, key_type).drop("_key")
        self.rows = ranged_df.withColumn("_piece", self._piece(bounds, key_type))

    def over(
        self,
        df: DataFrame,
        *,
        sums: Mapping[str, ColumnOrName] | None = None,
        previous: Mapping[str, ColumnOrName] | None = None,
        following: Mapping[str, ColumnOrName] | None = None,
    ) -> DataFrame:
        """Add window columns, specified as mappings from output name to input column.

        `sums` are running totals that include the current row and treat null as 0. `previous` and
        `following` return the nearest non-null value before and after the current row.
        """
        segment_aggs, carry_cols, output_cols = [], [], {}
        for name, value in (sums or {}).items():
            segment_aggs.append(F.sum(value).alias(name))
            carry_cols.append(
                F.sum(name).over(self._earlier_pieces()).alias(f"_{name}")
            )
            local_value = F.sum(value).over(self._within_range())
            output_cols[name] = coalesce(local_value, lit(0)) + coalesce(
                f"_{name}", lit(0)
            )
        for values, reverse in ((previous, False), (following, True)):
            for name, value in (values or {}).items():
                agg_func = min_by if reverse else max_by
                segment_aggs.append(
                    agg_func(value, when(isnotnull(value), self._key)).alias(name)
                )
                carry_value = last(name, ignorenulls=True).over(
                    self._earlier_pieces(reverse)
                )
                carry_cols.append(carry_value.alias(f"_{name}"))
                local_value = last(value, ignorenulls=True).over(
                    self._within_range(-1, reverse)
                )
                output_cols[name] = coalesce(local_value, f"_{name}")
        segments = (
            df.where("_piece IS NOT NULL")
            .groupBy("_piece", *self._by)
            .agg(*segment_aggs)
        )
        joined = df.join(
            broadcast(segments.select("_piece", *carry_cols)), "_piece", "left"
        )
        return joined.withColumns(output_cols).drop(
            *(f"_{name}" for name in output_cols)
        )

    @staticmethod
    def finish(df: DataFrame) -> DataFrame:
        """Drop the helper columns."""
        return df.drop("_row", "_range", "_piece")

    def _within_range(self, end_offset: int = 0, reverse: bool = False) -> WindowSpec:
        """Return the window frame from the group's first row in the range to `end_offset`."""
        order = [col.desc() for col in self._order] if reverse else self._order
        window = Window.partitionBy("_range", *self._by).orderBy(*order)
        return window.rowsBetween(Window.unboundedPreceding, end_offset)

    def _earlier_pieces(self, reverse: bool = False) -> WindowSpec:
        window = Window.partitionBy(*self._by).orderBy(
            desc("_piece") if reverse else "_piece"
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _piece(self, bounds: Sequence[str], key_type: StructType) -> Column:
        """Return an id for a group's segment of a range, or null if it touches no range boundary."""
        range_id = F.col("_range")
        if not self._by:
            return range_id
        boundary_groups = _bounds_literal(bounds, key_type[: len(self._by)])
        group_key = struct(*self._by)
        upper = get(boundary_groups, range_id)
        lower = get(boundary_groups, range_id - 1)
        return when(group_key == upper, range_id * 2 + 1).when(
            group_key == lower, range_id * 2
        )


def _ascending_sort_keys(key: str | Descending) -> list[Column]:
    if isinstance(key, Descending):
        return [isnull(key.column), negative(key.column)]
    return [isnull(key), F.col(key)]


def _sample_range_bounds(keyed_df: DataFrame, num_rows: int) -> list[str]:
    """Sample fewer than `MAX_RANGES` evenly spaced `_key` values and return them sorted, as JSON."""
    target_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(keyed_df.sparkSession)
    num_ranges = min(target_ranges, MAX_RANGES)
    fraction = min(1.0, num_ranges * SAMPLED_ROWS_PER_RANGE / max(num_rows, 1))
    sample = keyed_df.select("_key").sample(fraction, seed=0)
    quantiles = expr(
        f"filter(keys, (key, i) -> i > 0 AND i * {num_ranges}L % size(keys) < {num_ranges})"
    )
    bounds = sample.selectExpr("sort_array(collect_list(_key)) AS keys").select(
        explode(quantiles)
    )
    return [
        bound
        for (bound,) in bounds.select(to_json("col", _JSON_TIMESTAMP_OPTIONS)).collect()
    ]


def _bounds_literal(bounds: Sequence[str], schema: StructType) -> Column:
    """Return the boundaries as an array literal, so they are identical across stages and retries."""
    return from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(schema), _JSON_TIMESTAMP_OPTIONS
    )


def _with_range_id(
    keyed_df: DataFrame, bounds: Sequence[str], key_type: StructType
) -> DataFrame:
    """Add `_range`, the number of boundaries below `_key`, using binary search.

    Each step computes one bit in a separate projection. Projections use codegen, whereas a loop
    inside a single expression would be interpreted.
    """
    ranged_df = keyed_df.withColumn("_range", lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = _bounds_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], key_type)
        is_above = (get(midpoints, "_range") < F.col("_key")).eqNullSafe(True)
        ranged_df = ranged_df.withColumn(
            "_range", expr("_range * 2") + is_above.cast("int")
        )
    return ranged_df.withColumn("_range", evaluate_once(F.col("_range")))


def with_running_sums(
    df: DataFrame, order: Order, by: Sequence[str] = (), **sums: ColumnOrName
) -> DataFrame:
    """Add a per-group running sum column for each keyword argument."""
    window = RangePartitionedWindow(df, order, by)
    return window.finish(window.over(window.rows, sums=sums))


def with_row_number(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "rn"
) -> DataFrame:
    """Add the 1-based row number within each group, as a bigint."""
    return with_running_sums(df, order, by, **{name: lit(1)})


def with_totals(df: DataFrame, value_col: str) -> DataFrame:
    """Add the table's row count as `n` and the sum of `value_col` as `total` to every row."""
    totals = df.agg(
        struct(count("*").alias("n"), F.sum(value_col).alias("total"))
    ).scalar()
    return df.withColumn("_totals", totals).select(*df.columns, "_totals.*")


def with_tile(df: DataFrame, order: Order, num_tiles: int) -> DataFrame:
    """Add `tile`, each row's NTILE over the whole table. Counted rows are split at tile boundaries.

    The first sort key must be numeric. It is bucketed into a few thousand bands, and the rows in
    each are counted. Nearly all bands fall within one tile, so only those containing a boundary are
    shuffled and sorted. `df` is scanned three times, so it should be materialized.
    """
    if conflicting_cols := {"tile", "ahead", "n"} & set(df.columns):
        raise ValueError(
            f"rename {', '.join(sorted(conflicting_cols))} first; tiling uses these names"
        )
    banded = with_copies(df).withColumn("_band", _ascending_band(order[0]))
    start_bands = (
        banded.groupBy("_band")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("ahead", expr("sum(copies) OVER (ORDER BY _band) - copies"))
        .withColumn("n", expr("sum(copies) OVER ()"))
        .where(
            f"ahead = 0 OR {tile_for_position('ahead', num_tiles)} != {tile_for_position('ahead + copies', num_tiles)}"
        )
        .selectExpr(
            "_band AS band",
            "ahead",
            "copies",
            "n",
            f"{holds_cut(num_tiles)} AS holds_cut",
        )
        .collect()
    )
    # These are the bands where a tile starts. All offsets between two of them map to the same tile.
    band, offset = F.col("_band"), lit(0)
    for start in sorted(start_bands):
        offset_after_band = when(band > start.band, start.ahead + start.copies)
        offset = offset_after_band.when(band == start.band, start.ahead).otherwise(
            offset
        )
    n = start_bands[0].n if start_bands else 0
    positioned = banded.withColumns(
        {"ahead": offset.cast("bigint"), "n": lit(n).cast("bigint")}
    )

    in_boundary_band = band.isin(
        [start.band for start in start_bands if start.holds_cut]
    )
    ranked = with_running_sums(
        positioned.where(in_boundary_band), order, ["_band"], _through="copies"
    )
    ranked = ranked.withColumn("ahead", expr("ahead + _through - copies")).drop(
        "_through"
    )
    tiled = split_into_tiles(
        positioned.where(~in_boundary_band).unionByName(ranked), num_tiles
    )
    return tiled.select(*df.columns, "tile")


def _ascending_band(key: str | Descending) -> Column:
    is_descending = isinstance(key, Descending)
    band = (
        f"-{magnitude_bucket(key.column)}" if is_descending else magnitude_bucket(key)
    )
    return expr(f"coalesce({band}, {NULL_BUCKET})")
