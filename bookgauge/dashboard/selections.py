"""Dashboard filters.

A selection lists the selected values for each dimension. A list that is empty or covers every
available value applies no filter, so rows with a null in that dimension are included. Any other
list excludes them. Values are matched exactly.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, struct, when

from bookgauge.operators.joins import skew_join
from bookgauge.operators.tables import (
    append,
    key_order,
    create_small_table,
    with_position,
)
from bookgauge.plans.star import StarSchema
from bookgauge.schema import DIMENSIONS, FILTERS, SELECTION_SCHEMA
from bookgauge.sources.scratch import materialize

BY_SELECTION = ("selection_id",)

# Customers with more profiles than this are pre-aggregated to one weight per selection.
# The threshold affects only the query plan, not the resulting metrics.
MAX_PROFILES = 4

# Maps each dimension to the saved-selection column that holds its filter list.
LIST_COLUMNS = {spec.column: spec.list_column for spec in FILTERS}


class Selection(
    namedtuple("Selection", LIST_COLUMNS.values(), defaults=[()] * len(FILTERS))
):
    """A filter selection with one list of values per dimension. The default matches all rows."""

    def predicate(self, portfolio_df: DataFrame) -> Column:
        """Build the filter from plain IN lists so it can be pushed down to the spine table scan.

        `portfolio_df` supplies the available values: the spine, or any table with all its segments.
        """
        conditions = [
            col(name).isin(*values) for name, values in zip(DIMENSIONS, self) if values
        ]
        predicate = lit(True)
        if conditions:
            coverage = portfolio_df.agg(*map(bool_and, conditions)).first()
            for condition, covers_all in zip(conditions, coverage):
                if covers_all is False:
                    predicate &= condition
        return predicate

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this selection as a single-row DataFrame with the saved-selections schema."""
        filter_lists = [list(values or ()) for values in self]
        return create_small_table(spark, [(0, None, *filter_lists)], SELECTION_SCHEMA)


def filter_options(portfolio_df: DataFrame) -> DataFrame:
    """List the distinct non-null values for each filter, numbered in code point order."""
    return with_position(
        _distinct_dimension_values(portfolio_df),
        "value",
        key_order("value"),
        by=["dimension"],
    )


def filter_segments(spine_df: DataFrame, selection: Selection) -> DataFrame:
    """Return the spine rows that match a single selection."""
    return spine_df.where(selection.predicate(spine_df))


def selected_segments(segments_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return each row of a segment-level aggregate once per matching `selection_id`.

    Each selection is exploded into patterns that hold, per dimension, either a selected value or
    null as a wildcard. A segment matches at most eight patterns, so an equi-join works regardless
    of the number of segments or selections. `segments_df` is read twice.
    """
    patterns_df = _normalize_filter_lists(
        selections_df, _distinct_dimension_values(segments_df)
    )
    exploded_df = segments_df
    for name, list_column in LIST_COLUMNS.items():
        value_or_wildcard = f"array_distinct(array({name}, NULL))"
        patterns_df = patterns_df.selectExpr(
            "*", f"explode(coalesce({list_column}, array(NULL))) AS _{name}"
        )
        exploded_df = exploded_df.selectExpr(
            "*", f"explode({value_or_wildcard}) AS _{name}"
        )
    join_key = struct(*(f"_{name}" for name in DIMENSIONS)).alias("pattern")
    matched_df = exploded_df.select(join_key, *segments_df.columns).join(
        patterns_df.select(join_key, "selection_id"), "pattern"
    )
    return matched_df.drop("pattern")


def selected_rows(spine_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return each row of a materialized spine once per matching `selection_id`."""
    return _with_selection_id(spine_df, _segment_memberships(spine_df, selections_df))


def selected_facts(
    star_schema: StarSchema, selections_df: DataFrame, *columns: str
) -> DataFrame:
    """Return the given fact columns as spine rows weighted by `copies`, per `selection_id`.

    Rows with the same customer id can differ in risk tier and region. If a customer has more than
    `MAX_PROFILES` profiles, they are aggregated to one weight per selection before the join to the
    facts. This limits fan-out to at most one row per fact, selection and product.
    """
    profiles_df = star_schema.profiles(*DIMENSIONS)
    profile_columns = [name for name in DIMENSIONS if name in profiles_df.columns]
    holding_columns = [
        "customer_id",
        *(name for name in DIMENSIONS if name not in profile_columns),
    ]
    exceeds_max_profiles = (
        count("*").over(Window.partitionBy("customer_id")) > MAX_PROFILES
    )
    masked_columns = (
        when(~col("is_mixed"), col(name)).alias(name) for name in profile_columns
    )
    grouped_profiles = profiles_df.withColumn("is_mixed", exceeds_max_profiles).groupBy(
        "customer_id", "is_mixed", *masked_columns
    )
    match_count = F.expr("if(is_mixed, 1, sum(matches)) AS matches")
    joined_df = star_schema.with_profiles(
        grouped_profiles.agg(match_count), *holding_columns, *columns
    )
    holding_key = when(col("is_mixed"), struct(*holding_columns)).alias("holding")
    facts_df = materialize(
        joined_df.select("is_mixed", holding_key, *DIMENSIONS, *columns, "copies")
    )

    regular_df = facts_df.where("NOT is_mixed")
    mixed_df = facts_df.where("is_mixed")
    output_columns = "selection_id", *columns, "copies"
    if mixed_df.isEmpty():
        return selected_rows(regular_df, selections_df).select(*output_columns)
    segments_df = materialize(
        profiles_df.join(mixed_df.select("holding.*").distinct(), "customer_id")
    )
    memberships_df = _segment_memberships(
        regular_df.unionByName(segments_df, allowMissingColumns=True), selections_df
    )
    weights = _with_selection_id(segments_df, memberships_df).groupBy(
        struct(*holding_columns).alias("holding"), "selection_id"
    )
    weights = materialize(weights.agg(F.sum("matches").alias("weight")))
    weighted_df = skew_join(mixed_df, weights, "holding").withColumn(
        "copies", F.expr("copies * weight")
    )
    return append(
        _with_selection_id(regular_df, memberships_df).select(*output_columns),
        weighted_df.select(*output_columns),
    )


def _segment_memberships(
    portfolio_df: DataFrame, selections_df: DataFrame
) -> DataFrame:
    matched_df = selected_segments(
        portfolio_df.select(*DIMENSIONS).distinct(), selections_df
    )
    return materialize(
        matched_df.select(struct(*DIMENSIONS).alias("segment"), "selection_id")
    )


def _with_selection_id(df: DataFrame, memberships_df: DataFrame) -> DataFrame:
    joined_df = skew_join(
        df.withColumn("segment", struct(*DIMENSIONS)), memberships_df, "segment"
    )
    return joined_df.selectExpr("selection_id", *df.columns)


def _distinct_dimension_values(portfolio_df: DataFrame) -> DataFrame:
    return (
        portfolio_df.unpivot([], list(DIMENSIONS), "dimension", "value")
        .dropna()
        .distinct()
    )


def _normalize_filter_lists(
    selections_df: DataFrame, available_values_df: DataFrame
) -> DataFrame:
    """Deduplicate each filter list and drop its nulls, or set it to null if it filters nothing."""
    distinct_exprs = {
        name: f"array_distinct(array_compact({list_column}))"
        for name, list_column in LIST_COLUMNS.items()
    }
    map_entries = ", ".join(
        f"'{name}', {expr}" for name, expr in distinct_exprs.items()
    )
    count_exprs = [
        F.expr(f"count_if(dimension = '{name}') AS {name}") for name in DIMENSIONS
    ]
    coverage_df = (
        selections_df.selectExpr("selection_id", f"explode(map({map_entries}))")
        .selectExpr("selection_id", "key AS dimension", "explode(value) AS value")
        .join(available_values_df, ["dimension", "value"], "left_semi")
        .groupBy("selection_id")
        .agg(struct(*count_exprs).alias("covered"))
    )
    normalized_exprs = (
        f"if(array_size({list_column}) > 0 AND coalesce(covered.{name}, 0) < offered.{name}, "
        f"{distinct_exprs[name]}, NULL) AS {list_column}"
        for name, list_column in LIST_COLUMNS.items()
    )
    return (
        selections_df.join(coverage_df, "selection_id", "left")
        .withColumn("offered", available_values_df.agg(struct(*count_exprs)).scalar())
        .selectExpr("selection_id", *normalized_exprs)
    )
