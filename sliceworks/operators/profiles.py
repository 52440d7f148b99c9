"""Single-pass, bounded-memory profiling of large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from sliceworks.functions.macros import format_date

# These give a quantile rank error of at most 0.05 percent and a distinct count standard error of 0.8 percent.
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 14


def approx_quantiles(column: str, **quantiles: float) -> list[Column]:
    """Return aggregates that estimate the named quantiles from one shared sketch, without interpolation."""
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def profile_columns(
    df: DataFrame, columns: Sequence[str], day_column: str = "dt"
) -> DataFrame:
    """Compute each column's row, null and approximate distinct counts, per day ``ds`` and overall (``all``).

    The overall distinct counts come from merging the daily HyperLogLog sketches.
    """

    def profile_column(name: str) -> Column:
        # Values are hashed first, because the sketch would ignore empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        n_nulls = count_if(isnull(name))
        return struct(
            lit(name).alias("column_name"),
            n_nulls.alias("n_nulls"),
            sketch.alias("sketch"),
        )

    return (
        df.groupBy(day_column)
        .agg(
            count("*").alias("n_rows"),
            array(*map(profile_column, columns)).alias("profiles"),
        )
        .select(day_column, "n_rows", inline("profiles"))
        .withColumn("ds", explode(array(format_date(day_column), lit("all"))))
        .groupBy("ds", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_nulls").alias("n_nulls"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_distinct"),
        )
    )


def find_frequent_values(df: DataFrame, column: str, min_percent: float) -> DataFrame:
    """Return the values that make up at least ``min_percent`` of the rows, each with its ``count``.

    Partial aggregation before the shuffle keeps exact counting cheap.
    """
    counts = df.groupBy(column).count()
    return counts.filter(
        col("count") * 100 >= counts.agg(F.sum("count")).scalar() * min_percent
    )
