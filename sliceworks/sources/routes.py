"""Write one output per route or branch in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sliceworks.workspace import safe_overwrite_writer


def write_routes(
    routed_df: DataFrame, path: str, route_column: str, routes: Sequence[str]
) -> dict[str, DataFrame]:
    """Write rows partitioned by ``route_column`` and return each route's stored output, including empty ones."""
    safe_overwrite_writer(routed_df, path).partitionBy(route_column).parquet(path)
    stored_df = routed_df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return {
        route: stored_df.filter(col(route_column) == route).drop(route_column)
        for route in routes
    }
