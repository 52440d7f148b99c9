"""The workflow dependency graph formed by triggers and external task sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from sliceworks.operators.graphs.links import connected_groups
from sliceworks.operators.graphs.paths import longest_paths
from sliceworks.operators.joins import skew_join
from sliceworks.workspace import materialize


class WorkflowLinks:
    """Graph of the workflows in ``dags``, with an edge from A to B if A triggers B or B waits for A."""

    def __init__(self, dags: DataFrame, dag_tasks: DataFrame):
        self._workflows = dags.select("dag_id")
        trigger_edges = dag_tasks.select("dag_id", "trigger_dag_id")
        sensor_edges = dag_tasks.select("waits_for.dag_id", "dag_id")
        self._links = materialize(
            trigger_edges.union(sensor_edges)
            .toDF("source", "target")
            .filter("source <> target")
            .distinct()
            .transform(
                skew_join, self._workflows.toDF("source"), ["source"], "left_semi"
            )
            .transform(
                skew_join, self._workflows.toDF("target"), ["target"], "left_semi"
            )
        )

    def groups(self) -> DataFrame:
        """Return the ``group_id`` and ``group_size`` of each workflow's weakly connected component."""
        return connected_groups(
            self._workflows.toDF("node"), self._links
        ).withColumnRenamed("node", "dag_id")

    def steps(self) -> DataFrame:
        """Return each workflow's ``step``, the length of the longest path to it; null on or downstream of a cycle."""
        edges = self._links.select("target", "source", lit(1)).toDF(
            "node", "parent", "length"
        )
        single_node_paths = edges.select(
            explode(array("node", "parent")).alias("node"), lit(0).alias("length")
        ).distinct()
        depths = longest_paths(
            edges.unionByName(single_node_paths, allowMissingColumns=True)
        )
        step = when(isnull("node"), 0).otherwise(col("length")).alias("step")
        return self._workflows.join(
            depths, col("dag_id") == col("node"), "left"
        ).select("dag_id", step)
