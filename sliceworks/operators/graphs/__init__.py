"""Graph algorithms over the dependencies between tasks and the links between workflows."""

from sliceworks.operators.graphs.links import connected_groups, shortest_hops
from sliceworks.operators.graphs.tasks import TaskGraphs, upstream_links
from sliceworks.operators.graphs.workflows import WorkflowLinks

__all__ = [
    "TaskGraphs",
    "WorkflowLinks",
    "connected_groups",
    "shortest_hops",
    "upstream_links",
]
