"""Tests for graph operators against a reference BFS, covering both in-task and join-based execution."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import spark_partition_id

from sliceworks.functions.times import MICROS_PER_SECOND
from sliceworks.operators.dependencies import (
    compute_blast_radius,
    find_branch_skipped_tasks,
    compute_critical_paths,
    find_stale_tasks,
)
from sliceworks.operators.graphs import (
    TaskGraphs,
    WorkflowLinks,
    connected_groups,
    paths,
    shortest_hops,
)
from sliceworks.operators.values import CHOSEN_BRANCH
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    attempt,
    day,
    make_df,
    count_shuffled_rows,
    task,
)

TASKS = [
    {**task("start"), "upstream_task_ids": None},
    task("left", "start", "start"),
    task("right", "start", None, "undefined"),
    task("join", "left", "right", "start"),
    task("loop_b", "join", "loop_a"),
    task("loop_a", "loop_b"),
    task("bridge", "loop_b"),
    task("ring_é", "bridge", "ring_z"),
    task("ring_z", "ring_é"),
    task("itself", "itself"),
    task("left", dag_id="other"),
    task("start", "left", dag_id="other"),
]


def compute_shortest_distances(edges, source):
    """Return the BFS hop count from ``source`` to each reachable node, using paths of at least one edge."""
    distances, frontier = {}, {source}
    while frontier:
        hops = max(distances.values(), default=0) + 1
        frontier = {target for start, target in edges if start in frontier} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.fixture(params=[1000, 5], ids=["in_task", "by_joins"])
def graphs(request):
    return TaskGraphs(make_df("dag_tasks", TASKS), in_task_limit=request.param)


def test_levels_are_null_in_and_downstream_of_cycles(graphs):
    levels = {
        "d": {"start": 0, "left": 1, "right": 1, "join": 2},
        "other": {"left": 0, "start": 1},
    }
    assert_rows_equal(
        graphs.levels(),
        [
            (t["dag_id"], t["task_id"], levels[t["dag_id"]].get(t["task_id"]))
            for t in TASKS
        ],
    )


def test_cycles_exclude_task_between_two_cycles(graphs):
    cycles = {
        "loop_a": "loop_a",
        "loop_b": "loop_a",
        "ring_z": "ring_z",
        "ring_é": "ring_z",
        "itself": "itself",
    }
    assert_rows_equal(graphs.cycles(), [("d", *member) for member in cycles.items()])


def test_blast_radius_counts_distinct_downstream_tasks_excluding_self(graphs):
    attempts = [
        attempt(1, "loop_a", "failed"),
        attempt(2, "bridge", None),
        attempt(3, "undefined", "failed"),
    ]
    attempts += [
        attempt(4, "start", "failed"),
        attempt(5, "start", try_number=2),
        attempt(6, "ring_z", dt=day(2)),
    ]
    blast_radius_df = compute_blast_radius(
        graphs, make_df("task_instances", attempts * 2)
    )
    assert_rows_equal(
        blast_radius_df,
        [("d", day(1), "loop_a", 4, 3), ("d", day(1), "undefined", 0, 0)],
    )


def test_critical_path_ignores_cycles_and_negative_durations(graphs):
    durations = {
        "start": 1,
        "left": 5,
        "right": 2,
        "join": -3,
        "loop_a": 100,
        "undefined": 100,
    }
    attempts = [
        attempt(n, name, start_ts=make_timestamp(), end_ts=make_timestamp(seconds))
        for n, (name, seconds) in enumerate(durations.items())
    ]
    assert_rows_equal(
        compute_critical_paths(graphs, make_df("task_instances", attempts)),
        [("d", day(1), 6 * MICROS_PER_SECOND, "join", 8 * MICROS_PER_SECOND)],
    )


def test_branching_to_non_direct_child_skips_all_downstream_tasks():
    tasks_df = make_df(
        "dag_tasks",
        [task("fork"), task("a", "fork"), task("b", "fork"), task("end", "a", "b")],
    )
    choices = [(1, "b"), (1, "a"), (2, "end")]
    pushed_values = [
        (n, "d", day(day_no), "fork", CHOSEN_BRANCH, branch, make_timestamp())
        for n, (day_no, branch) in enumerate(choices)
    ]
    skipped_df = find_branch_skipped_tasks(
        TaskGraphs(tasks_df), make_df("passed_values", pushed_values)
    ).select("dt", "task_id")
    assert_rows_equal(
        skipped_df, [(day(1), "b"), (day(2), "a"), (day(2), "b"), (day(2), "end")]
    )


def test_random_graphs_in_one_batch_are_processed_independently():
    rng, task_ids = random.Random(3), "abcdefgh"
    tasks, descendants, cycles = [], [], []
    for dag_id in map(str, range(60)):
        edges = {
            (rng.choice(task_ids), rng.choice(task_ids))
            for _ in range(rng.randrange(12))
        }
        reachable = {
            task_id: compute_shortest_distances(edges, task_id) for task_id in task_ids
        }
        tasks += [
            task(task_id, *(a for a, b in edges if b == task_id), dag_id=dag_id)
            for task_id in task_ids
        ]
        descendants += [
            (dag_id, descendant, task_id)
            for task_id in task_ids
            for descendant in reachable[task_id]
        ]
        cycles += [
            (dag_id, a, min(b for b in reachable[a] if a in reachable[b]))
            for a in task_ids
            if a in reachable[a]
        ]
    tasks_df = make_df("dag_tasks", tasks)
    assert_rows_equal(TaskGraphs(tasks_df).descendants(tasks_df), descendants)
    assert_rows_equal(TaskGraphs(tasks_df).cycles(), cycles)


def test_levels_have_no_depth_limit():
    chain_df = make_df("dag_tasks", [task(str(n), str(n - 1)) for n in range(3000)])
    assert_rows_equal(
        TaskGraphs(chain_df).levels(), [("d", str(n), n) for n in range(3000)]
    )


def test_long_failure_chain_is_traversed_across_multiple_partitions():
    graphs = TaskGraphs(
        make_df("dag_tasks", [task(str(n), str(n - 1)) for n in range(4000)])
    )
    attempts_df = make_df(
        "task_instances", [attempt(n, str(n), "failed") for n in range(0, 4000, 2)]
    )
    assert_rows_equal(
        compute_blast_radius(graphs, attempts_df),
        [("d", day(1), str(n), 3999 - n, 2000 - n // 2) for n in range(0, 4000, 2)],
    )
    assert (
        graphs.descendants(attempts_df).select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.fixture
def steps_taken(monkeypatch):
    calls, original_bypass = [], paths._bypass
    monkeypatch.setattr(
        paths, "_bypass", lambda *args: calls.append(1) or original_bypass(*args)
    )
    return calls


def test_long_workflow_chain_is_ordered_in_few_iterations(steps_taken):
    tasks = [
        task("launch", dag_id=str(n), trigger_dag_id=str(n + 1)) for n in range(199)
    ]
    tasks += [
        task("skip", dag_id=str(n), trigger_dag_id=str(n + 2))
        for n in range(0, 190, 10)
    ]
    links = WorkflowLinks(
        make_df("dags", zip(map(str, range(200)))), make_df("dag_tasks", tasks)
    )
    assert_rows_equal(links.steps(), [(str(n), n) for n in range(200)])
    assert len(steps_taken) <= 12


def test_shortest_paths_match_bfs(steps_taken):
    rng = random.Random(8)
    edges = [
        *pairwise(range(100, 300)),
        *((rng.randrange(100), rng.randrange(100)) for _ in range(160)),
    ]
    edges += [(None, source) for source in (0, 1, 2, 100)]
    edges_df = make_df(
        "node int, parent int, length bigint",
        [(node, parent, 1) for parent, node in edges],
    )
    assert_rows_equal(
        paths.shortest_paths(edges_df), compute_shortest_distances(edges, None).items()
    )
    assert len(steps_taken) <= 12


def test_stale_task_search_prunes_unaffected_runs():
    tasks_df = make_df("dag_tasks", [task(str(n), str(n - 1)) for n in range(16)])
    attempts = [
        attempt(16 * day_no + n, str(n), dt=day(day_no), start_ts=make_timestamp(n))
        for day_no, n in product(range(200), range(16))
    ]
    with_rerun_df = make_df(
        "task_instances",
        [*attempts, attempt(-1, "0", try_number=2, start_ts=make_timestamp(99))],
    )
    expected = [("d", day(1), str(n), n - 1) for n in range(1, 16)]
    n_attempts = with_rerun_df.count()
    assert (
        count_shuffled_rows(
            lambda: assert_rows_equal(
                find_stale_tasks(tasks_df, with_rerun_df), expected
            )
        )
        < 7 * n_attempts
    )


def test_stale_tasks_match_bfs_for_any_date():
    rng = random.Random(4)
    task_keys = list(product("abcdef", "uvwxyz"))
    upstream = {key: rng.choices("uvwxyz?", k=rng.randrange(3)) for key in task_keys}
    waits_for = {key: rng.choice(task_keys) for key in rng.sample(task_keys, 8)}
    dependencies = [
        ((dag_id, u), (dag_id, t))
        for dag_id, t in task_keys
        for u in upstream[dag_id, t]
    ]
    dependencies += [(parent, key) for key, parent in waits_for.items()]
    attempts, expected = [], []
    for dt in map(day, [-40_000, *range(8), 2_000_000]):
        start_times = {
            key: make_timestamp(rng.random() < 0.1) for key in rng.sample(task_keys, 32)
        }
        for (dag_id, task_id), start_ts in start_times.items():
            attempts.append(
                attempt(len(attempts), task_id, dag_id=dag_id, dt=dt, start_ts=start_ts)
            )
        edges = [
            (None if start_times[a] > start_times[b] else a, b)
            for a, b in dependencies
            if a in start_times and b in start_times
        ]
        expected += [
            (dag_id, dt, task_id, n - 1)
            for (dag_id, task_id), n in compute_shortest_distances(edges, None).items()
        ]
    tasks = [
        task(
            t, *upstream[dag_id, t], dag_id=dag_id, waits_for=waits_for.get((dag_id, t))
        )
        for dag_id, t in task_keys
    ]
    assert_rows_equal(
        find_stale_tasks(
            make_df("dag_tasks", tasks * 2), make_df("task_instances", attempts * 2)
        ),
        expected,
    )


def test_shortest_hops_include_cycles_back_to_source():
    edges = [(str(n), str(n + 1)) for n in range(20)] + [
        ("3", "9"),
        ("3", "9"),
        ("12", "5"),
        ("x", "x"),
    ]
    expected = [
        (a, b, hops)
        for a in {a for a, _ in edges}
        for b, hops in compute_shortest_distances(edges, a).items()
    ]
    assert_rows_equal(
        shortest_hops(make_df("source string, target string", edges)), expected
    )


def test_backfill_order_respects_wait_and_trigger_dependencies():
    triggers = [
        ("a", "b"),
        ("a", "c"),
        ("a", "a"),
        ("a", "unknown"),
        ("x", "y"),
        ("y", "z"),
    ]
    tasks = [
        task(target, dag_id=source, trigger_dag_id=target)
        for source, target in triggers
    ]
    tasks += [
        task("wait", dag_id=downstream, waits_for=(upstream, "t"))
        for downstream, upstream in [("c", "b"), ("x", "y")]
    ]
    expected_steps = {
        "a": 0,
        "b": 1,
        "c": 2,
        "alone": 0,
        "x": None,
        "y": None,
        "z": None,
    }
    assert_rows_equal(
        WorkflowLinks(
            make_df("dags", zip(expected_steps)), make_df("dag_tasks", tasks)
        ).steps(),
        expected_steps.items(),
    )


def test_connected_components_ignore_edge_direction_and_include_isolated_nodes():
    rng = random.Random(5)
    nodes = [f"n{n}" for n in range(90)]
    edges = [*pairwise(nodes[:30]), *((node, "n30") for node in nodes[30:50])]
    edges += [tuple(rng.choices(nodes[50:], k=2)) for _ in range(20)]
    undirected_edges = edges + [(b, a) for a, b in edges]
    components = {
        node: {node, *compute_shortest_distances(undirected_edges, node)}
        for node in nodes
    }
    actual_df = connected_groups(
        make_df("node string", zip(nodes)),
        make_df("source string, target string", edges),
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )
