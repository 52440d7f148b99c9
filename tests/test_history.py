"""Tests for run states, trigger rules, schedules and sensors on small hand-written run histories."""

from datetime import timedelta
from itertools import product

from sliceworks.operators.definitions import find_dangling_references
from sliceworks.operators.dependencies import evaluate_task_triggers
from sliceworks.operators.history import (
    TRIGGER_RULES,
    with_prev_success,
    evaluate_trigger_rules,
    summarize_runs,
    compute_run_stats,
)
from sliceworks.operators.intervals import (
    build_interval_spine,
    filter_latest_intervals,
    find_missing_intervals,
    find_missing_ranges,
)
from sliceworks.operators.readiness import (
    get_external_task_sensors,
    check_upstream_readiness,
)
from sliceworks.plans.sensors.jobs import sensor_poke_cost
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    attempt,
    day,
    make_df,
    task,
    write_inputs,
)


def test_run_status_uses_latest_attempt_per_task():
    attempts = [
        attempt(2, state="failed"),
        attempt(1, try_number=2),
        attempt(3, "u", "skipped"),
    ]
    attempts += [attempt(4, dt=day(2)), attempt(5, state="failed", dt=day(2))]
    attempts += [
        attempt(6, state="failed", dt=day(9)),
        attempt(7, "u", None, dt=day(9)),
    ]
    runs_df = with_prev_success(summarize_runs(make_df("task_instances", attempts * 2)))
    assert_rows_equal(
        runs_df.select("dt", "n_tasks", "status", "prev_success_dt"),
        [
            (day(1), 2, "success", None),
            (day(2), 1, "failed", day(1)),
            (day(9), 2, "running", day(1)),
        ],
    )


def test_run_stats_returns_overall_row_for_empty_input():
    assert_rows_equal(
        compute_run_stats(make_df("task_instances")),
        [("all", "*", "*", 0, 0, 0, None, None, None)],
    )


def test_trigger_rules_for_every_pair_of_upstream_states():
    state_pairs = list(
        product(["success", "failed", "skipped", "running", None], repeat=2)
    )
    upstream_df = make_df(
        "n int, state string",
        [(n, state) for n, pair in enumerate(state_pairs) for state in pair],
    )
    for row in evaluate_trigger_rules(upstream_df, ["n"]).collect():
        states = set(state_pairs[row.n])
        assert {rule: row[rule] for rule in TRIGGER_RULES} == {
            "all_success": states == {"success"},
            "all_failed": states == {"failed"},
            "all_done": states <= {"success", "failed"},
            "one_success": "success" in states,
            "one_failed": "failed" in states,
            "none_failed": "failed" not in states,
            "none_skipped": "skipped" not in states,
            "dummy": True,
        }


def test_each_task_uses_its_configured_trigger_rule():
    expected_by_rule = {
        None: False,
        "one_success": True,
        "dummy": True,
        "ALL_DONE": None,
    }
    tasks_df = make_df(
        "dag_tasks",
        [
            task(str(rule), "t", "undefined", trigger_rule=rule)
            for rule in expected_by_rule
        ],
    )
    triggers_df = evaluate_task_triggers(
        tasks_df, make_df("task_instances", [attempt(1)])
    )
    assert_rows_equal(
        triggers_df.select("task_id", "fires"),
        [(str(rule), fires) for rule, fires in expected_by_rule.items()],
    )


def test_superseded_success_does_not_satisfy_sensor():
    sensor_targets = {"x": "good", "y": "undone", "z": None}
    tasks_df = make_df(
        "dag_tasks",
        [
            task(name, waits_for=("up", target))
            for name, target in sensor_targets.items()
        ],
    )
    attempts = [attempt(1, "good", dag_id="up"), attempt(2, "undone", dag_id="up")]
    attempts += [attempt(3, "undone", "failed", dag_id="up")]
    runs_df = make_df("dag_id string, dt date", [("d", day(1)), ("d", day(2))])
    readiness_df = check_upstream_readiness(
        runs_df,
        get_external_task_sensors(tasks_df),
        make_df("task_instances", attempts),
    )
    assert_rows_equal(
        readiness_df, [("d", day(1), 3, 1, False), ("d", day(2), 3, 0, False)]
    )


def test_missing_intervals_exclude_open_intervals_and_respect_catchup():
    dags_df = make_df(
        "dag_id string, start_date date, catchup boolean",
        [("all", day(0), None), ("last", day(0), False), ("not yet", day(3), True)],
    )
    ledger_df = make_df("dag_id string, dt date", [("all", day(1))])
    missing_df = find_missing_intervals(
        ledger_df, dags_df, make_timestamp(86399, on=3)
    ).select("dag_id", "dt")
    assert_rows_equal(missing_df, [("all", day(0)), ("all", day(2)), ("last", day(2))])


def test_interval_spine_supports_custom_interval_length():
    spine_df = build_interval_spine(
        make_df("dag_id string, start_date date", [("d", day(1))]),
        make_timestamp(on=2),
        timedelta(hours=10),
    )
    assert_rows_equal(
        spine_df,
        [
            ("d", day(1), make_timestamp(), make_timestamp(36000)),
            ("d", day(1), make_timestamp(36000), make_timestamp(72000)),
        ],
    )


def test_missing_ranges_are_bounded_by_start_date_and_last_closed_day():
    dags_df = make_df(
        "dag_id string, start_date date",
        [("gaps", day(3)), ("never", day(8)), ("not yet", day(20))],
    )
    ledger_df = make_df(
        "dag_id string, dt date",
        [("gaps", day(n)) for n in (0, 2, 5, 6, 8, 15)] + [("unknown", day(1))],
    )
    gaps = [("gaps", 3, 4), ("gaps", 7, 7), ("gaps", 9, 10), ("never", 8, 10)]
    expected = [
        (dag_id, day(first), day(last), last - first + 1)
        for dag_id, first, last in gaps
    ]
    assert_rows_equal(
        find_missing_ranges(ledger_df, dags_df, make_timestamp(on=11)), expected
    )


def test_filter_latest_intervals_preserves_duplicates():
    rows = [("d", day(n)) for n in (1, 2, 4, 4, 5)] + [(None, day(1)), ("d", None)]
    latest_df = filter_latest_intervals(
        make_df("dag_id string, dt date", rows), ["dag_id"], make_timestamp(on=5), n=2
    )
    assert_rows_equal(latest_df, rows[1:4])


def test_sensor_pokes_are_counted_until_success_or_timeout(spark, tmp_path):
    def make_wait(wait_id, task_id, kind, key=None, interval=None, timeout=None):
        return (
            wait_id,
            "d",
            day(1),
            task_id,
            kind,
            None,
            "b",
            key,
            make_timestamp(100),
            interval,
            timeout,
        )

    ok_response = (1, 1, "feed", make_timestamp(230), 200, "rates")
    input_dir = write_inputs(
        tmp_path,
        sensor_waits=[
            make_wait(1, "feed", "http", interval=60),
            make_wait(2, "feed", "http", interval=0),
            make_wait(3, "file", "file", "early", 10),
            make_wait(4, "file", "file", "in time", 10, 20),
            make_wait(5, "object", "object", None, 5),
            make_wait(6, "object", "object", "in time", 5, -1),
        ],
        feed_responses=[
            ok_response,
            ok_response,
            (2, 2, "feed", make_timestamp(601), 200, "rates"),
        ],
        stored_objects=[
            (1, "b", "early", b"", make_timestamp(99)),
            (2, "b", "in time", b"", make_timestamp(120)),
        ],
    )
    assert_rows_equal(
        sensor_poke_cost(spark, input_dir),
        [
            ("d", "feed", "http", 2, 1, 3 + 9, 130.0 + 500),
            ("d", "file", "file", 2, 0, 1 + 3, 20.0),
            ("d", "object", "object", 2, 2, 7 + 1, 30.0),
        ],
    )


def test_each_dangling_reference_type_is_reported_once():
    invalid_refs = {
        "trigger_rule": "r",
        "waits_for": ("d", None),
        "trigger_dag_id": "x",
        "variable_key": "K",
    }
    valid_refs = {
        "trigger_rule": "dummy",
        "waits_for": ("d", "bad"),
        "trigger_dag_id": "d",
        "variable_key": "k",
    }
    tasks = [
        task("bad", "u", "u", command="{{ q }}{{ q }}", **invalid_refs),
        task("good", "bad", command="{{ds}}", **valid_refs),
    ]
    dangling_df = find_dangling_references(
        make_df("dag_tasks", tasks),
        make_df("dags", [("d",)]),
        make_df("global_variables", [("k",)]),
    )
    expected = {
        "undefined_upstream": "u",
        "unknown_trigger_rule": "r",
        "unknown_awaited_task": "d",
        "unknown_target": "x",
        "unknown_variable": "K",
        "unresolved_placeholder": "{{ q }}",
    }
    assert_rows_equal(
        dangling_df, [("d", "bad", *problem) for problem in expected.items()]
    )
