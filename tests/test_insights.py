"""Tests that compare approximate statistics with exact values and evaluate models on held-out days."""

import math
import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from sliceworks.functions.times import MICROS_PER_SECOND
from sliceworks.operators.effects import EffectsModel, Factor, fit_effects
from sliceworks.operators.profiles import profile_columns
from sliceworks.plans.insights.jobs import (
    LAST_TRAINING_DAY,
    PROFILED_COLUMNS,
    QUANTILES,
    duration_percentiles,
    failure_message_groups,
    history_column_profile,
    task_duration_forecast,
    task_failure_risk,
)
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    attempt,
    day,
    make_df,
    write_inputs,
)


@pytest.fixture(scope="module")
def log(data_dir):
    return pq.read_table(f"{data_dir}/task_instances.parquet").to_pandas()


def test_percentile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = random.Random(11)
    durations = {
        "busy": [rng.randrange(10**9) for _ in range(20_000)],
        "tied": [5, 5, 5, 9],
        "single": [0],
    }
    samples = [(dag_id, us) for dag_id, values in durations.items() for us in values]
    rows = [
        attempt(
            n,
            dag_id=name,
            start_ts=make_timestamp(),
            end_ts=make_timestamp(us / MICROS_PER_SECOND),
        )
        for n, (name, us) in enumerate(samples)
    ]
    invalid_rows = [
        attempt(-1),
        attempt(-2, start_ts=make_timestamp(1), end_ts=make_timestamp()),
        {**rows[0], "attempt_id": -3, "state": None},
    ]
    result = duration_percentiles(
        spark, write_inputs(tmp_path, task_instances=rows + rows[-900:] + invalid_rows)
    ).collect()
    assert {row.dag_id: row.n_attempts for row in result} == {
        name: len(values) for name, values in durations.items()
    }
    for row, (column, q) in product(result, QUANTILES.items()):
        min_rank = max(math.floor((q - 0.005) * row.n_attempts), 1)
        max_rank = math.ceil((q + 0.005) * row.n_attempts)
        assert row[column] in sorted(durations[row.dag_id])[min_rank - 1 : max_rank]


def test_profile_has_exact_row_and_null_counts_and_approximate_distinct_counts(
    spark, data_dir, log
):
    groups = {str(dt): group_pdf for dt, group_pdf in log.groupby("dt")} | {"all": log}
    profile = history_column_profile(spark, data_dir).collect()
    assert sorted((row.ds, row.column_name) for row in profile) == sorted(
        product(groups, PROFILED_COLUMNS)
    )
    for row in profile:
        values = groups[row.ds][row.column_name]
        assert (row.n_rows, row.n_nulls) == (len(values), values.isna().sum())
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_profile_distinguishes_empty_string_from_null():
    df = make_df("dt date, blank string, absent string", [(day(1), "", None)] * 2)
    overall_df = profile_columns(df, ["blank", "absent"]).filter("ds = 'all'")
    assert_rows_equal(
        overall_df, [("all", "blank", 2, 0, 1), ("all", "absent", 2, 2, 0)]
    )


def test_failure_messages_are_grouped_ignoring_names_numbers_and_stack_frames(
    spark, tmp_path
):
    # These failure messages are synthetic test data.
    names = ["orders", "people", "größen", "rates", "events"]
    stack_frames = "".join(f"\n  in {name}.py, line 7" for name in names)
    messages_by_template = {
        "Lock on <*> not granted within # ms": [
            f"Lock on {name} not granted within {len(name)} ms" for name in names
        ],
        "No file at /srv/<*>/#.csv": [
            f"No file at /srv/{name}/1.csv" for name in names
        ],
        "Worker ran out of memory": [
            "Worker ran out of memory",
            f"Traceback:{stack_frames}\nWorker ran out of memory",
        ],
        "Command ended with code #": [
            "Command ended with code 1",
            f"Command ended with code 137{stack_frames}",
        ],
        "": ["", " \n"],
    }
    messages = [message for group in messages_by_template.values() for message in group]
    rows = [
        attempt(n, state="failed", message=message)
        for n, message in enumerate(messages)
    ]
    ignored_rows = [attempt(-1, state="failed"), attempt(-2, message="fine")]
    groups_df = failure_message_groups(
        spark, write_inputs(tmp_path, task_instances=rows * 2 + ignored_rows)
    )
    expected = [
        (template, len(group), group[0])
        for template, group in messages_by_template.items()
    ]
    assert_rows_equal(
        groups_df.select("template", "n_attempts", "example_message"), expected
    )


def test_duration_forecast_beats_median_baseline_on_holdout(spark, data_dir, log):
    train_pdf = log[
        (log.state == "success")
        & (log.end_ts > log.start_ts)
        & (log["dt"] <= LAST_TRAINING_DAY)
    ]
    median = (train_pdf.end_ts - train_pdf.start_ts).dt.total_seconds().median()
    holdout_pdf = task_duration_forecast(spark, data_dir).toPandas()
    assert len(holdout_pdf) >= 1000 and holdout_pdf.attempt_id.is_unique
    assert (
        np.log(holdout_pdf.predicted_s / holdout_pdf.actual_s).abs().mean()
        <= 0.6 * np.log(median / holdout_pdf.actual_s).abs().mean()
    )


def test_failure_risk_meets_auc_threshold_on_holdout(spark, data_dir):
    holdout_pdf = task_failure_risk(spark, data_dir).toPandas()
    assert holdout_pdf.risk.between(0, 1).all() and holdout_pdf.failed.sum() >= 100
    margins = np.subtract.outer(
        holdout_pdf.risk[holdout_pdf.failed].to_numpy(),
        holdout_pdf.risk[~holdout_pdf.failed].to_numpy(),
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.7


@pytest.mark.parametrize(
    "learned_days", [[], [1, 2]], ids=["nothing_learned", "little_learned"]
)
def test_forecast_handles_unseen_tasks_without_target_leakage(
    spark, tmp_path, learned_days
):
    train_rows = [
        attempt(n, dt=day(n), start_ts=make_timestamp(), end_ts=make_timestamp(60))
        for n in learned_days
    ]
    holdout_rows = [
        attempt(
            duration_s,
            "unseen",
            dt=day(20),
            start_ts=make_timestamp(),
            end_ts=make_timestamp(duration_s),
        )
        for duration_s in (10, 10**6)
    ]
    fast_row, slow_row = task_duration_forecast(
        spark, write_inputs(tmp_path, task_instances=train_rows + holdout_rows)
    ).collect()
    assert 0 < fast_row.predicted_s == slow_row.predicted_s < math.inf


def test_saved_model_recovers_additive_effects(spark, work):
    train_df = make_df(
        "a string, b int, y double",
        [("x", 0, 1), ("x", 1, 3), (None, 0, 11), (None, 1, 13)],
    )
    with pytest.raises(FileNotFoundError):
        EffectsModel.load(spark, work)
    fit_effects(train_df, "y", [Factor(["a"], prior=0), Factor(["b"], prior=0)], work)
    expected = [("x", 1, 3.0), (None, 0, 11.0), ("unseen", 1, 8.0)]
    assert_rows_equal(
        EffectsModel.load(spark, work).predict(make_df("a string, b int", expected)),
        expected,
    )
