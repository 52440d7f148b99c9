"""Tests for skew-handling operators, checked against naive reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from sliceworks import parallel
from sliceworks.functions.times import MICROS_PER_HOUR
from sliceworks.operators import hot_groups
from sliceworks.operators.concurrency import compute_peak_concurrency
from sliceworks.operators.hot_groups import apply_with_skew_handling
from sliceworks.operators.joins import pair_join, skew_join, with_group_size
from sliceworks.operators.policies import audit_retries
from sliceworks.operators.priority import count_priority_inversions, top_by_priority
from sliceworks.operators.rates import find_outages
from sliceworks.operators.readiness import arrived_within
from sliceworks.operators.running import (
    accumulate_in_ranges,
    accumulate_whole,
    running_min,
    running_sum,
    apply_running_aggregates,
)
from sliceworks.operators.serial import assign_sequential_ids
from sliceworks.streaming.replay import StreamReplay, run_replays
from sliceworks.streaming.sinks import foreach_batch_sink
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    attempt,
    day,
    make_df,
    get_physical_plan,
    sql_settings,
)


@pytest.fixture(autouse=True)
def many_partitions():
    with sql_settings(adaptive_coalescePartitions_enabled=False):
        yield


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture(params=[10_000, 0], ids=["whole", "in_parts"])
def either_plan(request, monkeypatch):
    monkeypatch.setattr(hot_groups, "NEVER_HOT_ROWS", request.param)


@pytest.fixture
def small_tasks(monkeypatch):
    """Target 1,000 rows per task and enable AQE coalescing, which would normally merge partitions this small."""
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 1000)
    with sql_settings(adaptive_coalescePartitions_enabled=True):
        yield


def count_rows_per_partition(df):
    return Counter(
        row.task_no for row in df.withColumn("task_no", spark_partition_id()).collect()
    ).values()


def test_detects_hot_keys_with_few_false_positives(spark):
    df = spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 100 END AS k"
    )

    def make_group_counter(plan):
        return lambda subset_df: subset_df.groupBy("k", lit(plan).alias("plan")).count()

    groups = apply_with_skew_handling(
        df, ["k"], make_group_counter("whole"), make_group_counter("in parts")
    ).collect()
    hot_keys = {group.k for group in groups if group.plan == "in parts"}
    assert {-1, None} <= hot_keys and len(hot_keys) < 10
    assert (len(groups), sum(group["count"] for group in groups)) == (102, 60_000)


@pytest.mark.parametrize("n_spans", [4000, 16_000])
def test_peak_concurrency_partition_size_stays_bounded_as_input_grows(
    spark, small_tasks, n_spans
):
    spans_df = spark.range(n_spans).selectExpr(
        "id AS k", "id AS start_us", "id + 1 AS end_us"
    )
    partition_sizes = count_rows_per_partition(
        compute_peak_concurrency(spans_df, ["k"])
    )
    assert sum(partition_sizes) == n_spans and max(partition_sizes) < 600


def test_key_exceeding_rows_per_task_is_hot_despite_small_share(
    spark, small_tasks, monkeypatch
):
    def make_plan_labeler(plan):
        return lambda subset_df: subset_df.withColumn("plan", lit(plan))

    monkeypatch.setattr(hot_groups, "NEVER_HOT_ROWS", 0)
    df = spark.range(20_000).selectExpr("if(id < 1500, 0, id) AS k")
    labeled_rows = apply_with_skew_handling(
        df, ["k"], make_plan_labeler("whole"), make_plan_labeler("in parts")
    ).collect()
    hot_keys = [row.k for row in labeled_rows if row.plan == "in parts"]
    assert (
        len(labeled_rows) == 20_000
        and hot_keys.count(0) == 1500
        and len(hot_keys) < 1700
    )


def test_with_group_size_uses_aqe_skew_join_when_followed_by_group_by(spark):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    group_sizes_df = (
        with_group_size(df, ["k"], "n")
        .groupBy("k")
        .agg(F.max("n").alias("n"), F.max("v"))
        .filter("n > 1")
    )
    with sql_settings(
        autoBroadcastJoinThreshold=-1,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="1k",
        adaptive_skewJoin_skewedPartitionFactor=2,
        adaptive_advisoryPartitionSizeInBytes="1k",
    ):
        assert [(row.k, row.n) for row in group_sizes_df.collect()] == [(0, 20_001)]
    assert "skew=true" in get_physical_plan(group_sizes_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(how):
    left_df = make_df("k int, a string", [(1, "x"), (1, "x"), (2, "y"), (None, "z")])
    right_df = make_df(
        "k bigint, b string", [(1, "p"), (1, "q"), (None, "r"), (2**40, "s")]
    )
    assert_rows_equal(
        skew_join(left_df, right_df, ["k"], how),
        map(tuple, left_df.join(right_df, "k", how).collect()),
    )


def test_pair_join_balances_partitions_when_both_sides_are_skewed(spark):
    left_df, right_df = (
        spark.range(4000).selectExpr("if(id < 2000, 0, id) AS k", f"id AS {name}")
        for name in "ab"
    )
    with sql_settings(
        autoBroadcastJoinThreshold=-1, adaptive_coalescePartitions_enabled=True
    ):
        partition_sizes = [
            n
            for _, n in pair_join(left_df, right_df, ["k"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes) == 2000 * 2000 + 2000
        and len(partition_sizes) == 4
        and max(partition_sizes) < 1.4 * min(partition_sizes)
    )


def test_pair_join_balances_partitions_in_stream_static_join(spark, work):
    def record_partition_sizes(batch_df, batch_id):
        partition_sizes.extend(
            n for _, n in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    left_df, right_df = (
        spark.range(2000).selectExpr("id DIV 2000 AS k", f"id AS {name}")
        for name in "ab"
    )
    replay = StreamReplay([left_df], f"{work}/left")
    partition_sizes = []
    with sql_settings(
        autoBroadcastJoinThreshold=-1, adaptive_coalescePartitions_enabled=True
    ):
        run_replays(
            [replay],
            foreach_batch_sink(
                pair_join(replay.stream, right_df, ["k"]), work, record_partition_sizes
            ),
        )
    assert (
        sum(partition_sizes) == 2000 * 2000
        and len(partition_sizes) == 4
        and max(partition_sizes) < 1.4 * sum(partition_sizes) / 4
    )


def test_sequential_ids_are_consecutive_across_range_partitions(dice):
    keys = [
        (dice.choice([0, 0, 1, 2]), n) for n in dice.sample(range(-5000, 5000), 2000)
    ]
    numbered_df = assign_sequential_ids(
        make_df("a int, b int", keys), ["a", "b"], start=2**40
    )
    assert_rows_equal(
        numbered_df, [(n, *key) for n, key in enumerate(sorted(keys), 2**40)]
    )
    assert assign_sequential_ids(make_df("a int"), ["a"]).isEmpty()


@pytest.mark.parametrize("accumulate", [accumulate_whole, accumulate_in_ranges])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_cover_only_preceding_rows(dice, accumulate, backwards):
    rows = [
        (dice.choice(["hot", "hot", "b", None]), n, dice.choice([None, *range(-5, 9)]))
        for n in range(200)
    ]
    aggregates = {"total": running_sum("v"), "least": running_min("v")}
    df = make_df("k string, n int, v int", rows)
    expected = []
    for key, n, value in rows:
        preceding_values = [
            v
            for k, m, v in rows
            if k == key and v is not None and (m > n if backwards else m < n)
        ]
        expected.append(
            (key, n, value, sum(preceding_values), min(preceding_values, default=None))
        )
    assert_rows_equal(accumulate(df, ["k"], ["n"], backwards, **aggregates), expected)


def test_arrived_within_counts_arrivals_with_inclusive_bounds(dice, either_plan):
    keys = ["hot", "hot", "b", None]
    arrivals = [
        (dice.choice(keys), make_timestamp(3600 * dice.randrange(40)))
        for _ in range(80)
    ]
    starts = [make_timestamp(3600 * dice.randrange(40)) for _ in range(120)]
    waits = [
        (n, dice.choice(keys), t, t + timedelta(hours=dice.randrange(-2, 14)))
        for n, t in enumerate(starts)
    ]
    expected = []
    for wait in waits:
        _, key, start, deadline = wait
        arrival_times = [
            t
            for k, t in arrivals
            if k is not None and k == key and start <= t <= deadline
        ]
        expected.append((*wait, len(arrival_times), min(arrival_times, default=None)))
    waits_df = make_df(
        "n int, k string, started_at timestamp_ntz, deadline timestamp_ntz", waits
    )
    assert_rows_equal(
        arrived_within(
            waits_df, make_df("k string, t timestamp_ntz", arrivals), ["k"], "t"
        ),
        expected,
    )


def test_peak_concurrency_handles_multi_day_spans_and_exclusive_ends(dice, either_plan):
    starts = [dice.randrange(-30, 60) for _ in range(150)]
    spans = [
        (
            dice.choice(["hot", "hot", None]),
            start,
            start + dice.choice([1, 1, 2, 5, 50]),
        )
        for start in starts
    ]
    hourly_concurrency = Counter(
        (key, hour) for key, start, end in spans for hour in range(start, end)
    )
    daily_peaks = Counter()
    for (key, hour), n in hourly_concurrency.items():
        daily_peaks |= {(key, date(1970, 1, 1) + timedelta(days=hour // 24)): n}
    rows = [
        (n, key, start * MICROS_PER_HOUR, end * MICROS_PER_HOUR)
        for n, (key, start, end) in enumerate(spans)
    ]
    spans_df = make_df(
        "n int, k string, start_us bigint, end_us bigint", rows + rows[:40]
    )
    assert_rows_equal(
        compute_peak_concurrency(spans_df, ["k"]),
        [(*key, n) for key, n in daily_peaks.items()],
    )


@pytest.mark.parametrize(
    "weights", [[1], [1, 2, 3, 10, -4], [-(2**31), 2**31 - 1, *range(600)]]
)
def test_priority_inversion_counts_match_pairwise_comparison(
    dice, either_plan, weights
):
    def random_timestamp():
        return make_timestamp(3600 * dice.randrange(30))

    attempts = [
        attempt(
            n,
            pool=dice.choice("aab"),
            priority_weight=weight,
            queued_at=random_timestamp(),
            start_ts=random_timestamp(),
        )
        for n, weight in enumerate((weights * 300)[:300])
    ]
    inversion_counts = Counter(
        (a["attempt_id"], a["pool"], a["priority_weight"])
        for a, b in product(attempts, attempts)
        if a["pool"] == b["pool"]
        and b["priority_weight"] > a["priority_weight"]
        and a["queued_at"] < b["start_ts"] < a["start_ts"]
    )
    dirty_df = make_df(
        "task_instances",
        [
            *attempts,
            *attempts[:50],
            attempt(-1, pool="a", start_ts=make_timestamp(100)),
        ],
    )
    assert_rows_equal(
        count_priority_inversions(dirty_df),
        [(*key, n) for key, n in inversion_counts.items()],
    )


def test_priority_inversion_partitions_are_sized_for_exploded_rows(small_tasks):
    attempts = [
        attempt(
            n,
            pool=str(n // 4),
            priority_weight=n % 4,
            queued_at=make_timestamp(),
            start_ts=make_timestamp(9 - n % 4),
        )
        for n in range(4000)
    ]
    partition_sizes = count_rows_per_partition(
        count_priority_inversions(make_df("task_instances", attempts))
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 300


def test_hot_key_is_split_into_more_range_partitions_than_cores(spark, small_tasks):
    def add_running_count(df, accumulate):
        return accumulate(df, ["k"], ["id"], n_before=running_sum(lit(1)))

    result_df = apply_running_aggregates(
        spark.range(40_000).selectExpr("id", "id DIV 40000 AS k"),
        ["k"],
        add_running_count,
    )
    partition_sizes = count_rows_per_partition(result_df.filter("n_before = id"))
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 6000


@pytest.mark.parametrize("descending", [False, True])
def test_top_by_priority_matches_full_sort_with_nulls_last(
    dice, either_plan, descending
):
    rows = [
        (n, dice.choice("aab"), dice.choice([None, 1, 2, 3])) for n in range(900)
    ] + [(-1, "c", None), (-2, "c", 5)]
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[2] is None,
            (row[2] or 0) * (-1 if descending else 1),
            row[0],
        ),
    )
    groups = [[row for row in sorted_rows if row[1] == pool] for pool in "abc"]
    top_df = top_by_priority(
        make_df("n int, pool string, w int", rows * 2),
        ["pool"],
        "w",
        3,
        ["n"],
        descending,
    )
    assert_rows_equal(
        top_df,
        [(*row, rank) for group in groups for rank, row in enumerate(group[:3], 1)],
    )


def test_find_outages_groups_consecutive_failed_polls(dice, either_plan):
    polls = [
        (
            dice.choice("aab"),
            make_timestamp(7200 * dice.randrange(60)),
            n,
            dice.random() < 0.2,
        )
        for n in range(200)
    ]
    expected = []
    for url, url_polls in groupby(sorted(polls), key=lambda poll: poll[0]):
        streaks = [
            list(streak) for _, streak in groupby(url_polls, key=lambda poll: poll[3])
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], None]):
            _, started_at, first_id, is_ok = streak[0]
            if not is_ok:
                recovered_at = next_streak[0][1] if next_streak else None
                expected.append(
                    (
                        first_id,
                        url,
                        started_at,
                        streak[-1][1],
                        len(streak),
                        recovered_at,
                    )
                )
    polls_df = make_df(
        "url string, polled_at timestamp_ntz, response_id bigint, ok boolean",
        polls + polls[:40],
    )
    assert_rows_equal(find_outages(polls_df, col("ok")), expected)


def test_audit_retries_checks_every_attempt_in_retry_loop(dice, either_plan):
    attempt_keys = sorted((dice.choice([1, 1, 2, 10**9]), n) for n in range(300))
    attempts = [
        attempt(
            n,
            state="up_for_retry",
            try_number=try_number,
            start_ts=make_timestamp(dice.randrange(900)),
            end_ts=make_timestamp(100),
        )
        for try_number, n in attempt_keys
    ]
    n_early_retries = sum(
        retry["start_ts"] < make_timestamp(100 + 300) for retry in attempts[1:]
    )
    duplicates = [attempt(-1, "tried once")] * 2 + attempts[:30]
    audit_df = audit_retries(
        make_df("task_instances", attempts + duplicates), make_df("dags")
    )
    assert_rows_equal(audit_df, [("d", day(1), "t", 300, True, n_early_retries, False)])
