"""Tests for stored tables: constraints, partition-level updates, loads, routing and URI handoffs."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from sliceworks import folders
from sliceworks.operators.constraints import ConstraintViolation
from sliceworks.operators.values import DATA_URI
from sliceworks.plans.values.jobs import write_with_metrics
from sliceworks.sources.backfill import backfill
from sliceworks.sources.handoff import (
    write_and_push_uri,
    push_values,
    read_from_pushed_uri,
    create_value_table,
)
from sliceworks.sources.loads import LoadTable
from sliceworks.sources.routes import write_routes
from sliceworks.sources.slices import (
    PartitionedFolder,
    partition_by_day,
    partition_by_month,
)
from sliceworks.sources.tables import create_table
from sliceworks.workspace import ScratchScope, materialize, store
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    day,
    make_df,
    get_physical_plan,
    write_inputs,
)

SCHEMA = "dt date, k string, v varchar(3)"
ROWS = [(day(1), "a", "1"), (day(1), "b", None), (day(2), "a", "2"), (day(3), "a", "3")]


def rows(*values):
    return make_df("dt date, k string, v string", values)


def list_partition_files(table, dt):
    return {path.name for path in Path(table.path, f"dt={dt}").iterdir()}


@pytest.fixture
def table(spark, work):
    table = create_table(spark, work, SCHEMA, ["dt", "k"], partition_by_day())
    table.append(rows(*ROWS))
    return table


def test_create_existing_table_preserves_rows_and_validates_definition(
    spark, table, tmp_path
):
    assert_rows_equal(
        create_table(spark, table.path, SCHEMA, ["dt", "k"], partition_by_day()).scan(),
        ROWS,
    )
    with pytest.raises(ValueError, match="is defined as"):
        create_table(spark, table.path, SCHEMA, ["dt"], partition_by_day())
    with pytest.raises(FileExistsError):
        create_table(spark, str(tmp_path), SCHEMA)


def test_insert_writes_nothing_on_constraint_violation(table):
    valid_row = (day(9), "z", "ok")
    for invalid_row in [
        (day(1), "a", "x"),
        (None, "a", "x"),
        valid_row,
        (day(9), "y", "long"),
    ]:
        with pytest.raises(ConstraintViolation):
            table.insert_rows(rows(valid_row, invalid_row))
    table.insert_rows(rows(valid_row))
    assert_rows_equal(table.scan(), [*ROWS, valid_row])


def test_upsert_is_idempotent_and_leaves_other_partitions_untouched(table):
    files_before = list_partition_files(table, day(2))
    incoming_rows = [(day(1), "a", "new"), (day(4), "a", None)]
    for _ in range(2):
        table.upsert_by_key(rows(*incoming_rows))
        assert_rows_equal(table.scan(), ROWS[1:] + incoming_rows)
    assert list_partition_files(table, day(2)) == files_before


def test_merge_latest_does_not_replace_newer_rows(table):
    table.merge_latest(
        rows((day(2), "a", "1"), (day(3), "a", "4"), (day(3), "a", "5")), ["v"]
    )
    assert_rows_equal(table.scan(), [*ROWS[:3], (day(3), "a", "5")])


def test_merge_latest_handles_keys_above_broadcast_threshold(table, monkeypatch):
    monkeypatch.setattr("sliceworks.sources.tables.MAX_BROADCAST_BYTES", 0)
    incoming_rows = [(day(1), "a", "9"), (day(2), "b", "0")]
    table.merge_latest(rows(*incoming_rows, (day(3), "a", "0")), ["v"])
    assert_rows_equal(table.scan(), ROWS[1:] + incoming_rows)


def test_delete_where_keeps_rows_with_null_predicate_and_clears_fully_matched_partitions(
    table,
):
    files_before = list_partition_files(table, day(3))
    for _ in range(2):
        table.delete_where(col("v") < "3")
        assert_rows_equal(table.scan(), [ROWS[1], ROWS[3]])
    assert list_partition_files(table, day(3)) == files_before


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 1000], ids=["shuffled", "broadcast"]
)
def test_delete_matching_keeps_null_keys_and_deletes_from_null_partition(
    spark, work, max_broadcast_bytes
):
    table = create_table(spark, work, SCHEMA, slicing=partition_by_month())
    retained_rows = [ROWS[1], ROWS[1], (day(0), None, "x")]
    table.append(rows(*retained_rows, ROWS[0], (None, "a", "x")))
    table.delete_matching(
        make_df("k string", [("a",), ("a",), (None,)]), max_broadcast_bytes
    )
    assert_rows_equal(table.scan(), retained_rows)


@pytest.mark.parametrize("reopened", [True, False], ids=["reopened", "changed_again"])
def test_recovers_without_data_loss_from_crash_after_clearing_partitions(
    spark, table, monkeypatch, reopened
):
    original_empty = PartitionedFolder.empty
    new_row = (day(1), "a", "new")

    def empty_then_crash(folder, partitions):
        original_empty(folder, partitions)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedFolder, "empty", empty_then_crash)
        table.upsert_by_key(rows(new_row))
    assert_rows_equal(table.scan(), ROWS[2:])
    if reopened:
        table = create_table(spark, table.path, SCHEMA, ["dt", "k"], partition_by_day())
    else:
        table.upsert_by_key(rows(new_row))
    assert_rows_equal(table.scan(), [new_row, *ROWS[1:]])


def test_recovers_without_data_loss_or_duplicates_from_crash_while_moving_staged_files(
    table, monkeypatch
):
    original_move = folders.move_files
    incoming_rows = [(day(1), "a", "new"), (day(2), "a", "new"), (day(3), "b", "new")]

    def move_or_crash(spark, source, destination, pattern):
        if destination.endswith(str(day(2))):
            raise SimulatedCrash
        original_move(spark, source, destination, pattern)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "move_files", move_or_crash)
        table.upsert_by_key(rows(*incoming_rows))
    table.recover()
    assert_rows_equal(table.scan(), [*incoming_rows, ROWS[1], ROWS[3]])


def test_upsert_rewrites_partition_only_if_existing_row_changes(table):
    files_before = {
        day_num: list_partition_files(table, day(day_num)) for day_num in (1, 2)
    }
    table.upsert_by_key(rows(*ROWS[:2], (day(2), "b", "new")))
    assert (
        list_partition_files(table, day(1)) == files_before[1]
        and list_partition_files(table, day(2)) > files_before[2]
    )


def test_clearing_many_partitions_runs_no_more_jobs_than_clearing_one(spark, table):
    def clear_and_count_jobs(days):
        job_group = f"emptying {len(days)}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        table.overwrite_slices(rows(), days)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    extra_days = [day(day_num) for day_num in range(4, 24)]
    table.append(rows(*((dt, "a", "x") for dt in extra_days)))
    assert (
        0 < clear_and_count_jobs(extra_days[1:]) <= clear_and_count_jobs(extra_days[:1])
    )
    assert_rows_equal(spark.read.parquet(table.path).select(*table.columns), ROWS)


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with ScratchScope(spark) as scratch:
        first_file, second_file = (
            Path(scratch.table(rows(*ROWS)).inputFiles()[0].removeprefix("file://"))
            for _ in range(2)
        )
        assert first_file.exists() and second_file.exists()
    assert not first_file.parent.exists() and not second_file.parent.exists()


def test_append_ignores_leftover_task_output_from_killed_job(table):
    new_row = (day(4), "a", "4")
    rows(new_row).drop("dt").write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000/dt={day(4)}"
    )
    table.insert_missing(rows(new_row, ROWS[0]))
    assert_rows_equal(table.scan(), [*ROWS, new_row])


def test_backfill_overwrites_exactly_the_requested_date_range(table):
    source_df = rows((day(1), "outside", "x"), (day(2), "inside", "x"))
    backfill(table, source_df, lambda df: df, day(2), day(3))
    assert_rows_equal(table.scan(), [*ROWS[:2], (day(2), "inside", "x")])


def test_overwrite_rejects_rows_outside_target_partitions(table):
    with pytest.raises(PySparkException, match="outside the slices"):
        table.overwrite_slices(rows((day(1), "a", "x"), (day(2), "a", "x")), [day(1)])
    assert_rows_equal(table.scan(), ROWS)


def test_date_filter_prunes_partitions(table):
    assert re.search(
        r"PartitionFilters: \[.*2024-03-02",
        get_physical_plan(table.scan().filter(col("dt") == day(2))),
    )


def test_completed_load_is_skipped_and_ids_stay_sequential(spark, work):
    load_table = LoadTable(spark, work, "id bigint, k string")
    for load_no, keys in [(0, "ba"), (1, ""), (0, "xyz"), (2, "a")]:
        load_table.append_with_serial(load_no, make_df("k string", zip(keys)), ["k"])
    assert_rows_equal(load_table.scan(), [(1, "a"), (2, "b"), (3, "a")])


def test_write_routes_produces_output_for_every_route_including_empty_ones(work):
    routes = write_routes(
        make_df("n int, route string", [(1, "a/b"), (2, "07")]),
        work,
        "route",
        ["a/b", "07", "idle"],
    )
    assert {name: route_df.collect() for name, route_df in routes.items()} == {
        "a/b": [(1,)],
        "07": [(2,)],
        "idle": [],
    }


def test_handoff_reads_from_latest_pushed_uri(spark, work):
    value_table = create_value_table(spark, f"{work}/values")
    with pytest.raises(LookupError, match=DATA_URI):
        read_from_pushed_uri(value_table.scan())
    push_values(value_table, {DATA_URI: f"{work}/gone"})
    with pytest.raises(FileNotFoundError, match="gone"):
        read_from_pushed_uri(value_table.scan())
    write_and_push_uri(rows(*ROWS), f"{work}/result", value_table)
    assert_rows_equal(read_from_pushed_uri(value_table.scan()), ROWS)


def test_write_with_metrics_handles_empty_input(spark, tmp_path):
    expected = dict.fromkeys(["n_rows", "n_failed", "n_null_state"], "0")
    expected |= dict.fromkeys(["max_try", "min_dt", "max_dt"])
    assert_rows_equal(
        write_with_metrics(spark, write_inputs(tmp_path)), expected.items()
    )


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_store_does_not_overwrite_unrelated_files(tmp_path, target):
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        store(rows(), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(rows(*ROWS))
    assert materialized_df.inputFiles() and all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
