"""Tests for constraints, routing, macros, lookups, templates and user-supplied code."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import coalesce, col, inline, lit, year

from sliceworks.functions.ages import AGE_BANDS, age_band
from sliceworks.functions.text import parse_int
from sliceworks.operators.callables import apply_callable, branch_callable, run_sql
from sliceworks.operators.columns import date_macros, interval_bounds, add_constant
from sliceworks.operators.constraints import check_primary_key, check_types
from sliceworks.operators.latest import get_latest_records
from sliceworks.operators.routing import (
    union_branches,
    route_rows,
    split_by_time,
    filter_weekdays,
)
from sliceworks.operators.templates import render_commands
from sliceworks.operators.values import lookup_variables, pull_values
from sliceworks.plans.branching.jobs import INVALID, choose_age_branch
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    day,
    evaluate_column,
    make_df,
    task,
)


def test_varchar_counts_code_points_and_truncates_only_trailing_spaces():
    df = make_df("v string", [("😀😀😀",), ("abcd",), ("ab    ",), ("abc\t",), (None,)])
    checked_df = check_types(df, "v varchar(3)").select(
        "v", "fits", "violations.bad_value"
    )
    valid_rows = [("😀😀😀", True, []), ("ab ", True, []), (None, True, [])]
    assert_rows_equal(
        checked_df, [*valid_rows, (None, False, ["abcd"]), (None, False, ["abc\t"])]
    )


def test_check_types_reports_reason_for_each_invalid_value():
    df = make_df("a string, b string, c string", [("20.5", "2147483648", "soon")])
    assert_rows_equal(
        check_types(df, "a int, b int, c date").select(inline("violations")),
        [
            ("a", "not_integer", "20.5"),
            ("b", "out_of_range", "2147483648"),
            ("c", "bad_cast", "soon"),
        ],
    )


def test_check_primary_key_reports_first_applicable_violation():
    expected = [(None, "null_key")] * 2 + [("both", "repeated_in_batch")] * 2
    expected += [("old", "already_stored"), ("OLD", None), ("", None)]
    assert_rows_equal(
        check_primary_key(
            make_df("k string", expected),
            make_df("k string", [("old",), ("both",)]),
            ["k"],
        ),
        expected,
    )


def test_get_latest_records_preserves_nulls_in_latest_row():
    df = make_df(
        "v string, k string, n int",
        [("old", "a", 1), (None, "a", 2), (None, "a", 2), ("only", None, 1)],
    )
    assert_rows_equal(
        get_latest_records(df, ["k"], ["n"]), [(None, "a", 2), ("only", None, 1)]
    )


def test_add_constant_widens_type_to_avoid_overflow():
    ages_df = make_df("age int", [(24,), (2**31 - 1,), (None,)])
    assert_rows_equal(add_constant(ages_df, "age"), [(29,), (2**31 + 4,), (None,)])


def test_route_rows_uses_first_matching_rule():
    expected = [(9, "large"), (2, "some"), (0, "rest"), (None, "rest")]
    assert_rows_equal(
        route_rows(
            make_df("n int", expected),
            [("large", "n > 5"), ("some", col("n") > 0)],
            "rest",
        ),
        expected,
    )


def test_union_branches_keeps_duplicates_and_fills_missing_columns():
    branches = {
        "x": make_df("a int", [(1,), (1,)]),
        "y": make_df("b string", [("b",)]),
        "z": make_df("a int"),
    }
    assert_rows_equal(
        union_branches(branches), [("x", 1, None), ("x", 1, None), ("y", None, "b")]
    )


def test_filter_weekdays_drops_weekends():
    assert_rows_equal(
        filter_weekdays(
            make_df("dt date", [(day(n),) for n in range(1, 5)] + [(None,)])
        ),
        [(day(1),), (day(4),)],
    )


def test_split_by_time_assigns_each_row_to_one_batch():
    df = make_df(
        "t timestamp_ntz",
        [(make_timestamp(-1),), (make_timestamp(),), (make_timestamp(on=2),), (None,)],
    )
    assert [
        batch_df.count() for batch_df in split_by_time(df, "t", [day(1), day(2)])
    ] == [1, 1, 2]


def test_date_macros_and_interval_bounds_in_session_time_zone_dst_gap():
    dst_gap_ts = make_timestamp(9000.9, on=10)
    result_df = interval_bounds(
        date_macros(make_df("t timestamp_ntz", [(dst_gap_ts,)]), "t"), "t"
    )
    assert result_df.drop("t").first().asDict() == {
        "execution_date": dst_gap_ts,
        "ds": "2024-03-10",
        "ds_nodash": "20240310",
        "ts": "2024-03-10T02:30:00+00:00",
        "ts_nodash": "20240310T023000",
        "data_interval_start": make_timestamp(on=10),
        "data_interval_end": make_timestamp(on=11),
        "prev_ds": "2024-03-09",
        "next_ds": "2024-03-11",
    }


def test_lookup_variables_uses_default_only_for_unknown_keys():
    variables_df = make_df("global_variables", [("a", "1"), ("blank", None)])
    expected = [
        ("a", True, "1"),
        ("A", False, "unset"),
        ("blank", True, None),
        (None, False, "unset"),
    ]
    assert_rows_equal(
        lookup_variables(
            make_df("variable_key string", expected), variables_df, default="unset"
        ),
        expected,
    )


def test_pull_values_returns_latest_push_per_run_even_if_null():
    pushes = [
        (1, "d", day(1), "a", "k", "first", make_timestamp(5)),
        (2, "d", day(1), "b", "k", None, make_timestamp(5)),
    ]
    pushes += [
        (3, "d", day(1), "a", "k", "older", make_timestamp(1)),
        (4, "d", day(2), "a", "K", "other key", make_timestamp(9)),
    ]
    expected = [("d", day(1), 2, None), ("d", day(2), None, None)]
    assert_rows_equal(
        pull_values(
            make_df("dag_id string, dt date", expected),
            make_df("passed_values", pushes),
            "k",
        ),
        expected,
    )


def test_placeholders_are_substituted_literally_and_non_recursively():
    expected_by_template = {
        "{{ds}} {{  ts }} {{ts_nodash}}": (
            "2024-03-01 2024-03-01T00:00:00+00:00 20240301T000000",
            0,
        ),
        "{{{ prev_ds }}}{{ next_ds }}/{{ dag.dag_id }} 100%s": (
            "{2024-02-29}2024-03-02/d 100%s",
            0,
        ),
        "{{ var.value.a.b }}": (r"$1 \ %d {{ ds }}", 0),
        "{{ DS }}{{ DS }} {{ var.value.blank }} {{ a b }}": (
            "{{ DS }}{{ DS }} {{ var.value.blank }} {{ a b }}",
            3,
        ),
        "{{ year }}": ("2024", 0),
        "": ("", 0),
    }
    rendered_df = render_commands(
        make_df(
            "dag_tasks",
            [task(template, command=template) for template in expected_by_template]
            + [task("without command")],
        ),
        make_df("dag_id string, dt date", [("d", day(1)), ("d", day(1)), ("d", None)]),
        make_df("global_variables", [("a.b", r"$1 \ %d {{ ds }}"), ("blank", None)]),
        more_macros={"year": year("dt")},
    )
    assert_rows_equal(
        rendered_df,
        [
            ("d", day(1), template, *result)
            for template, result in expected_by_template.items()
        ],
    )


def test_apply_callable_passes_args_and_context_and_preserves_integer_precision():
    def add_amount(pdf, amount, *, ds):
        return pdf.assign(n=pdf["n"] + amount, ds=ds)

    result_df = apply_callable(
        make_df("n bigint", [(2**60,), (None,)]),
        add_amount,
        "ds string, n bigint",
        [1],
        {"ds": "today"},
    )
    assert_rows_equal(result_df, [("today", 2**60 + 1), ("today", None)])


@pytest.mark.parametrize("output", [{"other": [1]}, {"n": ["1"]}, {"n": [1.5]}])
def test_apply_callable_raises_on_schema_mismatch(output):
    with pytest.raises(PythonException, match="declared"):
        apply_callable(
            make_df("n int", [(1,)]), lambda pdf: pd.DataFrame(output), "n int"
        ).collect()


def test_undeclared_branch_raises_error_with_branch_name():
    with pytest.raises(
        PythonException, match="'stray' is not one of the declared branches"
    ):
        branch_callable(
            make_df("v string", [("left",), ("stray",)]), lambda v: v, ["v"], ["left"]
        ).collect()


def test_choose_age_branch_matches_age_band_expression():
    raw_ages = [
        "17",
        " +18 ",
        "60",
        "61",
        "-2147483648",
        "2147483648",
        "9" * 400,
        "20.5",
        "20\n",
        "٢٠",
        "",
        None,
    ]
    branched_df = branch_callable(
        make_df("v string", zip(raw_ages)),
        choose_age_branch,
        ["v"],
        [*AGE_BANDS, INVALID],
    )
    assert_rows_equal(
        branched_df,
        zip(
            raw_ages,
            evaluate_column(coalesce(age_band(parse_int("v")), lit(INVALID)), raw_ages),
        ),
    )


def test_run_sql_prevents_injection_and_rejects_unbound_parameters(spark):
    injection_payload = "x' OR '1'='1"
    statement = "SELECT v FROM IDENTIFIER(:table) WHERE v = :v"
    tables = {"words": make_df("v string", [("x",), (injection_payload,)])}
    assert_rows_equal(
        run_sql(spark, statement, {"table": "words", "v": injection_payload}, tables),
        [(injection_payload,)],
    )
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, statement, {"table": "words"}, tables)
