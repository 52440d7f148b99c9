"""Edge-case tests for column expressions. All malformed inputs are synthetic test data."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array
from pyspark.sql.types import StructType

from sliceworks.functions.ages import MIDDLE, OLD, YOUNG, age_band
from sliceworks.functions.json import decode_json
from sliceworks.functions.macros import ds_format, format_time
from sliceworks.functions.responses import response_check
from sliceworks.functions.text import parse_int, replace_text, split_lines
from sliceworks.functions.times import (
    days_ago,
    epoch_micros,
    from_epoch_micros,
    to_micros,
)
from sliceworks.functions.uris import basename_matches, split_object_uri
from sliceworks.operators.rates import RATE_DOCUMENT_SCHEMA
from sliceworks.sources.inputs import TRAINEE_RECORD_SCHEMA
from tests.support import (
    assert_column_maps,
    assert_rows_equal,
    make_timestamp,
    evaluate_column,
    make_df,
)


def test_parse_int_is_strict():
    valid = {" 20 ": 20, "+7": 7, "-0": 0, "0" * 30 + "12": 12, "-2147483648": -(2**31)}
    invalid = [
        "2147483648",
        "20.5",
        "20.",
        "1_0",
        "1e2",
        "",
        " ",
        "\t20",
        "20\n",
        "- 1",
        "٢٠",
        None,
    ]
    assert_column_maps(parse_int("v"), valid | dict.fromkeys(invalid))


def test_middle_age_band_bounds_are_inclusive():
    assert_column_maps(
        age_band("v"),
        {-1: YOUNG, 17: YOUNG, 18: MIDDLE, 60: MIDDLE, 61: OLD, None: None},
        "int",
    )


def test_replace_text_is_literal_and_single_pass():
    expected = {
        "id,age,Anchorage,Age": "id,age+5,Anchorage+5,Age",
        "age+5": "age+5+5",
        None: None,
    }
    assert_column_maps(replace_text("v", "age", "age+5"), expected)


def test_split_lines_splits_only_on_lf_crlf_or_cr():
    expected = {
        "": [],
        "\n": [""],
        "a\r\nb\rc\n\nd": ["a", "b", "c", "", "d"],
        "a b\x0c\n": ["a b\x0c"],
    }
    assert_column_maps(split_lines("v"), expected)


def test_response_check_requires_success_status_and_expected_substring():
    cases = [
        (200, "generates", True),
        (299, "rates", True),
        (200, "Rates", False),
        (300, "rates", False),
    ]
    cases += [(None, "rates", False), (200, None, False)]
    responses_df = make_df("status int, body string", cases)
    assert_rows_equal(responses_df.select("*", response_check()), cases)


def test_ds_format_parses_timestamps_strictly():
    valid = {
        "20240229T130559": "2024-02-29-13-05",
        "00010101T000000": "0001-01-01-00-00",
        "15821010T235959": "1582-10-10-23-59",
        "20240310T023000": "2024-03-10-02-30",
    }
    invalid = [
        "20230229T000000",
        "00000101T000000",
        "20240229T240000",
        "20240229T235960",
        "20240229t000000",
    ]
    invalid += [" 20240229T000000", "20240229T000000\n", "2024229T000000", "", None]
    assert_column_maps(
        ds_format("v", "%Y%m%dT%H%M%S", "%Y-%m-%d-%H-%M"),
        valid | dict.fromkeys(invalid),
    )


def test_format_patterns_allow_literal_text_and_omitted_fields():
    assert_column_maps(
        ds_format("v", "(%d.%m) 5%%", "'%Y' $1 %m%d"),
        {"(03.11) 5%": "'1900' $1 1103", "(03x11) 5%": None},
    )
    with pytest.raises(ValueError, match="%j"):
        format_time("v", "%j")


def test_epoch_micros_round_trips_before_and_after_epoch():
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        make_timestamp(9000.000001, on=10),
        datetime(9999, 12, 31, 1, 2, 3, 4),
    ]
    expected = [to_micros(timestamp - datetime(1970, 1, 1)) for timestamp in timestamps]
    assert evaluate_column(epoch_micros("v"), timestamps, "timestamp_ntz") == expected
    assert evaluate_column(from_epoch_micros("v"), expected, "bigint") == timestamps


def test_days_ago_truncates_to_midnight():
    assert_column_maps(
        days_ago(2, "v"),
        {make_timestamp(86399, on=2): make_timestamp(on=0)},
        "timestamp_ntz",
    )


def test_split_object_uri_does_not_decode_or_normalize():
    uri_parts = array(*split_object_uri("v").values())
    malformed = ["s3://b", "s3://b/", "s3:///k", "S3://b/k", " s3://b/k", None]
    expected = {
        "s3://my_b/a b/%20+": ["my_b", "a b/%20+"],
        "s3://b//k\n": ["b", "/k\n"],
    }
    assert_column_maps(uri_parts, expected | dict.fromkeys(malformed, [None, None]))


def test_basename_matches_applies_glob_to_last_path_segment():
    expected = {
        "a/b.csv": True,
        "a/.csv": True,
        "a.csv/b": False,
        "a.CSV": False,
        "acsv": False,
    }
    assert_column_maps(basename_matches("v", "*.csv"), expected)


def test_decode_json_enforces_schema_types():
    valid = {
        '{"name":" a\\n","age":-3,"other":[1,{}]}': (" a\n", None, -3),
        ' {"name":null} ': (None, None, None),
        '{"location":"","age":2147483647,"id":123456789012345678901}': (
            None,
            "",
            2147483647,
        ),
    }
    invalid = [
        '{"name":1}',
        '{"name":{}}',
        '{"age":"3"}',
        '{"age":3.0}',
        '{"age":1e2}',
        '{"age":2147483648}',
    ]
    invalid += [
        '{"age":true}',
        '{"age":03}',
        "{'name':'a'}",
        '{"name":"a"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    invalid += ["[{}]", "null", '"{}"', "", None]
    assert_column_maps(
        decode_json("v", StructType.fromDDL(TRAINEE_RECORD_SCHEMA)),
        valid | dict.fromkeys(invalid),
    )


def test_decode_json_validates_nested_types():
    schema = StructType.fromDDL(
        "flags array<boolean>, last struct<seen: timestamp_ntz>"
    )
    valid = {
        '{"flags":[true,null],"last":{"seen":"2024-03-01T00:00:05"}}': (
            [True, None],
            (make_timestamp(5),),
        )
    }
    invalid = [
        '{"flags":[1]}',
        '{"flags":true}',
        '{"last":[]}',
        '{"last":{"seen":"soon"}}',
        '{"last":{"seen":5}}',
    ]
    assert_column_maps(decode_json("v", schema), valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    "other", ["", ',"id":"12345678901234567"', ',"note":"1e9999999\\""']
)
def test_decode_json_preserves_decimal_precision_regardless_of_other_fields(other):
    numbers = {
        "9007199254740993e-4": (Decimal("900719925474.0993"),),
        "999999999999999999e-6": (Decimal("999999999999.999999"),),
        "1e-999999999": (Decimal(0),),
        "1e999999999": None,
    }
    documents = {
        f'{{"rate":{text}{other}}}': decoded for text, decoded in numbers.items()
    }
    assert_column_maps(
        decode_json("v", StructType.fromDDL("rate decimal(18,6)")), documents
    )


def test_rates_round_half_up_and_reject_overflow():
    def make_document(rate="1", base='"A"', rate_date='"2024-02-29"'):
        return f'{{"rates": {{"B": {rate}}},\n "base": {base}, "date": {rate_date}}}'

    rounded = {
        "0.1234565": "0.123457",
        "-5e-7": "-0.000001",
        "1.5E3": "1500",
        "999999999999.999999": None,
    }
    valid = {
        make_document(text): {"B": Decimal(rate or text)}
        for text, rate in rounded.items()
    }
    valid[make_document("null")] = {"B": None}
    invalid = [
        make_document(rate)
        for rate in (
            '"1.5"',
            "true",
            "[1]",
            "NaN",
            "1e12",
            "1e999",
            "999999999999.9999995",
        )
    ]
    invalid += [
        make_document(rate_date=text)
        for text in ('"2023-02-29"', '"2024-2-9"', '"0000-01-01"', "20240229", "null")
    ]
    invalid += [
        make_document(base="1"),
        make_document(base="null"),
        '{"base":"A","date":"2024-02-29","rates":[]}',
    ]
    assert_column_maps(
        decode_json("v", StructType.fromDDL(RATE_DOCUMENT_SCHEMA))["rates"],
        valid | dict.fromkeys(invalid),
    )
