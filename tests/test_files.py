"""Tests for object stores, transfers, file ingestion and HTTP fetching. Malformed files and responses are synthetic."""

import csv
import hashlib
import io
import json
import os
import random
import time
import urllib.error
import urllib.request
from collections import Counter
from email.message import Message
from pathlib import Path

import pytest

from sliceworks.plans.feeds import jobs as feed_jobs
from sliceworks.plans.landed.jobs import (
    csv_type_inference,
    landed_csv_load,
    landed_json_lines_load,
    text_file_lines,
    text_files_replace,
)
from sliceworks.sources.http import HttpResult, fetch_urls, web_client
from sliceworks.sources.inputs import read_input
from sliceworks.sources.landed import read_lines
from sliceworks.sources.objects import ObjectStore
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_df,
    write_inputs,
    writes,
)

FILES = {
    "plain.txt": b"text",
    "empty": b"",
    "_SUCCESS": b"1",
    "deep/.hidden/er/x": b"\x00\xff",
    "entrée +50%20/a:b*[1].gz": b"not compressed",
    "/leading": b"2",
    "../../outside": b"3",
    "~/trailing/": b"4",
}


def md5(content):
    return hashlib.md5(content).hexdigest()


def generate_random_csv_files():
    """Return a mapping of file name to (records, CSV bytes), using mixed quoting styles and line endings."""
    rng, files = random.Random(4), {}
    values = [
        "",
        "x",
        " y ",
        "a,b",
        'say "hi"',
        "two\r\nlines",
        "\n",
        "é\\",
        "7",
        " +8 ",
        "2.5",
        "2.",
        "9" * 12,
    ]
    for n in range(40):
        records = [["name", "location", "age"]] + [
            rng.choices(values, k=rng.choice([2, 3, 3, 4])) for _ in range(n)
        ]
        buffer = io.StringIO()
        for record in records:
            buffer.write(rng.choice(["", "", "\n", "\r\n"]))
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(
                buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
            ).writerow(record)
        content = buffer.getvalue().rstrip("\r\n") if n % 2 else buffer.getvalue()
        files[f"{rng.choice('_.a')}{n}.csv"] = records, content.encode()
    return files


@pytest.fixture
def csv_dir(tmp_path):
    files = {key: content for key, (_, content) in generate_random_csv_files().items()}
    ignored_files = {"empty.csv": b"", "upper.CSV": b"name,location,age\na,b,1\n"}
    return write_inputs(tmp_path / "data", stored_objects=writes(files | ignored_files))


def test_csv_load_is_idempotent_and_quarantines_invalid_records(spark, csv_dir, work):
    valid_rows, n_invalid = [], 0
    for key, (records, _) in generate_random_csv_files().items():
        for record in records[1:]:
            if len(record) == 3 and record[2] in ("", "7", " +8 "):
                valid_rows.append(
                    (
                        "b",
                        key,
                        record[0] or None,
                        record[1] or None,
                        int(record[2]) if record[2] else None,
                    )
                )
            else:
                n_invalid += 1
    for _ in range(2):
        assert_rows_equal(landed_csv_load(spark, csv_dir, work), valid_rows)
    assert spark.read.parquet(f"{work}/quarantine/load-*").count() == n_invalid


def test_incremental_load_ingests_only_new_files(spark, tmp_path, work):
    bucket = tmp_path / "store" / "b"
    bucket.mkdir(parents=True)
    for name in ("first", "second"):
        (bucket / f"{name}.csv").write_text(f"name,location,age\n{name},,1\n")
        (bucket / f"{name}.txt").write_text("not,a\ntrainee,file,1")
        loaded_df = landed_csv_load(
            spark, str(tmp_path), work, store_dir=str(bucket.parent)
        )
    assert_rows_equal(loaded_df.select("name"), [("first",), ("second",)])


def test_text_replace_preserves_other_bytes_and_source_files(spark, tmp_path, work):
    files = {"a/_x.txt": b"Age page age+5\r\n\xff", "empty.txt": b""}
    data_dir = write_inputs(
        tmp_path, stored_objects=writes({**files, "other.TXT": b"age"})
    )
    rewritten = b"Age page+5 age+5+5\r\n\xff"
    expected = [
        ("b", "a/_x.txt", 2, len(rewritten), md5(rewritten)),
        ("b", "empty.txt", 0, 0, md5(b"")),
    ]
    assert_rows_equal(text_files_replace(spark, data_dir, work), expected)
    assert Path(work, "rewritten/b/a.d/_x.txt").read_bytes() == rewritten
    assert Path(work, "store/b/a.d/_x.txt").read_bytes() == files["a/_x.txt"]


def test_csv_column_types_are_inferred_per_file(spark, csv_dir, work):
    integers = {"7", " +8 ", "9" * 12}
    type_precedence = [
        (set(), "empty"),
        (integers, "integer"),
        (integers | {"2.5"}, "decimal"),
    ]
    expected = []
    for key, (records, _) in generate_random_csv_files().items():
        for column_no, (name, *fields) in enumerate(
            zip(*(r for r in records if len(r) == 3)), 1
        ):
            values = [field for field in fields if field]
            inferred_type = next(
                (
                    type_name
                    for allowed, type_name in type_precedence
                    if set(values) <= allowed
                ),
                "text",
            )
            expected.append(("b", key, column_no, name, len(values), inferred_type))
    assert_rows_equal(csv_type_inference(spark, csv_dir), expected)
    ObjectStore.from_writes(read_input(spark, csv_dir, "stored_objects"), work)
    assert_rows_equal(csv_type_inference(spark, csv_dir, store_dir=work), expected)


def test_quotes_inside_unquoted_fields_are_literal(spark, tmp_path, work):
    content = b'name,location,age\na,5\'10",1\nb,"x\ny",2\nc,6\'2",3\n'
    loaded_df = landed_csv_load(
        spark, write_inputs(tmp_path, stored_objects=writes({"x.csv": content})), work
    )
    assert_rows_equal(
        loaded_df.select("location", "age"), [("5'10\"", 1), ("x\ny", 2), ("6'2\"", 3)]
    )


def test_invalid_json_lines_are_quarantined_without_affecting_valid_lines(
    spark, tmp_path, work
):
    content = (
        b'{"name":"a"}\r\n  \n{"name":"cut\n\n{"age":"7"}\n{"age":\r7}\n{"name":"a"}'
    )
    loaded_df = landed_json_lines_load(
        spark,
        write_inputs(tmp_path, stored_objects=writes({"_x.jsonl": content})),
        work,
    )
    assert_rows_equal(
        loaded_df.select("name", "age"), [("a", None), (None, 7), ("a", None)]
    )
    quarantined_df = spark.read.parquet(f"{work}/quarantine/load-0").select(
        "object_key", "record"
    )
    assert_rows_equal(
        quarantined_df, [("_x.jsonl", '{"name":"cut'), ("_x.jsonl", '{"age":"7"}')]
    )


def test_requests_are_retried_and_reading_results_does_not_refetch(tmp_path, work):
    call_log = tmp_path / "calls"

    def client(request, try_no, timeout):
        with call_log.open("a") as log:
            log.write(".")
        if request["url"] == "down":
            raise TimeoutError(f"after {timeout} s")
        return HttpResult(204, "fine") if try_no == 2 else HttpResult(503, "busy")

    requests_df = make_df("url string", [("flaky",), ("flaky",), ("down",)])
    results_df = fetch_urls(
        requests_df, work, client, retries=3, timeout=2, retry_delay=0, max_in_flight=2
    )
    assert_rows_equal(
        results_df,
        [("flaky", 2, 204, "fine", None)] * 2
        + [("down", 4, None, None, "TimeoutError: after 2 s")],
    )
    assert len(call_log.read_text()) == 2 + 2 + 4


def test_retry_delay_is_zero_only_when_replaying_recorded_responses(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(
        feed_jobs, "fetch_urls", lambda *_, retry_delay, **options: retry_delay
    )
    assert feed_jobs.fetch_urls_with_retries(spark, tiny_dir) == 0
    assert feed_jobs.fetch_urls_with_retries(spark, tiny_dir, client=web_client) > 0


def test_concurrent_requests_respect_limit_and_match_their_responses(work):
    def client(request, try_no, timeout):
        start_time = time.monotonic()
        time.sleep(0.2)
        return HttpResult(
            200, json.dumps([request["url"], os.getpid(), start_time, time.monotonic()])
        )

    results = fetch_urls(
        make_df("url string", zip(map(str, range(40)))), work, client, max_in_flight=12
    ).collect()
    calls = [json.loads(row.body) for row in results]
    assert [url for url, *_ in calls] == [row.url for row in results] and len(
        results
    ) == 40
    in_flight_counts = [
        Counter(pid for _, pid, start, end in calls if start <= now < end)
        for _, _, now, _ in calls
    ]
    assert max(counts.total() for counts in in_flight_counts) <= 12
    assert max(max(counts.values()) for counts in in_flight_counts) > 1


def test_web_client_returns_http_errors_and_rejects_non_http_urls(monkeypatch):
    def raise_not_found(url, timeout):
        raise urllib.error.HTTPError(
            url, 404, "Not Found", Message(), io.BytesIO("né".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert web_client({"url": "https://feed.invalid/"}, 1, 1.0) == HttpResult(404, "né")
    assert web_client({"url": "file:///notes"}, 1, 1.0) == HttpResult(
        error="not an http or https URL"
    )
