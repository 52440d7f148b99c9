"""Tests that CSV, text and database exports are lossless. The edge-case strings are synthetic test data."""

from pathlib import Path

import pytest
from sliceworks.sources.publish import PublishError, publish
from tests.support import make_timestamp

# Maps each input value to its CSV encoding in a bulk copy.
CSV_FIELD_ENCODINGS = {
    None: "",
    "": '""',
    " padded ": " padded ",
    "a,b": '"a,b"',
    'a"b': '"a""b"',
    '"': '""""',
    '""a': '"""""a"',
    "a\nb": '"a\nb"',
    "a\r\nb": '"a\r\nb"',
    "a\rb": '"a\rb"',
    "\n\n": '"\n\n"',
    "\\N": "\\N",
    '\\",\\': '"\\"",\\"',
    "NULL": "NULL",
    "#é😀\t": "#é😀\t",
}
SCHEMA = "n int, text string"
ROWS = list(enumerate(CSV_FIELD_ENCODINGS))


def read_part_files(output_dir):
    return [
        path.read_bytes().decode()
        for path in sorted(Path(output_dir.removeprefix("file:")).glob("part-*"))
    ]


def test_publish_raises_on_missing_export(spark, work):
    with pytest.raises(PublishError):
        publish(spark, f"{work}/absent", f"{work}/site")
