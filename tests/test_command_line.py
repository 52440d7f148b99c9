"""Tests for the command-line interface that lists and runs jobs."""

import pytest

from sliceworks import __main__ as command_line
from sliceworks.plans.schedules.jobs import ledger_catchup
from sliceworks.plans.streams.jobs import stream_daily_window
from tests.support import make_timestamp, day


def test_parameter_types_are_inferred_from_defaults():
    args = ["work_dir=2024", "cuts=2024-03-01,2024-03-02", "lateness_hours=6"]
    expected = {"work_dir": "2024", "cuts": [day(1), day(2)], "lateness_hours": 6}
    assert command_line.parse_job_parameters(stream_daily_window, args) == expected
    assert command_line.parse_job_parameters(
        ledger_catchup, ["as_of=2024-03-01T00:00:05"]
    ) == {"as_of": make_timestamp(5)}
    with pytest.raises(ValueError, match="no parameter 'colour'"):
        command_line.parse_job_parameters(ledger_catchup, ["colour=red"])
