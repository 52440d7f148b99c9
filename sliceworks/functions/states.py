"""The states of task attempts and runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
RUNNING = "running"
UP_FOR_RETRY = "up_for_retry"

TERMINAL_STATES = (SUCCESS, FAILED, SKIPPED)
FAILURE_STATES = (FAILED, UP_FOR_RETRY)


def in_state(*states: str) -> Column:
    """Check whether the ``state`` column exactly matches one of ``states``. Null yields false."""
    return col("state").isNotNull() & col("state").isin(*states)
