"""HTTP response checks. A check returns false if the status or body it reads is null."""

from __future__ import annotations

from pyspark.sql import Column

from sliceworks.functions import ColumnOrName, as_column, is_true

SUCCESS_STATUSES = range(200, 300)


def is_success_status(status: ColumnOrName = "status") -> Column:
    """Check whether the status code is 2xx."""
    return is_true(as_column(status).between(SUCCESS_STATUSES[0], SUCCESS_STATUSES[-1]))


def response_check(
    substring: str = "rates",
    status: ColumnOrName = "status",
    body: ColumnOrName = "body",
) -> Column:
    """Check whether the response succeeded and its body contains ``substring``, even inside a word."""
    return is_success_status(status) & is_true(as_column(body).contains(substring))
