"""Fetch the URLs in a DataFrame with retries, using a pluggable HTTP client."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from sliceworks.functions.responses import SUCCESS_STATUSES
from sliceworks.parallel import get_default_parallelism
from sliceworks.sources.per_row import flat_map_rows
from sliceworks.workspace import store


class HttpResult(NamedTuple):
    """The result of one request attempt. ``status`` is None if no response was received."""

    status: int | None = None
    body: str | None = None
    error: str | None = None


HttpClient = Callable[[Mapping[str, Any], int, float], HttpResult]
"""Executes a request, given its row, the 1-based attempt number, and the timeout in seconds."""


def web_client(request: Mapping[str, Any], try_no: int, timeout: float) -> HttpResult:
    """An :data:`HttpClient` that sends a GET request to the row's ``url`` over HTTP or HTTPS."""
    if not request["url"].lower().startswith(("http://", "https://")):
        return HttpResult(error="not an http or https URL")
    try:
        response = urllib.request.urlopen(request["url"], timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return HttpResult(
            response.status, response.read().decode(charset, errors="replace")
        )


def replay_client(
    request: Mapping[str, Any], try_no: int, timeout: float
) -> HttpResult:
    """An offline :data:`HttpClient` that replays the row's ``recorded`` responses in order."""
    recorded_responses = request["recorded"] or []
    if try_no > len(recorded_responses):
        return HttpResult(error="no answer")
    return HttpResult(
        *(recorded_responses[try_no - 1][name] for name in HttpResult._fields)
    )


def fetch_urls(
    requests_df: DataFrame,
    output_path: str,
    client: HttpClient = web_client,
    *,
    retries: int = 5,
    timeout: float = 30.0,
    retry_delay: float = 1.0,
    max_in_flight: int = 64,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Execute each request, adding ``tries`` and the last response's ``status``, ``body`` and ``error``.

    Unsuccessful requests are retried up to ``retries`` times. Errors are recorded in the output and never fail
    the job. ``max_in_flight`` caps concurrent requests across the cluster; to run more than one per core, each task
    calls the client from multiple threads. Results are written to ``output_path``, without the ``drop`` columns,
    so reading them does not repeat the requests.
    """
    columns = requests_df.columns

    def fetch_with_retries(*values: Any) -> Iterator[tuple]:
        request = dict(zip(columns, values))
        for try_no in range(1, retries + 2):
            try:
                result = client(request, try_no, timeout)
            except Exception as exc:
                result = HttpResult(error=f"{type(exc).__name__}: {exc}")
            if result.status in SUCCESS_STATUSES or try_no > retries:
                yield try_no, *result
                return
            time.sleep(retry_delay)

    result_schema = "tries int, status int, body string, error string"
    n_tasks = min(get_default_parallelism(requests_df.sparkSession), max_in_flight)
    responses_df = flat_map_rows(
        requests_df.repartition(n_tasks),
        fetch_with_retries,
        columns,
        result_schema,
        drop,
        max_in_flight // n_tasks,
    )
    return store(responses_df, output_path)
