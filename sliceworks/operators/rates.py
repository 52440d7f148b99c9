"""Exchange-rate document parsing, quote extraction and feed outage detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    sequence,
    struct,
    when,
)

from sliceworks.operators.columns import with_parsed_json
from sliceworks.operators.running import (
    Accumulator,
    running_min,
    apply_running_aggregates,
)
from sliceworks.parallel import repartition_evenly

RATE_DOCUMENT_SCHEMA = "base string NOT NULL, date date NOT NULL, rates map<string, decimal(18,6)> NOT NULL"
QUOTE_SCHEMA = """
    url string, base string, currency string, rate decimal(18,6), rate_date date,
    polled_at timestamp_ntz, response_id bigint"""

SERIES_KEY = ["url", "base", "currency"]
POLL_ORDER = ["polled_at", "response_id"]


def parse_rate_documents(responses: DataFrame) -> DataFrame:
    """Parse each ``body`` into a ``document`` column, which is null unless the body is a valid rate document."""
    return with_parsed_json(repartition_evenly(responses), "body", RATE_DOCUMENT_SCHEMA)


def explode_rates(parsed_responses: DataFrame) -> DataFrame:
    """Explode each response's ``document`` into one quote per non-null rate."""
    rates = parsed_responses.select(
        "url",
        "document.base",
        explode("document.rates").alias("currency", "rate"),
        col("document.date").alias("rate_date"),
        *POLL_ORDER,
    )
    return rates.filter(col("rate").isNotNull())


def forward_fill_daily(quotes: DataFrame) -> DataFrame:
    """Forward-fill each quote to every ``day`` before the next quote in its series.

    The input must have one quote per series and date, so the window partition size is bounded by the number of days.
    """
    next_rate_date = lead("rate_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
    )
    date_ranges = quotes.withColumn(
        "last_day", coalesce(date_sub(next_rate_date, 1), "rate_date")
    )
    day = explode(sequence("rate_date", "last_day")).alias("day")
    return date_ranges.select(
        *SERIES_KEY, day, "rate", col("rate_date").alias("quoted_on")
    )


def find_outages(responses: DataFrame, is_healthy: Column) -> DataFrame:
    """Return one row per outage: a maximal sequence of consecutive polls of a ``url`` where ``is_healthy`` is false.

    Failed polls are grouped into outages by their next healthy poll (gaps and islands).
    """
    poll_key = struct(*POLL_ORDER)
    next_healthy_poll = running_min(when(col("passes"), poll_key))

    def aggregate_outages(polls: DataFrame, accumulate: Accumulator) -> DataFrame:
        return (
            accumulate(
                polls.distinct(),
                ["url"],
                POLL_ORDER,
                backwards=True,
                recovery=next_healthy_poll,
            )
            .filter(~col("passes"))
            .groupBy("url", "recovery")
            .agg(
                F.min(poll_key).alias("first"),
                F.max("polled_at").alias("last_failed_at"),
                count("*").alias("n"),
            )
        )

    return apply_running_aggregates(
        responses.select("url", *POLL_ORDER, is_healthy.alias("passes")),
        ["url"],
        aggregate_outages,
    ).select(
        col("first.response_id").alias("first_response_id"),
        "url",
        col("first.polled_at").alias("started_at"),
        "last_failed_at",
        col("n").alias("n_failed_polls"),
        col("recovery.polled_at").alias("recovered_at"),
    )
