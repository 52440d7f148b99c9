"""Produce and consume keyed JSON messages on topics, and apply them as change data capture (CDC) events."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from sliceworks import folders
from sliceworks.operators.columns import with_parsed_json
from sliceworks.parallel import repartition_evenly
from sliceworks.sources.slices import partition_by_hash
from sliceworks.sources.tables import create_table
from sliceworks.streaming.sinks import KEY_BUCKETS, validating_sink, parquet_sink


class Topic(Protocol):
    """A topic of messages with a binary ``key`` and ``value``."""

    def producer(
        self, messages_df: DataFrame, checkpoint_path: str
    ) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""

    def consumer(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all messages in the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, with exactly-once delivery."""

    path: str

    def producer(
        self, messages_df: DataFrame, checkpoint_path: str
    ) -> DataStreamWriter:
        return parquet_sink(messages_df, self.path, checkpoint_path)

    def consumer(self, spark: SparkSession) -> DataFrame:
        folders.make_dirs(spark, self.path)
        return spark.readStream.schema("key binary, value binary").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Delivery is at-least-once: a restart may publish duplicates."""

    servers: str
    name: str

    def producer(
        self, messages_df: DataFrame, checkpoint_path: str
    ) -> DataStreamWriter:
        writer = messages_df.writeStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return writer.options(topic=self.name, checkpointLocation=checkpoint_path)

    def consumer(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return (
            reader.options(subscribe=self.name, startingOffsets="earliest")
            .load()
            .select("key", "value")
        )


def encode_messages(df: DataFrame, key_column: str) -> DataFrame:
    """Serialize each row as a message, with the key column as a string and all other columns as a JSON object."""
    value = to_json(struct(*(name for name in df.columns if name != key_column)))
    return df.select(
        col(key_column).cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def decode_messages(messages_df: DataFrame, schema: str) -> DataFrame:
    """Return ``message_key``, ``payload`` and the parsed ``document``, which is null unless it matches ``schema``."""
    payloads_df = messages_df.select(
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )
    return _decode_payloads(payloads_df, schema)


def _decode_payloads(messages_df: DataFrame, schema: str) -> DataFrame:
    """Parse JSON payloads, repartitioning first because a topic keeps all messages of a hot key in one partition."""
    return with_parsed_json(repartition_evenly(messages_df), "payload", schema)


class CdcTable:
    """A table maintained from a CDC stream: a payload upserts its key's row, and a null payload deletes it.

    Messages have ``message_key``, ``payload``, ``sent_at`` and ``message_id``, and are ordered by the last two.
    Deletes are stored as tombstones, so an older message that arrives out of order cannot restore a deleted key.
    Messages without a key or with a payload that does not conform to ``schema`` are quarantined. The table has
    ``n_buckets`` hash buckets, and each micro-batch is merged only into those that contain its keys.
    """

    def __init__(
        self,
        messages_df: DataFrame,
        base_path: str,
        schema: str,
        n_buckets: int = KEY_BUCKETS,
    ):
        table_schema = f"message_key string, message_id bigint, sent_at timestamp_ntz, deleted boolean, {schema}"
        key = ["message_key"]
        self._rows = create_table(
            messages_df.sparkSession,
            f"{base_path}/rows",
            table_schema,
            key,
            partition_by_hash(key, n_buckets),
        )
        is_valid = expr(
            "message_key IS NOT NULL AND (payload IS NULL OR document IS NOT NULL)"
        )
        self.writer = validating_sink(
            _decode_payloads(messages_df, schema), base_path, is_valid, self._take_in
        )

    def scan(self) -> DataFrame:
        """Return the current row and its source ``message_id`` for each key, excluding tombstones."""
        return self._rows.scan().filter(~col("deleted")).drop("sent_at", "deleted")

    def _take_in(self, messages_df: DataFrame, batch_id: int) -> None:
        is_deleted = col("payload").isNull().alias("deleted")
        changes_df = messages_df.select(
            "message_key", "message_id", "sent_at", is_deleted, "document.*"
        )
        self._rows.merge_latest(changes_df, ["sent_at", "message_id"])
