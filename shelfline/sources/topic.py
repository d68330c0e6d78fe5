"""Topics for publishing unkeyed messages from a binary column named ``value``."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.running import with_row_number
from shelfline.sources.folders import exists
from shelfline.sources.tables import empty_table


class Topic(Protocol):
    """A sink for published messages."""

    def send(self, messages: DataFrame, batch_column: str | None = None) -> None:
        """Append messages. ``batch_column`` identifies batches that may be resent on a retry."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``client_options`` are passed to the Kafka client, for example ``security.protocol``.
    """

    bootstrap_servers: str
    name: str
    client_options: dict[str, str] = field(default_factory=dict, repr=False)

    def connection(self) -> dict[str, str]:
        """Return the connection options shared by Spark's Kafka reader and writer."""
        settings = {"bootstrap.servers": self.bootstrap_servers, **self.client_options}
        return {f"kafka.{key}": value for key, value in settings.items()}

    def send(self, messages: DataFrame, batch_column: str | None = None) -> None:
        """Append messages. The broker cannot roll back a batch, so a retry produces duplicates."""
        writer = messages.select("value").write.format("kafka")
        writer.options(**self.connection(), topic=self.name).save()

    def consume(
        self, spark: SparkSession, max_offsets_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the topic from the earliest offsets, using the ``feed_messages`` table schema."""
        reader = spark.readStream.format("kafka").options(
            **self.connection(), subscribe=self.name, startingOffsets="earliest"
        )
        if max_offsets_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("received_at"),
            F.col("value").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of JSON Lines files, for use without a broker."""

    root: str
    name: str

    @property
    def path(self) -> str:
        """The directory where messages are stored."""
        return f"{self.root}/{self.name}"

    def send(self, messages: DataFrame, batch_column: str | None = None) -> None:
        """Append messages. With ``batch_column``, a resent batch overwrites its earlier copy."""
        line = F.col("value").cast("string")
        if batch_column is None:
            messages.select(line).write.mode("append").text(self.path)
        else:
            writer = messages.select(line, batch_column).write.partitionBy(batch_column)
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
                self.path
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        if not exists(spark, self.path):
            return empty_table(spark, "value binary")
        return spark.read.text(self.path).select(F.col("value").cast("binary"))

    def read_in_order(self, spark: SparkSession, batch_column: str) -> DataFrame:
        """Read batched messages with their batch number and 1-based row number (``place``)."""
        if not exists(spark, self.path):
            return empty_table(
                spark, f"value binary, {batch_column} bigint, place bigint"
            )
        lines = spark.read.schema(f"value string, {batch_column} bigint").text(
            self.path
        )
        sort_key = F.struct(
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        messages = lines.select(
            F.col("value").cast("binary"), batch_column, sort_key.alias("origin")
        )
        return with_row_number(messages, [], [batch_column, "origin"]).drop("origin")
