"""Message topics backed by Kafka or by a Parquet directory.

Both are read as (message_id, broker_time, value) rows and accept rows with a `value` column, so every job
runs on either. The application only needs `value`, so it can also read from plain log files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, StructType

from footfall.files import Folder, unique_name
from footfall.model import COUNT, TIME, schema

MESSAGE_SCHEMA = schema(message_id=COUNT, broker_time=TIME, value=BinaryType())

_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options`, such as `maxOffsetsPerTrigger`, are passed to Spark's Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offsets, or resume from the consuming query's checkpoint."""
        return self._load(spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the broker still retains."""
        return self._load(spark.read)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes unkeyed messages with at-least-once delivery."""
        return self._connect(messages.select("value").writeStream, topic=self.name)

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of unkeyed messages with at-least-once delivery."""
        self._connect(messages.select("value").write, topic=self.name).save()

    def _connect(self, builder, **options: str):
        merged_options = {
            "kafka.bootstrap.servers": self.servers,
            **options,
            **self.options,
        }
        return builder.format("kafka").options(**merged_options)

    def _load(self, reader) -> DataFrame:
        records = self._connect(
            reader, subscribe=self.name, startingOffsets="earliest"
        ).load()
        message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col(
            "offset"
        )
        return records.select(
            message_id.alias("message_id"),
            col("timestamp").alias("broker_time"),
            "value",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. `options`, such as `maxBytesPerTrigger`, are passed to the stream reader."""

    path: str
    schema: StructType = field(default_factory=lambda: MESSAGE_SCHEMA)
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all files. Pending files form a single micro-batch unless `options` limit the batch size."""
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup="true", **self.options
        )
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        is_file = Folder(spark, self.path).is_file()
        return reader.parquet(
            re.sub(r"[^/]+$", r"{\g<0>}", self.path) if is_file else self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends exactly once. Its query must be the directory's only writer."""
        return messages.writeStream.format("parquet").option("path", self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages via a hidden staging directory, so a running stream never reads a partial file."""
        folder = Folder(messages.sparkSession, self.path)
        name = unique_name("messages")
        if folder.has_stream_log:
            raise ValueError(
                f"{self.path} belongs to a streaming query; readers would miss other files"
            )
        messages.write.parquet(folder / f"_{name}")
        folder.move(f"_{name}", name)


@dataclass(frozen=True)
class LogFolder:
    """A directory of JSON Lines files, optionally compressed. Files must be added atomically."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.text(self.path, recursiveFileLookup=True)


Topic = KafkaTopic | FolderTopic
Source = Topic | LogFolder
