"""Shared source, checkpoint and trigger handling for the streaming jobs.

Sales can arrive months late and must still be counted, so no job sets a watermark. No job uses Spark's state
store either: each merges micro-batches into its output tables with regular batch queries that split skewed keys.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.session import setting
from tillcast.sources.inputs import SCHEMAS
from tillcast.sources.storage import join_path
from tillcast.sources.upsert_table import UpsertTable

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox_dir`` using the schema of the raw table ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_dir)


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables in ``output_dir``.

    The checkpoint is stored in the same directory, and every write is tied to a batch ID. A job restarted
    on that directory therefore resumes where it stopped, with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output of all completed micro-batches."""

    def path(self, name: str) -> str:
        """Return the path of the named table under ``output_dir``."""
        return join_path(self.output_dir, name)

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "5 minutes"); if omitted, process available data and stop.

        ``partitions`` overrides the session's number of shuffle partitions for this stream.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
        )
        session = stream_df.sparkSession
        with setting(
            session,
            PARTITIONS_SETTING,
            str(partitions or session.conf.get(PARTITIONS_SETTING)),
        ):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the job's output."""
        self.start(stream_df, partitions=partitions).awaitTermination()
        return self.read()


class UpsertJob(StreamJob):
    """Base class for streaming jobs that upsert each micro-batch into their tables.

    Set ``cleans_up`` to delete superseded directories written by this job after every micro-batch.
    """

    cleans_up = False

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the raw rows of one micro-batch. Must be idempotent when a batch is replayed."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._receive)

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        if self.cleans_up:
            for table in vars(self).values():
                if isinstance(table, UpsertTable):
                    table.clean_up()
