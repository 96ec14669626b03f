"""Base class for streaming jobs, providing a store, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowgate.sources.scratch import scratch_scope
from rowgate.sources.store import Store
from rowgate.sources.tables import SCHEMAS

_RETAINED_VERSIONS = 20


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to a store in a single commit.

    On restart, Spark replays the in-flight batch. Each commit records its batch ID, so a batch that
    was already committed is not applied again. All progress is stored under ``output_dir``, so a
    new instance using the same directory resumes where the previous one stopped. Small parts are
    compacted and old versions expired as the job runs to limit metadata growth.
    """

    table: ClassVar[str]
    """Name of the input table that defines the stream's schema."""
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.store = Store(spark, output_dir)

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the streaming DataFrame."""

    @abstractmethod
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Commit one transformed micro-batch under ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its latest commit."""

    def watch(self, landing_dir: str) -> DataFrame:
        """Read Parquet files under ``landing_dir`` recursively as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.parquet(landing_dir, recursiveFileLookup=True)

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a streaming DataFrame, such as one returned by :meth:`watch`.

        Given a trigger ``interval`` such as ``1 minute``, the query runs until stopped. Otherwise,
        it processes all available data and terminates.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.transform(df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_once)
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _write_once(self, df: DataFrame, batch_id: int) -> None:
        if self.store.has_batch(batch_id):
            # Force evaluation: Spark commits its state for this batch only if the rows are computed.
            df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.write(df, batch_id)
        self.store.discard_own_versions(_RETAINED_VERSIONS)
