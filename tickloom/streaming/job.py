"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.scratch import scratch_scope


class LiveJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays an interrupted batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a ``trigger`` such as ``processingTime="1 minute"``. By default, run as fast as possible."""
        writer = stream.writeStream.foreachBatch(self._process_and_tidy)
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.root}/checkpoint"
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all data available in ``stream`` since the last checkpoint, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)
