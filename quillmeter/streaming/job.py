"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quillmeter.session import get_shuffle_partitions, tuned


class StreamingJob(ABC):
    """A streaming query that maintains a result table in a directory."""

    # Every state store partition is committed on every micro-batch, so jobs with little state
    # set a small value here to override the session's shuffle partition count.
    state_partitions: int | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for `stream`, without a checkpoint location or trigger."""

    def start(
        self, stream: DataFrame, checkpoint: str, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume from `checkpoint`, with an optional trigger such as `processingTime`."""
        spark = stream.sparkSession
        writer = self._writer(stream).option("checkpointLocation", checkpoint)
        num_partitions = self.state_partitions or get_shuffle_partitions(spark)
        with tuned(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, checkpoint: str) -> None:
        """Process all data that has arrived since the last run with `checkpoint`, then stop."""
        query = self.start(stream, checkpoint, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
