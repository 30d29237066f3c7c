"""Structured Streaming helpers for processing new files in a directory in micro-batches."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from classmill.schemas import TABLE_SCHEMAS

logger = logging.getLogger(__name__)

# By default Spark skips a new file that is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class StreamConfig:
    """Source, sink and trigger settings for a streaming job. The checkpoint is stored in ``<output_uri>/_checkpoint``.

    With an ``interval`` such as '1 minute' the job keeps running; otherwise it processes the available data and stops.
    """

    spark: SparkSession
    input_uri: str
    output_uri: str
    interval: str | None = None
    max_batch_bytes: int = 256 * 2**30

    @property
    def progress_uri(self) -> str:
        return f"{self.output_uri}/_checkpoint"

    def reader(self) -> DataStreamReader:
        """Return a stream reader that processes each new file once, regardless of its age."""
        return self.spark.readStream.options(
            maxFileAge=_UNLIMITED_FILE_AGE, maxBytesPerTrigger=self.max_batch_bytes
        )

    def rows(self, table: str) -> DataFrame:
        """Read incoming Parquet files as a stream, using the table's schema from ``TABLE_SCHEMAS``."""
        return self.reader().schema(TABLE_SCHEMAS[table]).parquet(self.input_uri)

    def start(
        self,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` with each micro-batch and its id. Failed batches are replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.progress_uri
        )
        return writer.foreachBatch(batch_fn).trigger(**trigger).start()

    def repeat_beside(
        self, query: StreamingQuery, action: Callable[[], object]
    ) -> None:
        """Call ``action`` in a background thread once per interval while the query is active, even if it is idle."""
        if not self.interval:
            return
        trigger = self.spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            self.interval
        )
        interval_seconds = max(trigger.intervalMs() / 1000, 1)

        def run_periodically() -> None:
            time.sleep(interval_seconds)
            while query.isActive:
                try:
                    action()
                except (Py4JError, PySparkException, OSError):
                    logger.exception(
                        "A step beside the stream from %s failed and will be retried",
                        self.input_uri,
                    )
                time.sleep(interval_seconds)

        Thread(target=run_periodically, daemon=True).start()
