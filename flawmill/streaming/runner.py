"""Shared trigger, checkpoint and state store configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flawmill.sources.files import clean_path
from flawmill.sources.scratch import short_lived_scratch
from flawmill.sources.store import StoredTable

# Late data is never dropped (no watermark), so state grows with the result. RocksDB keeps it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Streaming query options. The query resumes from ``checkpoint``, a directory accessible to all executors.

    With a trigger ``interval`` such as ``"1 minute"`` it runs indefinitely; otherwise it stops once it has caught up.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = clean_path(self.checkpoint, "checkpoint")
        return df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )


def for_each_batch(
    df: DataFrame, batch_fn: Callable[[DataFrame], object], options: StreamOptions
) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch. It must be idempotent, as Spark may replay a batch after a failure."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            batch_fn(batch_df)

    return options.writer(df).outputMode("update").foreachBatch(process_batch).start()


def upsert_aggregates(
    aggregates: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into ``table``.

    Each micro-batch writes the full totals for its updated keys, so replays are idempotent.
    """
    conf = aggregates.sparkSession.conf
    missing_settings = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if conf.get(name, None) is None
    }
    try:
        # A query copies the session configuration when it starts, so these can be unset afterwards.
        for name, value in missing_settings.items():
            conf.set(name, value)
        return for_each_batch(aggregates, table.upsert, options)
    finally:
        for name in missing_settings:
            conf.unset(name)
