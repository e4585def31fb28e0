"""Shared helpers for checkpointed streaming jobs with idempotent writes."""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.storage import join_path, staging

# Late revisions are always accepted, so state grows with the number of keys. RocksDB keeps it off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a ``read`` function that returns its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``write_batch``.

    On restart, Spark resumes from the checkpoint in ``folder`` and may replay the last batch, so
    ``write_batch`` must be idempotent. Without a trigger ``interval`` such as ``'1 minute'``, the query
    processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _apply_state_store_defaults(stream.sparkSession):
        return writer.option(
            "checkpointLocation", join_path(folder, "checkpoint")
        ).start()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so that a query can copy them at startup."""
    with _STREAM_START_LOCK, ExitStack() as cleanup:
        for key, value in STATE_STORE_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                cleanup.callback(spark.conf.unset, key)
        yield


def start_upserts(
    aggregated_stream: DataFrame,
    folder: str,
    upsert: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Run :func:`start_stream` on an aggregation, staging updated rows before passing them to ``upsert``.

    Staging ensures the state is updated only once, however often ``upsert`` reads the rows. It also lets
    joins in ``upsert`` use adaptive query execution (AQE), which Spark disables in stateful streams.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staging(aggregated_stream.sparkSession) as stage:
            if not (staged_df := stage(batch_df)).isEmpty():
                upsert(staged_df)

    return start_stream(aggregated_stream, folder, write_batch, interval)
