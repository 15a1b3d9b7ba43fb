"""Write streams to the store with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runaudit.session import Stage, staging
from runaudit.sources.store import Store
from runaudit.sources.tables import Table

POLL_INTERVAL = timedelta(minutes=2)

BatchHandler = Callable[[DataFrame, Store, Stage], None]


def _start_query(
    writer: DataStreamWriter, store: Store, name: str, every: timedelta | None
) -> StreamingQuery:
    """Start the query, checkpointing under the store root so batch IDs stay in sync with the stored data."""
    writer = writer.option("checkpointLocation", f"{store.root}/_streams/{name}")
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    ).start()


def for_each_batch(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    every: timedelta | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch, a store scoped to that batch, and a staging function.

    A batch that Spark replays after a crash starts from the same state and skips already committed writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(store.spark) as stage:
            handler(batch_df, store.once(f"{name}-{batch_id}"), stage)

    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), store, name, every
    )


def upsert_aggregates(
    agg_df: DataFrame, store: Store, table: Table, every: timedelta | None
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation. Values are cumulative, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is off in a stateful stream's session, so it would write one file per state
        # partition. The union moves the batch into the store's session, which can optimize file sizes.
        store.upsert(
            table,
            table.empty(store.spark).unionByName(batch_df, allowMissingColumns=True),
        )

    return _start_query(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        store,
        table.name,
        every,
    )
