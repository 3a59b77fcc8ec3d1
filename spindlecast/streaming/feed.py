"""Apply streaming micro-batches to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spindlecast.errors import SpindlecastError
from spindlecast.sources.store import Draft, TableStore

# Processes one micro-batch and writes the results to the store's pending commit.
BatchStep = Callable[[Draft, DataFrame], object]


def apply_batch(
    step: BatchStep, store: TableStore, batch_df: DataFrame, batch_id: int
) -> None:
    """Commit a micro-batch's writes atomically with its ID, so that a batch replayed after a restart is skipped."""
    with store.update() as draft:
        last_batch_id = draft.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise SpindlecastError(
                f"{store.folder} is ahead of its stream's checkpoint, so new rows would be skipped"
            )
        if batch_id > last_batch_id:
            step(draft, batch_df)
            draft.notes["batch_id"] = batch_id


def start_stream(
    df: DataFrame, step: BatchStep, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query triggered every `interval` (e.g. '10 minutes'), or with `availableNow` if omitted."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(
            lambda batch_df, batch_id: apply_batch(step, store, batch_df, batch_id)
        )
        .option("checkpointLocation", f"{store.folder}/stream")
        .trigger(**trigger)
        .start()
    )


def process_available_batches(
    df: DataFrame, step: BatchStep, store: TableStore
) -> None:
    """Process all data that has arrived since the last checkpoint, blocking until done."""
    start_stream(df, step, store).awaitTermination()
