"""Start streaming queries with checkpoints stored beside their output, so they resume after a restart."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from decklens.sources.table_folder import Transaction, TableFolder

CHECKPOINTS = "_streams"


def start(
    writer: DataStreamWriter,
    output: TableFolder,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, without one, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", output.files.path(f"{CHECKPOINTS}/{name}"))
        .start()
    )


def foreach_batch_idempotent(
    stream_df: DataFrame,
    output: TableFolder,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch's changes atomically with its batch id, so that replayed batches are skipped.

    Batch ids restart at 0 if the checkpoint is lost. The query then fails rather than skip or duplicate rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            output.files.read_text(f"{CHECKPOINTS}/{name}/metadata")
        )["id"]
        with output.change() as txn:
            progress = txn.notes.setdefault("streams", {}).setdefault(
                name, {"id": stream_id, "batch": -1}
            )
            if progress["id"] != stream_id:
                raise RuntimeError(
                    f"{output.files.root} was written by a stream whose checkpoint is gone"
                )
            if batch_id > progress["batch"]:
                process_batch(txn, batch_df)
                progress["batch"] = batch_id

    return start(
        stream_df.writeStream.foreachBatch(write_batch), output, name, interval
    )
