"""Start streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cratehouse.sources.store import TableStore


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to ``write_batch`` and checkpoints in the store.

    With a trigger interval such as ``"1 minute"`` the query keeps running; otherwise it stops once caught up.
    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{store.folder}/progress/{name}"
    ).start()
