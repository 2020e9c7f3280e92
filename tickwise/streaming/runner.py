"""Starting and waiting for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """``availableNow`` drains what is there and stops; otherwise run every ``interval``."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handle`` with every micro-batch and its number; the checkpoint tells where to go on."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def await_all(running: Sequence[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait until every query has stopped; when one fails, stop the rest and raise.

    Drained (``availableNow``) queries stop on their own; continuous ones run
    until one of them fails or is stopped.  Only these queries are watched,
    so other queries of the session (and their past failures) do not matter.
    """
    pending = list(running)
    while pending:
        for query in list(pending):
            try:
                stopped = query.awaitTermination(poll_seconds)
            except Exception as failure:
                _stop(pending)
                raise RuntimeError(
                    f"streaming query {query.name or query.id} failed: {failure}"
                ) from failure
            if stopped or not query.isActive:
                pending.remove(query)


def _stop(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()
