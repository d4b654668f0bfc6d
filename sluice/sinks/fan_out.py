"""Send every batch to every sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sluice.operators.filters import accepted

Sink = Callable[[DataFrame, int], None]


def deliver(sink: Sink, batch: DataFrame, batch_id: int, attempts: int) -> None:
    """Give a batch to one sink, again if it refuses, and raise its last error if it keeps refusing."""
    for left in reversed(range(attempts)):
        try:
            return sink(batch, batch_id)
        except Exception:
            if not left:
                raise


def fan_out(batch: DataFrame, batch_id: int, sinks: Sequence[Sink], attempts: int = 3) -> None:
    """Write the accepted records of one batch to each sink in turn.

    A sink that refuses the batch gets it again; the others do not. The stream
    saves its position only after all have taken it, so after a stop a batch may
    come again under its old number, and a sink should then replace what it has.

    The batch is computed once and cached for all sinks; every sink gets all
    accepted rows (two sinks of one type never split the data), and no sink
    ever sees a rejected row. Use as a ``foreachBatch`` handler.
    """
    ok = accepted(batch) if "_error" in batch.columns else batch
    ok = ok.persist()
    try:
        for sink in sinks:
            deliver(sink, ok, batch_id, attempts)
    finally:
        ok.unpersist()


def fan_out_handler(sinks: Sequence[Sink]) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: fan_out(batch, batch_id, sinks)
