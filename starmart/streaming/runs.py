"""Running a stream over what has arrived, without waiting for ever."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter

#: Seconds without a finished batch after which a stream counts as dead.
STALLED = 3600.0


def run_available(writer: DataStreamWriter, stalled: float = STALLED) -> None:
    """Run the stream until everything that has arrived is processed.

    An error of the stream is raised.  A stream that finishes no batch for
    ``stalled`` seconds is stopped, and a ``TimeoutError`` says so.
    """
    query = writer.trigger(availableNow=True).start()
    batch, since = None, time.monotonic()
    while not query.awaitTermination(1):
        progress = query.lastProgress
        if progress and progress["batchId"] != batch:
            batch, since = progress["batchId"], time.monotonic()
        elif time.monotonic() - since > stalled:
            query.stop()
            raise TimeoutError(f"the stream finished no batch for {stalled:.0f} s")
    if query.exception() is not None:
        raise query.exception()
