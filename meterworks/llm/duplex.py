"""A ``mapInArrow`` wrapper that avoids deadlock when a function's output is about as large as its input.

A Python worker receives input and sends results over one TCP connection, and does not read while it writes. If the
kernel drops a segment because the worker's receive buffer is full, the connection can stall in both directions until
the worker reads again. A worker blocked on a large write never does, so its task hangs indefinitely.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from threading import Event, Thread

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def reading_on(
    function: Callable[[Batches], Batches], batches: Batches, patience: float = 0.5
) -> Batches:
    """Yield from ``function(batches)``, prefetching an input batch when a write blocks for over ``patience`` seconds.

    The timeout doubles with each buffered batch, so a consumer that is merely slow causes only a few to accumulate.
    """
    prefetched, errors = deque(), []

    def iter_input_batches() -> Batches:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            yield batch

    def prefetch_until(sent: Event) -> None:
        try:
            while (
                not sent.wait(patience * 2 ** len(prefetched))
                and (batch := next(batches, None)) is not None
            ):
                prefetched.append(batch)
        except Exception as error:
            errors.append(error)

    for result in function(iter_input_batches()):
        sent = Event()
        prefetch_thread = Thread(target=prefetch_until, args=[sent], daemon=True)
        prefetch_thread.start()
        try:
            yield result
        finally:
            sent.set()
        prefetch_thread.join()
        if errors:
            raise errors[0]


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``df.mapInArrow(function, schema)``, prefetching input while the worker is blocked on a write."""
    return df.mapInArrow(partial(reading_on, function), schema)
