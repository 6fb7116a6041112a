"""Start streaming queries that write their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterworks.session import settings_in_force

_ADAPTIVE = "spark.sql.adaptive.enabled"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, trigger interval and state store for a streaming query.

    Without an ``interval`` such as ``"15 minutes"``, the query processes all available input and then stops. Per-key
    state grows with history, so by default it is stored on disk in RocksDB rather than on the heap.
    """

    checkpoint_folder: str
    interval: str | None = None
    state_store: str = ROCKSDB

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        aqe_enabled = stream.sparkSession.conf.get(_ADAPTIVE)

        def write_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution (AQE) in a stateful stream's own session. The batch is already
            # planned by now, and the writes need AQE to split skewed joins and to size their files.
            with settings_in_force(batch.sparkSession, {_ADAPTIVE: aqe_enabled}):
                write_batch(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint_folder
        )
        with settings_in_force(stream.sparkSession, {_STATE_STORE: self.state_store}):
            return writer.trigger(**trigger).foreachBatch(write_batch_with_aqe).start()
