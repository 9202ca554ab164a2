"""Write a stream to a store with exactly-once semantics.

Spark replays a micro-batch after a failure, and sources can redeliver events. The batch id and its
event ids are therefore committed atomically with the table changes, and batches or events that the
store has already processed are skipped.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cinetill.functions.events import EVENT_ORDER
from cinetill.plans.lineage import materialize, temporary_results
from cinetill.sources.cart_index import stage_with_index
from cinetill.sources.changes import Append, Change
from cinetill.sources.store import Snapshot, open_store
from cinetill.streaming.state import buffer_until_watermark, drop_processed_events


@dataclass(frozen=True)
class StoreStream:
    """A stream of ``rows`` and the ``step`` that converts each micro-batch into store changes.

    ``drop_redelivered`` deduplicates events before the step, however late a duplicate arrives. With
    a ``delay``, events are buffered in the ``<name>_held`` table until the watermark passes them, so
    they reach the step in order unless their lateness exceeds the delay. A ``stateful`` stream emits
    its aggregates in update mode. ``prepare`` is applied to the store before the first batch of a
    run, and ``finish`` is applied to every version before it is published.
    """

    name: str
    rows: DataFrame
    step: Callable[[DataFrame, Snapshot], dict[str, Change]]
    drop_redelivered: bool = False
    delay: timedelta | None = None
    stateful: bool = False
    prepare: Callable[[Snapshot], Snapshot] = lambda store: store
    finish: Callable[[Snapshot], Snapshot] = lambda store: store

    def start(self, store: Snapshot, **trigger) -> StreamingQuery:
        """Start or resume the stream; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        initial_version = store.version

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal store
            if batch_id > store.progress.get(self.name, -1):
                prepared_store = (
                    self.prepare(store) if store.version == initial_version else store
                )
                store = self._apply(batch_df, batch_id, prepared_store)
            elif self.stateful:
                # The batch is already committed, but Spark must rerun it to update its state store.
                batch_df.write.format("noop").mode("overwrite").save()

        writer = self.rows.writeStream.foreachBatch(process_batch)
        writer = writer.outputMode("update" if self.stateful else "append")
        writer = writer.option(
            "checkpointLocation", f"{store.root}/streams/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, store: Snapshot, keep_buffered: bool = False) -> Snapshot:
        """Process all available data, stop, and return the store's latest snapshot.

        Buffered events are flushed at the end unless ``keep_buffered`` is set.
        """
        self.start(store, availableNow=True).awaitTermination()
        latest = open_store(store.spark, store.root)
        if self.name in latest.progress:
            if (
                keep_buffered
                or self._buffer not in latest
                or latest[self._buffer].isEmpty()
            ):
                return latest
            store = latest
        # An empty batch flushes the buffer or, if no file has arrived yet, creates the tables.
        empty_df = store.spark.createDataFrame([], self.rows.schema)
        batch_id = store.progress.get(self.name, -1)
        return replace(self, delay=None)._apply(empty_df, batch_id, self.prepare(store))

    @property
    def _buffer(self) -> str:
        return f"{self.name}_held"

    def _apply(self, batch_df: DataFrame, batch_id: int, store: Snapshot) -> Snapshot:
        processed_table, changes = f"{self.name}_seen", {}
        with temporary_results(store.spark):
            # Materialize to read the source once and plan the step with the actual batch size.
            df = materialize(
                batch_df.distinct() if self.drop_redelivered else batch_df, store.spark
            )
            if self.delay or self._buffer in store:
                df, changes[self._buffer] = buffer_until_watermark(
                    store, self._buffer, df, self.delay
                )
            if processed_table in store:
                df = materialize(drop_processed_events(df, store[processed_table]))
            changes |= self.step(df, store)
            if self.drop_redelivered:
                changes[processed_table] = Append(df.select(*EVENT_ORDER))
            return self.finish(stage_with_index(store, changes)).publish(
                {}, **{self.name: batch_id}
            )


def read_stream(
    shop: Snapshot, name: str, files_per_batch: int = 0, all_versions: bool = False
) -> DataFrame:
    """Read a table as a stream with its declared schema, including files added later.

    Rows updated in place are emitted once per version, so a table with such updates can only be
    read if the caller sets ``all_versions``.
    """
    table = shop.tables[name]
    if table.patches and not all_versions:
        raise ValueError(
            f"Rows of {name} were changed in place, so it cannot be read as a stream."
        )
    # Use a glob so that the path can match a single file as well as a directory.
    basenames = ",".join(map(posixpath.basename, [*table.folders, *table.patches]))
    reader = shop.spark.readStream.format(table.format).schema(shop[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(f"{posixpath.dirname(table.folders[0])}/{{{basenames}}}")
