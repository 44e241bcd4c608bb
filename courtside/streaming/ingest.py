"""Catch-up ingest: landed game-finder and box-score files as streams.

Each feed's landing location is read with the file stream source, oldest
files first; every micro-batch (one or more newly landed files) is
decoded once, reduced to its latest row per key and merged into the staged
table of a :class:`~courtside.plans.store.TableStore`. Progress lives in
a checkpoint folder per feed under the store, so a stopped or failed run
resumes with the files it had not finished, however many runs were
missed. The merge keeps the later arrival of every key and the existing
row on a replay, so a re-run micro-batch changes nothing, and
corrections of any age are accepted: nothing is dropped for lateness.
Rejected documents go to the store's quarantine list.

Streams run with ``availableNow``: each run takes everything landed so
far, in as many micro-batches as ``max_files_per_trigger`` asks, and
stops.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from courtside.plans import merging
from courtside.plans.store import TableStore
from courtside.sources import feeds

# Staged table fed by each streamed feed.
STREAMED = {"scoreboard_feed": "stg_games", "boxscore_feed": "stg_player_box"}


@dataclass
class IngestRun:
    """What one catch-up run did: rejected documents per feed, and batches merged."""

    rejected: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        return any(n > 0 for n in self.rejected.values())


def merge_documents(store: TableStore, table: str, docs: DataFrame) -> int:
    """Decode a batch of documents and merge it into ``table`` and the quarantine list.

    Returns the number of documents rejected in the batch.
    """
    return merging.load(store, {table: docs})[0]


def catch_up(spark: SparkSession, landing: dict[str, str], store: TableStore,
             max_files_per_trigger: int | None = None) -> IngestRun:
    """Stream every feed in ``landing`` (feed name -> landing path) into the store.

    Feeds are taken one after the other, so the store has one writer.
    """
    run = IngestRun()
    for feed, path in landing.items():
        table = STREAMED[feed]
        run.rejected[feed] = 0
        run.batches[feed] = 0

        def each_batch(batch: DataFrame, batch_id: int, feed=feed, table=table) -> None:
            run.rejected[feed] += merge_documents(store, table, batch)
            run.batches[feed] += 1

        query = (feeds.stream_feed(spark, path, feed, max_files_per_trigger)
                      .writeStream
                      .queryName(f"catch_up_{feed}")
                      .option("checkpointLocation", f"{store.root}/_checkpoints/{feed}")
                      .foreachBatch(each_batch)
                      .trigger(availableNow=True)
                      .start())
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"catch-up of {feed} failed: {query.exception()}")
    return run
