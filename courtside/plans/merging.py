"""Merging of newly landed documents into the staging store.

Only what an increment changes is written: rows that are newer than the
stored version of their key decide which seasons are rewritten, and the
folders of all others stay. A replayed increment has no newer row and
writes nothing. The first increment of a table has nothing to merge with
and is written once, straight into the table's seasons.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import schemas, session
from courtside.operators import staging
from courtside.plans.store import BY_SEASON, Parts, TableStore

#: Documents that are looked up by a list of their ids.
FEW = 1000

#: The part of a first load that keeps its rejected documents; it is not published.
REJECTED = "rejected"


def latest(rows: DataFrame, table: str) -> DataFrame:
    """The last version of each key, stamped with the time of loading."""
    return staging.keep_latest(rows, schemas.STAGING_KEYS[table]).withColumn("ingested_at", F.current_timestamp())


def decoded(table: str, docs: DataFrame) -> staging.Candidates:
    """Documents decoded and stored once, without lines that others among them replace.

    Game-finder documents keep these, as they tell the dates of a document.
    """
    found = staging.CANDIDATES[table][1](docs)
    return (found if table == "stg_games" else found.latest(schemas.STAGING_KEYS[table])).stored()


def first_parts(store: TableStore, table: str, docs: DataFrame) -> tuple[Parts, DataFrame]:
    """Documents decoded into the parts of a table that the store has none of, and those rejected."""
    found = staging.CANDIDATES[table][1](docs).latest(schemas.STAGING_KEYS[table])
    part = F.when(F.col("_reason").isNotNull(), REJECTED).otherwise(store.part(table))
    parts = store.deal(table, found.tagged.withColumn("part", part))
    folder = parts.pop(REJECTED, None)
    spark, schema = store.spark, found.tagged.schema
    rejected = spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)
    return parts, staging.Candidates(rejected, found.feed).rejects


def load(store: TableStore, docs: dict[str, DataFrame]) -> tuple[int, dict[str, DataFrame]]:
    """Decode documents, given by the staged table they are for, and merge them into the store.

    Returns the number of rejected documents, and these for each table.
    """
    increments, rejects, dates = {}, {}, None
    for table, landed in docs.items():
        if table in BY_SEASON and table != "stg_games" and not store.manifest().get(table):
            increments[table], rejects[table] = first_parts(store, table, landed)
            continue
        found = decoded(table, landed)
        increments[table], rejects[table] = found.rows, found.rejects
        if table == "stg_games":
            dates = document_dates(landed, found)
    return merge_into(store, increments, list(rejects.values()), dates), rejects


def _parts(rows: DataFrame, table: str) -> list[str]:
    """The parts of a table that rows belong to; there are as many as seasons at most."""
    return [r["part"] for r in rows.select(TableStore.part(table).alias("part")).distinct().collect()]


def changed_parts(store: TableStore, table: str, incoming: DataFrame) -> DataFrame | None:
    """The new content of every part of a staged table that ``incoming`` changes; None where it changes nothing.

    ``incoming`` holds one row per key and is read several times.
    """
    stored = store.read(table, _parts(incoming, table))
    if stored is None:  # nothing to merge with, and no key comes twice
        return None if incoming.isEmpty() else incoming
    key = schemas.STAGING_KEYS[table]
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in key], F.struct(*schemas.ARRIVAL).alias("_arrival"))
    same = reduce(lambda a, b: a & b, [incoming[c].eqNullSafe(known[f"_{c}"]) for c in key])
    news = incoming.join(known, same & (known["_arrival"] >= F.struct(*[incoming[c] for c in schemas.ARRIVAL])), "left_anti")
    parts = _parts(news, table)
    if not parts:
        return None
    return staging.merge_staged(store.read(table, parts), incoming.where(TableStore.part(table).isin(parts)), table)


def asked_date(request: str = "request") -> Column:
    """The date that a game-finder document was fetched for."""
    return F.regexp_extract(request, r"\d{4}-\d{2}-\d{2}", 0).try_cast("date")


def document_dates(docs: DataFrame, games: staging.Candidates) -> DataFrame:
    """Which dates each game-finder document has rows of or was asked for: ``feed_id``, ``game_date``."""
    listed = games.rows.select(F.col("src_feed_id").alias("feed_id"), "game_date")
    return docs.select("feed_id", asked_date().alias("game_date")).unionByName(listed).distinct()


def documents_of(store: TableStore, docs: DataFrame, day: dt.date) -> DataFrame:
    """The documents that may hold games of a day: those that staging knows to, and those it has not seen.

    Where they are few, their ids become a filter that the Parquet scan uses.
    """
    known = store.read("document_dates")
    if known is None:
        return docs
    unseen = docs.select("feed_id").join(known, "feed_id", "left_anti")
    wanted = session.stored(known.where(F.col("game_date") == F.lit(day)).select("feed_id").unionByName(unseen).distinct(), "documents")
    ids = [r["feed_id"] for r in wanted.limit(FEW + 1).collect()]
    return docs.where(F.col("feed_id").isin(ids)) if len(ids) <= FEW else docs.join(wanted, "feed_id", "left_semi")


def _increment(store: TableStore, table: str, rows: DataFrame | Parts) -> DataFrame | Parts | None:
    """What to publish of a staged table after an increment; None where nothing changes."""
    if isinstance(rows, dict):
        return rows or None
    last = rows if "ingested_at" in rows.columns else latest(rows, table)
    if table in BY_SEASON and not store.manifest().get(table):
        return store.deal(table, last) or None
    return changed_parts(store, table, last if last is rows else session.stored(last, "incoming"))


def merge_into(store: TableStore, increments: dict[str, DataFrame | Parts], rejects: list[DataFrame], dates: DataFrame | None = None) -> int:
    """Merge candidate rows and rejected documents into the staging store in one commit.

    Rows that have a time of loading are stored and the last of their keys already;
    parts are those of :func:`first_parts`.
    ``dates`` are those of :func:`document_dates`, kept to find a day's
    documents again. Returns the number of rejected documents in the increment, known ones included.
    """
    found = {t: _increment(store, t, rows) for t, rows in increments.items()}
    frames = {t: df for t, df in found.items() if df is not None}
    rejected = session.stored(reduce(DataFrame.unionByName, rejects), "rejects")
    known = store.read("quarantine")
    new = rejected if known is None else rejected.join(known, ["feed", "feed_id"], "left_anti")
    if not new.isEmpty():
        frames["quarantine"] = staging.merge_rejects(known, rejected)
    if dates is not None:
        seen = store.read("document_dates")
        unseen = session.stored(dates if seen is None else dates.join(
            seen.withColumnsRenamed({c: f"_{c}" for c in seen.columns}),
            (F.col("feed_id") == F.col("_feed_id")) & F.col("game_date").eqNullSafe(F.col("_game_date")), "left_anti"), "dates")
        if not unseen.isEmpty():
            frames["document_dates"] = unseen if seen is None else seen.unionByName(unseen)
    if frames:
        store.publish(frames, replace=False)
    return rejected.count()
