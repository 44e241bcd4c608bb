"""Staging and the warehouse straight from a folder of landed feeds.

These plans recompute everything from the landed documents, which is what
a full rebuild does and what every read-only report uses. Nothing is
cached: each report is one Spark plan, and Spark reuses the exchanges a
plan needs more than once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas, session
from courtside.operators import staging, warehouse
from courtside.sources import feeds


class Staging:
    """The four staged tables (with arrival columns) and the documents staging rejected.

    Tables may be given as DataFrames or as functions that build one; a
    function is called the first time its table is used, so a report that
    needs one staged table does not plan the decoding of all four feeds.
    """

    NAMES = ("stg_games", "stg_player_box", "stg_teams", "stg_players", "rejects")

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._given = tables
        self._built: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._built:
            given = self._given[name]
            self._built[name] = given() if callable(given) else given
        return self._built[name]

    stg_games = property(lambda self: self.table("stg_games"))
    stg_player_box = property(lambda self: self.table("stg_player_box"))
    stg_teams = property(lambda self: self.table("stg_teams"))
    stg_players = property(lambda self: self.table("stg_players"))
    rejects = property(lambda self: self.table("rejects"))

    def public(self, name: str) -> DataFrame:
        """A staged table with its documented columns only."""
        return staging.public(self.table(name), name)

    def warehouse(self) -> warehouse.Warehouse:
        """The warehouse built from these staged tables, each built when first used."""
        return warehouse.build_warehouse(lambda: self.stg_games, lambda: self.stg_player_box,
                                         lambda: self.stg_teams, lambda: self.stg_players)


class _LazyCandidates(dict):
    """Decoded candidates per staged table, each decoded on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__()
        self._spark, self._dir = spark, source_dir

    def __missing__(self, table: str) -> staging.Candidates:
        feed, decode = staging.CANDIDATES[table]
        self[table] = decode(feeds.read_feed(self._spark, self._dir, feed))
        return self[table]

    def items(self):
        return [(t, self[t]) for t in staging.CANDIDATES]

    def values(self):
        return [self[t] for t in staging.CANDIDATES]


def candidates(spark: SparkSession, source_dir: str) -> dict[str, staging.Candidates]:
    """Decoded candidate rows and rejects of all four feeds, each decoded when first used."""
    return _LazyCandidates(spark, source_dir)


def stage_from(cands: dict[str, staging.Candidates], ingested_at: Column | None = None) -> Staging:
    """Latest row per key of every staged table, from decoded candidates."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()

    def latest(t: str) -> Callable[[], DataFrame]:
        return lambda: staging.keep_latest(cands[t].rows, schemas.STAGING_KEYS[t]).withColumn("ingested_at", stamp)

    def rejects() -> DataFrame:
        parts = [cands[t].rejects.select(*staging.REJECT_COLUMNS) for t in staging.CANDIDATES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return Staging(rejects=rejects, **{t: latest(t) for t in staging.CANDIDATES})


def stage_feeds(spark: SparkSession, source_dir: str, ingested_at: Column | None = None) -> Staging:
    """All four feeds of a source folder, staged lazily table by table."""
    return stage_from(candidates(spark, source_dir), ingested_at)


def warehouse_from_feeds(spark: SparkSession, source_dir: str) -> warehouse.Warehouse:
    """The five warehouse tables built from all of a source folder's staged feeds."""
    return stage_feeds(spark, source_dir).warehouse()


#: What the dimensions of teams and players read of the staged tables that hold a row for every game.
DIMENSION_COLUMNS = {
    "stg_games": ["game_id", "team_id", "game_date", "team_name", "team_abbreviation"],
    "stg_player_box": ["game_id", "player_id", "team_id", "first_name", "family_name"],
}


def changing_states(cands: dict[str, staging.Candidates], since: dt.datetime) -> list[tuple[Staging, Staging]]:
    """Staging before the documents landed from ``since`` on and with them, as far as these can change the warehouse.

    Each state is staged twice: all columns of the games that a new document
    lists, for the tables of games, and for the dimensions of teams and
    players the few columns they read, with the box lines of players in such
    a game or in a new roster. Other rows are the same in both states.
    ``cands`` are read several times.
    """
    earlier = F.coalesce(F.col("src_landed_at") < F.lit(since), F.lit(False))

    def narrowed(table: str, to: DataFrame, key: str) -> staging.Candidates:
        return staging.Candidates(cands[table].tagged.join(to, key, "left_semi"), cands[table].feed)

    def new_values(table: str, column: str) -> DataFrame:
        return cands[table].rows.where(~earlier).select(column)

    games = session.stored(new_values("stg_games", "game_id").unionByName(new_values("stg_player_box", "game_id")).distinct(), "games")
    of_games = {**cands, **{t: narrowed(t, games, "game_id").stored() for t in ("stg_games", "stg_player_box")}}
    players = session.stored(of_games["stg_player_box"].rows.select("player_id")
                             .unionByName(new_values("stg_players", "player_id")).distinct(), "players")
    of_dims = {**cands, "stg_player_box": narrowed("stg_player_box", players, "player_id")}
    for t, columns in DIMENSION_COLUMNS.items():
        of_dims[t] = staging.Candidates(of_dims[t].tagged.select(*columns, *schemas.ARRIVAL, "_reason"), of_dims[t].feed)

    def state(chosen: dict[str, staging.Candidates], before: bool) -> Staging:
        return stage_from({t: staging.Candidates(c.tagged.where(earlier), c.feed) if before else c for t, c in chosen.items()})

    return [(state(of_games, before), state(of_dims, before)) for before in (True, False)]


def quarantined_documents(st: Staging) -> DataFrame:
    """Every rejected document once, with the first reason that applies."""
    return st.rejects.select("feed", "feed_id", "game_id", "team_id", "reason")
