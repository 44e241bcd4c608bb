"""Stored game logs that grow by the games that changed.

A game log carries rolling means and running counts from game to game, so a
change to one game reaches all later ones of its team or player and none
before. The stored log is compared with the warehouse in the seasons that a
refresh wrote again. From the first date that differs on, the log is computed
anew after each team's or player's last games before it; older rows stay. The
result equals a log computed afresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside import session
from courtside.operators import analytics, sequence
from courtside.operators.warehouse import Warehouse
from courtside.plans.store import Parts, TableStore


@dataclass(frozen=True)
class GameLog:
    """A kind of log: the games it lists, their columns and the windows over them."""
    name: str
    games: Callable[[Warehouse], DataFrame]
    columns: list[str]
    windows: dict


LOGS = [
    GameLog("team_game_log", lambda wh: analytics.team_games(wh.fact_team_game_stats, wh.dim_teams),
            analytics.TEAM_LOG, analytics.TEAM_WINDOWS),
    GameLog("player_game_log", lambda wh: analytics.player_games(wh.fact_player_game_stats, wh.dim_games, wh.dim_teams),
            analytics.PLAYER_LOG, analytics.PLAYER_WINDOWS),
]


@dataclass(frozen=True)
class Update:
    """New rows for the seasons ``parts`` of a log; those from ``since`` on were computed anew, or all where it is None."""
    rows: DataFrame
    parts: set[str]
    since: dt.date | None


def changed_parts(store: TableStore, dim_teams: DataFrame, before: dict[str, Parts], now: dict[str, Parts]) -> set[str] | None:
    """Seasons whose games may differ from the stored logs; None for all, as when a team has another abbreviation."""
    listed = store.read("list_teams")
    if not before or listed is None:
        return None
    labels = [df.select("team_id", "abbreviation") for df in (listed, dim_teams)]
    if labels[0].exceptAll(labels[1]).union(labels[1].exceptAll(labels[0])).take(1):
        return None
    tables = [(before.get(t, {}), now.get(t, {})) for t in ("dim_games", "fact_team_game_stats", "fact_player_game_stats")]
    return {part for old, new in tables for part in old.keys() | new.keys() if old.get(part) != new.get(part)}


def _first_difference(old: DataFrame, new: DataFrame) -> tuple[int, dt.date | None]:
    """How many games one side has and the other has not, and the first date of them; None where one has no date."""
    both = old.select(*new.columns, F.lit(-1).alias("_side")).unionByName(new.withColumn("_side", F.lit(1)))
    found = (both.groupBy(*new.columns).agg(F.sum("_side").alias("_side")).where("_side != 0")
                 .agg(F.count("*").alias("games"), F.count("game_date").alias("dated"), F.min("game_date").alias("first")).first())
    return found["games"], found["first"] if found["dated"] == found["games"] else None


def update(store: TableStore, log: GameLog, wh: Warehouse, part: Warehouse, changed: set[str] | None) -> Update | None:
    """What to write so that the stored log matches the warehouse ``wh``; None where it does already.

    ``part`` is the warehouse of the ``changed`` seasons only (None: all of them).
    """
    games, stored = log.games(wh), store.manifest().get(log.name, {})
    since = None
    if stored and "" not in stored:
        old = store.read(log.name, changed)
        old = store.read(log.name).limit(0) if old is None else old
        differing, since = _first_difference(old, log.games(part))
        if not differing:
            return None
    if since is None:
        return Update(sequence.game_log_windows(games, **log.windows).select(*log.columns), set(stored), None)
    log_so_far = store.read(log.name)
    later = [df.where(F.col("game_date") >= F.lit(since)).select(store.part(log.name).alias("part")) for df in (games, log_so_far)]
    parts = {r["part"] for r in later[0].union(later[1]).distinct().collect()}
    carried = session.stored(sequence.carried_games(log_so_far, since, **log.windows), "carried")
    rows = sequence.extended_log(games, since, carried, **log.windows).select(*log.columns)
    kept = store.read(log.name, parts)
    if kept is not None:
        rows = kept.where(sequence.before("game_date", since)).select(*log.columns).unionByName(rows)
    return Update(rows, parts, since)
