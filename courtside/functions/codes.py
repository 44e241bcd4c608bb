"""Encoded values of the league data: game types, scope and season labels.

A game id is ten characters: a three-digit type prefix, two season digits
and a five-digit sequence. A season is labelled by its start year and the
last two digits of the next year (``2025-26``, ``2099-00``); it starts on
1 October.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game-type prefixes of a game id and their labels at ingest.
GAME_TYPES = {
    "001": "preseason",
    "002": "regular",
    "003": "allstar",
    "004": "playoffs",
    "005": "playin",
    "006": "cup_final",
}

# Prefixes of the game types the warehouse keeps (exhibitions are skipped).
IN_SCOPE_PREFIXES = ("002", "004", "005", "006")

# Season types of the game dimension, by prefix; anything else is "unknown".
SEASON_TYPES = {
    "002": "regular",
    "004": "playoffs",
    "005": "playin",
    "006": "cup_final",
}

# Month in which a new season starts.
SEASON_START_MONTH = 10


def game_prefix(game_id: Column) -> Column:
    return F.substring(game_id, 1, 3)


def season_digits(game_id: Column) -> Column:
    """The two digits of a game id that tell its season; ``none`` where it has none."""
    return F.coalesce(F.nullif(F.regexp_extract(game_id, r"^...([0-9]{2})", 1), F.lit("")), F.lit("none"))


def in_scope(game_id: Column) -> Column:
    """True when the game id carries an in-scope type prefix."""
    return game_prefix(game_id).isin(*IN_SCOPE_PREFIXES)


def _lookup(prefix: Column, table: dict[str, str], otherwise: Column) -> Column:
    expr = None
    for code, label in table.items():
        expr = (F.when(prefix == code, F.lit(label)) if expr is None
                else expr.when(prefix == code, F.lit(label)))
    return expr.otherwise(otherwise)


def game_type(game_id: Column) -> Column:
    """Ingest label of a game id; unknown prefixes read ``unknown_<prefix>``."""
    prefix = game_prefix(game_id)
    return _lookup(prefix, GAME_TYPES, F.concat(F.lit("unknown_"), prefix))


def season_type(game_id: Column) -> Column:
    """Season type of the game dimension; prefixes out of scope read ``unknown``."""
    return _lookup(game_prefix(game_id), SEASON_TYPES, F.lit("unknown"))


def season_label(start_year: Column) -> Column:
    """``Y-yy`` from an integer start year Y, yy being (Y + 1) mod 100, zero-padded."""
    y = start_year.cast("int")
    return F.concat(y.cast("string"), F.lit("-"),
                    F.lpad(((y + 1) % 100).cast("string"), 2, "0"))


def season_start_year(date: Column) -> Column:
    """Start year of the season a date belongs to; seasons turn on 1 October."""
    return F.when(F.month(date) >= SEASON_START_MONTH, F.year(date)).otherwise(F.year(date) - 1)


def season_of_date(date: Column) -> Column:
    """Season label of a calendar date."""
    return season_label(season_start_year(date))


def season_bounds(season: str) -> tuple[str, str]:
    """First and last calendar day (ISO text) of a season label like ``2025-26``."""
    start = int(season.split("-")[0])
    return f"{start:04d}-10-01", f"{start + 1:04d}-09-30"


def season_from_id(season_id: Column) -> Column:
    """Season label from a season id: a type digit followed by the start year."""
    return season_label(F.substring(season_id, 2, 16).try_cast("int"))
