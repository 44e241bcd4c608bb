"""Ordered per-entity sequences without one task per entity.

A game log numbers each entity's games in (game_date, game_id) order and
takes means over the last N games. A plain window partitioned by the
entity puts all of an entity's rows into one task; the busiest franchise
plays in a fifth of all games, so that task would hold a tenth of the
table. Here the work is split in two steps, each over bounded groups:

1. Position: rows are grouped by (entity, calendar month). A small
   aggregate gives each month's row and win counts; a window over that
   aggregate (one row per entity-month, not per game) turns them into
   offsets, and a row number inside the month plus the offset is the
   game number. Running win counts work the same way.
2. Rolling means: rows are grouped into chunks of ``CHUNK`` consecutive
   game numbers. The last ``length - 1`` rows of every chunk are copied
   into the next chunk, so a bounded frame over the chunk sees exactly the
   rows a frame over the whole sequence would; the copies are dropped
   afterwards.

The result equals a single window over the whole entity, row for row.

A stored log can be extended: :func:`carried_games` takes each entity's last
games and counts from it, and :func:`extended_log` logs later games after them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of step 2; every chunk costs length - 1 copied rows.
CHUNK = 4096


def _month_bucket(date_col: str) -> F.Column:
    return F.year(date_col) * 12 + F.month(date_col)


def game_log_windows(rows: DataFrame, keys: list[str], rolling: dict[str, str],
                     running_wins: str | None, length: int,
                     order: tuple[str, str] = ("game_date", "game_id"), earlier: DataFrame | None = None) -> DataFrame:
    """Adds ``game_no``, rolling means and (optionally) ``win_pct`` per entity.

    ``rolling`` maps output column -> source column; each output is the mean
    of the non-NULL source values over the row and the ``length - 1`` before
    it, NULL before game ``length``. ``win_pct`` is 100 * wins so far /
    game_no, counting rows whose ``running_wins`` column is true.
    ``earlier`` holds the ``games`` and ``wins`` that an entity had before the
    first of ``rows``; an entity without a row there had none.
    """
    date_col, tie_col = order
    won = (F.when(F.col(running_wins), 1).otherwise(0) if running_wins else F.lit(0))
    r = rows.withColumn("_bucket", _month_bucket(date_col)).withColumn("_won", won)

    per_bucket = r.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.sum("_won").alias("_w"))
    months_before = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket",
                                F.coalesce(F.sum("_n").over(months_before), F.lit(0)).alias("_n0"),
                                F.coalesce(F.sum("_w").over(months_before), F.lit(0)).alias("_w0"))
    if earlier is not None:
        had = earlier.select(*[F.col(k).alias(f"_{k}") for k in keys], "games", "wins")
        offsets = offsets.join(had, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left").select(
            *keys, "_bucket", (F.col("_n0") + F.coalesce("games", F.lit(0))).alias("_n0"), (F.col("_w0") + F.coalesce("wins", F.lit(0))).alias("_w0"))
    # Null-safe join: a NULL date makes a NULL bucket, which still has to find its offset.
    cond = [r[k].eqNullSafe(offsets[k]) for k in [*keys, "_bucket"]]
    r = r.join(offsets, cond, "inner").select(r["*"], offsets["_n0"], offsets["_w0"])

    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(F.col(date_col).asc_nulls_first(),
                                                             F.col(tie_col).asc_nulls_first())
    r = r.withColumn("game_no", (F.col("_n0") + F.row_number().over(in_bucket)).cast("int"))
    if running_wins:
        wins = F.col("_w0") + F.sum("_won").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
        r = r.withColumn("win_pct", wins * 100.0 / F.col("game_no"))
    r = r.drop("_bucket", "_n0", "_w0", "_won")

    if not rolling:
        return r
    # A frame may reach back into the previous chunk only, so chunks are at least a frame long.
    size = max(CHUNK, length)
    tail = (F.col("game_no") - 1) % size >= size - (length - 1)
    chunk = F.floor((F.col("game_no") - 1) / size).cast("long")
    own = r.withColumn("_chunk", chunk).withColumn("_copy", F.lit(False))
    copies = r.filter(tail).withColumn("_chunk", chunk + 1).withColumn("_copy", F.lit(True))
    both = own.unionByName(copies)
    frame = Window.partitionBy(*keys, "_chunk").orderBy("game_no").rowsBetween(-(length - 1), 0)
    means = {out: F.when(F.col("game_no") >= length,
                         F.try_divide(F.sum(src).over(frame).cast("double"),
                                      F.count(src).over(frame)))
             for out, src in rolling.items()}
    return both.select("*", *[e.alias(k) for k, e in means.items()]) \
               .filter(~F.col("_copy")).drop("_chunk", "_copy")


def before(date_col: str, since: dt.date) -> F.Column:
    """Whether a row comes before the games of a date; rows without a date come first."""
    return F.coalesce(F.col(date_col) < F.lit(since), F.lit(True))


def carried_games(log: DataFrame, since: dt.date, keys: list[str], rolling: dict[str, str],
                  running_wins: str | None, length: int, order: tuple[str, str] = ("game_date", "game_id")) -> DataFrame:
    """What a log's later games need from those before ``since``: each entity's last ``length - 1``, at least one.

    ``games`` and ``wins`` count an entity's games up to and with each of them.
    """
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("game_no"))
    wins = F.round(F.col("win_pct") * F.col("game_no") / 100) if running_wins else F.lit(0)
    needed = dict.fromkeys([*keys, *order, *rolling.values(), *([running_wins] if running_wins else [])])
    return (log.where(before(order[0], since))
               .select(*needed, F.col("game_no").alias("games"), wins.cast("long").alias("wins"), F.row_number().over(latest_first).alias("_back"))
               .where(F.col("_back") <= max(length - 1, 1)).drop("_back"))


def extended_log(games: DataFrame, since: dt.date, carried: DataFrame, keys: list[str], rolling: dict[str, str],
                 running_wins: str | None, length: int, order: tuple[str, str] = ("game_date", "game_id")) -> DataFrame:
    """The log's rows from ``since`` on, as :func:`game_log_windows` gives them over all ``games``.

    ``carried`` comes from :func:`carried_games`; no earlier game is read.
    """
    own = F.when(F.col(running_wins), 1).otherwise(0) if running_wins else F.lit(0)
    earlier = carried.groupBy(*keys).agg(F.min(F.col("games") - 1).alias("games"), F.min_by(F.col("wins") - own, "games").alias("wins"))
    rows = games.where(~before(order[0], since)).unionByName(carried.drop("games", "wins"), allowMissingColumns=True)
    return game_log_windows(rows, keys, rolling, running_wins, length, order, earlier).where(~before(order[0], since))
