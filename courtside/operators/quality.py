"""Data-quality checks of the published warehouse.

Every check returns exactly one row, also when nothing is wrong:
``check_name``, ``severity`` (``error`` or ``warning``), ``violations`` and
a ``detail`` text. Checks of the same rows are counted together in one
global aggregate, which combines partial counts from every partition, so
no check gathers rows in one place. :func:`quality_report` runs all thirteen,
:func:`quality_verdict` turns the report into PASS / FAIL / WARN, and
:func:`constraint_violations` stands in for the keys and foreign keys
that plain files do not enforce.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions import codes
from courtside.operators.warehouse import Warehouse

# Months (1-12) in which a stale warehouse is an error rather than a warning.
IN_SEASON_MONTHS = (11, 12, 1, 2, 3, 4, 5)

# Days a warehouse may lag behind as_of before it counts as stale.
FRESHNESS_DAYS = 3

# Days back from as_of that the thin-roster warning looks at.
RECENT_DAYS = 7


class Check(NamedTuple):
    """Counts the rows for which the SQL condition ``broken`` is true, each ``weight`` times."""

    name: str
    severity: str
    broken: str
    detail: str
    weight: str = "1"


PLAYER_LINES = [
    Check("player_points_reconcile", "error", "pts <> fgm * 2 + fg3m + ftm", "pts <> 2*(fgm-fg3m) + 3*fg3m + ftm"),
    Check("player_impossible_shooting", "error", "fgm > fga OR fg3m > fgm OR fg3m > fg3a OR ftm > fta",
          "fgm>fga, fg3m>fgm, fg3m>fg3a or ftm>fta"),
    Check("player_minutes_range", "error", "min < 0 OR min > 75", "min outside 0-75 — likely a MM:SS parsing failure"),
    Check("dnp_leaked_into_facts", "error", "min IS NULL",
          "fact rows with NULL minutes — the DNP filter stopped working"),
    Check("player_ts_pct_range", "error", "true_shooting_pct < 0 OR true_shooting_pct > 1.5",
          "true_shooting_pct outside 0-1.5"),
]
TEAM_LINES = [
    Check("team_pace_range", "error", "pace < 80 OR pace > 130", "pace outside 80-130 possessions per 48 min"),
    Check("team_rating_range", "error", "off_rating < 70 OR off_rating > 160 OR def_rating < 70 OR def_rating > 160",
          "off_rating or def_rating outside 70-160 per 100 poss"),
]
RATING_PAIRS = [
    Check("team_off_def_mirror", "error", "abs(def_rating - opponent_off_rating) > 0.01",
          "team-games where def_rating <> the opponent off_rating"),
]
ROSTERS = [
    Check("team_game_below_five_players", "error", "players BETWEEN 1 AND 4",
          "team-games with fewer than 5 players — truncated box score"),
]
RECENT_ROSTERS = [
    Check("team_game_thin_roster_recent", "warning", "players BETWEEN 5 AND 7",
          "recently loaded team-games with 5-7 players — possible truncation"),
]
GAMES = [
    Check("team_rows_per_game", "error", "sides <> 2", "games without exactly 2 fact_team_game_stats rows", "listed"),
    Check("staging_not_transformed", "error", "staged AND sides = 0",
          "in-scope staging games with no fact_team_game_stats rows"),
]


def count_broken(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check, all counted in a single pass over ``df``."""
    counts = df.agg(*(F.sum(F.when(F.expr(c.broken), F.expr(c.weight))).alias(c.name) for c in checks))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
                 F.coalesce(F.col(c.name), F.lit(0)).cast("long").alias("violations"),
                 F.lit(c.detail).alias("detail")) for c in checks))))


def roster_sizes(fact_player: DataFrame) -> DataFrame:
    """Number of players of every team in every game."""
    return fact_player.groupBy("game_id", "team_id").agg(F.count("*").alias("players"))


def rating_pairs(fact_team: DataFrame) -> DataFrame:
    """Every team-game's defensive rating next to its opponent's offensive one."""
    other = fact_team.select("game_id", F.col("team_id").alias("opponent_id"),
                             F.col("off_rating").alias("opponent_off_rating"))
    return fact_team.select("game_id", "opponent_id", "def_rating").join(other, ["game_id", "opponent_id"])


def game_presence(wh: Warehouse, stg_games: DataFrame | None) -> DataFrame:
    """Each game's rows in the dimension (``listed``) and team facts (``sides``), and whether it is ``staged``.

    The ids of all tables are counted together, which takes one shuffle of
    partial counts and no join.
    """
    tables = {"listed": wh.dim_games, "sides": wh.fact_team_game_stats}
    if stg_games is not None:
        tables["staged"] = stg_games.filter(codes.in_scope(F.col("game_id")))
    ids = reduce(DataFrame.unionByName, (df.select("game_id", F.lit(name).alias("place")) for name, df in tables.items()))

    def rows(name: str) -> Column:
        return F.count_if(F.col("place") == name)

    return ids.groupBy("game_id").agg(rows("listed").alias("listed"), rows("sides").alias("sides"),
                                      (rows("staged") > 0).alias("staged"))


def _as_date(as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return dt.date.today()
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


def warehouse_freshness(dim_games: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    day = _as_date(as_of)
    severity = "error" if day.month in IN_SEASON_MONTHS else "warning"
    newest = dim_games.agg(F.max("game_date").alias("_newest"))
    age = F.datediff(F.lit(day), F.col("_newest"))
    detail = F.when(F.col("_newest").isNotNull(), F.concat(
        F.lit("newest game is "), age.cast("string"), F.lit(" days old ("),
        F.date_format("_newest", "yyyy-MM-dd"),
        F.lit("); in-season staleness is an error, offseason staleness only warns")))
    return newest.select(F.lit("warehouse_freshness").alias("check_name"), F.lit(severity).alias("severity"),
                         F.when(age > FRESHNESS_DAYS, 1).otherwise(0).cast("long").alias("violations"),
                         detail.alias("detail"))


def _checked_rows(wh: Warehouse, stg_games: DataFrame | None,
                  as_of: dt.date | str | None) -> list[tuple[list[Check], Callable[[], DataFrame]]]:
    """Checks with the rows they count."""
    since = _as_date(as_of) - dt.timedelta(days=RECENT_DAYS)
    return [
        (PLAYER_LINES, lambda: wh.fact_player_game_stats),
        (TEAM_LINES, lambda: wh.fact_team_game_stats),
        (RATING_PAIRS, lambda: rating_pairs(wh.fact_team_game_stats)),
        (ROSTERS, lambda: roster_sizes(wh.fact_player_game_stats)),
        (RECENT_ROSTERS, lambda: roster_sizes(wh.fact_player_game_stats.filter(F.col("game_date") >= F.lit(since)))),
        (GAMES, lambda: game_presence(wh, stg_games)),
    ]


def check_builders(wh: Warehouse, stg_games: DataFrame | None = None,
                   as_of: dt.date | str | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The thirteen checks by name, each planned by itself and only when called."""
    return {c.name: (lambda c=c, rows=rows: count_broken(rows(), [c]))
            for checks, rows in _checked_rows(wh, stg_games, as_of) for c in checks} | {
        "warehouse_freshness": lambda: warehouse_freshness(wh.dim_games, as_of)}


def quality_report(wh: Warehouse, stg_games: DataFrame,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """All thirteen checks, passing ones included, ordered by severity then name."""
    counted = [count_broken(rows(), checks) for checks, rows in _checked_rows(wh, stg_games, as_of)]
    return reduce(DataFrame.unionByName, counted, warehouse_freshness(wh.dim_games, as_of)).orderBy("severity", "check_name")


def quality_verdict(report: DataFrame, strict: bool = False) -> DataFrame:
    """PASS / FAIL / WARN per check and ``run_failed`` for the whole run.

    The report has one row per check (thirteen), so the run-wide flag is a
    window over all of them.
    """
    status = (F.when(F.col("violations") == 0, F.lit("PASS"))
               .when(F.col("severity") == "error", F.lit("FAIL"))
               .otherwise(F.lit("WARN")))
    rows = report.select("check_name", "severity", "violations", status.alias("status"))
    failing = F.col("status") == "FAIL"
    if strict:
        failing = failing | (F.col("status") == "WARN")
    whole_report = Window.partitionBy(F.lit(0))
    return (rows.select("check_name", "severity", "violations", "status",
                        (F.max(failing.cast("int")).over(whole_report) > 0).alias("run_failed"))
                .orderBy("severity", "check_name"))


# --- constraints -------------------------------------------------------------

def _count_rules(table: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule of a table with the rows that break it, all counted in a single pass."""
    counts = df.agg(*(F.count_if(broken).alias(rule) for rule, broken in rules.items()))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations"))
        for rule in rules))))


def _repeated_keys(table: str, df: DataFrame, key: list[str], rule: str = "primary_key", most: int = 1) -> DataFrame:
    """Number of key values that occur more than ``most`` times."""
    return _count_rules(table, df.groupBy(*key).agg(F.count("*").alias("n")), {rule: F.col("n") > most})


def _row_rules(table: str, df: DataFrame, references: dict[str, DataFrame], **rules: Column) -> DataFrame:
    """Rows whose non-NULL value is absent from a column's referenced keys, and rows that break other rules."""
    for column, keys in references.items():
        known = keys.toDF(column).distinct().withColumn(f"{column}_known", F.lit(True))
        df = df.join(known, column, "left")
    dangling = {f"fk_{c}": F.col(c).isNotNull() & F.col(f"{c}_known").isNull() for c in references}
    return _count_rules(table, df, dangling | rules)


def constraint_violations(wh: Warehouse, stg_games: DataFrame) -> DataFrame:
    """Breaches of keys, foreign keys, required values and home != away, zero counts included.

    Every table is read twice: once for its key and once for all rules about single rows.
    """
    teams, games, players = wh.dim_teams.select("team_id"), wh.dim_games.select("game_id"), wh.dim_players.select("player_id")
    return reduce(DataFrame.unionByName, [
        *(_repeated_keys(name, df, schemas.WAREHOUSE_KEYS[name]) for name, df in wh.tables().items()),
        _repeated_keys("stg_games", stg_games, ["game_id"], "over_two_teams", most=2),
        _row_rules("dim_games", wh.dim_games, {"home_team_id": teams, "away_team_id": teams},
                   home_ne_away=F.col("home_team_id") == F.col("away_team_id")),
        _row_rules("dim_players", wh.dim_players, {"team_id": teams}),
        _row_rules("fact_player_game_stats", wh.fact_player_game_stats,
                   {"game_id": games, "player_id": players, "team_id": teams}),
        _row_rules("fact_team_game_stats", wh.fact_team_game_stats,
                   {"game_id": games, "team_id": teams, "opponent_id": teams},
                   **{f"not_null_{c}": F.col(c).isNull() for c in ("won", "pts", "opp_pts")}),
    ])


def warehouse_verdict(wh: Warehouse, stg_games: DataFrame, as_of: dt.date | str | None = None, strict: bool = False) -> DataFrame:
    """Every check and constraint of a warehouse as it is, with its status and ``run_failed`` for the whole run."""
    checks = quality_report(wh, stg_games, as_of).select(
        F.lit("check").alias("kind"), F.col("check_name").alias("name"), "severity", "violations")
    constraints = constraint_violations(wh, stg_games).select(
        F.lit("constraint").alias("kind"), F.concat_ws(".", "table_name", "rule").alias("name"), F.lit("error").alias("severity"), "violations")
    named = checks.unionByName(constraints).withColumn("check_name", F.concat_ws(":", "kind", "name"))
    return quality_verdict(named, strict).select(
        F.split_part("check_name", F.lit(":"), F.lit(1)).alias("kind"), F.split_part("check_name", F.lit(":"), F.lit(2)).alias("name"),
        "severity", "violations", "status", "run_failed")
