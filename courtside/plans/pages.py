"""The two dashboard pages, each served as one frame of page sections.

A page is several tables at once (summary, log, trends, split, report).
Each section's rows are encoded as JSON text in a ``row`` column next to
``section`` and the row's place in its section, so one DataFrame carries
the whole page and a caller splits it by section. The selected team or
player is chosen inside the plan (a join with the one-row pick), never by
collecting to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import analytics
from courtside.operators.warehouse import Warehouse

PAGE_COLUMNS = ["section", "entity_id", "season_type", "seq", "row"]


def _section(name: str, df: DataFrame, entity: str, seq: str | None) -> DataFrame:
    cols = [c for c in df.columns]
    return df.select(F.lit(name).alias("section"), F.col(entity).cast("long").alias("entity_id"),
                     (F.col("season_type") if "season_type" in cols else F.lit(None).cast("string"))
                     .alias("season_type"),
                     (F.col(seq).cast("long") if seq else F.lit(0).cast("long")).alias("seq"),
                     F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"))


def _pick(df: DataFrame, pick: DataFrame, key: str) -> DataFrame:
    return df.join(F.broadcast(pick.select(key)), key, "left_semi")


def default_team(dim_teams: DataFrame) -> DataFrame:
    """The first team of the picker (ordered by full name, then id)."""
    return dim_teams.orderBy(F.asc_nulls_last("full_name"), "team_id").limit(1).select("team_id")


def team_trends_page(wh: Warehouse, team_id: int | None = None,
                     season_type: str = "regular") -> DataFrame:
    """Headline numbers, summary, game log with rolling trends, trend series, home/away split and report of one team.

    A team without games of the season type has headlines with zero games and no other numbers.
    """
    pick = (default_team(wh.dim_teams) if team_id is None
            else wh.dim_teams.filter(F.col("team_id") == F.lit(team_id)).select("team_id"))
    facts = _pick(wh.fact_team_game_stats.filter(F.col("season_type") == season_type), pick, "team_id")
    log = analytics.team_game_log(facts, wh.dim_teams)
    sections = [
        _section("team", _pick(wh.dim_teams, pick, "team_id"), "team_id", None),
        _section("headlines", analytics.team_headlines(_pick(wh.dim_teams, pick, "team_id"), facts).where(
            F.col("season_type") == season_type), "team_id", None),
        _section("summary", analytics.team_summary(facts), "team_id", None),
        _section("game_log", log, "team_id", "game_no"),
        _section("trend_series", analytics.team_trend_series(log).join(
            log.select("team_id", "game_id", "game_no"), ["team_id", "game_id"]), "team_id", "game_no"),
        _section("home_away", analytics.team_home_away(facts), "team_id", None),
        _section("report", analytics.team_game_report(log).join(
            log.select("team_id", "game_id", "game_no"), ["team_id", "game_id"]), "team_id", "game_no"),
    ]
    return reduce(DataFrame.unionByName, sections)


def player_deep_dive_page(wh: Warehouse, player_id: int | None = None,
                          season_type: str = "regular",
                          min_games: int = analytics.MIN_GAMES) -> DataFrame:
    """Directory with the leading scorer preselected, then the selected player's sections.

    A player without games of the season type has headlines with zero games and no other numbers.
    """
    qualified = analytics.qualified_players(wh.fact_player_game_stats, wh.dim_players,
                                            wh.dim_teams, min_games)
    leader = analytics.leading_scorer(qualified).select("player_id")
    pick = leader if player_id is None else qualified.filter(
        F.col("player_id") == F.lit(player_id)).select("player_id")
    directory = analytics.player_directory(qualified).join(
        F.broadcast(pick.withColumn("selected", F.lit(True))), "player_id", "left").select(
        "*", F.coalesce(F.col("selected"), F.lit(False)).alias("_sel")).drop("selected") \
        .withColumnRenamed("_sel", "selected")
    facts = _pick(wh.fact_player_game_stats.filter(F.col("season_type") == season_type), pick, "player_id")
    log = analytics.player_game_log(facts, wh.dim_games, wh.dim_teams)
    seq = log.select("player_id", "game_id", "game_no")
    sections = [
        _section("directory", directory, "player_id", None),
        _section("headlines", analytics.player_headlines(_pick(wh.dim_players, pick, "player_id"), facts).where(
            F.col("season_type") == season_type), "player_id", None),
        _section("summary", analytics.player_summary(facts), "player_id", None),
        _section("game_log", log, "player_id", "game_no"),
        _section("trend_series", analytics.player_trend_series(log).join(seq, ["player_id", "game_id"]),
                 "player_id", "game_no"),
        _section("home_away", analytics.player_home_away(facts), "player_id", None),
        _section("report", analytics.player_game_report(log).join(seq, ["player_id", "game_id"]),
                 "player_id", "game_no"),
    ]
    return reduce(DataFrame.unionByName, sections)
