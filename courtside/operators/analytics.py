"""Analytical queries over the warehouse, for every team and player at once.

Summaries, home/away splits, game logs with ten-game rolling means and a
running win percentage, long-form trend series, and report tables.
Season type is always part of the grouping; seasons are pooled unless a
per-season summary is asked for. Means are exact sums turned into
doubles and divided by the number of non-NULL values, so they do not
depend on the order rows are added in.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.sequence import game_log_windows

# Length of the rolling window, in games.
ROLLING_GAMES = 10

# Default minimum number of played games for a player to be listed.
MIN_GAMES = 20


def mean(col: str | Column) -> Column:
    """Exact mean of non-NULL values as a double; NULL when there are none."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def _venue() -> Column:
    return F.when(F.col("is_home"), F.lit("Home")).otherwise(F.lit("Away"))


def by_venue_and_whole(facts: DataFrame, entity: str, aggs: list[Column]) -> DataFrame:
    """Aggregates per entity and season type, both by venue and over all games (``venue`` NULL), from one pass over the facts."""
    keys = [F.col(entity), F.col("season_type")]
    return facts.withColumn("venue", _venue()).groupingSets([keys, [*keys, F.col("venue")]], *keys, F.col("venue")).agg(*aggs)


def list_teams(dim_teams: DataFrame) -> DataFrame:
    """The team picker: one row per team."""
    return dim_teams.select("team_id", "abbreviation", "full_name", "conference", "division")


def list_seasons(dim_games: DataFrame) -> DataFrame:
    """Distinct season labels, newest first."""
    return dim_games.select("season").distinct().orderBy(F.desc("season"))


def qualified_players(fact_player: DataFrame, dim_players: DataFrame, dim_teams: DataFrame,
                      min_games: int = MIN_GAMES) -> DataFrame:
    """Players of the dimension with at least ``min_games`` played games over all seasons and types."""
    counts = (fact_player.groupBy("player_id")
                         .agg(F.count(F.lit(1)).alias("games"), mean("pts").alias("ppg"))
                         .filter(F.col("games") >= min_games))
    teams = dim_teams.select("team_id", F.col("abbreviation").alias("team"))
    return (counts.join(dim_players, "player_id", "inner")
                  .join(teams, "team_id", "left")
                  .select("player_id", "player_name", "position", "team", "games", "ppg"))


def leading_scorer(qualified: DataFrame) -> DataFrame:
    """The qualified player with the highest points per game (ties: name, then id)."""
    return (qualified.orderBy(F.desc("ppg"), F.asc("player_name"), F.asc("player_id"))
                     .limit(1).select("player_id", "player_name", "ppg"))


def player_directory(qualified: DataFrame) -> DataFrame:
    """Qualified players labelled ``name · team · position``; a missing team reads '—'."""
    sep = " · "
    label = F.concat(F.col("player_name"), F.lit(sep), F.coalesce(F.col("team"), F.lit("—")),
                     F.when(F.col("position").isNotNull(), F.concat(F.lit(sep), F.col("position")))
                      .otherwise(F.lit("")))
    return qualified.select("player_id", "player_name", "position", "team", "games", "ppg",
                            label.alias("label"))


# --- teams -------------------------------------------------------------------

_TEAM_MEANS = [("ppg", "pts"), ("opp_ppg", "opp_pts"), ("off_rating", "off_rating"),
               ("def_rating", "def_rating"), ("net_rating", "net_rating"), ("pace", "pace"),
               ("ts_pct", "true_shooting_pct")]


def _team_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("won")).alias("wins"),
            F.count_if(~F.col("won")).alias("losses"),
            *[mean(src).alias(name) for name, src in _TEAM_MEANS]]


def team_summary(fact_team: DataFrame) -> DataFrame:
    """Record and mean ratings per team and season type, all seasons together."""
    return fact_team.groupBy("team_id", "season_type").agg(*_team_aggs())


def team_season_summary(fact_team: DataFrame, dim_games: DataFrame) -> DataFrame:
    """As :func:`team_summary`, per season."""
    seasons = dim_games.select("game_id", "season")
    return (fact_team.join(seasons, "game_id", "inner")
                     .groupBy("team_id", "season", "season_type").agg(*_team_aggs()))


def conference_standings(fact_team: DataFrame, dim_games: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Each conference's teams ranked by regular-season record, per season, with games behind the leader."""
    won = (fact_team.where("season_type = 'regular'").join(dim_games.select("game_id", "season"), "game_id")
                    .groupBy("season", "team_id").agg(F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")))
    teams = won.join(stg_teams.select("season", "team_id", "conference"), ["season", "team_id"], "left")
    played, lead = F.col("wins") + F.col("losses"), F.col("wins") - F.col("losses")
    group = Window.partitionBy("season", "conference")  # the teams of one league season
    rated = teams.withColumn("win_pct", F.when(played > 0, F.col("wins") * 100.0 / played).cast("double"))
    return rated.select(
        "season", "team_id", "conference", "wins", "losses", "win_pct",
        F.rank().over(group.orderBy(F.col("win_pct").desc_nulls_last())).alias("rank"),
        ((F.max(lead).over(group) - lead) / 2.0).cast("double").alias("games_behind"))


def head_to_head(fact_team: DataFrame) -> DataFrame:
    """Every two teams that met, from both sides, per season type: record, means and the latest game."""
    last = F.max(F.struct("game_date", "game_id"))
    means = {"ppg": "pts", "opp_ppg": "opp_pts", "off_rating": "off_rating", "def_rating": "def_rating",
             "net_rating": "net_rating", "pace": "pace", "ts_pct": "true_shooting_pct"}
    return (fact_team.groupBy("team_id", "opponent_id", "season_type")
                     .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"),
                          *[mean(src).alias(name) for name, src in means.items()], last.alias("_last"))
                     .select("*", F.col("_last.game_id").alias("last_game_id"), F.col("_last.game_date").alias("last_game_date"))
                     .drop("_last"))


def league_trends(fact_team: DataFrame, dim_games: DataFrame) -> DataFrame:
    """The league's scoring, efficiency, pace, threes and home wins per season, season type and month."""
    means = {"ppg": "pts", "off_rating": "off_rating", "pace": "pace", "ts_pct": "true_shooting_pct", "fg3a_pg": "fg3a"}
    return (fact_team.join(dim_games.select("game_id", "season"), "game_id")
                     .groupBy("season", "season_type", F.trunc("game_date", "month").alias("month"))
                     .agg(F.countDistinct("game_id").alias("games"), *[mean(src).alias(name) for name, src in means.items()],
                          F.try_divide(F.count_if(F.col("is_home") & F.col("won")) * 100.0, F.count_if("is_home"))
                           .cast("double").alias("home_win_pct")))


def record_vs_playoff_teams(fact_team: DataFrame, dim_games: DataFrame) -> DataFrame:
    """Every team's regular season against the teams that reached that season's playoffs, beside its other games."""
    facts = fact_team.join(dim_games.select("game_id", "season"), "game_id")
    reached = facts.where("season_type = 'playoffs'").select("season", "team_id").distinct().withColumn("playoff_team", F.lit(True))
    opponents = reached.select("season", F.col("team_id").alias("opponent_id"), F.col("playoff_team").alias("strong"))
    played = facts.where("season_type = 'regular'").join(opponents, ["season", "opponent_id"], "left")
    strong = F.col("strong").isNotNull()
    found = played.groupBy("season", "team_id").agg(
        F.count("strong").alias("games"), F.count_if(strong & F.col("won")).alias("wins"), F.count_if(strong & ~F.col("won")).alias("losses"),
        *[mean(F.when(strong, F.col(c))).alias(c) for c in ("net_rating", "off_rating", "def_rating")],
        F.count_if(~strong).alias("other_games"), mean(F.when(~strong, F.col("net_rating"))).alias("other_net_rating"))
    return found.join(reached, ["season", "team_id"], "left").select(
        "season", "team_id", F.coalesce("playoff_team", F.lit(False)).alias("playoff_team"), "games", "wins", "losses", "net_rating",
        "off_rating", "def_rating", "other_games", "other_net_rating")


def adjusted_ratings(fact_team: DataFrame, dim_games: DataFrame) -> DataFrame:
    """Net ratings of the regular season corrected for the opponents' strength, which are so corrected themselves.

    A team's adjusted rating is its mean net rating plus the mean adjusted
    rating of its opponents. Spark reduces each season to one row for every
    two teams that met; these equations are solved exactly, season by season.
    In every group of teams linked by games the ratings have mean 0.
    """
    played = fact_team.where("season_type = 'regular' AND net_rating IS NOT NULL").join(dim_games.select("game_id", "season"), "game_id")
    meetings = played.groupBy("season", "team_id", "opponent_id").agg(F.count("*").alias("games"), F.sum("net_rating").cast("double").alias("net"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        teams = np.union1d(rows["team_id"], rows["opponent_id"])
        own, other = np.searchsorted(teams, rows["team_id"]), np.searchsorted(teams, rows["opponent_id"])
        met, net = np.zeros((len(teams), len(teams))), np.bincount(own, rows["net"], len(teams))
        np.add.at(met, (own, other), rows["games"])
        games = met.sum(axis=1)
        # Of the many solutions, the shortest has mean 0 in each linked group.
        rating = np.linalg.lstsq(np.diag(games) - met, net, rcond=None)[0]
        listed = games > 0
        average = net[listed] / games[listed]
        return pd.DataFrame({"season": rows["season"].iloc[0], "team_id": teams[listed], "games": games[listed].astype(int), "net_rating": average,
                             "schedule": rating[listed] - average, "adjusted_rating": rating[listed]})

    return meetings.groupBy("season").applyInPandas(
        solve, "season string, team_id long, games long, net_rating double, schedule double, adjusted_rating double")


#: Season types that the team and player pages offer.
PAGE_SEASON_TYPES = ("regular", "playoffs", "playin")


def team_headlines(dim_teams: DataFrame, fact_team: DataFrame) -> DataFrame:
    """Record, win rate and mean ratings of every team in every season type of the page, also where it has no games."""
    listed = dim_teams.select("team_id", "full_name", F.explode(F.array(*map(F.lit, PAGE_SEASON_TYPES))).alias("season_type"))
    found = listed.join(team_summary(fact_team), ["team_id", "season_type"], "left")
    games, wins, losses = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("games", "wins", "losses"))
    return found.select(
        "team_id", "season_type", "full_name", games.alias("games"), wins.alias("wins"), losses.alias("losses"),
        F.concat(wins.cast("string"), F.lit("–"), losses.cast("string")).alias("record"),
        F.try_divide(wins * F.lit(100.0).cast("double"), games).alias("win_rate"), "net_rating", "off_rating", "def_rating", "pace")


def team_home_away(fact_team: DataFrame) -> DataFrame:
    """Record and mean ratings per team, season type and venue."""
    return (fact_team.withColumn("venue", _venue())
                     .groupBy("team_id", "season_type", "venue")
                     .agg(F.count(F.lit(1)).alias("games"),
                          F.count_if(F.col("won")).alias("wins"),
                          mean("pts").alias("ppg"), mean("off_rating").alias("off_rating"),
                          mean("def_rating").alias("def_rating"), mean("net_rating").alias("net_rating"))
                     .select("team_id", "season_type", "venue", "games", "wins",
                             (F.col("wins") * 100.0 / F.col("games")).alias("win_pct"),
                             "ppg", "off_rating", "def_rating", "net_rating"))


def team_summary_and_venues(fact_team: DataFrame) -> DataFrame:
    """The rows of :func:`team_summary` and, with a ``venue``, those of :func:`team_home_away`."""
    return by_venue_and_whole(fact_team, "team_id", _team_aggs()).withColumn("win_pct", F.col("wins") * 100.0 / F.col("games"))


#: A team's game before it is logged, and what the log adds.
TEAM_GAME = ["team_id", "season_type", "game_id", "game_date", "opponent", "is_home", "won",
             "pts", "opp_pts", "off_rating", "def_rating", "net_rating", "pace", "true_shooting_pct"]
TEAM_WINDOWS = {"keys": ["team_id", "season_type"], "running_wins": "won", "length": ROLLING_GAMES,
                "rolling": {"roll_net": "net_rating", "roll_off": "off_rating", "roll_def": "def_rating", "roll_pace": "pace"}}
TEAM_LOG = [*TEAM_GAME, "game_no", *TEAM_WINDOWS["rolling"], "win_pct"]


def team_games(fact_team: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Every team's games with the opponent's abbreviation."""
    opp = dim_teams.select(F.col("team_id").alias("opponent_id"), F.col("abbreviation").alias("opponent"))
    return fact_team.join(opp, "opponent_id", "left").select(*TEAM_GAME)


def team_game_log(fact_team: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Game-by-game log per team and season type with 10-game rolling ratings and pace."""
    return game_log_windows(team_games(fact_team, dim_teams), **TEAM_WINDOWS).select(*TEAM_LOG)


def team_trend_series(team_log: DataFrame) -> DataFrame:
    """Rolling offensive and defensive ratings in long form, NULLs kept."""
    wide = team_log.select("team_id", "season_type", "game_id", "game_date",
                           F.col("roll_off").alias("Offensive rating"),
                           F.col("roll_def").alias("Defensive rating"))
    return wide.unpivot(["team_id", "season_type", "game_id", "game_date"],
                        ["Offensive rating", "Defensive rating"], "series", "value")


def team_game_report(team_log: DataFrame) -> DataFrame:
    """The team game log as a report table with display text."""
    result = F.when(F.col("won"), F.lit("W")).when(~F.col("won"), F.lit("L"))
    score = F.concat(F.col("pts").cast("string"), F.lit("–"), F.col("opp_pts").cast("string"))
    return team_log.select(
        "team_id", "season_type", "game_id",
        F.col("game_date").alias("Date"), F.col("opponent").alias("Opponent"),
        F.when(F.col("is_home"), F.lit("Home")).otherwise(F.lit("Away")).alias("Venue"),
        result.alias("Result"), score.alias("Score"),
        F.col("off_rating").alias("ORtg"), F.col("def_rating").alias("DRtg"),
        F.col("net_rating").alias("NetRtg"), F.col("pace").alias("Pace"))


def team_without_player(fact_team: DataFrame, fact_player: DataFrame, dim_games: DataFrame) -> DataFrame:
    """Every team's regular-season record and net rating in the games that each of its players played and missed.

    Only games between the player's first and last for the team count, and
    only those with a loaded box score. Running totals over a team's season
    give what lies between two games, so no player meets every game.
    """
    lines = fact_player.where("season_type = 'regular'").join(dim_games.select("game_id", "season"), "game_id").select(
        "season", "team_id", "game_id", "game_date", "player_id")
    results = fact_team.select("game_id", "team_id", F.lit(1).alias("n"), F.col("won").cast("int").alias("w"),
                               F.col("net_rating").alias("net"), F.when(F.col("net_rating").isNotNull(), 1).alias("rated"))
    games = lines.drop("player_id").distinct().join(results, ["game_id", "team_id"], "left")
    counts = ["n", "w", "net", "rated"]
    games = games.select("season", "team_id", "game_id", "game_date", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
    so_far = Window.partitionBy("season", "team_id").orderBy("game_date", "game_id").rowsBetween(Window.unboundedPreceding, 0)
    games = games.select("*", *[F.sum(c).over(so_far).alias(f"{c}_so_far") for c in counts])

    place = ["game_date", "game_id"]
    after, before = ([F.col(f"{c}_so_far").alias(c) for c in counts], [(F.col(f"{c}_so_far") - F.col(c)).alias(c) for c in counts])
    found = lines.drop("game_date").join(games, ["season", "team_id", "game_id"]).groupBy("season", "team_id", "player_id").agg(
        *[F.sum(c).alias(c) for c in counts], F.max(F.struct(*place, *after)).alias("last"), F.min(F.struct(*place, *before)).alias("first"))
    missed = {c: F.col(f"last.{c}") - F.col(f"first.{c}") - F.col(c) for c in counts}
    return found.select(
        "season", "team_id", "player_id", F.col("n").alias("games_with"), F.col("w").alias("wins_with"),
        F.try_divide(F.col("net").cast("double"), F.col("rated")).alias("net_with"),
        missed["n"].alias("games_without"), missed["w"].alias("wins_without"),
        F.try_divide(missed["net"].cast("double"), missed["rated"]).alias("net_without"))


# --- players -----------------------------------------------------------------

_PLAYER_MEANS = [("mpg", "min"), ("ppg", "pts"), ("rpg", "reb"), ("apg", "ast"), ("spg", "stl"),
                 ("bpg", "blk"), ("topg", "turnovers"), ("ts_pct", "true_shooting_pct"),
                 ("efg_pct", "efg_pct")]


def _player_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("games"),
            *[mean(src).alias(name) for name, src in _PLAYER_MEANS],
            *[F.sum(c).cast("long").alias(c) for c in ["fgm", "fga", "fg3m", "fg3a"]]]


def player_summary(fact_player: DataFrame) -> DataFrame:
    """Per-game means, mean shooting rates and shot totals per player and season type."""
    return fact_player.groupBy("player_id", "season_type").agg(*_player_aggs())


def player_season_summary(fact_player: DataFrame, dim_games: DataFrame) -> DataFrame:
    """As :func:`player_summary`, per season (a traded player has one row per season)."""
    seasons = dim_games.select("game_id", "season")
    return (fact_player.join(seasons, "game_id", "inner")
                       .groupBy("player_id", "season", "season_type").agg(*_player_aggs()))


def player_home_away(fact_player: DataFrame) -> DataFrame:
    """Per-game scoring, rebounding, assists and true shooting per player, season type and venue."""
    return (fact_player.withColumn("venue", _venue())
                       .groupBy("player_id", "season_type", "venue")
                       .agg(F.count(F.lit(1)).alias("games"), mean("pts").alias("ppg"),
                            mean("reb").alias("rpg"), mean("ast").alias("apg"),
                            mean("true_shooting_pct").alias("ts_pct")))


def player_summary_and_venues(fact_player: DataFrame) -> DataFrame:
    """The rows of :func:`player_summary` and, with a ``venue``, those of :func:`player_home_away`."""
    return by_venue_and_whole(fact_player, "player_id", _player_aggs())


def player_headlines(dim_players: DataFrame, fact_player: DataFrame) -> DataFrame:
    """Games and per-game means of every player in every season type of the page, at home and away, also where there are no games."""
    listed = dim_players.select("player_id", "player_name", F.explode(F.array(*map(F.lit, PAGE_SEASON_TYPES))).alias("season_type"))
    home, points, shooting = F.col("is_home"), F.col("pts"), F.col("true_shooting_pct")
    means = {"mpg": "min", "ppg": "pts", "rpg": "reb", "apg": "ast", "home_ppg": F.when(home, points), "away_ppg": F.when(~home, points)}
    rates = {"ts_percent": shooting, "home_ts_percent": F.when(home, shooting), "away_ts_percent": F.when(~home, shooting)}
    found = fact_player.groupBy("player_id", "season_type").agg(
        F.count("*").alias("games"), *[mean(c).alias(name) for name, c in means.items()], *[(100 * mean(c)).alias(name) for name, c in rates.items()])
    return listed.join(found, ["player_id", "season_type"], "left").select(
        "player_id", "season_type", "player_name", F.coalesce("games", F.lit(0)).cast("long").alias("games"), "mpg", "ppg", "rpg", "apg",
        "ts_percent", "home_ppg", "away_ppg", "home_ts_percent", "away_ts_percent")


def player_team_history(stg_player_box: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Every player's stints: unbroken runs of listed games with one team, did-not-play lines included."""
    lines = stg_player_box.join(stg_games.select("game_id", "team_id", "game_date"), ["game_id", "team_id"])
    career = Window.partitionBy("player_id").orderBy("game_date", "game_id")  # the games of one player
    moved = F.lag("team_id").over(career) != F.col("team_id")
    lines = lines.select("player_id", "team_id", "game_date", "minutes", F.when(moved, 1).otherwise(0).alias("moved"), "game_id")
    stints = lines.withColumn("stint", (1 + F.sum("moved").over(career.rowsBetween(Window.unboundedPreceding, 0))).cast("int")).groupBy(
        "player_id", "stint").agg(F.first("team_id").alias("team_id"), F.min("game_date").alias("first_game_date"),
                                  F.max("game_date").alias("last_game_date"), F.count("*").alias("listed_games"), F.count("minutes").alias("played_games"))
    return stints.withColumn("is_current", F.col("stint") == F.max("stint").over(Window.partitionBy("player_id")))


#: A player's game before it is logged, and what the log adds.
PLAYER_GAME = ["player_id", "season_type", "game_id", "game_date", "opponent", "is_home", "min",
               "pts", "reb", "ast", "stl", "blk", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
               "turnovers", "plus_minus", "true_shooting_pct", "efg_pct"]
PLAYER_WINDOWS = {"keys": ["player_id", "season_type"], "running_wins": None, "length": ROLLING_GAMES,
                  "rolling": {"roll_pts": "pts", "roll_min": "min", "roll_reb": "reb", "roll_ast": "ast", "roll_ts": "true_shooting_pct"}}
PLAYER_LOG = [*PLAYER_GAME, "game_no", *PLAYER_WINDOWS["rolling"]]


def player_games(fact_player: DataFrame, dim_games: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Every player's games with the opponent's abbreviation."""
    games = dim_games.select("game_id", "home_team_id", "away_team_id")
    opp_id = F.when(F.col("is_home"), F.col("away_team_id")).otherwise(F.col("home_team_id"))
    rows = fact_player.join(games, "game_id", "inner").withColumn("_opp_id", opp_id)
    opp = dim_teams.select(F.col("team_id").alias("_opp_id"), F.col("abbreviation").alias("opponent"))
    return rows.join(opp, "_opp_id", "left").select(*PLAYER_GAME)


def player_game_log(fact_player: DataFrame, dim_games: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Game-by-game log per player and season type with 10-game rolling means."""
    return game_log_windows(player_games(fact_player, dim_games, dim_teams), **PLAYER_WINDOWS).select(*PLAYER_LOG)


#: The part of a player's log that the trend series show.
PLAYER_TREND_GAME = ["player_id", "season_type", "game_id", "game_date", "reb", "ast"]
PLAYER_TREND_WINDOWS = PLAYER_WINDOWS | {"rolling": {"roll_reb": "reb", "roll_ast": "ast"}}


def player_trend_series(player_log: DataFrame) -> DataFrame:
    """Rolling rebounds and assists in long form, NULLs kept."""
    wide = player_log.select("player_id", "season_type", "game_id", "game_date",
                             F.col("roll_reb").alias("Rebounds"), F.col("roll_ast").alias("Assists"))
    return wide.unpivot(["player_id", "season_type", "game_id", "game_date"],
                        ["Rebounds", "Assists"], "series", "value")


def player_game_report(player_log: DataFrame) -> DataFrame:
    """The player game log as a report table: made-attempted text and values as stored."""
    def made_att(m: str, a: str) -> Column:
        return F.concat(F.col(m).cast("string"), F.lit("-"), F.col(a).cast("string"))
    return player_log.select(
        "player_id", "season_type", "game_id",
        F.col("game_date").alias("Date"), F.col("opponent").alias("Opponent"),
        F.when(F.col("is_home"), F.lit("Home")).otherwise(F.lit("Away")).alias("Venue"),
        F.col("min").alias("Min"), F.col("pts").alias("PTS"), F.col("reb").alias("REB"),
        F.col("ast").alias("AST"), made_att("fgm", "fga").alias("FG"),
        made_att("fg3m", "fg3a").alias("3P"), F.col("true_shooting_pct").alias("TS%"),
        F.col("plus_minus").alias("+/-"))
