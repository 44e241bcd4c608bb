"""The star schema: three dimensions and two facts built from staging.

All builds are DataFrame -> DataFrame and recompute from the whole of
staging. Latest-row picks use ``max_by`` over an explicit ordering, which
aggregates partially on the map side, so a team with many games does not
become one hot task. The team fact pairs the two sides of a game with a
window over ``game_id`` (two rows per game) instead of a self join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import codes, metrics


class Warehouse:
    """The five published tables.

    Tables may be given as DataFrames or as functions that build one; a
    function is called the first time its table is used.
    """

    NAMES = ("dim_teams", "dim_games", "dim_players", "fact_player_game_stats", "fact_team_game_stats")

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(self.NAMES) - set(tables)
        if missing:
            raise ValueError(f"missing warehouse tables: {sorted(missing)}")
        self._given = tables
        self._built: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._built:
            given = self._given[name]
            self._built[name] = given() if callable(given) else given
        return self._built[name]

    dim_teams = property(lambda self: self.table("dim_teams"))
    dim_games = property(lambda self: self.table("dim_games"))
    dim_players = property(lambda self: self.table("dim_players"))
    fact_player_game_stats = property(lambda self: self.table("fact_player_game_stats"))
    fact_team_game_stats = property(lambda self: self.table("fact_team_game_stats"))

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in self.NAMES}

    def only(self, team_id: int | None = None, player_id: int | None = None, season_type: str | None = None,
             season: str | None = None) -> Warehouse:
        """The same dimensions with the facts of one team, player, season type or season; None leaves a choice open."""
        def narrowed(name: str, **wanted) -> DataFrame:
            facts = self.table(name)
            for column, value in wanted.items():
                if value is not None:
                    facts = facts.where(F.col(column) == F.lit(value))
            if season is not None:
                facts = facts.join(self.dim_games.where(F.col("season") == F.lit(season)).select("game_id"), "game_id", "left_semi")
            return facts

        return Warehouse(**{n: (lambda n=n: self.table(n)) for n in self.NAMES} | {
            "fact_player_game_stats": lambda: narrowed("fact_player_game_stats", team_id=team_id, player_id=player_id, season_type=season_type),
            "fact_team_game_stats": lambda: narrowed("fact_team_game_stats", team_id=team_id, season_type=season_type)})

    def stored(self, store: Callable[[DataFrame, str], DataFrame]) -> Warehouse:
        """The same tables, each passed with its name through ``store`` on first use."""
        return Warehouse(**{n: (lambda n=n: store(self.table(n), n)) for n in self.NAMES})


DIM_PLAYERS = ["player_id", "player_name", "position", "team_id"]


def build_dim_teams(stg_games: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Full name and abbreviation from each team's latest game row (by date, then game id);
    city, conference, division and short name from its standings row of the latest season.
    The short name falls back to the full name. Teams only in standings are absent."""
    latest_game = (stg_games.groupBy("team_id").agg(
        F.max_by(F.struct("team_name", "team_abbreviation"), F.struct("game_date", "game_id")).alias("g")))
    latest_standing = (stg_teams.groupBy("team_id").agg(
        F.max_by(F.struct("team_city", "team_name", "conference", "division"), F.col("season")).alias("s")))
    joined = latest_game.join(latest_standing, "team_id", "left")
    return joined.select(
        "team_id",
        F.coalesce(F.col("s.team_name"), F.col("g.team_name")).alias("team_name"),
        F.col("s.team_city").alias("team_city"),
        F.col("g.team_name").alias("full_name"),
        F.col("g.team_abbreviation").alias("abbreviation"),
        F.col("s.conference").alias("conference"),
        F.col("s.division").alias("division"),
    )


def home_abbreviation(matchup: Column) -> Column:
    """The home side named by a matchup text: before ' vs. ', else after ' @ ', else NULL."""
    return (F.when(matchup.contains(" vs. "), F.split_part(matchup, F.lit(" vs. "), F.lit(1)))
             .when(matchup.contains(" @ "), F.split_part(matchup, F.lit(" @ "), F.lit(2))))


def side_flags(stg_games: DataFrame) -> DataFrame:
    """Staged game rows with ``is_home_row`` / ``is_away_row`` read from their own matchup text."""
    home = home_abbreviation(F.col("matchup"))
    return stg_games.select(
        "*",
        F.coalesce(F.col("team_abbreviation") == home, F.lit(False)).alias("is_home_row"),
        F.coalesce(home.isNotNull() & (F.col("team_abbreviation") != home), F.lit(False)).alias("is_away_row"),
    )


def resolve_sides(stg_games: DataFrame) -> DataFrame:
    """Per game: staged row count, date, season and both resolved team ids (NULL when unresolved)."""
    flagged = side_flags(stg_games)
    return flagged.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.max("game_date").alias("game_date"),
        F.max(F.substring("season_id", 2, 16).try_cast("int")).alias("_start_year"),
        F.max(F.when(F.col("is_home_row"), F.col("team_id"))).alias("home_team_id"),
        F.max(F.when(F.col("is_away_row"), F.col("team_id"))).alias("away_team_id"),
    )


def build_dim_games(stg_games: DataFrame) -> DataFrame:
    """One row per game whose home and away teams both resolve from the matchup text."""
    sides = resolve_sides(stg_games)
    return (sides.filter(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
                 .select("game_id", "game_date",
                         codes.season_label(F.col("_start_year")).alias("season"),
                         codes.season_type(F.col("game_id")).alias("season_type"),
                         "home_team_id", "away_team_id"))


def build_dim_players(stg_player_box: DataFrame, stg_games: DataFrame, stg_players: DataFrame) -> DataFrame:
    """Name and current team from each player's latest box line whose (game, team) is a staged
    game row (did-not-play lines included); position from the latest roster season, ties to
    the greatest team id."""
    games = stg_games.select("game_id", "team_id", "game_date")
    lines = stg_player_box.select("game_id", "team_id", "player_id", "first_name", "family_name")
    matched = lines.join(games, ["game_id", "team_id"], "inner")
    latest = matched.groupBy("player_id").agg(
        F.max_by(F.struct("first_name", "family_name", "team_id"), F.struct("game_date", "game_id")).alias("l"))
    roster = stg_players.groupBy("player_id").agg(
        F.max_by(F.col("position"), F.struct("season", "team_id")).alias("position"))
    named = latest.select(
        "player_id",
        F.trim(F.concat(F.coalesce(F.col("l.first_name"), F.lit("")), F.lit(" "),
                        F.coalesce(F.col("l.family_name"), F.lit("")))).alias("player_name"),
        F.col("l.team_id").alias("team_id"))
    return named.join(roster, "player_id", "left").select(*DIM_PLAYERS)


def build_player_facts(stg_player_box: DataFrame, dim_games: DataFrame) -> DataFrame:
    """Every played line (non-NULL minutes) of a game in the dimension, with decimal minutes,
    true shooting, effective field-goal rate, date, venue and season type."""
    played = stg_player_box.filter(F.col("minutes").isNotNull())
    games = dim_games.select("game_id", "game_date", "season_type", "home_team_id")
    joined = played.join(games, "game_id", "inner")
    return joined.select(
        "game_id", "player_id", "team_id",
        metrics.played_minutes(F.col("minutes")).alias("min"),
        "pts", "reb", "oreb", "dreb", "ast", "stl", "blk", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
        "turnovers", "pf", "plus_minus",
        metrics.true_shooting(F.col("pts"), F.col("fga"), F.col("fta")).alias("true_shooting_pct"),
        metrics.effective_fg(F.col("fgm"), F.col("fg3m"), F.col("fga")).alias("efg_pct"),
        "game_date",
        (F.col("home_team_id") == F.col("team_id")).alias("is_home"),
        "season_type",
    )


def build_team_facts(stg_games: DataFrame, dim_games: DataFrame) -> DataFrame:
    """Each side of a dimension game that has exactly two staged rows, paired with its opponent.

    The opponent is the row before or after in the game, so pairing needs no
    self join.
    """
    g = Window.partitionBy("game_id")
    by_team, side = g.orderBy("team_id"), F.struct("team_id", "pts")
    units = metrics.possession_units(F.col("fga"), F.col("fta"), F.col("oreb"), F.col("tov"))
    rows = stg_games.select("*", units.alias("_units"))
    paired = rows.select(
        "*",
        F.count(F.lit(1)).over(g).alias("_rows"),
        F.coalesce(F.lag(side).over(by_team), F.lead(side).over(by_team)).alias("_other"),
        F.when(F.count("_units").over(g) == 2, F.sum("_units").over(g)).alias("_both"),
    ).filter(F.col("_rows") == 2).drop("game_date")
    games = dim_games.select("game_id", "game_date", "season_type", "home_team_id")
    joined = paired.join(games, "game_id", "inner")
    both = F.col("_both")
    return joined.select(
        "game_id", "team_id", F.col("_other.team_id").alias("opponent_id"),
        "pts", F.col("_other.pts").alias("opp_pts"),
        (F.col("wl") == "W").alias("won"),
        (F.col("home_team_id") == F.col("team_id")).alias("is_home"),
        "reb", "oreb", "dreb", "ast", "stl", "blk", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
        F.col("tov").alias("turnovers"), "pf",
        metrics.possessions(both, F.lit(0)).alias("possessions"),
        F.when(F.col("min") > 0, metrics.pace(both, F.col("min"))).alias("pace"),
        metrics.rating(F.col("pts"), both).alias("off_rating"),
        metrics.rating(F.col("_other.pts"), both).alias("def_rating"),
        metrics.rating(F.col("pts") - F.col("_other.pts"), both).alias("net_rating"),
        metrics.true_shooting(F.col("pts"), F.col("fga"), F.col("fta")).alias("true_shooting_pct"),
        "game_date", "season_type",
    )


Source = DataFrame | Callable[[], DataFrame]


def _get(source: Source) -> DataFrame:
    return source() if callable(source) else source


def build_warehouse(stg_games: Source, stg_player_box: Source,
                    stg_teams: Source, stg_players: Source) -> Warehouse:
    """All five tables from staging, each built when first used; facts come from the game dimension.

    Staged tables may be given as DataFrames or as functions returning one.
    """
    holder: dict[str, Warehouse] = {}
    wh = Warehouse(
        dim_teams=lambda: build_dim_teams(_get(stg_games), _get(stg_teams)),
        dim_games=lambda: build_dim_games(_get(stg_games)),
        dim_players=lambda: build_dim_players(_get(stg_player_box), _get(stg_games), _get(stg_players)),
        fact_player_game_stats=lambda: build_player_facts(_get(stg_player_box), holder["wh"].dim_games),
        fact_team_game_stats=lambda: build_team_facts(_get(stg_games), holder["wh"].dim_games),
    )
    holder["wh"] = wh
    return wh
