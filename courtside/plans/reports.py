"""Every read-only report as a function of (spark, source folder).

Each function stages the landed feeds of its source folder, builds what it
needs from them and returns a lazy DataFrame; nothing is collected.
Reports on the warehouse alone also take a published
:class:`~courtside.operators.warehouse.Warehouse` in place of the folder,
narrowed with ``only`` where wanted; then they decode and store nothing.
Parameters that a dashboard would pass (minimum games, as-of date, the
selected team or player) are keyword arguments with the defaults the
reports document.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import session
from courtside.operators import analytics, audits, changes, quality, sequence, staging, warehouse
from courtside.plans import landing, pages
from courtside.sources import feeds

#: A folder of landed feeds, or a warehouse that is already published.
Source = str | warehouse.Warehouse


def _staged(spark: SparkSession, source_dir: str) -> landing.Staging:
    return landing.stage_feeds(spark, source_dir)


def _wh(spark: SparkSession, source: Source) -> warehouse.Warehouse:
    return source if isinstance(source, warehouse.Warehouse) else landing.warehouse_from_feeds(spark, source)


def _log_wh(spark: SparkSession, source: Source, lines_once: bool = False) -> warehouse.Warehouse:
    """The warehouse for reports that read their facts several times.

    With ``lines_once`` the facts are all that is built from the staged player lines, which then need no copy of their own.
    """
    return source if isinstance(source, warehouse.Warehouse) else _stored_wh(spark, source, {"stg_player_box"} if lines_once else set())[0]


def _stored_wh(spark: SparkSession, source_dir: str, read_once: Collection[str] = ()) -> tuple[warehouse.Warehouse, DataFrame]:
    """The warehouse and staged games, each computed once, for reports that read a table many times.

    Game logs read their facts three times (counts, offsets, chunk copies)
    and multi-part reports once per part; from the stored copies each read
    is a scan, not a new decoding of the landed documents.
    """
    stored = _stored_staging(_staged(spark, source_dir), read_once)
    return stored.warehouse().stored(session.stored), stored.stg_games


def _stored_staging(st: landing.Staging, read_once: Collection[str] = ()) -> landing.Staging:
    """The same staged tables, each written when first used, but for those that are ``read_once``."""
    return landing.Staging(**{n: (lambda n=n: st.table(n) if n in read_once else session.stored(st.table(n), n)) for n in landing.Staging.NAMES})


# --- staging -----------------------------------------------------------------

def stage_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).public("stg_games")


def stage_player_box(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).public("stg_player_box")


def stage_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).public("stg_teams")


def stage_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).public("stg_players")


def quarantined_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.quarantined_documents(_staged(spark, source_dir))


# --- warehouse builds --------------------------------------------------------

def build_dim_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_teams


def build_dim_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_games


def build_dim_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_players


def build_player_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_player_game_stats


def build_team_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_team_game_stats


# --- analytics ---------------------------------------------------------------

def list_teams(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.list_teams(_wh(spark, source).dim_teams)


def list_seasons(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.list_seasons(_wh(spark, source).dim_games)


def qualified_players(spark: SparkSession, source: Source,
                      min_games: int = analytics.MIN_GAMES) -> DataFrame:
    # Each warehouse table is read once here, but two of them read the staged player lines.
    wh = source if isinstance(source, warehouse.Warehouse) else _stored_staging(_staged(spark, source)).warehouse()
    return analytics.qualified_players(wh.fact_player_game_stats, wh.dim_players, wh.dim_teams, min_games)


def leading_scorer(spark: SparkSession, source: Source, min_games: int = analytics.MIN_GAMES) -> DataFrame:
    return analytics.leading_scorer(qualified_players(spark, source, min_games))


def player_directory(spark: SparkSession, source: Source, min_games: int = analytics.MIN_GAMES) -> DataFrame:
    return analytics.player_directory(qualified_players(spark, source, min_games))


def team_summary(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.team_summary(_wh(spark, source).fact_team_game_stats)


def conference_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = _staged(spark, source_dir)
    wh = staged.warehouse()
    return analytics.conference_standings(wh.fact_team_game_stats, wh.dim_games, staged.stg_teams)


def head_to_head(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.head_to_head(_wh(spark, source).fact_team_game_stats)


def league_trends(spark: SparkSession, source: Source) -> DataFrame:
    wh = _wh(spark, source)
    return analytics.league_trends(wh.fact_team_game_stats, wh.dim_games)


def team_headlines(spark: SparkSession, source: Source, team_id: int | None = None, season_type: str | None = None,
                   season: str | None = None) -> DataFrame:
    wh = _wh(spark, source).only(season=season)
    found = analytics.team_headlines(wh.dim_teams, wh.fact_team_game_stats)
    for column, value in (("team_id", team_id), ("season_type", season_type)):
        found = found if value is None else found.where(F.col(column) == F.lit(value))
    return found


def record_vs_playoff_teams(spark: SparkSession, source: Source) -> DataFrame:
    wh = _log_wh(spark, source)
    return analytics.record_vs_playoff_teams(wh.fact_team_game_stats, wh.dim_games)


def adjusted_ratings(spark: SparkSession, source: Source) -> DataFrame:
    wh = _wh(spark, source)
    return analytics.adjusted_ratings(wh.fact_team_game_stats, wh.dim_games)


def team_without_player(spark: SparkSession, source: Source) -> DataFrame:
    wh = _log_wh(spark, source, lines_once=True)
    return analytics.team_without_player(wh.fact_team_game_stats, wh.fact_player_game_stats, wh.dim_games)


def team_season_summary(spark: SparkSession, source: Source) -> DataFrame:
    wh = _wh(spark, source)
    return analytics.team_season_summary(wh.fact_team_game_stats, wh.dim_games)


def team_home_away(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.team_home_away(_wh(spark, source).fact_team_game_stats)


def team_game_log(spark: SparkSession, source: Source) -> DataFrame:
    wh = _log_wh(spark, source)
    return analytics.team_game_log(wh.fact_team_game_stats, wh.dim_teams)


def team_trend_series(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.team_trend_series(team_game_log(spark, source))


def team_game_report(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.team_game_report(team_game_log(spark, source))


def player_summary(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.player_summary(_wh(spark, source).fact_player_game_stats)


def player_headlines(spark: SparkSession, source: Source, player_id: int | None = None, season_type: str | None = None,
                     season: str | None = None) -> DataFrame:
    wh = _log_wh(spark, source).only(season=season)
    found = analytics.player_headlines(wh.dim_players, wh.fact_player_game_stats)
    for column, value in (("player_id", player_id), ("season_type", season_type)):
        found = found if value is None else found.where(F.col(column) == F.lit(value))
    return found


def player_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return analytics.player_team_history(st.stg_player_box, st.stg_games)


def player_season_summary(spark: SparkSession, source: Source) -> DataFrame:
    wh = _wh(spark, source)
    return analytics.player_season_summary(wh.fact_player_game_stats, wh.dim_games)


def player_home_away(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.player_home_away(_wh(spark, source).fact_player_game_stats)


def player_game_log(spark: SparkSession, source: Source) -> DataFrame:
    wh = _log_wh(spark, source, lines_once=True)
    return analytics.player_game_log(wh.fact_player_game_stats, wh.dim_games, wh.dim_teams)


def player_trend_series(spark: SparkSession, source: Source) -> DataFrame:
    """The trends of the players' game logs; only the columns that these need are written and sorted."""
    wh = source if isinstance(source, warehouse.Warehouse) else _stored_staging(_staged(spark, source), {"stg_player_box"}).warehouse()
    games = analytics.player_games(wh.fact_player_game_stats, wh.dim_games, wh.dim_teams).select(*analytics.PLAYER_TREND_GAME)
    games = games if isinstance(source, warehouse.Warehouse) else session.stored(games, "player_games")
    return analytics.player_trend_series(sequence.game_log_windows(games, **analytics.PLAYER_TREND_WINDOWS))


def player_game_report(spark: SparkSession, source: Source) -> DataFrame:
    return analytics.player_game_report(player_game_log(spark, source))


def team_trends_page(spark: SparkSession, source: Source, team_id: int | None = None,
                     season_type: str = "regular") -> DataFrame:
    return pages.team_trends_page(_log_wh(spark, source), team_id, season_type)


def player_deep_dive_page(spark: SparkSession, source: Source, player_id: int | None = None,
                          season_type: str = "regular", min_games: int = analytics.MIN_GAMES) -> DataFrame:
    return pages.player_deep_dive_page(_log_wh(spark, source), player_id,
                                       season_type, min_games)


# --- staging audits ----------------------------------------------------------

def audit_rows_per_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_rows_per_game(_staged(spark, source_dir).stg_games)


def audit_matchup_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_matchup_agreement(_staged(spark, source_dir).stg_games)


def audit_row_relative_home(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return audits.audit_row_relative_home(st.stg_games, st.warehouse().dim_games)


def audit_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_participation(_staged(spark, source_dir).stg_player_box)


def audit_position_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_position_coverage(_staged(spark, source_dir).stg_player_box)


def audit_team_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return audits.audit_team_totals(st.stg_player_box, st.stg_games)


def orphan_box_games(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return audits.orphan_box_games(st.stg_player_box, st.stg_games)


def pending_games(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return audits.pending_games(st.stg_games, st.stg_player_box)


def unresolved_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unresolved_games(_staged(spark, source_dir).stg_games)


def season_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.season_of_date(_staged(spark, source_dir).stg_games)


def traded_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.traded_players(_staged(spark, source_dir).stg_players)


def game_type_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.game_type_census(feeds.read_feed(spark, source_dir, "scoreboard_feed"))


def box_document_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.box_document_totals(feeds.read_feed(spark, source_dir, "boxscore_feed"))


def superseded_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.superseded_rows_audit(landing.candidates(spark, source_dir))


def lines_corrected_to_dnp(spark: SparkSession, source_dir: str) -> DataFrame:
    cands = landing.candidates(spark, source_dir)
    st = landing.stage_from(cands)
    return audits.lines_corrected_to_dnp(cands["stg_player_box"].rows, st.stg_player_box)


def box_score_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.box_score_corrections(landing.candidates(spark, source_dir)["stg_player_box"].rows)


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    cands = landing.candidates(spark, source_dir)
    games, box = (audits.load_history(feeds.read_feed(spark, source_dir, staging.CANDIDATES[t][0]), cands[t], t)
                  for t in ("stg_games", "stg_player_box"))
    return games.unionByName(box)


def warehouse_changes(spark: SparkSession, source_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Warehouse rows that the documents landed from ``since`` on added, changed or removed.

    By default ``since`` is 60 days before the last game or box-score document.
    Only games and players that these documents can change are staged and compared.
    """
    cands = {t: c.stored() for t, c in landing.candidates(spark, source_dir).items()}
    if since is None:
        landed = [feeds.read_feed(spark, source_dir, f).agg(F.max("landed_at")).first()[0] for f in ("scoreboard_feed", "boxscore_feed")]
        since = max((t for t in landed if t), default=dt.datetime(1970, 3, 2)) - dt.timedelta(days=60)
    old, new = landing.changing_states(cands, since)
    return changes.warehouse_changes(*(
        warehouse.Warehouse(**{n: (dims if n in ("dim_teams", "dim_players") else games).table(n) for n in warehouse.Warehouse.NAMES})
        for games, dims in ([_stored_staging(st).warehouse() for st in state] for state in (old, new))))


# --- warehouse checks --------------------------------------------------------

def _check(name: str, spark: SparkSession, source_dir: str, as_of: dt.date | str | None) -> DataFrame:
    st = _staged(spark, source_dir)
    return quality.check_builders(st.warehouse(), st.stg_games if name == "staging_not_transformed" else None,
                                  as_of)[name]()


def check(name: str):
    """A report function running the single warehouse check ``name``."""
    def run(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
        return _check(name, spark, source_dir, as_of)
    run.__name__ = name
    run.__doc__ = f"The warehouse check {name} over the warehouse built from ``source_dir``."
    return run


player_points_reconcile = check("player_points_reconcile")
player_impossible_shooting = check("player_impossible_shooting")
player_minutes_range = check("player_minutes_range")
dnp_leaked_into_facts = check("dnp_leaked_into_facts")
team_rows_per_game = check("team_rows_per_game")
team_game_below_five_players = check("team_game_below_five_players")
staging_not_transformed = check("staging_not_transformed")
player_ts_pct_range = check("player_ts_pct_range")
team_pace_range = check("team_pace_range")
team_rating_range = check("team_rating_range")
team_off_def_mirror = check("team_off_def_mirror")
team_game_thin_roster_recent = check("team_game_thin_roster_recent")
warehouse_freshness = check("warehouse_freshness")


def quality_report(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    wh, stg_games = _stored_wh(spark, source_dir)
    return quality.quality_report(wh, stg_games, as_of)


def quality_verdict(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                    strict: bool = False) -> DataFrame:
    return quality.quality_verdict(quality_report(spark, source_dir, as_of), strict)


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    wh, stg_games = _stored_wh(spark, source_dir)
    return quality.constraint_violations(wh, stg_games)
