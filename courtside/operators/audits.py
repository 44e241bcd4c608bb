"""Audits of staging: profiles and exception lists that explain the data.

Unlike the warehouse checks these return the offending keys (or a small
profile), so a reader can see which games, lines or documents to look at.
All are grouped aggregates or anti joins on game or player keys; none
orders or collects whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions import codes
from courtside.operators import staging
from courtside.operators.warehouse import side_flags
from courtside.sources import feeds


def audit_rows_per_game(stg_games: DataFrame) -> DataFrame:
    """How many games have one, two, three... staged team rows."""
    per_game = stg_games.groupBy("game_id").agg(F.count(F.lit(1)).alias("rows_per_game"))
    return per_game.groupBy("rows_per_game").agg(F.count(F.lit(1)).alias("games"))


def matchup_pair(matchup: Column) -> Column:
    """(home, away) abbreviations from 'A vs. B' (A, B) or 'A @ B' (B, A); NULL when neither."""
    vs, at = F.lit(" vs. "), F.lit(" @ ")
    return (F.when(matchup.contains(" vs. "),
                   F.struct(F.split_part(matchup, vs, F.lit(1)).alias("home"),
                            F.split_part(matchup, vs, F.lit(2)).alias("away")))
             .when(matchup.contains(" @ "),
                   F.struct(F.split_part(matchup, at, F.lit(2)).alias("home"),
                            F.split_part(matchup, at, F.lit(1)).alias("away"))))


def audit_matchup_agreement(stg_games: DataFrame) -> DataFrame:
    """Games whose rows parse to different (home, away) pairs, or hold unreadable text."""
    pair = matchup_pair(F.col("matchup"))
    per_game = (stg_games.select("game_id", pair.alias("_pair"))
                         .groupBy("game_id")
                         .agg(F.count_distinct("_pair").alias("pairs"),
                              F.count_if(F.col("_pair").isNull()).alias("unparseable_rows")))
    return per_game.filter((F.col("pairs") > 1) | (F.col("unparseable_rows") > 0))


def audit_row_relative_home(stg_games: DataFrame, dim_games: DataFrame) -> DataFrame:
    """Staged rows whose own ' vs. ' reading disagrees with the game's resolved home team."""
    games = dim_games.select("game_id", "home_team_id")
    naive = F.coalesce(F.col("matchup").contains(" vs. "), F.lit(False))
    structural = F.coalesce(F.col("team_id") == F.col("home_team_id"), F.lit(False))
    return (stg_games.join(games, "game_id", "inner")
                     .select("game_id", "team_id", naive.alias("naive_home"),
                             structural.alias("structural_home"))
                     .filter(F.col("naive_home") != F.col("structural_home")))


def audit_participation(stg_player_box: DataFrame) -> DataFrame:
    """Played and did-not-play line counts, comments and missing values of played lines."""
    played = F.col("minutes").isNotNull()
    dnp = F.col("minutes").isNull()
    comment = F.col("comment").isNotNull()
    return stg_player_box.agg(
        F.count_if(played).alias("played"),
        F.count_if(dnp).alias("did_not_play"),
        F.count_if(dnp & comment).alias("dnp_with_comment"),
        F.count_if(played & comment).alias("played_with_comment"),
        F.count_if(played & F.col("position").isNull()).alias("played_null_position"),
        F.count_if(played & F.col("plus_minus").isNull()).alias("played_null_plus_minus"),
    )


def audit_position_coverage(stg_player_box: DataFrame) -> DataFrame:
    """Staged lines per position; NULL is shown as '(blank)'."""
    return (stg_player_box.groupBy(F.coalesce(F.col("position"), F.lit("(blank)")).alias("position"))
                          .agg(F.count(F.lit(1)).alias("rows")))


def audit_team_totals(stg_player_box: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Sum of player points against the team total, for team-games on either side."""
    players = stg_player_box.groupBy("game_id", "team_id").agg(
        F.sum("pts").cast("long").alias("sum_of_players"), F.lit(True).alias("_has_players"))
    teams = stg_games.select("game_id", "team_id", F.col("pts").alias("team_total"))
    joined = players.join(teams, ["game_id", "team_id"], "full_outer")
    sum_players = F.when(F.col("_has_players"), F.col("sum_of_players"))
    return joined.select("game_id", "team_id", sum_players.alias("sum_of_players"), "team_total",
                         F.coalesce(sum_players == F.col("team_total"), F.lit(False)).alias("match"))


def orphan_box_games(stg_player_box: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Games with staged player rows and no staged game row."""
    per_game = stg_player_box.groupBy("game_id").agg(F.count(F.lit(1)).alias("player_rows"))
    return per_game.join(stg_games.select("game_id"), "game_id", "left_anti")


def pending_games(stg_games: DataFrame, stg_player_box: DataFrame) -> DataFrame:
    """In-scope staged games without a single staged player row: the box-score work list."""
    games = stg_games.filter(codes.in_scope(F.col("game_id"))).select("game_id").distinct()
    return games.join(stg_player_box.select("game_id"), "game_id", "left_anti")


def unresolved_games(stg_games: DataFrame) -> DataFrame:
    """In-scope staged games the game dimension drops, and which side failed to resolve."""
    flagged = side_flags(stg_games.filter(codes.in_scope(F.col("game_id"))))
    per_game = flagged.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        (F.count_if(F.col("is_home_row")) == 0).alias("no_home"),
        (F.count_if(F.col("is_away_row")) == 0).alias("no_away"),
        F.max(F.when(F.col("is_home_row"), F.col("team_id"))).alias("_home"),
        F.max(F.when(F.col("is_away_row"), F.col("team_id"))).alias("_away"),
    )
    dropped = F.col("_home").isNull() | F.col("_away").isNull()
    return per_game.filter(dropped).select("game_id", "staged_rows", "no_home", "no_away")


def season_of_date(stg_games: DataFrame) -> DataFrame:
    """Each distinct staged game date with its season label."""
    dates = stg_games.select("game_date").filter(F.col("game_date").isNotNull()).distinct()
    return dates.select("game_date", codes.season_of_date(F.col("game_date")).alias("season"))


def traded_players(stg_players: DataFrame) -> DataFrame:
    """Players on two or more teams' rosters in one season."""
    per_season = stg_players.groupBy("player_id", "season").agg(
        F.count_distinct("team_id").alias("teams"),
        F.max_by("player_name", "team_id").alias("player_name"))
    return per_season.filter(F.col("teams") >= 2)


# --- audits that read the landed documents -----------------------------------

def game_type_census(scoreboard_docs: DataFrame) -> DataFrame:
    """Listed games and team rows per game type, all types, replayed documents once."""
    rows = staging.game_rows_all_types(scoreboard_docs).dropDuplicates(["feed_id", "src_pos"])
    typed = rows.select("game_id", codes.game_type(F.col("game_id")).alias("game_type"),
                        codes.in_scope(F.col("game_id")).alias("in_scope"))
    return typed.groupBy("game_type").agg(F.max("in_scope").alias("in_scope"),
                                          F.count_distinct("game_id").alias("games"),
                                          F.count(F.lit(1)).alias("rows"))


def box_document_totals(box_docs: DataFrame) -> DataFrame:
    """Per valid box document and side: listed team points against the sum of player points.

    The sums are taken inside each document row with array aggregates, so
    only the small per-side result is shuffled when replays are removed.
    """
    parsed = feeds.parse_box(box_docs, ["feed_id"]).filter(F.col("valid_json"))

    def side(name: str, label: str) -> Column:
        team = F.col("box")[name]
        pts = F.transform(F.coalesce(team["players"], F.array()),
                          lambda p: F.try_element_at(p["statistics"], F.lit("points")).try_cast("long"))
        have = F.filter(pts, lambda x: x.isNotNull())
        return F.struct(
            F.lit(label).alias("side"),
            team["teamId"].try_cast("long").alias("team_id"),
            F.try_element_at(team["statistics"], F.lit("points")).try_cast("long").alias("listed_points"),
            F.aggregate(have, F.lit(0).cast("long"), lambda acc, x: acc + x).alias("players_points"),
            (F.size(pts) - F.size(have)).cast("long").alias("missing_points"),
        )

    sides = parsed.select("feed_id", F.inline(F.array(side("homeTeam", "home"), side("awayTeam", "away"))))
    match = F.coalesce((F.col("listed_points") == F.col("players_points")) & (F.col("missing_points") == 0),
                       F.lit(False))
    return (sides.select("feed_id", "side", "team_id", "listed_points", "players_points",
                         "missing_points", match.alias("match"))
                 .dropDuplicates(["feed_id", "side"]))


def superseded_rows_audit(candidates: dict[str, staging.Candidates]) -> DataFrame:
    """Per feed: candidate rows read, distinct keys staged, and rows superseded by a later version."""
    parts = []
    for table, cand in candidates.items():
        feed = staging.CANDIDATES[table][0]
        key = schemas.STAGING_KEYS[table]
        rows = cand.rows.dropDuplicates(["src_feed_id", "src_pos"])
        counted = rows.agg(F.count(F.lit(1)).alias("candidate_rows"),
                           F.count_distinct(F.struct(*key)).alias("staged_keys"))
        parts.append(counted.select(F.lit(feed).alias("feed"), "candidate_rows", "staged_keys",
                                    (F.col("candidate_rows") - F.col("staged_keys")).alias("superseded")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lines_corrected_to_dnp(box_candidates: DataFrame, stg_player_box: DataFrame) -> DataFrame:
    """Staged did-not-play lines that an earlier accepted document showed as played.

    ``stg_player_box`` must carry its arrival columns (``src_*``).
    """
    staged = stg_player_box.filter(F.col("minutes").isNull()).select(
        "game_id", "player_id", F.col("src_landed_at").alias("_s_at"), F.col("src_feed_id").alias("staged_feed"))
    played = box_candidates.filter(F.col("minutes").isNotNull()).select(
        "game_id", "player_id", "src_landed_at", "src_feed_id")
    earlier = (F.struct(F.col("src_landed_at"), F.col("src_feed_id"))
               < F.struct(F.col("_s_at"), F.col("staged_feed")))
    return (staged.join(played, ["game_id", "player_id"], "inner")
                  .filter(earlier)
                  .groupBy("game_id", "player_id", "staged_feed")
                  .agg(F.min("src_feed_id").alias("first_played_feed"))
                  .select("game_id", "player_id", "first_played_feed", "staged_feed"))


def box_score_corrections(box_candidates: DataFrame) -> DataFrame:
    """Every value of a player's line that differs from the version before, with both values as text.

    Versions are numbered in arrival order; replayed documents count once.
    Applied in order to a line's first version, the rows give the staged line.
    """
    values = [c for c in schemas.STG_PLAYER_BOX if c not in ("game_id", "player_id", "ingested_at")]
    line = Window.partitionBy("game_id", "player_id").orderBy(*schemas.ARRIVAL)  # the few versions of one line
    now = F.struct(*[F.col(c).cast("string").alias(c) for c in values])
    versions = box_candidates.dropDuplicates(["src_feed_id", "src_pos"]).select(
        "game_id", "player_id", F.row_number().over(line).alias("version"), F.col("src_feed_id").alias("feed_id"),
        now.alias("_new"), F.lag(now).over(line).alias("_old")).where("version > 1")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").alias("old_value"),
                               F.col(f"_new.{c}").alias("new_value")) for c in values])
    changed = F.filter(pairs, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return versions.select("game_id", "player_id", "version", "feed_id", F.inline(changed)).select(
        "game_id", "player_id", "version", "column_name", "feed_id", "old_value", "new_value")


def load_history(docs: DataFrame, candidates: staging.Candidates, table: str) -> DataFrame:
    """Per landing day of one feed: documents, rejects, rows skipped, and keys listed first or again.

    Days are UTC. A replayed document counts once, a key once per day.
    """
    def day(landed_at: str) -> Column:
        return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(landed_at)) / 86400).cast("int"))

    listed = (staging.skipped_rows(docs) if table == "stg_games" else
              docs.select("feed_id", "landed_at", F.lit(0).cast("long").alias("skipped_rows")).dropDuplicates(["feed_id"]))
    rejected = candidates.rejects.select("feed_id", F.lit(True).alias("_rejected"))
    per_day = (listed.join(rejected, "feed_id", "left")
                     .groupBy(day("landed_at").alias("landed_date"))
                     .agg(F.count(F.lit(1)).alias("documents"), F.count("_rejected").alias("rejected"),
                          F.sum(F.when(F.col("_rejected").isNull(), F.col("skipped_rows")).otherwise(0)).alias("skipped_rows")))
    days = candidates.rows.groupBy(*schemas.STAGING_KEYS[table]).agg(F.sort_array(F.collect_set(day("src_landed_at"))).alias("_days"))
    keys = (days.select(F.posexplode("_days").alias("_nth", "landed_date"))
                .groupBy("landed_date").agg(F.count_if(F.col("_nth") == 0).alias("new_keys"), F.count_if(F.col("_nth") > 0).alias("rewritten_keys")))
    return per_day.join(keys, "landed_date", "left").select(
        F.lit(staging.CANDIDATES[table][0]).alias("feed"), "landed_date", "documents", "rejected", "skipped_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("new_keys", "rewritten_keys")])


# The game-type census in plain SQL (DuckDB dialect) over the landed
# scoreboard_feed table: every row of every document with a GAME_ID header,
# a replayed document (same feed_id) once.
GAME_TYPE_CENSUS_SQL = """
WITH docs AS (
    SELECT feed_id, any_value(result_sets[1]) AS rs
    FROM scoreboard_feed
    GROUP BY feed_id
),
listed AS (
    SELECT rs.headers AS headers, UNNEST(rs.row_set) AS r
    FROM docs
    WHERE list_contains(rs.headers, 'GAME_ID')
),
ids AS (
    SELECT nullif(regexp_replace(r[list_position(headers, 'GAME_ID')], '^\\s+|\\s+$', '', 'g'), '') AS game_id
    FROM listed
),
typed AS (
    SELECT game_id, substr(game_id, 1, 3) AS prefix FROM ids
)
SELECT
    CASE prefix
        WHEN '001' THEN 'preseason' WHEN '002' THEN 'regular' WHEN '003' THEN 'allstar'
        WHEN '004' THEN 'playoffs' WHEN '005' THEN 'playin' WHEN '006' THEN 'cup_final'
        ELSE 'unknown_' || prefix
    END AS game_type,
    bool_or(prefix IN ('002', '004', '005', '006')) AS in_scope,
    count(DISTINCT game_id) AS games,
    count(*) AS rows
FROM typed
GROUP BY 1
"""
