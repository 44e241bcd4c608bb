"""Explicit schemas of the landed feeds and of the staged and warehouse tables.

Feeds are always read with these schemas: inference would turn a game id
such as ``0022500001`` into a number and hide a missing column.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESULT_SETS = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("row_set", T.ArrayType(T.ArrayType(T.StringType()))),
]))

FEEDS = {
    "scoreboard_feed": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("request", T.StringType()),
        T.StructField("result_sets", RESULT_SETS),
    ]),
    "boxscore_feed": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]),
    "standings_feed": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("season", T.StringType()),
        T.StructField("result_sets", RESULT_SETS),
    ]),
    "roster_feed": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("result_sets", RESULT_SETS),
    ]),
}

# Box-score player statistics that must be present (payload name -> staged column).
BOX_COUNTING_STATS = {
    "fieldGoalsMade": "fgm", "fieldGoalsAttempted": "fga",
    "threePointersMade": "fg3m", "threePointersAttempted": "fg3a",
    "freeThrowsMade": "ftm", "freeThrowsAttempted": "fta",
    "reboundsOffensive": "oreb", "reboundsDefensive": "dreb", "reboundsTotal": "reb",
    "assists": "ast", "steals": "stl", "blocks": "blk",
    "turnovers": "turnovers", "foulsPersonal": "pf", "points": "pts",
}


def _box_payload(statistics: T.DataType, number: T.DataType = T.StringType()) -> T.StructType:
    """A box-score payload with its statistics and the numbers of teams and players read as the given types."""
    player = T.StructType([
        T.StructField("personId", number),
        T.StructField("firstName", T.StringType()),
        T.StructField("familyName", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("statistics", statistics),
    ])
    team = T.StructType([
        T.StructField("teamId", number),
        T.StructField("teamCity", T.StringType()),
        T.StructField("teamName", T.StringType()),
        T.StructField("teamTricode", T.StringType()),
        T.StructField("players", T.ArrayType(player)),
        T.StructField("statistics", statistics),
    ])
    return T.StructType([
        T.StructField("boxScoreTraditional", T.StructType([
            T.StructField("gameId", T.StringType()),
            T.StructField("awayTeamId", number),
            T.StructField("homeTeamId", number),
            T.StructField("homeTeam", team),
            T.StructField("awayTeam", team),
        ])),
        T.StructField("_corrupt_record", T.StringType()),
    ])


# With statistics as a map, a missing key, an explicit null and a value of the
# wrong type can be told apart. With named statistics, only those that staging
# keeps are read and none is looked up by its name, which is several times faster.
# Both read numbers as text, which is converted afterwards with try_cast. Typed
# numbers are faster again, but only fit documents that write them as JSON numbers.
BOX_PAYLOAD = _box_payload(T.MapType(T.StringType(), T.StringType()))
BOX_PAYLOAD_NAMED = _box_payload(T.StructType(
    [T.StructField(k, T.StringType()) for k in ["minutes", *BOX_COUNTING_STATS, "plusMinusPoints"]]))
BOX_PAYLOAD_TYPED = _box_payload(T.StructType(
    [T.StructField("minutes", T.StringType()), *[T.StructField(k, T.IntegerType()) for k in BOX_COUNTING_STATS],
     T.StructField("plusMinusPoints", T.DecimalType(10, 2))]), T.LongType())

# Public columns of the staged tables, in order.
STG_GAMES = [
    "game_id", "team_id", "season_id", "game_date", "team_abbreviation", "team_name",
    "matchup", "wl", "min", "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
    "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "plus_minus", "ingested_at",
]
STG_PLAYER_BOX = [
    "game_id", "player_id", "team_id", "team_tricode", "first_name", "family_name",
    "position", "comment", "minutes", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
    "oreb", "dreb", "reb", "ast", "stl", "blk", "turnovers", "pf", "pts", "plus_minus",
    "ingested_at",
]
STG_TEAMS = ["team_id", "season", "team_city", "team_name", "conference", "division", "ingested_at"]
STG_PLAYERS = [
    "player_id", "team_id", "season", "player_name", "position", "jersey_num",
    "height", "weight", "age", "ingested_at",
]

# Natural keys of the staged tables.
STAGING_KEYS = {
    "stg_games": ["game_id", "team_id"],
    "stg_player_box": ["game_id", "player_id"],
    "stg_teams": ["team_id", "season"],
    "stg_players": ["player_id", "team_id", "season"],
}

# Arrival order of the version a staged row was taken from; the merge keeps
# the greatest, so the order increments arrive in does not matter.
ARRIVAL = ["src_landed_at", "src_feed_id", "src_pos"]

# Keys of the warehouse tables.
WAREHOUSE_KEYS = {
    "dim_teams": ["team_id"],
    "dim_games": ["game_id"],
    "dim_players": ["player_id"],
    "fact_player_game_stats": ["game_id", "player_id"],
    "fact_team_game_stats": ["game_id", "team_id"],
}
