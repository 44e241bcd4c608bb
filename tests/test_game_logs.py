"""Stored game logs equal logs computed afresh after every kind of change, and keep the seasons before it."""

import datetime as dt

from pyspark.sql import functions as F

from courtside import session
from courtside.operators import analytics
from courtside.operators.warehouse import Warehouse
from courtside.plans import game_logs, reports
from courtside.plans.store import TableStore

from builders import box_doc, box_payload, frame, player, scoreboard_doc, team_line

TEAM, OTHER = game_logs.LOGS[0], {1: 2, 2: 1}


def warehouse_of(spark, games, names=("AAA", "BBB")):
    """Team facts of ``{(game_id, date): points}``, where the first team wins with an even number."""
    rows = [(team, OTHER[team], g, day, (points % 2 == 0) == (team == 1), points if team == 1 else None)
            for (g, day), points in games.items() for team in (1, 2)]
    facts = spark.createDataFrame(rows, "team_id long, opponent_id long, game_id string, game_date date, won boolean, pts int")
    facts = facts.select("*", F.lit("regular").alias("season_type"), (F.col("team_id") == 1).alias("is_home"), F.lit(90).alias("opp_pts"),
                         *[F.col("pts").cast("decimal(6,2)").alias(c) for c in ("off_rating", "def_rating", "net_rating", "pace")],
                         F.lit(0.5).cast("decimal(5,4)").alias("true_shooting_pct"))
    return Warehouse(dim_teams=spark.createDataFrame(list(enumerate(names, 1)), "team_id long, abbreviation string"),
                     fact_team_game_stats=facts, dim_games=None, dim_players=None, fact_player_game_stats=None)


def test_a_log_grows_from_the_first_changed_game(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "dashboard"))

    def refresh(games, changed, names=("AAA", "BBB")):
        wh = warehouse_of(spark, games, names)
        part = warehouse_of(spark, {g: p for g, p in games.items() if changed is None or g[0][3:5] in changed}, names)
        update = game_logs.update(store, TEAM, wh, part, changed)
        if update is None:
            return "unchanged"
        store.publish({TEAM.name: update.rows}, replace=False, cleared={TEAM.name: update.parts})
        found, expected = store.read(TEAM.name), analytics.team_game_log(wh.fact_team_game_stats, wh.dim_teams)
        assert found.columns == expected.columns and sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        return update.since

    games = {(f"00224000{n}", dt.date(2024, 12, n)): 80 + n * n % 17 for n in range(10, 24)}
    assert refresh(games, None) is None
    first = store.manifest()[TEAM.name]

    night = dt.date(2025, 11, 3)
    games |= {("0022500001", night): 101, ("0022500002", night): 104}
    assert refresh(games, {"25"}) == night
    second = store.manifest()[TEAM.name]
    assert second["24"] == first["24"] and set(second) == {"24", "25"}
    assert refresh(games, {"24", "25"}) == "unchanged"

    late = ("0022400013", dt.date(2024, 12, 13))
    assert refresh(games | {late: 77}, {"24"}) == late[1]  # a correction reaches the next season's running counts
    games = {g: points for g, points in (games | {late: 77}).items() if g[0][3:5] == "24"}
    assert refresh(games, {"25"}) == night and set(store.manifest()[TEAM.name]) == {"24"}  # a season taken back
    assert refresh(games, None, names=("AAA", "BBX")) == dt.date(2024, 12, 10)
    assert refresh(games | {("0022400099", None): 88}, {"24"}) is None  # a game without a date comes first


def test_player_trends_store_only_what_they_show(spark, tmp_path, monkeypatch):
    g, lines = "0022500001", [player(11, "Ann", "Lee"), player(12, "Bo", "Ng")]
    games = [scoreboard_doc(1, [team_line(g, 1, "AAA", "AAA vs. BBB", "W", 100), team_line(g, 2, "BBB", "BBB @ AAA", "L", 90)])]
    landed = {"scoreboard_feed": games, "boxscore_feed": [box_doc(1, g, box_payload(g, 1, 2, lines, []))], "standings_feed": [], "roster_feed": []}
    for feed, rows in landed.items():
        frame(spark, feed, rows).write.parquet(f"{tmp_path}/{feed}.parquet")
    written, write = {}, session.stored

    def stored(df, purpose):
        written[purpose] = df.columns
        return write(df, purpose)

    monkeypatch.setattr(session, "stored", stored)
    found = reports.player_trend_series(spark, str(tmp_path))
    assert "fact_player_game_stats" not in written and "stg_player_box" not in written
    assert written["player_games"] == ["player_id", "season_type", "game_id", "game_date", "reb", "ast"]
    log = reports.player_game_log(spark, str(tmp_path))
    assert sorted(found.collect()) == sorted(analytics.player_trend_series(log).collect()) and found.count() == 4
