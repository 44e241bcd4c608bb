"""Every report and audit over one small league whose results can be worked out by hand.

Both teams of a game have 80 + 0.44 * 20 - 10 + 12 = 90.8 possessions, so 100 points are a
rating of 110.13, 90 one of 99.12 and 80 one of 88.11.
"""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from courtside import schemas, session
from courtside.operators import quality
from courtside.operators.warehouse import Warehouse
from courtside.plans import jobs, landing, reports
from courtside.streaming import ingest

from builders import box_doc, box_payload, frame, player, scoreboard_doc, team_line

G1, G2, G3, ORPHAN, CUT = (f"002250000{n}" for n in (1, 2, 3, 4, 5))
DAY1, DAY2, LATER = dt.date(2025, 11, 1), dt.date(2025, 11, 3), dt.date(2025, 11, 9)
STANDINGS = ["TeamID", "TeamCity", "TeamName", "Conference", "Division"]
ROSTER = ["PLAYER_ID", "TeamID", "PLAYER", "POSITION", "NUM", "HEIGHT", "WEIGHT", "AGE"]


def listed(headers, rows):
    return [{"name": "Made up", "headers": headers, "row_set": rows}]


def on_roster(player_id, team_id, position, age="25.0"):
    return [player_id, team_id, "Made Up", position, "1", "6-7", "200", age]


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Two games between two teams, one game with a single row, a traded player, and odd documents."""
    first = [team_line(G1, 1, "AAA", "AAA vs. BBB", "W", 100), team_line(G1, 2, "BBB", "BBB @ AAA", "L", 90)]
    second = [team_line(G2, 2, "BBB", "BBB vs. AAA", "L", 80, "2025-11-03"), team_line(G2, 1, "AAA", "BBB vs. AAA", "W", 100, "2025-11-03")]
    lone = [team_line(G3, 1, "AAA", "AAA vs. CCC", "W", 100, "2025-11-04"), team_line("0012500001", 1, "AAA", "AAA vs. CCC", "W", 100)]
    ann, bo = player(11, "Ann", "Lee", position="G"), player(12, "Bo", "Ng", minutes="", comment="Rested", pts=0, fgm=0, fga=0, fg3m=0, fg3a=0, ftm=0, fta=0)
    di, di_twice = player(21, "Di", "Ra", position="C"), player(21, "Di", "Ra", pts=20, fgm=8, fga=16, fg3m=2, fg3a=6, ftm=2, fta=4)
    later = dt.datetime(2025, 11, 9, 12)
    tables = {
        "scoreboard_feed": [scoreboard_doc(1, first), scoreboard_doc(2, second), scoreboard_doc(3, lone), scoreboard_doc(4, first[:1], later), scoreboard_doc(4, first[:1], later)],
        "boxscore_feed": [
            box_doc(1, G1, box_payload(G1, 1, 2, [ann, bo], [player(21, "Di", "Ra", pts=8, fgm=3, position="C")])), box_doc(2, G1, box_payload(G1, 1, 2, [ann, bo], [di]), later),
            box_doc(3, G2, box_payload(G2, 2, 1, [di_twice, player(12, "Bo", "Ng")], [ann], home_pts=80)),
            box_doc(4, ORPHAN, box_payload(ORPHAN, 3, 4, [player(31, "Ed", "Su")], [])), box_doc(5, CUT, "{cut off")],
        "standings_feed": [(1, later, "2025-26", listed(STANDINGS, [["1", "Aton", "Aces", "East ", "North"], ["2", None, "Bees", "West", "South"], ["9", "Idle", "Imps", "West", "South"]]))],
        "roster_feed": [(1, later, 1, "2025-26", listed(ROSTER, [on_roster("11", "1", "G-F"), on_roster("12", "1", "G")])),
                        (2, later, 2, "2025-26", listed(ROSTER, [on_roster("12", "2", "F"), on_roster("21", "2", "C")])),
                        (3, later, 3, "2025-26", listed(ROSTER, [on_roster("31", "3", "F", "N/A")]))],
    }
    folder = str(tmp_path_factory.mktemp("league"))
    for feed in schemas.FEEDS:
        frame(spark, feed, tables[feed]).coalesce(1).write.parquet(f"{folder}/{feed}.parquet")
    return folder


EXPECTED = {
    "stage_teams": [  # team_id, season, team_city, team_name, conference, division
        (1, "2025-26", "Aton", "Aces", "East", "North"),
        (2, "2025-26", None, "Bees", "West", "South"),
        (9, "2025-26", "Idle", "Imps", "West", "South"),
    ],
    "stage_rosters": [  # player_id, team_id, season, player_name, position, jersey_num, height, weight, age
        (11, 1, "2025-26", "Made Up", "G-F", "1", "6-7", "200", D("25.00")),
        (12, 1, "2025-26", "Made Up", "G", "1", "6-7", "200", D("25.00")),
        (12, 2, "2025-26", "Made Up", "F", "1", "6-7", "200", D("25.00")),
        (21, 2, "2025-26", "Made Up", "C", "1", "6-7", "200", D("25.00")),
    ],
    "quarantined_documents": [  # feed, feed_id, game_id, team_id, reason
        ("boxscore_feed", 5, CUT, None, "invalid_json"),
        ("roster_feed", 3, None, 3, "invalid_value"),
    ],
    "build_dim_teams": [  # team_id, team_name, team_city, full_name, abbreviation, conference, division
        (1, "Aces", "Aton", "Team AAA", "AAA", "East", "North"),
        (2, "Bees", None, "Team BBB", "BBB", "West", "South"),
    ],
    "build_dim_players": [  # player_id, player_name, position, team_id
        (11, "Ann Lee", "G-F", 1),
        (12, "Bo Ng", "F", 2),
        (21, "Di Ra", "C", 2),
    ],
    "list_teams": [  # team_id, abbreviation, full_name, conference, division
        (1, "AAA", "Team AAA", "East", "North"),
        (2, "BBB", "Team BBB", "West", "South"),
    ],
    "list_seasons": [  # season
        ("2025-26",),
    ],
    "qualified_players": [  # player_id, player_name, position, team, games, ppg
        (11, "Ann Lee", "G-F", "AAA", 2, 10.0),
        (12, "Bo Ng", "F", "BBB", 1, 10.0),
        (21, "Di Ra", "C", "BBB", 2, 15.0),
    ],
    "leading_scorer": [  # player_id, player_name, ppg
        (21, "Di Ra", 15.0),
    ],
    "player_directory": [  # player_id, player_name, position, team, games, ppg, label
        (11, "Ann Lee", "G-F", "AAA", 2, 10.0, "Ann Lee · AAA · G-F"),
        (12, "Bo Ng", "F", "BBB", 1, 10.0, "Bo Ng · BBB · F"),
        (21, "Di Ra", "C", "BBB", 2, 15.0, "Di Ra · BBB · C"),
    ],
    "team_summary": [  # team_id, season_type, games, wins, losses, ppg, opp_ppg, off_rating, def_rating, net_rating, pace, ts_pct
        (1, "regular", 2, 2, 0, 100.0, 85.0, 110.13, 93.615, 16.52, 90.8, 0.5631),
        (2, "regular", 2, 0, 2, 85.0, 100.0, 93.615, 110.13, -16.52, 90.8, 0.47865),
    ],
    "team_season_summary": [  # team_id, season, season_type, games, wins, losses, ppg, opp_ppg, off_rating, def_rating, net_rating, pace, ts_pct
        (1, "2025-26", "regular", 2, 2, 0, 100.0, 85.0, 110.13, 93.615, 16.52, 90.8, 0.5631),
        (2, "2025-26", "regular", 2, 0, 2, 85.0, 100.0, 93.615, 110.13, -16.52, 90.8, 0.47865),
    ],
    "team_home_away": [  # team_id, season_type, venue, games, wins, win_pct, ppg, off_rating, def_rating, net_rating
        (1, "regular", "Away", 1, 1, 100.0, 100.0, 110.13, 88.11, 22.03),
        (1, "regular", "Home", 1, 1, 100.0, 100.0, 110.13, 99.12, 11.01),
        (2, "regular", "Away", 1, 0, 0.0, 90.0, 99.12, 110.13, -11.01),
        (2, "regular", "Home", 1, 0, 0.0, 80.0, 88.11, 110.13, -22.03),
    ],
    "team_game_report": [  # team_id, season_type, game_id, Date, Opponent, Venue, Result, Score, ORtg, DRtg, NetRtg, Pace
        (1, "regular", G1, DAY1, "BBB", "Home", "W", "100–90", D("110.13"), D("99.12"), D("11.01"), D("90.80")),
        (1, "regular", G2, DAY2, "BBB", "Away", "W", "100–80", D("110.13"), D("88.11"), D("22.03"), D("90.80")),
        (2, "regular", G1, DAY1, "AAA", "Away", "L", "90–100", D("99.12"), D("110.13"), D("-11.01"), D("90.80")),
        (2, "regular", G2, DAY2, "AAA", "Home", "L", "80–100", D("88.11"), D("110.13"), D("-22.03"), D("90.80")),
    ],
    "team_headlines": [  # team_id, season_type, full_name, games, wins, losses, record, win_rate, net_rating, off_rating, def_rating, pace
        (1, "playin", "Team AAA", 0, 0, 0, "0–0", None, None, None, None, None),
        (1, "playoffs", "Team AAA", 0, 0, 0, "0–0", None, None, None, None, None),
        (1, "regular", "Team AAA", 2, 2, 0, "2–0", 100.0, 16.52, 110.13, 93.615, 90.8),
        (2, "playin", "Team BBB", 0, 0, 0, "0–0", None, None, None, None, None),
        (2, "playoffs", "Team BBB", 0, 0, 0, "0–0", None, None, None, None, None),
        (2, "regular", "Team BBB", 2, 0, 2, "0–2", 0.0, -16.52, 93.615, 110.13, 90.8),
    ],
    "league_trends": [  # season, season_type, month, games, ppg, off_rating, pace, ts_pct, fg3a_pg, home_win_pct
        ("2025-26", "regular", DAY1, 2, 92.5, 101.8725, 90.8, 0.520875, 30.0, 50.0),
    ],
    "player_summary": [  # player_id, season_type, games, mpg, ppg, rpg, apg, spg, bpg, topg, ts_pct, efg_pct, fgm, fga, fg3m, fg3a
        (11, "regular", 2, 30.0, 10.0, 5.0, 3.0, 1.0, 0.0, 2.0, 0.5631, 0.5625, 8, 16, 2, 6),
        (12, "regular", 1, 30.0, 10.0, 5.0, 3.0, 1.0, 0.0, 2.0, 0.5631, 0.5625, 4, 8, 1, 3),
        (21, "regular", 2, 30.0, 15.0, 5.0, 3.0, 1.0, 0.0, 2.0, 0.5631, 0.5625, 12, 24, 3, 9),
    ],
    "player_season_summary": [  # player_id, season, season_type, games, mpg, ppg, rpg, apg, spg, bpg, topg, ts_pct, efg_pct, fgm, fga, fg3m, fg3a
        (11, "2025-26", "regular", 2, 30.0, 10.0, 5.0, 3.0, 1.0, 0.0, 2.0, 0.5631, 0.5625, 8, 16, 2, 6),
        (12, "2025-26", "regular", 1, 30.0, 10.0, 5.0, 3.0, 1.0, 0.0, 2.0, 0.5631, 0.5625, 4, 8, 1, 3),
        (21, "2025-26", "regular", 2, 30.0, 15.0, 5.0, 3.0, 1.0, 0.0, 2.0, 0.5631, 0.5625, 12, 24, 3, 9),
    ],
    "player_home_away": [  # player_id, season_type, venue, games, ppg, rpg, apg, ts_pct
        (11, "regular", "Away", 1, 10.0, 5.0, 3.0, 0.5631),
        (11, "regular", "Home", 1, 10.0, 5.0, 3.0, 0.5631),
        (12, "regular", "Home", 1, 10.0, 5.0, 3.0, 0.5631),
        (21, "regular", "Away", 1, 10.0, 5.0, 3.0, 0.5631),
        (21, "regular", "Home", 1, 20.0, 5.0, 3.0, 0.5631),
    ],
    "player_game_report": [  # player_id, season_type, game_id, Date, Opponent, Venue, Min, PTS, REB, AST, FG, 3P, TS%, +/-
        (11, "regular", G1, DAY1, "BBB", "Home", D("30.000"), 10, 5, 3, "4-8", "1-3", D("0.5631"), D("3.00")),
        (11, "regular", G2, DAY2, "BBB", "Away", D("30.000"), 10, 5, 3, "4-8", "1-3", D("0.5631"), D("3.00")),
        (12, "regular", G2, DAY2, "AAA", "Home", D("30.000"), 10, 5, 3, "4-8", "1-3", D("0.5631"), D("3.00")),
        (21, "regular", G1, DAY1, "AAA", "Away", D("30.000"), 10, 5, 3, "4-8", "1-3", D("0.5631"), D("3.00")),
        (21, "regular", G2, DAY2, "AAA", "Home", D("30.000"), 20, 5, 3, "8-16", "2-6", D("0.5631"), D("3.00")),
    ],
    "audit_rows_per_game": [  # rows_per_game, games
        (1, 1),
        (2, 2),
    ],
    "audit_row_relative_home": [  # game_id, team_id, naive_home, structural_home
        (G2, 1, True, False),
    ],
    "audit_participation": [  # played, did_not_play, dnp_with_comment, played_with_comment, played_null_position, played_null_plus_minus
        (6, 1, 1, 0, 3, 0),
    ],
    "audit_position_coverage": [  # position, rows
        ("(blank)", 4),
        ("C", 1),
        ("G", 2),
    ],
    "audit_team_totals": [  # game_id, team_id, sum_of_players, team_total, match
        (G1, 1, 10, 100, False),
        (G1, 2, 10, 90, False),
        (G2, 1, 10, 100, False),
        (G2, 2, 30, 80, False),
        (G3, 1, None, 100, False),
        (ORPHAN, 3, 10, None, False),
    ],
    "orphan_box_games": [  # game_id, player_rows
        (ORPHAN, 1),
    ],
    "pending_games": [  # game_id
        (G3,),
    ],
    "traded_players": [  # player_id, season, teams, player_name
        (12, "2025-26", 2, "Made Up"),
    ],
    "box_document_totals": [  # feed_id, side, team_id, listed_points, players_points, missing_points, match
        (1, "away", 2, 8, 8, 0, True),
        (1, "home", 1, 10, 10, 0, True),
        (2, "away", 2, 10, 10, 0, True),
        (2, "home", 1, 10, 10, 0, True),
        (3, "away", 1, 10, 10, 0, True),
        (3, "home", 2, 80, 30, 0, False),
        (4, "away", 4, 0, 0, 0, True),
        (4, "home", 3, 10, 10, 0, True),
    ],
    "superseded_rows_audit": [  # feed, candidate_rows, staged_keys, superseded
        ("boxscore_feed", 10, 7, 3),
        ("roster_feed", 4, 4, 0),
        ("scoreboard_feed", 6, 5, 1),
        ("standings_feed", 3, 3, 0),
    ],
    "box_score_corrections": [  # game_id, player_id, version, column_name, feed_id, old_value, new_value
        (G1, 21, 2, "fgm", 2, "3", "4"),
        (G1, 21, 2, "pts", 2, "8", "10"),
    ],
    "load_history": [  # feed, landed_date, documents, rejected, skipped_rows, new_keys, rewritten_keys
        ("boxscore_feed", DAY1, 4, 1, 0, 7, 0),
        ("boxscore_feed", LATER, 1, 0, 0, 0, 3),
        ("scoreboard_feed", DAY1, 3, 0, 1, 5, 0),
        ("scoreboard_feed", LATER, 1, 0, 0, 0, 1),
    ],
}


def close(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_reports_match_the_league(spark, league, name):
    asked = {"min_games": 1} if name in ("qualified_players", "leading_scorer", "player_directory") else {}
    found = getattr(reports, name)(spark, league, **asked).drop("ingested_at")
    assert close(found.collect()) == close(EXPECTED[name])


def test_players_need_the_least_number_of_games(spark, league):
    assert {r["player_id"] for r in reports.qualified_players(spark, league, min_games=2).collect()} == {11, 21}


def test_checks_count_what_is_broken(spark, league):
    """Each check over facts that this test breaks on purpose."""
    sound = landing.warehouse_from_feeds(spark, league)
    teams, players = sound.fact_team_game_stats, sound.fact_player_game_stats
    one_side = (F.col("game_id") == G1) & (F.col("team_id") == 1)
    ann = (F.col("game_id") == G1) & (F.col("player_id") == 11)

    def count(check, as_of="2025-11-04", **broken):
        row = quality.check_builders(Warehouse(**(sound.tables() | broken)), None, as_of)[check]().first()
        return row["severity"], row["violations"]

    def changed(facts, where, column, value):
        return facts.withColumn(column, F.when(where, F.lit(value)).otherwise(F.col(column)))

    for check, table, facts, where, column, value in [
        ("dnp_leaked_into_facts", "fact_player_game_stats", players, ann, "min", None),
        ("player_ts_pct_range", "fact_player_game_stats", players, ann, "true_shooting_pct", D("1.6")),
        ("team_pace_range", "fact_team_game_stats", teams, one_side, "pace", D("79.99")),
        ("team_rating_range", "fact_team_game_stats", teams, one_side, "def_rating", D("160.01")),
        ("team_off_def_mirror", "fact_team_game_stats", teams, one_side, "def_rating", D("99.14")),
    ]:
        assert count(check) == ("error", 0) and count(check, **{table: changed(facts, where, column, value)}) == ("error", 1)
    assert count("team_rows_per_game") == ("error", 0)
    assert count("team_rows_per_game", fact_team_game_stats=teams.where(~one_side)) == ("error", 1)
    five = players.where(ann).withColumn("player_id", F.explode(F.sequence(F.lit(1), F.lit(5))))
    assert count("team_game_thin_roster_recent", "2025-11-08", fact_player_game_stats=five) == ("warning", 1)
    assert count("team_game_thin_roster_recent", "2025-11-09", fact_player_game_stats=five) == ("warning", 0)
    assert count("warehouse_freshness", "2025-11-06") == ("error", 0) and count("warehouse_freshness", "2025-11-07") == ("error", 1)
    assert count("warehouse_freshness", "2026-07-01") == ("warning", 1)


def test_constraints_count_what_is_broken(spark, league):
    staged = landing.stage_feeds(spark, league)
    wh = staged.warehouse()
    broken = Warehouse(**(wh.tables() | {
        "dim_teams": wh.dim_teams.where("team_id = 1"), "dim_players": wh.dim_players.unionByName(wh.dim_players.where("player_id = 11"))}))
    found = {(r["table_name"], r["rule"]): r["violations"] for r in quality.constraint_violations(broken, staged.stg_games).collect()}
    assert {k: v for k, v in found.items() if v} == {
        ("dim_players", "primary_key"): 1, ("dim_games", "fk_home_team_id"): 1, ("dim_games", "fk_away_team_id"): 1, ("dim_players", "fk_team_id"): 2,
        ("fact_player_game_stats", "fk_team_id"): 3, ("fact_team_game_stats", "fk_team_id"): 2, ("fact_team_game_stats", "fk_opponent_id"): 2}


def test_stage_and_build_jobs_keep_their_tables(spark, league, tmp_path):
    root = str(tmp_path)
    staged = jobs.run_stage(spark, league, root, "stg_games")
    assert staged.details == {"rejected": 0, "skipped_rows": 1}
    first = sorted(staged.frame.collect())
    assert sorted(jobs.stage_games(spark, league, root).collect()) == first  # a rerun changes no value, load times included
    built = jobs.build_team_facts(spark, league, root)
    assert sorted(built.collect()) == sorted(jobs.stores(spark, root)[1].read("fact_team_game_stats").collect()) and built.count() == 4


def test_refresh_keeps_lines_that_a_rebuild_drops(spark, league, tmp_path):
    root = str(tmp_path)
    jobs.run_stage_all(spark, league, root)
    assert jobs.run_refresh_warehouse(spark, root).details == {"constraint_violations": {}, "written": sorted(jobs.WAREHOUSE)}
    rested = player(21, "Di", "Ra", minutes=None)  # a later document says that this player rested
    correction = box_doc(9, G1, box_payload(G1, 1, 2, [], [rested]), dt.datetime(2025, 12, 1))
    ingest.merge_documents(jobs.stores(spark, root)[0], "stg_player_box", frame(spark, "boxscore_feed", [correction]))

    def played():
        return {(r["game_id"], r["player_id"]) for r in jobs.published_warehouse(spark, root).fact_player_game_stats.collect()}

    jobs.run_refresh_warehouse(spark, root)
    assert (G1, 21) in played()
    assert jobs.run_rebuild_warehouse(spark, root).details == {"constraint_violations": {}, "written": sorted(jobs.WAREHOUSE)}
    assert (G1, 21) not in played() and (G2, 21) in played()


def test_dashboard_tables_come_from_the_published_warehouse(spark, league, tmp_path):
    root = str(tmp_path)
    counts = {r["report"]: r["rows"] for r in jobs.publish_dashboard(spark, league, root).collect()}
    assert counts == {"list_teams": 2, "list_seasons": 1, "qualified_players": 0, "team_summary": 2, "team_game_log": 4, "team_home_away": 4,
                      "player_summary": 3, "player_game_log": 5, "player_home_away": 5}
    for shown in ("team_summary", "team_home_away", "player_summary", "player_home_away"):
        assert close(jobs.TableStore(spark, f"{root}/dashboard").read(shown).collect()) == close(EXPECTED[shown])
    again = jobs.run_publish_dashboard(spark, root)  # the warehouse is the same, so nothing is written
    assert again.details["written"] == [] and {r["report"]: r["rows"] for r in again.frame.collect()} == counts
    one = jobs.published_warehouse(spark, root).only(team_id=2, season_type="regular", season="2025-26")
    assert {r["team_id"] for r in one.fact_team_game_stats.collect()} == {2} and one.fact_player_game_stats.count() == 3
    assert jobs.published_warehouse(spark, root).only(season="1999-00").fact_team_game_stats.count() == 0
    for report in ("list_teams", "team_summary", "player_summary"):
        assert close(getattr(reports, report)(spark, jobs.published_warehouse(spark, root)).collect()) == close(EXPECTED[report])
    assert {r["team_id"] for r in reports.team_game_log(spark, one).collect()} == {2}


def test_page_headlines_hold_rates_and_zeros(spark, league):
    wh = landing.warehouse_from_feeds(spark, league).stored(session.stored)

    def headlines(page, *args):
        return [json.loads(r["row"]) for r in page(spark, wh, *args).where("section = 'headlines'").collect()]

    [team], [idle] = headlines(reports.team_trends_page, 1), headlines(reports.team_trends_page, 1, "playoffs")
    assert (team["record"], team["win_rate"], idle["record"], idle["games"]) == ("2–0", 100.0, "0–0", 0) and "win_rate" not in idle
    [scorer], [rested] = (headlines(reports.player_deep_dive_page, 21, kind, 1) for kind in ("regular", "playoffs"))
    assert (scorer["games"], scorer["home_ppg"], rested["games"]) == (2, 20.0, 0) and round(scorer["away_ts_percent"], 6) == 56.31
