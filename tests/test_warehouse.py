import datetime as dt

from courtside.operators import analytics, quality, staging
from courtside.operators.audits import audit_matchup_agreement, unresolved_games
from courtside.plans import landing

from builders import box_doc, box_payload, frame, player, scoreboard_doc, team_line


def build(spark, game_docs, box_docs=()):
    cands = {"stg_games": staging.game_candidates(frame(spark, "scoreboard_feed", game_docs)),
             "stg_player_box": staging.box_candidates(frame(spark, "boxscore_feed", list(box_docs))),
             "stg_teams": staging.standings_candidates(frame(spark, "standings_feed", [])),
             "stg_players": staging.roster_candidates(frame(spark, "roster_feed", []))}
    st = landing.stage_from(cands)
    return st, st.warehouse()


def test_game_dimension_reads_home_and_away_from_either_matchup_form(spark):
    lines = [
        # both rows carry the home form: still resolves
        team_line("0022500001", 1, "AAA", "AAA vs. BBB", "W", 100),
        team_line("0022500001", 2, "BBB", "AAA vs. BBB", "L", 90),
        # usual forms
        team_line("0042500002", 3, "CCC", "CCC @ DDD", "L", 95, date="2026-04-20", season_id="42025"),
        team_line("0042500002", 4, "DDD", "DDD vs. CCC", "W", 99, date="2026-04-20", season_id="42025"),
        # unreadable matchup: no away side, the game is dropped
        team_line("0022500003", 5, "EEE", "EEE - FFF", "W", 100),
        team_line("0022500003", 6, "FFF", "FFF vs. EEE", "L", 90),
    ]
    st, wh = build(spark, [scoreboard_doc(1, lines)])
    games = {r["game_id"]: r for r in wh.dim_games.collect()}
    assert set(games) == {"0022500001", "0042500002"}
    assert (games["0022500001"]["home_team_id"], games["0022500001"]["away_team_id"]) == (1, 2)
    assert (games["0042500002"]["home_team_id"], games["0042500002"]["away_team_id"]) == (4, 3)
    assert games["0042500002"]["season_type"] == "playoffs" and games["0042500002"]["season"] == "2025-26"
    un = {r["game_id"]: (r["no_home"], r["no_away"]) for r in unresolved_games(st.stg_games).collect()}
    assert un == {"0022500003": (False, True)}
    odd = {r["game_id"] for r in audit_matchup_agreement(st.stg_games).collect()}
    assert odd == {"0022500003"}


def test_team_fact_pairs_sides_and_ratings_mirror(spark):
    lines = [team_line("0022500001", 1, "AAA", "AAA vs. BBB", "W", 110, fga=85, fta=23, oreb=11, tov=14),
             team_line("0022500001", 2, "BBB", "BBB @ AAA", "L", 104, fga=88, fta=19, oreb=9, tov=12),
             team_line("0022500009", 1, "AAA", "AAA @ CCC", "W", 100)]  # one row only: no fact
    st, wh = build(spark, [scoreboard_doc(1, lines)])
    facts = {r["team_id"]: r for r in wh.fact_team_game_stats.collect()}
    assert set(facts) == {1, 2}
    a, b = facts[1], facts[2]
    assert a["opponent_id"] == 2 and a["opp_pts"] == 104 and a["won"] is True and a["is_home"] is True
    assert a["possessions"] == b["possessions"]
    assert a["off_rating"] == b["def_rating"] and a["net_rating"] == -b["net_rating"]
    checks = {r["check_name"]: r["violations"]
              for r in quality.quality_report(wh, st.stg_games, dt.date(2025, 11, 2)).collect()}
    assert len(checks) == 13
    assert checks["team_off_def_mirror"] == 0
    assert checks["staging_not_transformed"] == 1  # the staged one-row game has no team fact
    assert checks["warehouse_freshness"] == 0


def test_player_facts_keep_played_lines_only_and_checks_count_breaks(spark):
    g = "0022500001"
    lines = [team_line(g, 1, "AAA", "AAA vs. BBB", "W", 100), team_line(g, 2, "BBB", "BBB @ AAA", "L", 90)]
    home = [player(11, "Ann", "Lee", pts=10, fgm=4, fg3m=1, ftm=1),
            player(12, "Bo", "Ng", minutes=None, pts=0, fgm=0, fga=0, fg3m=0, fg3a=0, ftm=0, fta=0),
            player(13, "Cy", "Oh", minutes="0:00", pts=3, fgm=0, fga=0, fg3m=0, fg3a=0, ftm=1, fta=1)]
    away = [player(21, "Di", "Ra", minutes="80:00", pts=10, fgm=4, fga=3, fg3m=1, ftm=1)]
    st, wh = build(spark, [scoreboard_doc(1, lines)], [box_doc(1, g, box_payload(g, 1, 2, home, away))])
    facts = {r["player_id"]: r for r in wh.fact_player_game_stats.collect()}
    assert set(facts) == {11, 13, 21}
    assert str(facts[13]["min"]) == "0.000" and facts[13]["true_shooting_pct"] is not None
    assert facts[11]["is_home"] is True and facts[21]["is_home"] is False
    checks = {r["check_name"]: r["violations"] for r in quality.quality_report(wh, st.stg_games, "2025-11-02").collect()}
    assert checks["player_points_reconcile"] == 1   # 2*(0-0)+0+1 != 3
    assert checks["player_impossible_shooting"] == 1
    assert checks["player_minutes_range"] == 1
    assert checks["team_game_below_five_players"] == 2
    assert checks["dnp_leaked_into_facts"] == 0
    verdict = quality.quality_verdict(quality.quality_report(wh, st.stg_games, "2025-11-02")).collect()
    assert all(r["run_failed"] for r in verdict)
    cv = {(r["table_name"], r["rule"]): r["violations"] for r in quality.constraint_violations(wh, st.stg_games).collect()}
    assert len(cv) == 19 and cv[("dim_games", "primary_key")] == 0
    assert cv[("fact_player_game_stats", "fk_player_id")] == 0


def test_opponents_keep_their_points_and_ids(spark):
    top = 2**63 - 1
    lines = [dict(team_line("0022500001", top, "AAA", "AAA vs. BBB", "W", 0), PTS=None),
             team_line("0022500001", top - 1, "BBB", "BBB @ AAA", "L", 90),
             team_line("0022500002", 1, "CCC", "CCC vs. DDD", "W", 100), team_line("0022500002", 2, "DDD", "DDD @ CCC", "L", 90),
             team_line("0022500002", 3, "EEE", "DDD @ CCC", "L", 80)]  # a stray third team: no fact
    _, wh = build(spark, [scoreboard_doc(1, lines)])
    facts = {r["team_id"]: (r["opponent_id"], r["pts"], r["opp_pts"], r["def_rating"] is None) for r in wh.fact_team_game_stats.collect()}
    assert facts == {top: (top - 1, None, 90, False), top - 1: (top, 90, None, True)}


def test_conference_standings_rank_by_record(spark):
    def game(n, winner, loser):
        g, names = f"00225000{n:02d}", {1: "AAA", 2: "BBB", 3: "CCC"}
        home, away = names[winner], names[loser]
        return [team_line(g, winner, home, f"{home} vs. {away}", "W", 100), team_line(g, loser, away, f"{away} @ {home}", "L", 90)]

    _, wh = build(spark, [scoreboard_doc(1, game(1, 1, 2) + game(2, 1, 3) + game(3, 2, 3) + game(4, 2, 3))])
    teams = spark.createDataFrame([("2025-26", 1, "East"), ("2025-26", 2, "East"), ("2024-25", 3, "East")], "season string, team_id long, conference string")
    rows = analytics.conference_standings(wh.fact_team_game_stats, wh.dim_games, teams).collect()
    assert {r["team_id"]: tuple(r)[2:] for r in rows} == {
        1: ("East", 2, 0, 100.0, 1, 0.0), 2: ("East", 2, 1, 200 / 3, 2, 0.5), 3: (None, 0, 3, 0.0, 1, 0.0)}
    met = {(r["team_id"], r["opponent_id"]): r for r in analytics.head_to_head(wh.fact_team_game_stats).collect()}
    assert len(met) == 6 and tuple(met[3, 2])[3:8] == (2, 0, 2, 90.0, 100.0) and met[3, 2]["last_game_id"] == "0022500004"
