"""Analyses over the warehouse against the same worked out row by row in Python."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from courtside import session
from courtside.operators import analytics
from courtside.plans import landing, reports


@pytest.fixture(scope="module")
def league(spark, data_root):
    """The stored warehouse of the smallest folder, and its facts as Python rows with their season."""
    st = landing.stage_feeds(spark, os.path.join(data_root, "sf0.001"))
    wh = st.warehouse().stored(session.stored)
    seasons = {r["game_id"]: r["season"] for r in wh.dim_games.collect()}
    teams, players = ([r.asDict() | {"season": seasons[r["game_id"]]} for r in df.collect()] for df in (wh.fact_team_game_stats, wh.fact_player_game_stats))
    return st, wh, teams, players


def mean(values):
    known = [float(v) for v in values if v is not None]
    return sum(known) / len(known) if known else None


def same(found, want):
    assert len(found) == len(want)
    for got, expected in zip(sorted(found, key=str), sorted(want, key=str)):
        for a, b in zip(got, expected):
            assert a == b if not isinstance(b, float) else a == pytest.approx(b, abs=1e-8), (got, expected)


def test_record_against_playoff_teams(league):
    _, wh, teams, _ = league
    strong = {(r["season"], r["team_id"]) for r in teams if r["season_type"] == "playoffs"}
    regular = defaultdict(list)
    for r in teams:
        if r["season_type"] == "regular":
            regular[r["season"], r["team_id"]].append(r)
    want = []
    for key, rows in regular.items():
        hard = [r for r in rows if (r["season"], r["opponent_id"]) in strong]
        rest = [r for r in rows if r not in hard]
        want.append((*key, key in strong, len(hard), sum(r["won"] is True for r in hard), sum(r["won"] is False for r in hard),
                     *(mean(r[c] for r in hard) for c in ("net_rating", "off_rating", "def_rating")), len(rest), mean(r["net_rating"] for r in rest)))
    assert strong and want
    same([tuple(r) for r in analytics.record_vs_playoff_teams(wh.fact_team_game_stats, wh.dim_games).collect()], want)


def test_adjusted_ratings_fulfil_their_equations(spark, league):
    _, wh, teams, _ = league
    found = {(r["season"], r["team_id"]): r for r in analytics.adjusted_ratings(wh.fact_team_game_stats, wh.dim_games).collect()}
    games = defaultdict(list)
    for r in teams:
        if r["season_type"] == "regular" and r["net_rating"] is not None:
            games[r["season"], r["team_id"]].append(r)
    assert set(found) == set(games)
    for key, rows in games.items():
        got, net = found[key], mean(r["net_rating"] for r in rows)
        schedule = mean(found[r["season"], r["opponent_id"]]["adjusted_rating"] for r in rows)
        assert got["games"] == len(rows) and got["net_rating"] == pytest.approx(net, abs=1e-8)
        assert got["schedule"] == pytest.approx(schedule, abs=1e-8) and got["adjusted_rating"] == pytest.approx(net + schedule, abs=1e-8)
    # Two groups that never meet: each has mean 0.
    facts = [(g, a, b, s * n) for g, a, b, n in [("1", 1, 2, 10), ("2", 2, 3, 4), ("3", 7, 8, 6)] for a, b, s in [(a, b, 1.0), (b, a, -1.0)]]
    rows = spark.createDataFrame(facts, "game_id string, team_id long, opponent_id long, net_rating double").selectExpr("*", "'regular' AS season_type")
    seasons = spark.createDataFrame([(g, "2025-26") for g in "123"], "game_id string, season string")
    rating = {r["team_id"]: r["adjusted_rating"] for r in analytics.adjusted_ratings(rows, seasons).collect()}
    assert np.allclose([rating[t] for t in (1, 2, 3, 7, 8)], [8, -2, -6, 3, -3])


def test_teams_without_a_player(league):
    _, wh, teams, players = league
    results = {(r["game_id"], r["team_id"]): r for r in teams}
    lines, loaded = defaultdict(set), defaultdict(set)
    for r in players:
        if r["season_type"] == "regular":
            place = (r["game_date"], r["game_id"])
            lines[r["season"], r["team_id"], r["player_id"]].add(place)
            loaded[r["season"], r["team_id"]].add(place)
    want = []
    for (season, team, player), played in lines.items():
        span = [p for p in loaded[season, team] if min(played) <= p <= max(played) and (p[1], team) in results]
        sides = [[results[p[1], team] for p in span if (p in played) == there] for there in (True, False)]
        want.append((season, team, player, *(x for rows in sides for x in (len(rows), sum(r["won"] is True for r in rows), mean(r["net_rating"] for r in rows)))))
    same([tuple(r) for r in analytics.team_without_player(wh.fact_team_game_stats, wh.fact_player_game_stats, wh.dim_games).collect()], want)


def test_player_headlines_keep_players_without_games(spark, league):
    _, wh, _, players = league
    rows = defaultdict(list)
    for r in players:
        rows[r["player_id"], r["season_type"]].append(r)
    want = []
    for player in wh.dim_players.collect():
        for season_type in ("regular", "playoffs", "playin"):
            own = rows[player["player_id"], season_type]
            home, away = [r for r in own if r["is_home"]], [r for r in own if r["is_home"] is False]
            shooting = [None if (m := mean(r["true_shooting_pct"] for r in some)) is None else 100 * m for some in (own, home, away)]
            want.append((player["player_id"], season_type, player["player_name"], len(own), *(mean(r[c] for r in own) for c in ("min", "pts", "reb", "ast")),
                         shooting[0], mean(r["pts"] for r in home), mean(r["pts"] for r in away), *shooting[1:]))
    same([tuple(r) for r in analytics.player_headlines(wh.dim_players, wh.fact_player_game_stats).collect()], want)
    none = reports.player_headlines(spark, wh, season="1946-47", season_type="regular")
    assert none.count() == wh.dim_players.count() and none.where("games > 0").count() == 0


def test_player_stints(spark):
    day = dt.date(2025, 11, 1)
    teams = {11: [1, 1, 2, 2, 1], 12: [3, 3]}
    games = spark.createDataFrame([(f"g{i}", t, day + dt.timedelta(days=i // 2)) for i in range(5) for t in (1, 2, 3)], "game_id string, team_id long, game_date date")
    box = spark.createDataFrame([(f"g{i}", t, p, None if i == 1 else "10:00") for p, listed in teams.items() for i, t in enumerate(listed)]
                                + [("g9", 9, 12, "1:00")], "game_id string, team_id long, player_id long, minutes string")
    found = sorted(map(tuple, analytics.player_team_history(box, games).collect()))
    later = [day + dt.timedelta(days=n) for n in range(3)]
    assert found == [(11, 1, 1, day, day, 2, 1, False), (11, 2, 2, later[1], later[1], 2, 2, False), (11, 3, 1, later[2], later[2], 1, 1, True),
                     (12, 1, 3, day, day, 2, 1, True)]


def test_trend_series_hold_the_rolling_values(league):
    _, wh, _, _ = league
    for log, series, values in (
            (analytics.team_game_log(wh.fact_team_game_stats, wh.dim_teams), analytics.team_trend_series, {"Offensive rating": "roll_off", "Defensive rating": "roll_def"}),
            (analytics.player_game_log(wh.fact_player_game_stats, wh.dim_games, wh.dim_teams), analytics.player_trend_series, {"Rebounds": "roll_reb", "Assists": "roll_ast"})):
        entity = log.columns[0]
        want = {(r[entity], r["game_id"], name): r[c] for r in log.collect() for name, c in values.items()}
        rows = series(log).collect()
        assert len(rows) == len(want) and {(r[entity], r["game_id"], r["series"]): r["value"] for r in rows} == want


def test_changes_since_a_moment(spark, data_root, league):
    _, wh, _, _ = league
    source = os.path.join(data_root, "sf0.001")
    total = sum(df.count() for df in wh.tables().values())
    first = reports.warehouse_changes(spark, source, dt.datetime(1990, 1, 1))
    assert first.count() == total == first.where("change = 'added'").count()
    assert reports.warehouse_changes(spark, source, dt.datetime(2100, 1, 1)).count() == 0
    since = dt.datetime(2026, 2, 1)
    before = session.new_run_dir(spark, "before")
    for feed in ("scoreboard_feed", "boxscore_feed", "standings_feed", "roster_feed"):
        docs = spark.read.parquet(f"{source}/{feed}.parquet")
        docs.where(docs["landed_at"] < since).write.parquet(f"{before}/{feed}.parquet")
    old = landing.warehouse_from_feeds(spark, before)
    found = reports.warehouse_changes(spark, source, since).collect()
    keys = {"dim_games": ["game_id"], "fact_player_game_stats": ["game_id", "player_id"], "dim_players": ["player_id"]}
    for table, key in keys.items():
        states = [{"/".join(str(r[k]) for k in key): r for r in w.table(table).collect()} for w in (old, wh)]
        want = {(k, "added" if k not in states[0] else "removed" if k not in states[1] else "changed")
                for k in states[0].keys() | states[1].keys() if states[0].get(k) != states[1].get(k)}
        assert {(r["row_key"], r["change"]) for r in found if r["table_name"] == table} == want


def test_only_games_with_new_documents_are_compared(spark, data_root, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    since = dt.datetime(2026, 2, 1)
    states = []
    monkeypatch.setattr(reports.changes, "warehouse_changes", lambda old, new: states.extend([old, new]))
    reports.warehouse_changes(spark, source, since)
    cands = landing.candidates(spark, source)
    listed = {r["game_id"] for t in ("stg_games", "stg_player_box")
              for r in cands[t].rows.where(cands[t].rows["src_landed_at"] >= since).select("game_id").distinct().collect()}
    compared = {r["game_id"] for wh in states for r in wh.fact_player_game_stats.select("game_id").distinct().collect()}
    assert compared and compared <= listed
