"""Staging of the landed tables checked against plain Python versions of the same rules."""

import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from courtside.plans import landing

GAME_COLUMNS = {"GAME_ID": "game_id", "TEAM_ID": "team_id", "SEASON_ID": "season_id",
                "GAME_DATE": "game_date", "TEAM_ABBREVIATION": "team_abbreviation",
                "TEAM_NAME": "team_name", "MATCHUP": "matchup", "WL": "wl", "MIN": "min", "PTS": "pts",
                "FGM": "fgm", "FGA": "fga", "FG3M": "fg3m", "FG3A": "fg3a", "FTM": "ftm", "FTA": "fta",
                "OREB": "oreb", "DREB": "dreb", "REB": "reb", "AST": "ast", "STL": "stl", "BLK": "blk",
                "TOV": "tov", "PF": "pf", "PLUS_MINUS": "plus_minus"}
COUNTS = {"minutes", "fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade", "threePointersAttempted",
          "freeThrowsMade", "freeThrowsAttempted", "reboundsOffensive", "reboundsDefensive", "reboundsTotal",
          "assists", "steals", "blocks", "turnovers", "foulsPersonal", "points"} - {"minutes"}


def clean(v):
    if v is None:
        return None
    v = re.sub(r"^\s+|\s+$", "", str(v))
    return v or None


def python_stage_games(path):
    latest = {}
    for doc in pq.read_table(path).to_pylist():
        rs = doc["result_sets"][0]
        headers = rs["headers"]
        if any(h not in headers for h in GAME_COLUMNS):
            continue
        rows = []
        for pos, row in enumerate(rs["row_set"]):
            rec = {out: clean(row[headers.index(h)]) for h, out in GAME_COLUMNS.items()}
            if rec["game_id"] is None or rec["game_id"][:3] not in ("002", "004", "005", "006"):
                continue
            rows.append((pos, rec))
        for pos, rec in rows:
            key = (rec["game_id"], int(rec["team_id"]) if rec["team_id"] else None)
            order = (doc["landed_at"], doc["feed_id"], pos)
            if key not in latest or latest[key][0] < order:
                latest[key] = (order, rec)
    return {k: v[1] for k, v in latest.items()}


def python_stage_box(path):
    latest = {}
    for doc in pq.read_table(path).to_pylist():
        try:
            box = json.loads(doc["payload"])["boxScoreTraditional"]
        except (ValueError, KeyError, TypeError):
            continue
        lines = []
        for side in ("homeTeam", "awayTeam"):
            for p in (box[side] or {}).get("players") or []:
                lines.append((box[side]["teamId"], p))
        ok = True
        for _, p in lines:
            stats = p.get("statistics") or {}
            if any(stats.get(k) is None for k in COUNTS):
                ok = False
            m = clean(stats.get("minutes"))
            if m is not None and not re.fullmatch(r"[0-9]{1,2}:[0-5][0-9]", m):
                ok = False
        if not ok:
            continue
        for pos, (team, p) in enumerate(lines):
            key = (box["gameId"], int(p["personId"]))
            order = (doc["landed_at"], doc["feed_id"], pos)
            if key not in latest or latest[key][0] < order:
                latest[key] = (order, (int(team), clean(p["statistics"].get("minutes")), p["statistics"]["points"]))
    return {k: v[1] for k, v in latest.items()}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stage_games_matches_python(spark, data_root, size):
    src = os.path.join(data_root, size)
    if not os.path.isdir(src):
        pytest.skip(f"no {size} tables")
    expect = python_stage_games(os.path.join(src, "scoreboard_feed.parquet"))
    got = {(r["game_id"], r["team_id"]): r for r in landing.stage_feeds(spark, src).public("stg_games").collect()}
    assert set(got) == set(expect)
    for key, rec in expect.items():
        row = got[key]
        assert row["matchup"] == rec["matchup"] and row["wl"] == rec["wl"]
        assert row["team_abbreviation"] == rec["team_abbreviation"]
        assert row["pts"] == (int(rec["pts"]) if rec["pts"] else None)
        assert row["plus_minus"] == (Decimal(rec["plus_minus"]).quantize(Decimal("0.01")) if rec["plus_minus"] else None)
        assert str(row["game_date"]) == rec["game_date"]


def test_stage_player_box_matches_python(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    expect = python_stage_box(os.path.join(src, "boxscore_feed.parquet"))
    got = {(r["game_id"], r["player_id"]): (r["team_id"], r["minutes"], r["pts"])
           for r in landing.stage_feeds(spark, src).public("stg_player_box").collect()}
    assert got == expect
