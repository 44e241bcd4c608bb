"""Small landed documents built by the tests.

All teams, players, ids and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from courtside import schemas

GAME_HEADERS = ["SEASON_ID", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME", "GAME_ID", "GAME_DATE",
                "MATCHUP", "WL", "MIN", "PTS", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT",
                "FTM", "FTA", "FT_PCT", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF",
                "PLUS_MINUS"]

T0 = dt.datetime(2025, 11, 1, 12, 0, 0)


def team_line(game_id, team_id, abbr, matchup, wl, pts, date="2025-11-01", fga=80, fta=20, oreb=10,
              tov=12, fgm=40, fg3m=10, fg3a=30, ftm=15, minutes=240, season_id="22025", name=None):
    values = {"SEASON_ID": season_id, "TEAM_ID": str(team_id), "TEAM_ABBREVIATION": abbr,
              "TEAM_NAME": name or f"Team {abbr.strip()}", "GAME_ID": game_id, "GAME_DATE": date,
              "MATCHUP": matchup, "WL": wl, "MIN": str(minutes), "PTS": str(pts), "FGM": str(fgm),
              "FGA": str(fga), "FG_PCT": "0.5", "FG3M": str(fg3m), "FG3A": str(fg3a), "FG3_PCT": "0.3",
              "FTM": str(ftm), "FTA": str(fta), "FT_PCT": "0.75", "OREB": str(oreb), "DREB": "30",
              "REB": str(oreb + 30), "AST": "25", "STL": "7", "BLK": "5", "TOV": str(tov), "PF": "20",
              "PLUS_MINUS": "5.0"}
    return values


def scoreboard_doc(feed_id, lines, landed=None, headers=None):
    headers = headers or GAME_HEADERS
    rows = [[line.get(h) for h in headers] for line in lines]
    return (feed_id, landed or T0 + dt.timedelta(minutes=feed_id), f"DateFrom={lines[0]['GAME_DATE'] if lines else ''}",
            [{"name": "TeamGameLog", "headers": headers, "row_set": rows}])


def player(pid, first, family, minutes="30:00", pts=10, fgm=4, fga=8, fg3m=1, fg3a=3, ftm=1, fta=2,
           position="", comment="", drop=()):
    stats = {"minutes": minutes, "fieldGoalsMade": fgm, "fieldGoalsAttempted": fga,
             "fieldGoalsPercentage": 0.5, "threePointersMade": fg3m, "threePointersAttempted": fg3a,
             "threePointersPercentage": 0.3, "freeThrowsMade": ftm, "freeThrowsAttempted": fta,
             "freeThrowsPercentage": 0.5, "reboundsOffensive": 1, "reboundsDefensive": 4,
             "reboundsTotal": 5, "assists": 3, "steals": 1, "blocks": 0, "turnovers": 2,
             "foulsPersonal": 2, "points": pts, "plusMinusPoints": 3.0}
    for k in drop:
        stats.pop(k)
    return {"personId": pid, "firstName": first, "familyName": family, "nameI": "", "playerSlug": "",
            "jerseyNum": "1", "position": position, "comment": comment, "statistics": stats}


def box_payload(game_id, home_id, away_id, home_players, away_players, home_pts=None, away_pts=None):
    def team(tid, players, pts):
        total = sum(p["statistics"].get("points") or 0 for p in players) if pts is None else pts
        return {"teamId": tid, "teamCity": "City", "teamName": "Name", "teamTricode": f"T{tid}",
                "players": players, "statistics": {"points": total}}
    return json.dumps({"meta": {"version": 1, "request": "", "time": ""},
                       "boxScoreTraditional": {"gameId": game_id, "awayTeamId": away_id, "homeTeamId": home_id,
                                               "homeTeam": team(home_id, home_players, home_pts),
                                               "awayTeam": team(away_id, away_players, away_pts)}})


def box_doc(feed_id, game_id, payload, landed=None):
    return (feed_id, landed or T0 + dt.timedelta(minutes=feed_id), game_id, payload)


def frame(spark, feed, rows):
    return spark.createDataFrame(rows, schemas.FEEDS[feed])
