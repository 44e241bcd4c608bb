import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from courtside.operators import sequence


def brute_force(pdf, length):
    out = []
    for _, g in pdf.sort_values(["game_date", "game_id"], na_position="first").groupby("team", sort=False):
        vals, wins = [], 0
        for i, row in enumerate(g.itertuples(), start=1):
            vals.append(row.v)
            wins += 1 if row.won else 0
            window = [x for x in vals[-length:] if x is not None and x == x]
            roll = (sum(window) / len(window) if window else None) if i >= length else None
            out.append((row.team, row.game_id, i, roll, 100.0 * wins / i))
    return {(t, g): (n, r, w) for t, g, n, r, w in out}


def test_chunked_windows_equal_one_window_per_entity(spark, monkeypatch):
    # small chunks so that copies across chunk borders are exercised
    monkeypatch.setattr(sequence, "CHUNK", 12)
    rnd = random.Random(7)
    rows = []
    for team in (1, 2, 3):
        n = {1: 57, 2: 9, 3: 23}[team]  # a hot key, a short one and a middling one
        for i in range(n):
            day = dt.date(2024, 10, 1) + dt.timedelta(days=rnd.randrange(400))
            v = None if rnd.random() < 0.2 else rnd.randrange(80, 130) + 0.25
            rows.append((team, f"00224{i:05d}", day, v, rnd.random() < 0.5))
    # two games on one day (tie broken by game id) and a NULL date
    rows.append((1, "0022499998", dt.date(2024, 12, 25), 100.0, True))
    rows.append((1, "0022499997", None, 99.0, False))
    df = spark.createDataFrame(rows, "team long, game_id string, game_date date, v double, won boolean")
    got = sequence.game_log_windows(df, ["team"], {"roll": "v"}, "won", 10).collect()
    expect = brute_force(pd.DataFrame(rows, columns=["team", "game_id", "game_date", "v", "won"]), 10)
    assert len(got) == len(rows)
    for r in got:
        n, roll, win = expect[(r["team"], r["game_id"])]
        assert r["game_no"] == n
        assert (r["roll"] is None and roll is None) or abs(r["roll"] - roll) < 1e-9
        assert abs(r["win_pct"] - win) < 1e-9


def test_a_log_without_wins_is_extended_after_its_last_games(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=3 * i) for i in range(30)]
    rows = [(who, day, f"{i:03}", None if i % 7 == who else i * i % 23) for who in (1, 2, 3) for i, day in enumerate(days) if who < 3 or i > 20]
    games = spark.createDataFrame(rows, "who long, game_date date, game_id string, pts int")
    windows = {"keys": ["who"], "rolling": {"mean": "pts"}, "running_wins": None, "length": 4}
    whole, since = sequence.game_log_windows(games, **windows), days[20]
    later = sequence.extended_log(games, since, sequence.carried_games(whole, since, **windows), **windows)
    expected = whole.where(F.col("game_date") >= F.lit(since)).select(*later.columns)
    assert sorted(map(str, later.collect())) == sorted(map(str, expected.collect())) and later.count() == 29
