from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from courtside.functions import codes, metrics


def exact(num, den, places, precision=None):
    """Exact quotient rounded half away from zero; None when it does not fit the column."""
    if den <= 0:
        return None
    q = (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    if precision is not None and abs(q) >= Decimal(10) ** (precision - places):
        return None
    return q


def test_true_shooting_and_efg_match_exact_decimal_rounding(spark):
    rows = [(pts, fga, fta, fgm, fg3m) for pts in (0, 1, 7, 23, 61) for fga in (0, 1, 3, 17, 40)
            for fta in (0, 1, 9, 25) for fgm, fg3m in ((0, 0), (1, 0), (5, 2))]
    df = spark.createDataFrame(rows, "pts int, fga int, fta int, fgm int, fg3m int")
    out = df.select("*", metrics.true_shooting(F.col("pts"), F.col("fga"), F.col("fta")).alias("ts"),
                    metrics.effective_fg(F.col("fgm"), F.col("fg3m"), F.col("fga")).alias("efg")).collect()
    for r in out:
        assert r["ts"] == exact(25 * r["pts"], 50 * r["fga"] + 22 * r["fta"], 4, 5)
        assert r["efg"] == exact(2 * r["fgm"] + r["fg3m"], 2 * r["fga"], 4, 5)


def test_minutes_parse_and_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("0:00",), ("12:01",), ("48:59",), ("5:30",), ("59:59",)], "m string")
    got = {r["m"]: r["v"] for r in df.select("m", metrics.played_minutes(F.col("m")).alias("v")).collect()}
    for text, value in got.items():
        mm, ss = map(int, text.split(":"))
        assert value == exact(60 * mm + ss, 60, 3)
    assert not df.sparkSession.createDataFrame([("2641",)], "m string").select(
        metrics.minutes_valid(F.col("m")).alias("ok")).first()["ok"]


def test_ratings_pace_and_possessions_from_both_sides(spark):
    # made-up team lines: (fga, fta, oreb, tov) for each side, points, minutes
    a, b = (85, 23, 11, 14), (88, 19, 9, 12)
    ua = (a[0] - a[2] + a[3]) * 100 + a[1] * 44
    ub = (b[0] - b[2] + b[3]) * 100 + b[1] * 44
    df = spark.createDataFrame([(ua + ub, 112, 265)], "s long, pts int, min int")
    r = df.select(metrics.possessions(F.col("s"), F.lit(0)).alias("poss"),
                  metrics.pace(F.col("s"), F.col("min")).alias("pace"),
                  metrics.rating(F.col("pts"), F.col("s")).alias("ortg")).first()
    assert r["poss"] == exact(ua + ub, 200, 2)
    assert r["pace"] == exact(6 * (ua + ub), 5 * 265, 2)
    assert r["ortg"] == exact(20000 * 112, ua + ub, 2)


def test_season_labels_turn_on_first_of_october(spark):
    dates = ["2025-10-21", "2026-09-30", "2026-10-01", "2099-11-01", "2100-01-01", "2009-03-01"]
    df = spark.createDataFrame([(d,) for d in dates], "d string").select(F.to_date("d").alias("d"))
    got = {str(r["d"]): r["s"] for r in df.select("d", codes.season_of_date(F.col("d")).alias("s")).collect()}
    assert got == {"2025-10-21": "2025-26", "2026-09-30": "2025-26", "2026-10-01": "2026-27",
                   "2099-11-01": "2099-00", "2100-01-01": "2099-00", "2009-03-01": "2008-09"}
