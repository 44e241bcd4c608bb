import json
import os

from courtside.plans import reports


def test_team_page_holds_every_section_of_one_team(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    page = reports.team_trends_page(spark, src).collect()
    sections = {r["section"] for r in page}
    assert sections == {"team", "headlines", "summary", "game_log", "trend_series", "home_away", "report"}
    assert len({r["entity_id"] for r in page}) == 1
    log = sorted(json.loads(r["row"])["game_no"] for r in page if r["section"] == "game_log")
    assert log == list(range(1, len(log) + 1))
    assert sum(r["section"] == "trend_series" for r in page) == 2 * len(log)


def test_player_page_preselects_the_leading_scorer(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    leader = reports.leading_scorer(spark, src, min_games=1).first()
    page = reports.player_deep_dive_page(spark, src, min_games=1).collect()
    selected = [json.loads(r["row"]) for r in page if r["section"] == "directory" and json.loads(r["row"])["selected"]]
    assert [p["player_id"] for p in selected] == [leader["player_id"]]
    assert {r["entity_id"] for r in page if r["section"] != "directory"} == {leader["player_id"]}
