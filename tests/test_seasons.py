"""Loads and refreshes write the seasons they change and no others."""

import pytest

from courtside import schemas, session
from courtside.operators import quality, staging
from courtside.plans import jobs, landing, merging

from builders import T0, box_doc, box_payload, frame, player, scoreboard_doc, team_line


def game(game_id, date, points=100, season="22025"):
    return [team_line(game_id, 1, "AAA", "AAA vs. BBB", "W", points, date=date, season_id=season),
            team_line(game_id, 2, "BBB", "BBB @ AAA", "L", 90, date=date, season_id=season)]


def land(spark, folder, feed, rows):
    frame(spark, feed, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{feed}.parquet")


@pytest.fixture
def source(spark, tmp_path):
    """Two seasons with a game each."""
    folder = str(tmp_path / "landing")
    for feed in schemas.FEEDS:
        land(spark, folder, feed, [])
    land(spark, folder, "scoreboard_feed", [scoreboard_doc(1, game("0022400001", "2024-11-01", season="22024")), scoreboard_doc(2, game("0022500001", "2025-11-01"))])
    land(spark, folder, "boxscore_feed", [box_doc(i, g, box_payload(g, 1, 2, [player(11, "Ann", "Lee")], [player(21, "Cy", "Oz")]))
                                          for i, g in enumerate(("0022400001", "0022500001"), 1)])
    return folder


def rows_of(wh):
    return {n: sorted(map(str, wh.table(n).collect())) for n in jobs.WAREHOUSE}


def test_a_new_version_rewrites_its_season_only(spark, source, tmp_path):
    root = str(tmp_path / "root")
    staged, published = jobs.stores(spark, root)
    assert not jobs.run_catch_up_ingest(spark, source, root).failed
    first = jobs.run_refresh_warehouse(spark, root)
    before, facts = staged.manifest(), published.manifest()
    assert set(before["stg_games"]) == set(before["stg_player_box"]) == set(facts["fact_team_game_stats"]) == {"24", "25"}
    assert first.details["written"] == sorted(jobs.WAREHOUSE)

    land(spark, source, "scoreboard_feed", [scoreboard_doc(9, game("0022500001", "2025-11-01", points=111))])
    assert not jobs.run_catch_up_ingest(spark, source, root).failed
    after = staged.manifest()
    assert after["stg_games"]["24"] == before["stg_games"]["24"] and after["stg_games"]["25"] != before["stg_games"]["25"]
    assert after["stg_player_box"] == before["stg_player_box"]
    jobs.run_refresh_warehouse(spark, root)
    now = published.manifest()
    for table in ("dim_games", "fact_player_game_stats", "fact_team_game_stats"):
        assert now[table]["24"] == facts[table]["24"] and now[table]["25"] != facts[table]["25"]
    assert rows_of(jobs.published_warehouse(spark, root)) == rows_of(landing.warehouse_from_feeds(spark, source))
    assert {r["pts"] for r in published.read("fact_team_game_stats", ["25"]).collect()} == {111, 90}

    # The same documents again change nothing, so nothing is written.
    assert jobs.run_refresh_warehouse(spark, root).details["written"] == [] and published.manifest() == now
    jobs.run_stage_all(spark, source, root)
    assert staged.manifest() == after | {t: f for t, f in staged.manifest().items() if t not in after}
    assert jobs.run_refresh_warehouse(spark, root).details["written"] == []


def test_a_reload_decodes_only_its_date_and_unseen_documents(spark, source, tmp_path):
    root = str(tmp_path / "root")
    assert jobs.run_reload_date(spark, source, root, day="2025-11-01").details["decoded_documents"] == 2  # nothing was staged before
    jobs.run_stage_all(spark, source, root)
    again = jobs.run_reload_date(spark, source, root, day="2025-11-01")
    assert again.details["decoded_documents"] == 1 and again.frame.count() == 2
    land(spark, source, "scoreboard_feed", [scoreboard_doc(9, game("0022500001", "2025-11-01", points=111)), scoreboard_doc(8, game("0022400001", "2024-11-01"))])
    jobs.run_reload_date(spark, source, root, day="2025-11-01")
    points = {(r["game_id"], r["pts"]) for r in jobs.stores(spark, root)[0].read("stg_games").where("team_id = 1").collect()}
    assert points == {("0022500001", 111), ("0022400001", 100)}


def test_backfill_names_the_games_that_failed(spark, source, tmp_path):
    land(spark, source, "scoreboard_feed", [scoreboard_doc(3, game("0022500002", "2025-11-02"))])
    land(spark, source, "boxscore_feed", [box_doc(7, "0022500002", "{cut off")])
    run = jobs.run_backfill_season(spark, source, str(tmp_path / "root"), season="2025-26")
    assert run.failed and [(r["game_id"], r["reason"]) for r in run.failures.collect()] == [("0022500002", "invalid_json")]
    assert {r["game_id"]: r["players"] for r in run.frame.collect()} == {"0022500001": 2, "0022500002": 0}


def test_valid_json_without_a_box_score_loads_with_no_rows(spark):
    docs = [box_doc(1, "g", '{"meta": {}}'), box_doc(2, "g", "[1, 2]"), box_doc(3, "g", '{"meta": '), box_doc(4, "g", "")]
    found = staging.box_candidates(frame(spark, "boxscore_feed", docs))
    assert found.rows.count() == 0 and {r["feed_id"]: r["reason"] for r in found.rejects.collect()} == {3: "invalid_json", 4: "invalid_json"}


def test_rows_without_an_id_do_not_reject_their_document(spark):
    def doc(feed_id, headers, *rows):
        return [{"name": "x", "headers": headers, "row_set": [list(r) for r in rows]}]

    teams = staging.standings_candidates(frame(spark, "standings_feed", [
        (1, T0, "2025-26", doc(1, list(staging.STANDINGS_HEADERS), ["5", "City", "Name", "East", "North"], [None, "City", "Other", "East", "North"])),
        (2, T0, "2025-26", doc(2, list(staging.STANDINGS_HEADERS), ["five", "City", "Name", "East", "North"]))]))
    assert {r["team_id"] for r in teams.rows.collect()} == {5, None} and [r["reason"] for r in teams.rejects.collect()] == ["invalid_value"]
    players = staging.roster_candidates(frame(spark, "roster_feed", [
        (1, T0, 5, "2025-26", doc(1, list(staging.ROSTER_HEADERS), [None, "5", "Ann Lee", "G", "1", "6-7", "200", "24.0"])),
        (2, T0, 5, "2025-26", doc(2, list(staging.ROSTER_HEADERS), ["7", "5", "Bo Ng", "G", "1", "6-7", "200", "N/A"]))]))
    assert [r["player_name"] for r in players.rows.collect()] == ["Ann Lee"] and players.rejects.count() == 1


def test_nightly_run_refreshes_unless_the_ingest_failed(spark, source, tmp_path):
    root = str(tmp_path / "root")
    clean = jobs.run_nightly(spark, source, root, as_of="2025-11-02")
    assert not clean.details["ingest_failed"] and clean.frame.count() == 13
    names = {r["check_name"]: r["violations"] for r in clean.frame.collect()}
    assert names["warehouse_freshness"] == 0 and names["team_game_below_five_players"] == 4 and clean.failed
    published = jobs.stores(spark, root)[1].manifest()
    land(spark, source, "boxscore_feed", [box_doc(7, "0022500002", "{cut off")])
    broken = jobs.run_nightly(spark, source, root, as_of="2025-11-02")
    assert broken.failed and broken.details["ingest_failed"] and jobs.stores(spark, root)[1].manifest() == published
    assert not jobs.run_nightly(spark, source, root, as_of="2025-11-02").details["ingest_failed"]  # met once, fails once


@pytest.mark.parametrize("strict, severity, failed", [(False, "warning", False), (True, "warning", True), (False, "error", True)])
def test_warnings_fail_a_strict_run_only(spark, strict, severity, failed):
    report = spark.createDataFrame([("a", "error", 0, ""), ("b", severity, 3, "")], "check_name string, severity string, violations long, detail string")
    found = {r["check_name"]: (r["status"], r["run_failed"]) for r in quality.quality_verdict(report, strict).collect()}
    assert found == {"a": ("PASS", failed), "b": ("WARN" if severity == "warning" else "FAIL", failed)}


def test_a_first_load_is_grouped_by_key_once(spark, source, tmp_path):
    staged, _ = jobs.stores(spark, str(tmp_path / "root"))
    incoming = session.stored(merging.latest(landing.candidates(spark, source)["stg_games"].rows, "stg_games"), "incoming")
    found = merging.changed_parts(staged, "stg_games", incoming)
    assert found.count() == 4
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert merging.changed_parts(staged, "stg_games", incoming.limit(0)) is None
