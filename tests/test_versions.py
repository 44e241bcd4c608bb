"""Stored versions: what a publication changed, and which folders are no longer needed."""

import os

import pytest
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators import changes
from courtside.plans import jobs
from courtside.plans.store import TableStore

from builders import box_doc, box_payload, frame, player, scoreboard_doc, team_line


def publish(spark, root, games, players=()):
    """Publish the warehouse of made-up documents as ``root``'s next version."""
    source = f"{root}/landed-{len(os.listdir(root)) if os.path.exists(root) else 0}"
    docs = {"scoreboard_feed": [scoreboard_doc(feed_id, [
        team_line(game, 1, "AAA", "AAA vs. BBB", "W", points, date=date), team_line(game, 2, "BBB", "BBB @ AAA", "L", 90, date=date)])
        for feed_id, game, date, points in games],
        "boxscore_feed": [box_doc(i, game, box_payload(game, 1, 2, [player(pid, "Made", "Up")], [])) for i, (game, pid) in enumerate(players, 1)]}
    for feed in schemas.FEEDS:
        frame(spark, feed, docs.get(feed, [])).coalesce(1).write.parquet(f"{source}/{feed}.parquet")
    jobs.run_stage_all(spark, source, root)
    jobs.run_refresh_warehouse(spark, root)


OLD, NEW, NEXT = "0022400001", "0022500001", "0022500002"


def test_versions_tell_what_changed_and_what_may_go(spark, tmp_path):
    root = str(tmp_path / "root")
    publish(spark, root, [(1, OLD, "2024-11-01", 100), (2, NEW, "2025-11-01", 100)], [(OLD, 11), (NEW, 11)])
    first = jobs.run_published_changes(spark, root)
    assert {r["change"] for r in first.frame.collect()} == {"added"}
    assert first.frame.count() == sum(df.count() for df in jobs.published_warehouse(spark, root).tables().values())

    published = jobs.stores(spark, root)[1]
    start = published.manifest()["fact_team_game_stats"]
    publish(spark, root, [(3, NEW, "2025-11-01", 111)])
    publish(spark, root, [(4, NEXT, "2025-11-02", 95)])

    def changes(back):
        return {(r["table_name"], r["row_key"], r["change"]) for r in jobs.run_published_changes(spark, root, back).frame.collect()}

    last = {("dim_games", NEXT, "added"), *(("fact_team_game_stats", f"{NEXT}/{team}", "added") for team in (1, 2))}
    assert changes(1) == last
    assert changes(2) == last | {("fact_team_game_stats", f"{NEW}/{team}", "changed") for team in (1, 2)}

    def listed(keep):
        return {r["table_name"]: r for r in jobs.run_list_expired_versions(spark, root, keep).frame.where("store = 'warehouse'").collect()}

    assert not any(r["expired_folders"] or r["expired_bytes"] for r in listed(3).values())
    facts = listed(2)["fact_team_game_stats"]
    # The older season is still part of the current version, so only the newer one's first folder may go.
    assert (facts["rows"], facts["versions"], facts["expired_folders"]) == (6, 2, [start["25"]]) and facts["expired_bytes"] > 0
    assert listed(1)["fact_team_game_stats"]["versions"] == 1 and len(listed(1)["fact_team_game_stats"]["expired_folders"]) == 2


def test_versions_of_an_empty_root(spark, tmp_path):
    assert jobs.run_list_expired_versions(spark, str(tmp_path)).frame.count() == 0
    assert jobs.run_published_changes(spark, str(tmp_path)).frame.count() == 0
    with pytest.raises(ValueError):
        TableStore(spark, str(tmp_path)).expired(0)
    with pytest.raises(ValueError):
        jobs.run_published_changes(spark, str(tmp_path), back=0)


def test_a_table_that_one_state_lacks_is_listed_by_its_keys_alone(spark):
    teams = spark.range(1, 3).select(F.col("id").alias("team_id"), F.raise_error(F.lit("only keys are needed")).cast("string").alias("full_name"))
    for old, new, change in [(None, teams, "added"), (teams, None, "removed")]:
        assert sorted(changes.table_changes("dim_teams", old, new).collect()) == [("dim_teams", "1", change), ("dim_teams", "2", change)]
    assert changes.table_changes("dim_teams", None, None) is None
