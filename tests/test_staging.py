import datetime as dt


from courtside.operators import staging
from courtside.plans import landing, merging

from builders import (GAME_HEADERS, T0, box_doc, box_payload, frame, player, scoreboard_doc,
                      team_line)


def staged_games(spark, docs):
    rows, rejects = staging.stage("stg_games", frame(spark, "scoreboard_feed", docs))
    return {(r["game_id"], r["team_id"]): r for r in rows.collect()}, rejects.collect()


def test_game_rows_trimmed_typed_and_latest_version_kept(spark):
    g = "0022500001"
    first = [team_line(g, 1, " AAA\t", "AAA vs. BBB", None, 100),
             team_line(g, 2, "BBB", "BBB @ AAA", "", 90)]
    # the same document lands again with corrected values, headers in another order
    corrected = [team_line(g, 1, "AAA", "AAA vs. BBB", "W", 101), team_line(g, 2, "BBB", "BBB @ AAA", "L", 90)]
    reordered = list(reversed(GAME_HEADERS))
    docs = [scoreboard_doc(1, first), scoreboard_doc(1, first),  # replayed landing
            scoreboard_doc(2, corrected, headers=reordered),
            scoreboard_doc(3, [team_line("0012500009", 1, "AAA", "AAA vs. BBB", "W", 80)])]  # preseason
    rows, rejects = staged_games(spark, docs)
    assert set(rows) == {(g, 1), (g, 2)}
    assert rows[(g, 1)]["pts"] == 101 and rows[(g, 1)]["wl"] == "W"
    assert rows[(g, 1)]["team_abbreviation"] == "AAA"
    assert rows[(g, 1)]["game_date"] == dt.date(2025, 11, 1)
    assert str(rows[(g, 1)]["plus_minus"]) == "5.00"
    assert rejects == []


def test_repeat_inside_a_document_keeps_the_later_row(spark):
    g = "0022500002"
    doc = scoreboard_doc(5, [team_line(g, 1, "AAA", "AAA vs. BBB", "W", 99),
                             team_line(g, 1, "AAA", "AAA vs. BBB", "W", 98)])
    rows, _ = staged_games(spark, [doc])
    assert rows[(g, 1)]["pts"] == 98


def test_missing_header_and_bad_value_reject_the_document(spark):
    g = "0022500003"
    no_pm = [h for h in GAME_HEADERS if h != "PLUS_MINUS"]
    bad = team_line(g, 2, "BBB", "BBB @ AAA", "L", "ninety")
    docs = [scoreboard_doc(7, [team_line(g, 1, "AAA", "AAA vs. BBB", "W", 100)], headers=no_pm),
            scoreboard_doc(8, [team_line(g, 1, "AAA", "AAA vs. BBB", "W", 100), bad])]
    rows, rejects = staged_games(spark, docs)
    assert rows == {}
    reasons = {r["feed_id"]: r["reason"] for r in rejects}
    assert reasons == {7: "missing_column", 8: "invalid_value"}


def test_box_documents_load_whole_or_not_at_all(spark):
    g = "0022500001"
    good = box_payload(g, 1, 2, [player(11, "Ann ", "Lee", position="G"), player(12, "Bo", "Ng", minutes=None,
                                                                               comment="DNP - Coach", pts=0)],
                       [player(21, "Cy", "Öz", minutes="0:00", pts=0)])
    missing_points = box_payload(g, 1, 2, [player(11, "Ann", "Lee", drop=("points",))], [])
    bad_minutes = box_payload(g, 1, 2, [player(11, "Ann", "Lee", minutes="2641")], [])
    docs = [box_doc(1, g, good), box_doc(2, g, missing_points), box_doc(3, g, bad_minutes),
            box_doc(4, g, good[:40])]  # cut off: not valid JSON
    rows, rejects = staging.stage("stg_player_box", frame(spark, "boxscore_feed", docs))
    got = {r["player_id"]: r for r in rows.collect()}
    assert set(got) == {11, 12, 21}
    assert got[11]["first_name"] == "Ann" and got[11]["position"] == "G" and got[11]["team_id"] == 1
    assert got[12]["minutes"] is None and got[12]["comment"] == "DNP - Coach"
    assert got[21]["minutes"] == "0:00" and got[21]["family_name"] == "Öz" and got[21]["team_id"] == 2
    assert {r["feed_id"]: r["reason"] for r in rejects.collect()} == {
        2: "missing_column", 3: "invalid_value", 4: "invalid_json"}


def test_later_box_correction_wins_and_lines_corrected_to_dnp_are_found(spark):
    g = "0022500001"
    first = box_payload(g, 1, 2, [player(11, "Ann", "Lee", pts=10)], [])
    later = box_payload(g, 1, 2, [player(11, "Ann", "Lee", minutes="", pts=0, comment="DNP")], [])
    docs = frame(spark, "boxscore_feed", [box_doc(10, g, first), box_doc(11, g, later, T0 + dt.timedelta(days=40))])
    cands = {"stg_player_box": staging.box_candidates(docs)}
    st = landing.stage_from(cands)
    staged = st.stg_player_box.collect()
    assert len(staged) == 1 and staged[0]["minutes"] is None
    from courtside.operators import audits
    found = audits.lines_corrected_to_dnp(cands["stg_player_box"].rows, st.stg_player_box).collect()
    assert [(r["game_id"], r["player_id"], r["first_played_feed"], r["staged_feed"]) for r in found] == [
        (g, 11, 10, 11)]


def test_merge_is_order_free_and_replay_changes_nothing(spark, tmp_path):
    g = "0022500004"
    d1 = scoreboard_doc(1, [team_line(g, 1, "AAA", "AAA vs. BBB", "W", 100)])
    d2 = scoreboard_doc(2, [team_line(g, 1, "AAA", "AAA vs. BBB", "W", 104)])
    inc = {i: staging.stage("stg_games", frame(spark, "scoreboard_feed", [d]))[0] for i, d in ((1, d1), (2, d2))}
    forward = staging.merge_staged(staging.merge_staged(None, inc[1], "stg_games"), inc[2], "stg_games")
    backward = staging.merge_staged(staging.merge_staged(None, inc[2], "stg_games"), inc[1], "stg_games")
    forward.write.parquet(str(tmp_path / "staged"))
    stored = spark.read.parquet(str(tmp_path / "staged"))
    again = staging.merge_staged(stored, inc[2], "stg_games")
    for df in (forward, backward, again):
        assert [r["pts"] for r in df.collect()] == [104]
    assert again.select("ingested_at").first()[0] == stored.select("ingested_at").first()[0]


def test_statistics_of_staged_lines_are_not_looked_up_by_name(spark):
    g = "0022500005"
    docs = frame(spark, "boxscore_feed", [box_doc(1, g, box_payload(g, 1, 2, [player(11, "Ann", "Lee")], []))])
    rows = staging.box_candidates(docs).rows
    assert [(r["pts"], r["minutes"]) for r in rows.collect()] == [(10, "30:00")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "element_at" not in plan.split("Generate")[0]


def test_numbers_written_as_text_stage_like_json_numbers(spark):
    g = "0022500006"
    as_numbers, as_text, odd = (player(11, "Ann", "Lee") for _ in range(3))
    as_text["personId"] = " 11 "
    as_text["statistics"] = {k: str(v) for k, v in as_text["statistics"].items()}
    odd["statistics"]["plusMinusPoints"] = "three"
    docs = [box_doc(i, g, box_payload(g, 1, 2, [p], [], home_pts=10)) for i, p in enumerate((as_numbers, as_text, odd), 1)]
    found = staging.box_candidates(frame(spark, "boxscore_feed", docs))
    rows = {r["src_feed_id"]: r.asDict() | {"src_feed_id": 0, "src_landed_at": 0} for r in found.rows.collect()}
    assert set(rows) == {1, 2} and rows[1] == rows[2] and str(rows[1]["plus_minus"]) == "3.00"
    assert [(r["feed_id"], r["reason"]) for r in found.rejects.collect()] == [(3, "invalid_value")]
    plan = found.tagged._jdf.queryExecution().optimizedPlan().toString()
    assert "fieldGoalsMade,IntegerType" in plan  # numbers are read as such and not by way of text


def test_latest_lines_carry_only_the_columns_that_are_read(spark):
    docs = frame(spark, "boxscore_feed", [box_doc(1, "1", box_payload("1", 1, 2, [player(11, "Ann", "Lee")], []))])
    lines = staging.box_candidates(docs).stored().rows
    plan = staging.keep_latest(lines, ["game_id", "player_id"]).select("game_id", "minutes")._jdf.queryExecution().optimizedPlan().toString()
    assert "first_name" not in plan.split("Relation")[0]


def test_stored_increment_holds_the_last_line_of_a_player_and_every_rejected_document_once(spark):
    g = "0022500007"
    versions = [box_doc(i, g, box_payload(g, 1, 2, [player(11, "Ann", "Lee", pts=i)], [])) for i in (1, 2)]
    bad = box_doc(3, g, "{")  # made up: a payload that was cut off
    found = merging.decoded("stg_player_box", frame(spark, "boxscore_feed", [*versions, bad, bad]))
    assert sorted((r["src_feed_id"], r["pts"]) for r in found.tagged.collect()) == [(2, 2), (3, None)]
    assert [r["pts"] for r in found.rows.collect()] == [2] and found.rejects.count() == 1
