"""Staging: landed documents to clean, keyed staging rows.

Each ``*_candidates`` function decodes documents into candidate rows and a
reject list. A document is accepted or rejected whole; the decision is
made inside the document row, before any row is exploded. Candidates keep
their arrival order (``src_landed_at``, ``src_feed_id``, ``src_pos``) and
:func:`keep_latest` keeps the last version of each key. Because that order
travels with the staged row, merging increments in any order, or the same
increment twice, gives the same staged table as one pass over everything.

Reject reasons, first that applies: ``invalid_json``, ``missing_column``,
``invalid_value``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside import schemas, session
from courtside.functions import codes
from courtside.functions.metrics import minutes_valid
from courtside.functions.text import clean_text
from courtside.schemas import BOX_COUNTING_STATS
from courtside.sources import feeds

# Game-finder headers and the staged columns they map to.
GAME_HEADERS = {
    "GAME_ID": "game_id", "TEAM_ID": "team_id", "SEASON_ID": "season_id",
    "GAME_DATE": "game_date", "TEAM_ABBREVIATION": "team_abbreviation",
    "TEAM_NAME": "team_name", "MATCHUP": "matchup", "WL": "wl",
    "MIN": "min", "PTS": "pts", "FGM": "fgm", "FGA": "fga",
    "FG3M": "fg3m", "FG3A": "fg3a", "FTM": "ftm", "FTA": "fta",
    "OREB": "oreb", "DREB": "dreb", "REB": "reb", "AST": "ast",
    "STL": "stl", "BLK": "blk", "TOV": "tov", "PF": "pf",
    "PLUS_MINUS": "plus_minus",
}
GAME_INT_COLUMNS = ["min", "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta",
                    "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf"]

# Standings headers and the staged columns they map to.
STANDINGS_HEADERS = {
    "TeamID": "team_id", "TeamCity": "team_city", "TeamName": "team_name",
    "Conference": "conference", "Division": "division",
}

# Roster headers and the staged columns they map to.
ROSTER_HEADERS = {
    "PLAYER_ID": "player_id", "TeamID": "team_id", "PLAYER": "player_name",
    "POSITION": "position", "NUM": "jersey_num", "HEIGHT": "height",
    "WEIGHT": "weight", "AGE": "age",
}

REJECT_COLUMNS = ["feed", "feed_id", "game_id", "team_id", "reason", "detail"]


@dataclass
class Candidates:
    """Decoded documents in one frame: every listed row of an accepted document, and one row for each rejected document.

    Both :attr:`rows` and :attr:`rejects` read that frame. After
    :meth:`stored` they read it from storage, so each document is decoded once.
    """

    tagged: DataFrame
    feed: str

    @property
    def rows(self) -> DataFrame:
        """Rows of accepted documents with their arrival order."""
        listed = self.tagged.filter(F.col("_reason").isNull() & F.col("src_pos").isNotNull())
        return listed.select(*[c for c in self.tagged.columns if not c.startswith("_")])

    @property
    def rejects(self) -> DataFrame:
        """One row per rejected document; replayed copies collapse to one."""
        return (self.tagged.filter(F.col("_reason").isNotNull())
                    .select(F.lit(self.feed).alias("feed"), F.col("src_feed_id").alias("feed_id"), F.col("_game_id").alias("game_id"),
                            F.col("_team_id").alias("team_id"), F.col("_reason").alias("reason"), F.col("_detail").alias("detail"))
                    .dropDuplicates(["feed", "feed_id"]))

    def latest(self, key: list[str]) -> Candidates:
        """One row per key, the last to arrive, with the time of loading, and one per rejected document."""
        told = self.tagged.filter(F.col("_reason").isNotNull() | F.col("src_pos").isNotNull())
        told = told.withColumn("_rejected", F.when(F.col("_reason").isNotNull(), F.col("src_feed_id")))
        return Candidates(keep_latest(told, [*key, "_rejected"]).drop("_rejected").withColumn("ingested_at", F.current_timestamp()), self.feed)

    def stored(self) -> Candidates:
        """The same, decoded and written once."""
        return Candidates(session.stored(self.tagged, "decoded"), self.feed)


def _reason(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _listed(docs: DataFrame, rows: str) -> DataFrame:
    """One row per entry of the array ``rows`` of an accepted document, as ``_row``; a rejected document gives one row without."""
    return docs.select("*", F.posexplode_outer(F.when(F.col("_reason").isNull(), F.col(rows))).alias("src_pos", "_row"))


def _tagged(listed: DataFrame, table: str, cols: dict[str, Column], game_id: Column | None = None, team_id: Column | None = None) -> Candidates:
    """Candidates with the table's columns, the arrival order, and what the quarantine list says of a document."""
    public = getattr(schemas, table.upper())
    absent = F.lit(None)
    return Candidates(listed.select(
        *[cols[c].alias(c) for c in public if c != "ingested_at"],
        F.col("landed_at").alias("src_landed_at"), F.col("feed_id").alias("src_feed_id"), "src_pos", "_reason", "_detail",
        (absent if game_id is None else game_id).cast("string").alias("_game_id"),
        (absent if team_id is None else team_id).cast("long").alias("_team_id")), CANDIDATES[table][0])


def _missing_detail(missing: Column) -> Column:
    return F.concat(F.lit("missing columns: "), F.array_join(missing, ", "))


def keep_latest(rows: DataFrame, key: list[str], order: Sequence[str] = schemas.ARRIVAL) -> DataFrame:
    """One row per key: the greatest by arrival order (landed_at, feed_id, position).

    A first row by rank is picked before the shuffle too, so a key that is
    repeated many times is reduced on the map side. Columns that nobody reads
    afterwards are neither shuffled nor sorted.
    """
    last_first = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    rest = [c for c in rows.columns if c not in key]
    return rows.withColumn("_place", F.row_number().over(last_first)).where("_place = 1").select(*key, *rest)


# --- game finder -------------------------------------------------------------

def _typed_game_row(r: Column) -> Column:
    """One cleaned result-set row as a struct of typed staged values plus a ``bad`` flag.

    ``bad`` is true for an in-scope row holding text that does not convert.
    """
    text = {out: feeds.header_value(r, h, cleaned=True) for h, out in GAME_HEADERS.items()}
    typed = dict(text)
    typed["team_id"] = text["team_id"].try_cast("long")
    typed["game_date"] = F.try_to_date(text["game_date"], "yyyy-MM-dd")
    for c in GAME_INT_COLUMNS:
        typed[c] = text[c].try_cast("int")
    typed["plus_minus"] = text["plus_minus"].try_cast("decimal(10,2)")
    fields = [typed[c].alias(c) for c in schemas.STG_GAMES if c != "ingested_at"]
    return F.struct(*fields, *[text[c].alias(f"_t_{c}") for c in ["team_id", "game_date", "plus_minus", *GAME_INT_COLUMNS]])


def _row_bad(t: Column) -> Column:
    bad = F.lit(False)
    for c in ["team_id", "game_date", "plus_minus", *GAME_INT_COLUMNS]:
        bad = bad | (t[f"_t_{c}"].isNotNull() & t[c].isNull())
    return F.coalesce(codes.in_scope(t["game_id"]), F.lit(False)) & bad


def game_candidates(docs: DataFrame) -> Candidates:
    """Decode game-finder documents into in-scope candidate rows of ``stg_games``.

    A document lacking a mapped header contributes nothing; one whose
    in-scope rows hold a value that does not convert is rejected whole.
    Out-of-scope rows (preseason, all-star) are not candidates.
    """
    d = feeds.clean_rows(feeds.with_header_index(docs, list(GAME_HEADERS)), ["feed_id", "landed_at"], list(GAME_HEADERS))
    d = feeds.computed_once(d, ["feed_id", "landed_at"],
                            {"_missing": feeds.missing_headers(list(GAME_HEADERS)),
                             "_typed": F.transform("_rows", _typed_game_row)})
    d = feeds.computed_once(d, ["feed_id", "landed_at", "_missing", "_typed"],
                            {"_bad": F.exists("_typed", _row_bad)})
    d = d.withColumn("_reason", _reason((F.size("_missing") > 0, "missing_column"),
                                        (F.col("_bad"), "invalid_value")))
    d = d.withColumn("_detail", F.when(F.col("_reason") == "missing_column", _missing_detail(F.col("_missing")))
                                 .when(F.col("_reason").isNotNull(), F.lit("value does not convert")))
    found = _tagged(_listed(d, "_typed"), "stg_games", {c: F.col(f"_row.{c}") for c in schemas.STG_GAMES if c != "ingested_at"})
    return Candidates(found.tagged.filter(F.col("_reason").isNotNull() | codes.in_scope(F.col("game_id"))), found.feed)


def game_rows_all_types(docs: DataFrame) -> DataFrame:
    """Every row of every document carrying a GAME_ID header, with its trimmed game id.

    Replayed documents (same ``feed_id``) are counted once: rows are
    identified by ``(feed_id, src_pos)``.
    """
    d = feeds.with_header_index(docs, ["GAME_ID"])
    d = d.filter(F.array_contains("_headers", "GAME_ID"))
    rows = feeds.explode_rows(d)
    return rows.select("feed_id", "src_pos", feeds.header_value(F.col("_row"), "GAME_ID").alias("game_id"))


def skipped_rows(docs: DataFrame) -> DataFrame:
    """Each document once, with how many of its listed rows staging skips as out of scope."""
    d = feeds.with_header_index(docs, ["GAME_ID"])
    skipped = F.filter("_rows", lambda r: ~F.coalesce(codes.in_scope(feeds.header_value(r, "GAME_ID")), F.lit(False)))
    return d.select("feed_id", "landed_at", F.size(skipped).cast("long").alias("skipped_rows")).dropDuplicates(["feed_id"])


# --- box scores --------------------------------------------------------------

def _line_fault(line: Column) -> Column:
    """2 where a line, its statistics a map, lacks a counting stat, 1 where a value does not convert, else 0."""
    def stat(key: str) -> Column:
        return F.try_element_at(line["p"]["statistics"], F.lit(key))

    stat_keys = F.array(*[F.lit(k) for k in BOX_COUNTING_STATS])
    keys = F.coalesce(F.map_keys(line["p"]["statistics"]), F.array().cast("array<string>"))
    lacks = F.size(F.array_except(stat_keys, keys)) > 0
    # One pass over the line's statistics: a counting stat that is NULL or not an integer.
    bad = F.exists(F.coalesce(F.map_entries(line["p"]["statistics"]),
                              F.array().cast("array<struct<key:string,value:string>>")),
                   lambda e: F.array_contains(stat_keys, e["key"]) & e["value"].try_cast("int").isNull())
    return F.when(lacks, 2).when(bad | _odd_texts(line, stat), 1).otherwise(0)


def _odd_texts(line: Column, stat: Callable[[str], Column]) -> Column:
    """True where a line's ids, minutes or plus-minus do not convert; ``stat`` reads one of its statistics."""
    minutes, pm = clean_text(stat("minutes")), clean_text(stat("plusMinusPoints"))
    return (F.coalesce(~minutes_valid(minutes), F.lit(False))
            | clean_text(line["p"]["personId"]).try_cast("long").isNull() | clean_text(line["teamId"]).try_cast("long").isNull()
            | feeds.unconvertible(pm, pm.try_cast("decimal(10,2)")))


def _typed_lines(parsed: Column) -> Column:
    """What staging reads of a payload whose numbers are JSON numbers."""
    box = parsed["boxScoreTraditional"]
    return F.struct(feeds.valid_json(parsed).alias("valid_json"), box["gameId"].alias("game"), feeds.box_lines(box).alias("lines"), F.lit(False).alias("odd"))


def _converted_lines(parsed: Column) -> Column:
    """The same of a payload read as text: numbers that do not convert are NULL, and ``odd`` tells of a plus-minus among them."""
    def plus_minus(line: Column) -> Column:
        return clean_text(line["p"]["statistics"]["plusMinusPoints"])

    def converted(line: Column) -> Column:
        p = line["p"]
        stats = F.struct(p["statistics"]["minutes"].alias("minutes"),
                         *[p["statistics"][k].try_cast("int").alias(k) for k in BOX_COUNTING_STATS],
                         plus_minus(line).try_cast("decimal(10,2)").alias("plusMinusPoints"))
        player = F.struct(clean_text(p["personId"]).try_cast("long").alias("personId"),
                          *[p[c].alias(c) for c in ("firstName", "familyName", "position", "comment")], stats.alias("statistics"))
        return F.struct(player.alias("p"), clean_text(line["teamId"]).try_cast("long").alias("teamId"), line["teamTricode"].alias("teamTricode"))

    box = parsed["boxScoreTraditional"]
    lines = feeds.box_lines(box)
    odd = F.exists(lines, lambda line: feeds.unconvertible(plus_minus(line), plus_minus(line).try_cast("decimal(10,2)")))
    return F.struct(feeds.valid_json(parsed).alias("valid_json"), box["gameId"].alias("game"), F.transform(lines, converted).alias("lines"), odd.alias("odd"))


def _incomplete(line: Column) -> Column:
    """True where a typed line lacks an id or a counting stat, or its minutes are not a time."""
    stats = line["p"]["statistics"]
    return reduce(or_, [stats[k].isNull() for k in BOX_COUNTING_STATS],
                  line["p"]["personId"].isNull() | line["teamId"].isNull() | F.coalesce(~minutes_valid(clean_text(stats["minutes"])), F.lit(False)))


def box_candidates(docs: DataFrame) -> Candidates:
    """Decode box-score documents into candidate rows of ``stg_player_box``.

    Invalid JSON rejects a document; valid JSON without a box score loads
    with no rows. A document is also rejected for a player lacking a counting
    stat (``missing_column``), or a NULL or non-integer counting stat,
    minutes that are not ``M:SS``/``MM:SS``, or an id or plus-minus that
    does not convert (``invalid_value``). Did-not-play lines (NULL or
    empty minutes) are kept.
    """
    feeds.decoding_settings(docs)
    keep = ["feed_id", "landed_at", "game_id", "payload"]
    d = feeds.computed_once(docs, keep, {"_typed": feeds.box_json(schemas.BOX_PAYLOAD_TYPED)})
    d = feeds.computed_once(d, keep, {"_read": F.when(F.col("_typed._corrupt_record").isNull(), _typed_lines(F.col("_typed")))
                                                .otherwise(F.transform(F.array(feeds.box_json(schemas.BOX_PAYLOAD_NAMED)), _converted_lines)[0])})
    # Which fault it is takes a look at the names that are there, so only faulty documents are decoded again for that.
    fault = F.transform(F.array(feeds.box_json()["boxScoreTraditional"]),
                        lambda box: F.array_max(F.transform(feeds.box_lines(box), _line_fault)))[0]
    d = feeds.computed_once(d, ["feed_id", "landed_at", "game_id", F.col("_read.valid_json").alias("valid_json"), F.col("_read.game").alias("_game"),
                                F.col("_read.lines").alias("_lines")],
                            {"_fault": F.when(F.col("_read.odd") | F.exists("_read.lines", _incomplete), fault)})
    d = d.withColumn("_reason", _reason(
        (~F.col("valid_json"), "invalid_json"),
        (F.col("_fault") == 2, "missing_column"),
        (F.col("_fault") == 1, "invalid_value"),
    ))
    d = d.withColumn("_detail", F.when(F.col("_reason") == "invalid_json", F.lit("payload is not valid JSON"))
                                 .when(F.col("_reason") == "missing_column", F.lit("a player lacks a counting stat"))
                                 .when(F.col("_reason").isNotNull(), F.lit("a value does not convert")))
    line = F.col("_row")
    stats = line["p"]["statistics"]
    cols = {
        "game_id": clean_text(F.col("_game")),
        "player_id": line["p"]["personId"],
        "team_id": line["teamId"],
        "team_tricode": clean_text(line["teamTricode"]),
        "first_name": clean_text(line["p"]["firstName"]),
        "family_name": clean_text(line["p"]["familyName"]),
        "position": clean_text(line["p"]["position"]),
        "comment": clean_text(line["p"]["comment"]),
        "minutes": clean_text(stats["minutes"]),
    }
    for k, c in BOX_COUNTING_STATS.items():
        cols[c] = stats[k]
    cols["plus_minus"] = stats["plusMinusPoints"]
    return _tagged(_listed(d, "_lines"), "stg_player_box", cols, game_id=F.col("game_id"))


# --- standings and rosters ---------------------------------------------------

def standings_candidates(docs: DataFrame) -> Candidates:
    """Decode standings documents into candidate rows of ``stg_teams``.

    The season is the document's own season column, not the SeasonID header.
    A row without a team id is kept as it is.
    """
    d = feeds.with_header_index(docs, list(STANDINGS_HEADERS))
    d = d.withColumn("_missing", feeds.missing_headers(list(STANDINGS_HEADERS)))

    def bad_row(r: Column) -> Column:
        tid = feeds.header_value(r, "TeamID")
        return feeds.unconvertible(tid, tid.try_cast("long"))

    d = d.withColumn("_reason", _reason((F.size("_missing") > 0, "missing_column"),
                                        (F.exists("_rows", bad_row), "invalid_value")))
    d = d.withColumn("_detail", F.when(F.col("_reason") == "missing_column", _missing_detail(F.col("_missing")))
                                 .when(F.col("_reason").isNotNull(), F.lit("TeamID does not convert")))
    r = F.col("_row")
    cols = {out: feeds.header_value(r, h) for h, out in STANDINGS_HEADERS.items()}
    cols["team_id"] = cols["team_id"].try_cast("long")
    cols["season"] = clean_text(F.col("season"))
    return _tagged(_listed(d, "_rows"), "stg_teams", cols)


def roster_candidates(docs: DataFrame) -> Candidates:
    """Decode roster documents into candidate rows of ``stg_players``.

    A document whose AGE (or an id) does not convert is rejected whole;
    other documents of the same team still load. A row without an id is kept
    as it is.
    """
    d = feeds.with_header_index(docs, list(ROSTER_HEADERS))
    d = d.withColumn("_missing", feeds.missing_headers(list(ROSTER_HEADERS)))

    def bad_row(r: Column) -> Column:
        age = feeds.header_value(r, "AGE")
        pid = feeds.header_value(r, "PLAYER_ID")
        tid = feeds.header_value(r, "TeamID")
        return (feeds.unconvertible(age, age.try_cast("decimal(10,2)"))
                | feeds.unconvertible(pid, pid.try_cast("long")) | feeds.unconvertible(tid, tid.try_cast("long")))

    d = d.withColumn("_reason", _reason((F.size("_missing") > 0, "missing_column"),
                                        (F.exists("_rows", bad_row), "invalid_value")))
    d = d.withColumn("_detail", F.when(F.col("_reason") == "missing_column", _missing_detail(F.col("_missing")))
                                 .when(F.col("_reason").isNotNull(), F.lit("AGE or an id does not convert")))
    r = F.col("_row")
    cols = {out: feeds.header_value(r, h) for h, out in ROSTER_HEADERS.items()}
    cols["player_id"] = cols["player_id"].try_cast("long")
    cols["team_id"] = cols["team_id"].try_cast("long")
    cols["age"] = cols["age"].try_cast("decimal(10,2)")
    cols["season"] = clean_text(F.col("season"))
    return _tagged(_listed(d, "_rows"), "stg_players", cols, team_id=F.col("team_id"))


CANDIDATES = {
    "stg_games": ("scoreboard_feed", game_candidates),
    "stg_player_box": ("boxscore_feed", box_candidates),
    "stg_teams": ("standings_feed", standings_candidates),
    "stg_players": ("roster_feed", roster_candidates),
}


def stage(table: str, docs: DataFrame, ingested_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage documents into one table: (latest row per key with ``ingested_at``, rejects)."""
    cand = CANDIDATES[table][1](docs)
    rows = keep_latest(cand.rows, schemas.STAGING_KEYS[table])
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return rows.withColumn("ingested_at", stamp), cand.rejects


def public(staged: DataFrame, table: str) -> DataFrame:
    """The staged table's documented columns, without arrival bookkeeping."""
    cols = {"stg_games": schemas.STG_GAMES, "stg_player_box": schemas.STG_PLAYER_BOX,
            "stg_teams": schemas.STG_TEAMS, "stg_players": schemas.STG_PLAYERS}[table]
    return staged.select(*cols)


def merge_staged(existing: DataFrame | None, incoming: DataFrame, table: str) -> DataFrame:
    """Upsert staged rows by key, never deleting: the later arrival of each key wins.

    Both sides carry their arrival columns. On an exact arrival tie (the
    same document replayed) the existing row is kept, so replaying an
    increment changes no value, not even ``ingested_at``.
    """
    key = schemas.STAGING_KEYS[table]
    cols = incoming.columns
    new = incoming.select(*cols, F.lit(0).alias("_existing"))
    if existing is None:
        both = new
    else:
        both = existing.select(*cols, F.lit(1).alias("_existing")).unionByName(new)
    return keep_latest(both, key, [*schemas.ARRIVAL, "_existing"]).select(*key, *[c for c in cols if c not in key])


def merge_rejects(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Quarantine list with each (feed, feed_id) once; earlier entries are kept as they are."""
    rows = incoming.select(*REJECT_COLUMNS)
    if existing is not None:
        rows = existing.select(*REJECT_COLUMNS).unionByName(
            rows.join(existing.select("feed", "feed_id"), ["feed", "feed_id"], "left_anti"))
    return rows.dropDuplicates(["feed", "feed_id"])
