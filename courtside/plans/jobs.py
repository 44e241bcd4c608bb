"""Jobs that write: staging loads, reloads, backfills and warehouse publication.

A job works on two stores under one root folder (see
:mod:`courtside.plans.store`): ``<root>/staging`` holds the four staged
tables, with the arrival columns every merge needs, and the quarantine
list; ``<root>/warehouse`` holds the five published tables. Every job
returns a :class:`JobResult`: the rows it reports and whether the run
failed. The functions named after the jobs take ``(spark, source_dir)``
and, when no root is given, work in a fresh folder under the session's
shared checkpoint folder.

Run from the command line::

    python -m courtside.plans.jobs nightly_run SOURCE_DIR ROOT [--as-of D] [--strict]

The exit status is 1 when the run failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas, session
from courtside.functions import codes
from courtside.functions.text import clean_text
from courtside.operators import analytics, changes, quality, staging, warehouse
from courtside.plans import game_logs, merging
from courtside.plans.landing import Staging
from courtside.plans.store import BY_SEASON, TableStore
from courtside.sources import feeds
from courtside.streaming import ingest

STAGED = ["stg_games", "stg_player_box", "stg_teams", "stg_players"]
WAREHOUSE = ["dim_teams", "dim_games", "dim_players", "fact_player_game_stats", "fact_team_game_stats"]


@dataclass
class JobResult:
    frame: DataFrame
    failed: bool = False
    details: dict = field(default_factory=dict)
    failures: DataFrame | None = None


def _root(spark: SparkSession, root: str | None, purpose: str) -> str:
    return root if root else session.new_run_dir(spark, purpose)


def stores(spark: SparkSession, root: str) -> tuple[TableStore, TableStore]:
    """The staging and warehouse stores under ``root``."""
    return TableStore(spark, f"{root}/staging"), TableStore(spark, f"{root}/warehouse")


def _today() -> dt.date:
    return dt.date.today()


def _as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return _today()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def season_containing(spark: SparkSession, day: dt.date) -> str:
    return spark.range(1).select(codes.season_of_date(F.lit(day))).first()[0]


def _count_rows(store: TableStore, names: list[str]) -> DataFrame:
    spark = store.spark
    parts = []
    for n in names:
        df = store.read(n)
        counted = (df.agg(F.count(F.lit(1)).alias("rows")) if df is not None
                   else spark.range(1).select(F.lit(0).cast("long").alias("rows")))
        parts.append(counted.select(F.lit(n).alias("table_name"), F.col("rows").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def staging_of(store: TableStore, seasons: Iterable[str] | None = None) -> Staging:
    """The staged tables of a store, of some seasons' games or all; a table never written reads as empty."""
    spark = store.spark
    tables = {}
    for t in STAGED:
        df = store.read(t, seasons if t in BY_SEASON else None)
        if df is None:
            cand = staging.CANDIDATES[t][1](spark.createDataFrame([], schemas.FEEDS[staging.CANDIDATES[t][0]]))
            df = merging.latest(cand.rows, t).select(*getattr(schemas, t.upper()), *schemas.ARRIVAL)
        tables[t] = df
    quarantine = store.read("quarantine")
    if quarantine is None:
        quarantine = spark.createDataFrame([], "feed string, feed_id bigint, game_id string, "
                                               "team_id bigint, reason string, detail string")
    return Staging(rejects=quarantine, **tables)


# --- staging loads -----------------------------------------------------------

def run_stage_all(spark: SparkSession, source_dir: str, root: str) -> JobResult:
    """Stage all four feeds of ``source_dir`` into the staging store."""
    staging_store, _ = stores(spark, root)
    n, _ = merging.load(staging_store, {t: feeds.read_feed(spark, source_dir, feed) for t, (feed, _) in staging.CANDIDATES.items()})
    return JobResult(_count_rows(staging_store, STAGED), failed=n > 0, details={"rejected": n})


def run_stage(spark: SparkSession, source_dir: str, root: str, table: str) -> JobResult:
    """Upsert one feed's documents into its staged table; reports that table as stored."""
    staging_store, _ = stores(spark, root)
    docs = feeds.read_feed(spark, source_dir, staging.CANDIDATES[table][0])
    n, rejects = merging.load(staging_store, {table: docs})
    details = {"rejected": n}
    if table == "stg_games":
        loaded = staging.skipped_rows(docs).join(rejects[table], "feed_id", "left_anti")
        details["skipped_rows"] = loaded.agg(F.sum("skipped_rows")).first()[0] or 0
    return JobResult(staging_of(staging_store).public(table), failed=details["rejected"] > 0, details=details)


def run_catch_up_ingest(spark: SparkSession, source_dir: str, root: str,
                        max_files_per_trigger: int | None = None) -> JobResult:
    """Stream the game-finder and box-score landing locations into staging."""
    staging_store, _ = stores(spark, root)
    landing = {f: feeds.feed_path(source_dir, f) for f in ingest.STREAMED}
    run = ingest.catch_up(spark, landing, staging_store, max_files_per_trigger)
    record_ingest(staging_store, run.failed)
    return JobResult(_count_rows(staging_store, ["stg_games", "stg_player_box"]), failed=run.failed,
                     details={"rejected": run.rejected, "batches": run.batches})


def record_ingest(store: TableStore, failed: bool) -> None:
    """Keep the outcome of the last ingest, which a refresh of the warehouse honours."""
    store.publish({"ingest_outcome": store.spark.range(1).select(F.lit(failed).alias("failed"))})


def ingest_failed(store: TableStore) -> bool:
    """Whether the last ingest into the store failed."""
    outcome = store.read("ingest_outcome")
    return outcome is not None and outcome.first()["failed"]


def _rejects_of(rejects: DataFrame, docs: DataFrame, asked: Callable[[Column], Column]) -> DataFrame:
    """The rejected documents whose request asks for a date in the chosen slice."""
    return rejects.join(docs.where(asked(merging.asked_date())).select("feed_id"), "feed_id", "left_semi")


def run_reload_date(spark: SparkSession, source_dir: str, root: str,
                    day: dt.date | str | None = None, as_of: dt.date | str | None = None) -> JobResult:
    """Re-stage one date's game rows and every box document of that date's games.

    Of documents that were staged before, only those with games of the date are decoded.
    """
    d = _as_date(day) if day is not None else _as_date(as_of) - dt.timedelta(days=1)
    staging_store, _ = stores(spark, root)
    docs = merging.documents_of(staging_store, feeds.read_feed(spark, source_dir, "scoreboard_feed"), d)
    games_cand = staging.game_candidates(docs).stored()
    rows = games_cand.rows.filter(F.col("game_date") == F.lit(d))
    n1 = merging.merge_into(staging_store, {"stg_games": rows},
                     [_rejects_of(games_cand.rejects, docs, lambda date: date == F.lit(d))])
    decoded = games_cand.tagged.select("src_feed_id").distinct().count()
    games = staging_of(staging_store).stg_games.filter(F.col("game_date") == F.lit(d)).select("game_id").distinct()
    box_docs = feeds.read_feed(spark, source_dir, "boxscore_feed")
    box_docs = box_docs.join(games.select(F.col("game_id").alias("_g")),
                             clean_text(F.col("game_id")) == F.col("_g"), "left_semi")
    box_cand = staging.box_candidates(box_docs).stored()
    n2 = merging.merge_into(staging_store, {"stg_player_box": box_cand.rows},
                     [box_cand.rejects])
    result = staging_of(staging_store).public("stg_player_box").join(games, "game_id", "left_semi").select(*schemas.STG_PLAYER_BOX)
    return JobResult(result, failed=(n1 + n2) > 0, details={"date": d.isoformat(), "decoded_documents": decoded})


def run_backfill_season(spark: SparkSession, source_dir: str, root: str, season: str | None = None,
                        as_of: dt.date | str | None = None) -> JobResult:
    """Stage one season's game rows, then the box scores of its games without player rows.

    The result's ``failures`` name the documents rejected, with the game each was for.
    """
    s = season or season_containing(spark, _as_date(as_of))
    lo, hi = codes.season_bounds(s)

    def within(date: Column) -> Column:
        return date.between(F.lit(dt.date.fromisoformat(lo)), F.lit(dt.date.fromisoformat(hi)))

    in_season = within(F.col("game_date"))
    staging_store, _ = stores(spark, root)
    loaded_before = staging_store.read("stg_player_box")
    docs = feeds.read_feed(spark, source_dir, "scoreboard_feed")
    games_cand = staging.game_candidates(docs).stored()
    n1 = merging.merge_into(staging_store, {"stg_games": games_cand.rows.filter(in_season)},
                     [_rejects_of(games_cand.rejects, docs, within)])
    season_games = (staging_of(staging_store).stg_games.filter(in_season & codes.in_scope(F.col("game_id")))
                                             .groupBy("game_id").agg(F.max("game_date").alias("game_date")))
    todo = season_games.select("game_id")
    if loaded_before is not None:
        todo = todo.join(loaded_before.select("game_id"), "game_id", "left_anti")
    box_docs = feeds.read_feed(spark, source_dir, "boxscore_feed")
    box_docs = box_docs.join(todo.select(F.col("game_id").alias("_g")),
                             clean_text(F.col("game_id")) == F.col("_g"), "left_semi")
    box_cand = staging.box_candidates(box_docs).stored()
    n2 = merging.merge_into(staging_store, {"stg_player_box": box_cand.rows},
                     [box_cand.rejects])
    players = staging_of(staging_store).stg_player_box.groupBy("game_id").agg(F.count(F.lit(1)).alias("players"))
    result = (season_games.join(players, "game_id", "left")
                          .select("game_id", "game_date",
                                  F.coalesce(F.col("players"), F.lit(0)).cast("long").alias("players")))
    return JobResult(result, failed=(n1 + n2) > 0, details={"season": s, "rejected": n1 + n2},
                     failures=box_cand.rejects.select("game_id", "feed_id", "reason", "detail"))


def run_refresh_reference_data(spark: SparkSession, source_dir: str, root: str,
                               season: str | None = None,
                               as_of: dt.date | str | None = None) -> JobResult:
    """Stage one season's standings and rosters; report the teams whose roster failed."""
    s = season or season_containing(spark, _as_date(as_of))
    staging_store, _ = stores(spark, root)
    of_season = clean_text(F.col("season")) == F.lit(s)
    standings = staging.standings_candidates(feeds.read_feed(spark, source_dir, "standings_feed").filter(of_season)).stored()
    roster_docs = feeds.read_feed(spark, source_dir, "roster_feed").filter(of_season)
    rosters = staging.roster_candidates(roster_docs).stored()
    failed_teams = [r["team_id"] for r in rosters.rejects.select("team_id").distinct().collect()]
    n = merging.merge_into(staging_store, {"stg_teams": standings.rows, "stg_players": rosters.rows},
                    [standings.rejects, rosters.rejects])
    staged = staging_of(staging_store)
    teams = (staged.stg_teams.filter(F.col("season") == s).select("team_id")
             .unionByName(roster_docs.select("team_id")).distinct())
    players = (staged.stg_players.filter(F.col("season") == s)
                     .groupBy("team_id").agg(F.count(F.lit(1)).alias("players")))
    failed = rosters.rejects.select("team_id").distinct().withColumn("roster_failed", F.lit(True))
    result = (teams.join(players, "team_id", "left").join(failed, "team_id", "left")
                   .select("team_id", F.coalesce(F.col("players"), F.lit(0)).cast("long").alias("players"),
                           F.coalesce(F.col("roster_failed"), F.lit(False)).alias("roster_failed")))
    return JobResult(result, failed=bool(failed_teams) or n > 0,
                     details={"season": s, "failed_team_ids": failed_teams})


# --- warehouse publication ---------------------------------------------------

def _merge_by_key(new: DataFrame, old: DataFrame | None, key: list[str]) -> DataFrame:
    """New rows for every key they hold; old rows kept for keys no longer produced."""
    if old is None:
        return new
    kept = old.select(*new.columns).join(new.select(*key), key, "left_anti")
    return new.unionByName(kept)


#: The staged tables that each warehouse table is built from.
BUILT_FROM = {
    "dim_teams": ["stg_games", "stg_teams"],
    "dim_games": ["stg_games"],
    "dim_players": ["stg_games", "stg_player_box", "stg_players"],
    "fact_player_game_stats": ["stg_games", "stg_player_box"],
    "fact_team_game_stats": ["stg_games"],
}


def _publish_warehouse(spark: SparkSession, root: str, tables: dict[str, DataFrame], staged: dict, replace: bool) -> JobResult:
    """Publish new tables, or new parts of them, and note the staged data (``staged``) that they come from.

    The job's details name the constraints that the whole warehouse breaks,
    counted before readers see it.
    """
    staging_store, wh_store = stores(spark, root)
    broken: dict[str, int] = {}

    def review(written: dict[str, DataFrame]) -> None:
        whole = published_warehouse(spark, root, written)
        found = quality.constraint_violations(whole, staging_of(staging_store).stg_games)
        broken.update({f"{r['table_name']}.{r['rule']}": r["violations"] for r in found.where("violations > 0").collect()})

    wh_store.publish(tables, review, replace, {"staged": staged})
    return JobResult(_count_rows(wh_store, WAREHOUSE), details={"constraint_violations": broken, "written": sorted(tables)})


def run_refresh_warehouse(spark: SparkSession, root: str) -> JobResult:
    """Bring the published warehouse up to date with staging, merging by key.

    The staged folders are compared with those that the last refresh read.
    Games and facts are built again for seasons with a new folder, and the
    dimensions of teams and players where a table behind them changed. On
    unchanged staging nothing is written. After a failed ingest nothing is
    published, and the refresh fails too.
    """
    staging_store, wh_store = stores(spark, root)
    if ingest_failed(staging_store):
        return JobResult(_count_rows(wh_store, WAREHOUSE), failed=True, details={"skipped": "the last ingest failed"})
    staged = {t: f for t, f in staging_store.manifest().items() if t in STAGED}
    before, present = wh_store.notes().get("staged", {}), wh_store.manifest()
    changed = {t: {p for p, folder in staged.get(t, {}).items() if before.get(t, {}).get(p) != folder} for t in STAGED}
    seasons = changed["stg_games"] | changed["stg_player_box"]
    whole, part = staging_of(staging_store).warehouse(), staging_of(staging_store, seasons).warehouse()
    tables = {}
    for name, sources in BUILT_FROM.items():
        if name not in present or any(changed[t] for t in sources):
            by_season = name in BY_SEASON and name in present
            built = (part if by_season else whole).table(name)
            tables[name] = _merge_by_key(built, wh_store.read(name, seasons if by_season else None), schemas.WAREHOUSE_KEYS[name])
    if not tables:
        return JobResult(_count_rows(wh_store, WAREHOUSE), details={"written": []})
    return _publish_warehouse(spark, root, tables, staged, replace=False)


def run_build(spark: SparkSession, root: str, table: str) -> JobResult:
    """Build one warehouse table from staging and merge it by key; reports that table as stored."""
    staging_store, wh_store = stores(spark, root)
    built = staging_of(staging_store).warehouse().table(table)
    wh_store.publish({table: _merge_by_key(built, wh_store.read(table), schemas.WAREHOUSE_KEYS[table])})
    return JobResult(published_warehouse(spark, root).table(table))


def run_rebuild_warehouse(spark: SparkSession, root: str) -> JobResult:
    """Build the five tables from staging alone and publish them in place of the old ones."""
    staging_store, _ = stores(spark, root)
    staged = {t: f for t, f in staging_store.manifest().items() if t in STAGED}
    return _publish_warehouse(spark, root, staging_of(staging_store).warehouse().tables(), staged, replace=True)


def published_warehouse(spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None) -> warehouse.Warehouse:
    """The published warehouse, or the given tables of it; those without any row are empty tables of the right shape."""
    tables = stores(spark, root)[1].read_all() if tables is None else tables
    empty = staging_of(TableStore(spark, f"{root}/_empty")).warehouse()
    return warehouse.Warehouse(**{n: tables.get(n) if n in tables else (lambda n=n: empty.table(n)) for n in WAREHOUSE})


def run_nightly(spark: SparkSession, source_dir: str, root: str, as_of: dt.date | str | None = None,
                strict: bool = False) -> JobResult:
    """Stage reference data, catch up both feeds, refresh unless ingest failed, then judge."""
    staging_store, _ = stores(spark, root)
    increments, rejects = {}, []
    for t in ["stg_teams", "stg_players"]:
        feed, decode = staging.CANDIDATES[t]
        cand = decode(feeds.read_feed(spark, source_dir, feed)).stored()
        increments[t] = cand.rows
        known = staging_store.read("quarantine")  # a document fails the run that first meets it, not every later one
        rejects.append(cand.rejects if known is None else
                       cand.rejects.join(known.select("feed", "feed_id"), ["feed", "feed_id"], "left_anti"))
    n_reference = merging.merge_into(staging_store, increments, rejects)
    ingest_run = run_catch_up_ingest(spark, source_dir, root)
    failed = n_reference > 0 or ingest_run.failed
    record_ingest(staging_store, failed)
    run_refresh_warehouse(spark, root)
    report = quality.quality_report(published_warehouse(spark, root),
                                    staging_of(staging_store).stg_games, as_of)
    verdict = quality.quality_verdict(report, strict).select("run_failed").distinct().collect()
    checks_failed = any(r["run_failed"] for r in verdict)
    return JobResult(report, failed=failed or checks_failed,
                     details={"ingest_failed": failed, "checks_failed": checks_failed})


def run_check_warehouse(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                        strict: bool = False) -> JobResult:
    """Judge the stored warehouse by itself on all checks and constraints; fails when the verdict does."""
    staging_store, _ = stores(spark, root)
    verdict = session.stored(quality.warehouse_verdict(
        published_warehouse(spark, root), staging_of(staging_store).stg_games, as_of, strict), "verdict").orderBy("severity", "kind", "name")
    counts = {r["status"]: r["count"] for r in verdict.groupBy("status").count().collect()}
    return JobResult(verdict, failed=bool(verdict.where("run_failed").take(1)),
                     details={"checks": sum(counts.values()), "failed": counts.get("FAIL", 0), "warned": counts.get("WARN", 0)})


def run_published_changes(spark: SparkSession, root: str, back: int = 1) -> JobResult:
    """Rows that the last ``back`` publications of the warehouse added, changed or removed.

    Only seasons with a new folder are read. Where there were no more
    publications than that, every row is new.
    """
    if back < 1:
        raise ValueError("look back at least one publication")
    wh_store = stores(spark, root)[1]
    states = wh_store.history(back + 1)
    before, now = states[0] if len(states) > back else {}, states[-1] if states else {}

    def differing(state: dict, other: dict) -> dict[str, DataFrame]:
        return wh_store.read_all(manifest={t: {p: f for p, f in parts.items() if other.get(t, {}).get(p) != f} for t, parts in state.items()})

    old, new = differing(before, now), differing(now, before)
    found = [rows for t in WAREHOUSE if (rows := changes.table_changes(t, old.get(t), new.get(t))) is not None]
    none = spark.createDataFrame([], "table_name string, row_key string, change string")
    return JobResult(reduce(DataFrame.unionByName, found, none), details={"publications": min(back, len(states))})


def run_list_expired_versions(spark: SparkSession, root: str, keep: int = 3) -> JobResult:
    """Every stored table with the folders that its newest ``keep`` versions do not need.

    Nothing is deleted: whoever looks after the storage can remove these
    folders once no reader that started before the newest versions is left.
    """
    found = []
    for name in ("staging", "warehouse", "dashboard"):
        store = TableStore(spark, f"{root}/{name}")
        kept = [(name, table, *expired) for table, expired in sorted(store.expired(keep).items())]
        if kept:
            listed = spark.createDataFrame(kept, "store string, table_name string, versions int, expired_folders array<string>, expired_bytes long")
            found.append(listed.join(_count_rows(store, [k[1] for k in kept]), "table_name"))
    columns = ["store", "table_name", "rows", "versions", "expired_folders", "expired_bytes"]
    if not found:
        return JobResult(spark.createDataFrame([], "store string, table_name string, rows long, versions int, expired_folders array<string>, expired_bytes long"))
    return JobResult(reduce(DataFrame.unionByName, found).select(*columns))


def run_publish_dashboard(spark: SparkSession, root: str) -> JobResult:
    """Write every table that the dashboard shows from one version of the published warehouse, all at once.

    Stored game logs are extended from the first date with a changed game on;
    on an unchanged warehouse nothing is written. The job's details name the
    tables written and that date for each log, None for one logged afresh.
    """
    wh_store, store = stores(spark, root)[1], TableStore(spark, f"{root}/dashboard")
    now, before = wh_store.manifest(), store.notes().get("warehouse", {})
    names = list(store.manifest())
    since: dict[str, dt.date | None] = {}
    if not names or now != before:
        wh = published_warehouse(spark, root, wh_store.read_all(manifest=now))
        teams, players = wh.fact_team_game_stats, wh.fact_player_game_stats
        reports = {
            "list_teams": analytics.list_teams(wh.dim_teams),
            "list_seasons": analytics.list_seasons(wh.dim_games),
            "qualified_players": analytics.qualified_players(players, wh.dim_players, wh.dim_teams),
        }
        for summary, split, both, facts in [
                ("team_summary", "team_home_away", analytics.team_summary_and_venues, teams),
                ("player_summary", "player_home_away", analytics.player_summary_and_venues, players)]:
            rows = session.stored(both(facts), summary)
            reports[summary] = rows.where("venue IS NULL").select(*getattr(analytics, summary)(facts).columns)
            reports[split] = rows.where("venue IS NOT NULL").select(*getattr(analytics, split)(facts).columns)
        changed = game_logs.changed_parts(store, wh.dim_teams, before, now)
        part = wh if changed is None else published_warehouse(spark, root, wh_store.read_all(changed | {""}, now))
        cleared = {}
        for log in game_logs.LOGS:
            update = game_logs.update(store, log, wh, part, changed)
            if update:
                reports[log.name], cleared[log.name], since[log.name] = update.rows, update.parts, update.since
        store.publish(reports, replace=False, notes={"warehouse": now}, cleared=cleared)
        names = [*reports, *(n for n in names if n not in reports)]
        written = sorted(reports)
    else:
        written = []
    return JobResult(_count_rows(store, names).withColumnRenamed("table_name", "report"), details={"written": written, "logged_since": since})


# --- (spark, source folder) entry points ---------------------------------------

def stage_games(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return run_stage(spark, source_dir, _root(spark, root, "stage"), "stg_games").frame


def stage_player_box(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return run_stage(spark, source_dir, _root(spark, root, "stage"), "stg_player_box").frame


def stage_teams(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return run_stage(spark, source_dir, _root(spark, root, "stage"), "stg_teams").frame


def stage_rosters(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return run_stage(spark, source_dir, _root(spark, root, "stage"), "stg_players").frame


def _build(spark: SparkSession, source_dir: str, root: str | None, table: str) -> DataFrame:
    """Stage what the table needs from ``source_dir``, then build and merge it."""
    r = _root(spark, root, "build")
    for staged in BUILT_FROM[table]:
        run_stage(spark, source_dir, r, staged)
    return run_build(spark, r, table).frame


def build_dim_teams(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _build(spark, source_dir, root, "dim_teams")


def build_dim_games(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _build(spark, source_dir, root, "dim_games")


def build_dim_players(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _build(spark, source_dir, root, "dim_players")


def build_player_facts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _build(spark, source_dir, root, "fact_player_game_stats")


def build_team_facts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _build(spark, source_dir, root, "fact_team_game_stats")


def publish_dashboard(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the root's dashboard tables; where no warehouse is published yet, ``source_dir`` is staged and published first."""
    r = _root(spark, root, "dashboard")
    _publish_first(spark, source_dir, r)
    return run_publish_dashboard(spark, r).frame


def _publish_first(spark: SparkSession, source_dir: str, root: str) -> None:
    """Publish a warehouse from ``source_dir`` where the root has none."""
    if not stores(spark, root)[1].exists():
        run_stage_all(spark, source_dir, root)
        run_refresh_warehouse(spark, root)


def catch_up_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return run_catch_up_ingest(spark, source_dir, _root(spark, root, "catch_up")).frame


def reload_date(spark: SparkSession, source_dir: str, root: str | None = None,
                day: dt.date | str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    return run_reload_date(spark, source_dir, _root(spark, root, "reload"), day, as_of).frame


def backfill_season(spark: SparkSession, source_dir: str, root: str | None = None,
                    season: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    return run_backfill_season(spark, source_dir, _root(spark, root, "backfill"), season, as_of).frame


def refresh_reference_data(spark: SparkSession, source_dir: str, root: str | None = None,
                           season: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    return run_refresh_reference_data(spark, source_dir, _root(spark, root, "reference"), season, as_of).frame


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage ``source_dir`` into the root's staging store, then refresh the warehouse from it."""
    r = _root(spark, root, "refresh")
    run_stage_all(spark, source_dir, r)
    return run_refresh_warehouse(spark, r).frame


def rebuild_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage ``source_dir`` into the root's staging store, then rebuild the warehouse from it."""
    r = _root(spark, root, "rebuild")
    run_stage_all(spark, source_dir, r)
    return run_rebuild_warehouse(spark, r).frame


def nightly_run(spark: SparkSession, source_dir: str, root: str | None = None,
                as_of: dt.date | str | None = None, strict: bool = False) -> DataFrame:
    return run_nightly(spark, source_dir, _root(spark, root, "nightly"), as_of, strict).frame


def check_warehouse(spark: SparkSession, source_dir: str, root: str | None = None,
                    as_of: dt.date | str | None = None, strict: bool = False) -> DataFrame:
    """Judge the root's warehouse; where none is published yet, ``source_dir`` is staged and published first."""
    r = _root(spark, root, "check")
    _publish_first(spark, source_dir, r)
    return run_check_warehouse(spark, r, as_of, strict).frame


def published_changes(spark: SparkSession, source_dir: str, root: str | None = None, back: int = 1) -> DataFrame:
    """What the root's last publications changed; where none is published yet, ``source_dir`` is staged and published first."""
    r = _root(spark, root, "changes")
    _publish_first(spark, source_dir, r)
    return run_published_changes(spark, r, back).frame


def list_expired_versions(spark: SparkSession, source_dir: str, root: str | None = None, keep: int = 3) -> DataFrame:
    """Old versions in the root's stores; where no warehouse is published yet, ``source_dir`` is staged and published first."""
    r = _root(spark, root, "versions")
    _publish_first(spark, source_dir, r)
    return run_list_expired_versions(spark, r, keep).frame


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtside.plans.jobs")
    parser.add_argument("job", choices=["stage_all", "catch_up_ingest", "reload_date", "backfill_season",
                                        "refresh_reference_data", "refresh_warehouse",
                                        "rebuild_warehouse", "nightly_run", "check_warehouse", "publish_dashboard",
                                        "published_changes", "list_expired_versions"])
    parser.add_argument("source_dir")
    parser.add_argument("root")
    parser.add_argument("--as-of")
    parser.add_argument("--date")
    parser.add_argument("--season")
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--back", type=int, default=1)
    parser.add_argument("--keep", type=int, default=3)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = session.build_session(args.master)
    runs = {
        "stage_all": lambda: run_stage_all(spark, args.source_dir, args.root),
        "catch_up_ingest": lambda: run_catch_up_ingest(spark, args.source_dir, args.root),
        "reload_date": lambda: run_reload_date(spark, args.source_dir, args.root, args.date, args.as_of),
        "backfill_season": lambda: run_backfill_season(spark, args.source_dir, args.root, args.season,
                                                       args.as_of),
        "refresh_reference_data": lambda: run_refresh_reference_data(spark, args.source_dir, args.root,
                                                                     args.season, args.as_of),
        "refresh_warehouse": lambda: run_refresh_warehouse(spark, args.root),
        "rebuild_warehouse": lambda: run_rebuild_warehouse(spark, args.root),
        "nightly_run": lambda: run_nightly(spark, args.source_dir, args.root, args.as_of, args.strict),
        "check_warehouse": lambda: run_check_warehouse(spark, args.root, args.as_of, args.strict),
        "publish_dashboard": lambda: run_publish_dashboard(spark, args.root),
        "published_changes": lambda: run_published_changes(spark, args.root, args.back),
        "list_expired_versions": lambda: run_list_expired_versions(spark, args.root, args.keep),
    }
    result = runs[args.job]()
    result.frame.show(50, truncate=False)
    if result.failures is not None:
        result.failures.show(50, truncate=False)
    print(result.details)
    return 1 if result.failed else 0


if __name__ == "__main__":
    sys.exit(main())
