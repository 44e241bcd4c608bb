"""Versioned table sets in a shared folder, published all at once.

A store is a folder holding several tables (the four staged tables and
the quarantine list, or the five warehouse tables). Tables of games are
kept in parts, one for each season, and a write may replace some parts and
leave the others where they are. New data goes into a fresh version folder;
then a small manifest is committed that names the current folder of every
part of every table. The manifest is written under a temporary name and
renamed into place, so readers see either the previous or the new set of
tables, never a mix, and a job that dies before the rename leaves the
published set untouched. Old versions are kept, and :meth:`TableStore.expired`
names the folders that could go; nothing in a store is deleted.

One writer per store at a time is assumed (jobs of a store run in
sequence); readers may run at any time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import codes

COMMITS = "_commits"

#: Tables kept in a part for each season, which the game id tells.
BY_SEASON = ("stg_games", "stg_player_box", "dim_games", "fact_player_game_stats", "fact_team_game_stats",
             "team_game_log", "player_game_log")

#: Folder of each part of a table; a table that is not cut has one part without a name.
Parts = dict[str, str]


class Expired(NamedTuple):
    """How many versions of a table stay, and the folders, with their size in bytes, that none of these needs."""

    versions: int
    folders: list[str]
    size: int


class TableStore:
    """Tables of one store under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # --- manifest ---------------------------------------------------------
    def _commit_dir(self):
        return self._Path(f"{self.root}/{COMMITS}")

    def _commits(self) -> list[str]:
        """File names of all commits, oldest first."""
        folder = self._commit_dir()
        return sorted(s.getPath().getName() for s in self._fs.listStatus(folder)
                      if s.getPath().getName().endswith(".json")) if self._fs.exists(folder) else []

    def _load(self, name: str) -> dict:
        stream = self._fs.open(self._Path(f"{self.root}/{COMMITS}/{name}"))
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def _latest(self) -> dict:
        """The last commit, or an empty one."""
        names = self._commits()
        return self._load(names[-1]) if names else {"tables": {}, "notes": {}}

    def history(self, newest: int = 0) -> list[dict[str, Parts]]:
        """The folders of all tables after every commit, oldest first; only the last ``newest`` commits where that is given."""
        return [self._load(name)["tables"] for name in self._commits()[-newest:]]

    def manifest(self) -> dict[str, Parts]:
        """Table name -> folders of its latest committed version (empty when none)."""
        return self._latest()["tables"]

    def notes(self) -> dict:
        """What the last writer that left notes said about the tables."""
        return self._latest()["notes"]

    def expired(self, keep: int) -> dict[str, Expired]:
        """What each table could do without if only its newest ``keep`` versions were wanted.

        A commit makes a new version of the tables that it changes. Seasons
        that a kept version shares with older ones stay, and folders that are
        gone already are not named again.
        """
        if keep < 1:
            raise ValueError("at least one version of a table has to stay")
        versions: dict[str, list[Parts]] = {}
        for tables in self.history():
            for name, folders in tables.items():
                known = versions.setdefault(name, [])
                if not known or known[-1] != folders:
                    known.append(folders)
        found = {}
        for name, known in versions.items():
            kept = {folder for version in known[-keep:] for folder in version.values()}
            old = sorted({folder for version in known[:-keep] for folder in version.values()} - kept)
            left = [path for path in map(self._Path, old) if self._fs.exists(path)]
            found[name] = Expired(min(keep, len(known)), [str(path) for path in left],
                                  sum(self._fs.getContentSummary(path).getLength() for path in left))
        return found

    def _commit(self, tables: dict[str, Parts], notes: dict, version: str) -> None:
        self._fs.mkdirs(self._commit_dir())
        tmp = self._Path(f"{self.root}/{COMMITS}/.{version}.json.tmp")
        final = self._Path(f"{self.root}/{COMMITS}/{version}.json")
        out = self._fs.create(tmp, False)
        out.write(bytearray(json.dumps({"version": version, "tables": tables, "notes": notes}).encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not commit version {version} of {self.root}")

    # --- tables -----------------------------------------------------------
    @staticmethod
    def part(table: str) -> Column:
        """The part of a table that a row belongs to."""
        return codes.season_digits(F.col("game_id")) if table in BY_SEASON else F.lit("")

    def exists(self) -> bool:
        return bool(self.manifest())

    def _read(self, folders: Parts, parts: Iterable[str] | None) -> DataFrame | None:
        paths = [f for part, f in folders.items() if parts is None or part in parts]
        if not paths:
            return None
        df = self.spark.read.parquet(*paths)
        return df.drop(*[c for c in df.columns if c.startswith("_")])  # what only the writer of a part needed

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The committed version of a table, or of some of its parts; None when the store has none of them."""
        return self._read(self.manifest().get(name, {}), parts)

    def read_all(self, parts: Iterable[str] | None = None, manifest: dict[str, Parts] | None = None) -> dict[str, DataFrame]:
        """All tables, or some of their parts, as the given manifest or the latest has them."""
        found = {n: self._read(f, parts) for n, f in (self.manifest() if manifest is None else manifest).items()}
        return {n: df for n, df in found.items() if df is not None}

    def _write(self, name: str, df: DataFrame, version: str) -> Parts:
        folder = f"{self.root}/{name}/v={version}"
        if name not in BY_SEASON:
            df.write.mode("errorifexists").parquet(folder)
            return {"": folder}
        # Rebalanced, so that a season is a few files of a good size however many tasks there were.
        dealt = df if "part" in df.columns else df.withColumn("part", self.part(name))
        dealt.hint("rebalance", "part").write.mode("errorifexists").partitionBy("part").parquet(folder)
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(folder))]
        return {n.removeprefix("part="): f"{folder}/{n}" for n in sorted(names) if n.startswith("part=")}

    @staticmethod
    def _new_version() -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def deal(self, name: str, df: DataFrame) -> Parts:
        """Write rows as parts of a table, by their column ``part`` if they have one; no reader sees them until they are published."""
        return self._write(name, df, self._new_version())

    def publish(self, frames: dict[str, DataFrame | Parts], review: Callable[[dict[str, DataFrame]], None] | None = None,
                replace: bool = True, notes: dict | None = None, cleared: dict[str, set[str]] | None = None) -> dict[str, Parts]:
        """Write ``frames`` as new versions and commit them with the other tables unchanged.

        Parts that :meth:`deal` wrote are taken as they are.
        With ``replace=False`` only the parts that a frame has rows of are
        replaced, and those that ``cleared`` names for its table. ``review`` sees the new tables before readers do; if it
        raises, nothing is published. ``notes`` stay until others replace them.
        """
        version = self._new_version()
        latest = self._latest()
        tables = dict(latest["tables"])
        for name, df in frames.items():
            written = df if isinstance(df, dict) else self._write(name, df, version)
            gone = (cleared or {}).get(name, set())
            tables[name] = written if replace else {p: f for p, f in tables.get(name, {}).items() if p not in gone} | written
        if review:
            review({name: df for name in tables if (df := self._read(tables[name], None)) is not None})
        self._commit(tables, latest["notes"] if notes is None else notes, version)
        return tables
