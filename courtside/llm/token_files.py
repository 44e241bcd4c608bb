"""Token ids of documents in raw files, reached by key through a minimal perfect hash.

A folder holds:

* ``ids-*.bin``: the ids of many documents one after the other, in ascending
  order of the document's id. An id takes 2 bytes, little-endian, or 4 where
  the vocabulary needs them. Training jobs can map these files as they are.
* ``index-*.bin``: parts of the index. A minimal perfect hash gives every key
  a slot of its own without gaps, and the slot holds the key's fingerprint
  and where its ids stand. Keys themselves are not stored.
* ``files`` and ``parts``: Parquet tables that name these files. They are
  written last, so files that a lost or repeated task left behind count for nothing.

Tasks write and read the files with Arrow's file systems: the folder may be
a path that all executors share, or an ``s3``, ``gs``, ``abfs`` or ``hdfs`` URL.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import give_back, groups_of
from courtside.llm.words import ENCODED, WordTokenizer, loaded, slices
from courtside.session import stored

#: Keys in a part of the index, about; a part takes 1.6 MB.
PART_KEYS = 1 << 16
#: Bits in a level of the hash for each key that it meets.
BITS_PER_KEY = 2
#: Ids in a row that one task reads; the next ones of a file may fall to another.
BLOCK_IDS = 1 << 22
#: Bytes of ids handed on at a time.
HANDED = 1 << 24


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", folder)))


def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where keys fall in a level: both 64-bit halves mixed (the finaliser of SplitMix64), modulo its size."""
    x = a + b * np.uint64(2 * level + 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A slot from 0 to n - 1 for each of n distinct keys, in about three bits a key.

    Keys that fall on a bit alone set it in the first level; the others try
    the next. A key's slot is the number of bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(a):
            size = -(-len(a) * BITS_PER_KEY // 64) * 64
            places = _places(a, b, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = ~alone[places]
            a, b = a[rest], b[rest]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, "<u8"), *levels]))

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key; for others any slot, or -1."""
        found, left, first = np.full(len(a), -1), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bits = first + _places(a[left], b[left], level, size)
            word, shift = self.words[bits // 64], (bits % 64).astype(np.uint64)
            there = (word >> shift & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[left[there]] = (self.before[bits // 64] + below)[there]
            left, first = left[~there], first + size
        return found


def _keys(id_col: str) -> list[Column]:
    """An id of any type as 128 bits; null has a key like any other."""
    text = F.col(id_col).cast("string")
    return [F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b")]


def _write(folder: str, model: str, end_id: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = loaded(("tokenizer", model), lambda: WordTokenizer(model))
        first = next(batches, None)
        if first is None:
            return
        file, at = TaskContext.get().partitionId(), 0
        name = f"ids-{file:06d}-{uuid.uuid4().hex[:12]}.bin"
        system, path = opened(folder)
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in (b for group in ([first], batches) for b in group):
                for part in slices(batch, "text", ENCODED):
                    ids, lengths = tokens.encode(part.column("text"))
                    out.write(np.insert(ids, np.cumsum(lengths), end_id).astype(f"<u{width}").tobytes())
                    lengths += 1
                    starts = at + np.cumsum(lengths) - lengths
                    at += int(lengths.sum())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("a"), part.column("b"), pa.array(np.full(len(part), file, np.int32)), pa.array([name] * len(part)),
                         pa.array(starts), pa.array(lengths)], ["a", "b", "file", "name", "at", "length"])
        give_back()

    return run


def _index(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        for keys in groups_of(batches, ["part"]):
            a, b, part = keys["a"].view(np.uint64), keys["b"].view(np.uint64), int(keys["part"][0])
            hashed = PerfectHash.build(a, b)
            order = np.argsort(hashed.slots(a, b))
            name, held = f"index-{part:06d}-{uuid.uuid4().hex[:12]}.bin", io.BytesIO()
            np.savez(held, sizes=hashed.sizes, words=hashed.words, fingerprint=(b[order] >> np.uint64(32)).astype("<u4"),
                     **{f"slot_{c}": keys[c][order] for c in ("file", "at", "length")})
            with system.open_output_stream(f"{path}/{name}") as out:
                out.write(held.getbuffer())
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "index": [name], "keys": [len(a)]})

    return run


def write_token_files(docs: DataFrame, folder: str, model: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them with their index into ``folder``, which must not hold token files yet.

    ``model`` is the JSON of a tokenizer whose tokens never span white space.
    ``end_id`` follows every document; a null or empty text has it alone.
    Documents that share an id stand next to each other and are found as one
    entry; so are those with a null id. Other columns are ignored. An empty
    table makes an empty folder of files.
    """
    spark = docs.sparkSession
    width = 2 if max(WordTokenizer(model).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    system, path = opened(folder)
    system.create_dir(path, recursive=True)
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    entries = stored(ordered.select("text", *_keys("id")).mapInArrow(
        _write(folder, model, end_id, width), "a long, b long, file int, name string, at long, length long"), "token-entries")

    parts = max(-(-entries.count() // PART_KEYS), 1)
    keys = entries.groupBy("a", "b").agg(F.min(F.struct("file", "at")).alias("first"), F.sum("length").alias("length"))
    index = keys.select(F.pmod("a", F.lit(parts)).cast("int").alias("part"), "a", "b", "first.file", "first.at", "length")
    index.repartition("part").sortWithinPartitions("part").mapInArrow(
        _index(folder), "part int, index string, keys long").withColumn("parts", F.lit(parts)).write.parquet(f"{folder}/parts")

    first, files = 0, []
    for row in entries.groupBy("file", "name").agg(F.sum("length").alias("ids")).orderBy("file").collect():  # one row for each file
        files.append((*row, first, width))
        first += row["ids"]
    spark.createDataFrame(files, "file int, name string, ids long, first long, width int").coalesce(1).write.parquet(f"{folder}/files")


def _find(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        held, table = None, {}
        for batch in batches:
            names = batch.column("index").to_pylist()
            marks = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            for start, stop in zip(marks, marks[1:]):
                if start == stop:
                    continue
                if names[start] != held:
                    with system.open_input_file(f"{path}/{names[start]}") as file:
                        held, table = names[start], dict(np.load(io.BytesIO(file.read())))
                part = batch.slice(start, stop - start)
                a, b = (part.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
                slots = PerfectHash(table["sizes"], table["words"]).slots(a, b)
                known = np.flatnonzero((slots >= 0) & (table["fingerprint"][slots] == (b >> np.uint64(32)).astype("<u4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(known)), *(pa.array(table[f"slot_{c}"][slots[known]]) for c in ("file", "at", "length"))],
                    ["id", "file", "at", "length"])

    return run


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        held, file = None, None
        for batch in batches:
            found, size, done = [], 0, 0
            rows = zip(*(batch.column(c).to_pylist() for c in ("name", "at", "length", "width")))
            for row, (name, at, length, width) in enumerate(rows, 1):
                if name != held:
                    held, file = name, system.open_input_file(f"{path}/{name}")
                file.seek(at * width)
                found.append(np.frombuffer(file.read(length * width), f"<u{width}").astype("<u4").tobytes())
                size += len(found[-1])
                if size > HANDED or row == len(batch):
                    part = batch.slice(done, row - done)
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "start", "length")), pa.array(found, pa.binary())],
                                                     ["id", "start", "n_tokens", "ids"])
                    found, size, done = [], 0, row

    return run


def read_documents(spark: SparkSession, folder: str, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The ids of the documents that ``keys`` names, from the files in ``folder``.

    Columns: the id, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian 32-bit). Keys that were never written have no
    row; by chance, one in four thousand million of them gets another's.
    Each row of ``keys`` is looked up by itself.
    """
    parts = spark.read.schema("part int, index string, parts int").parquet(f"{folder}/parts")
    files = spark.read.schema("file int, name string, first long, width int").parquet(f"{folder}/files")
    count = (parts.select("parts").first() or [1])[0]
    kind = keys.schema[id_col].dataType.simpleString()
    asked = keys.select(F.col(id_col).alias("id"), *_keys(id_col)).withColumn("part", F.pmod("a", F.lit(count)).cast("int"))
    asked = asked.join(parts.drop("parts"), "part").repartition("index").sortWithinPartitions("index")
    found = asked.select("id", "a", "b", "index").mapInArrow(_find(folder), f"id {kind}, file int, at long, length long")
    places = found.join(files, "file").select("id", "name", "at", "length", "width", (F.col("first") + F.col("at")).alias("start"))
    # These rows are narrow but lead to much more, so their number of tasks is given and not drawn from their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "name", F.floor(F.col("at") / BLOCK_IDS)).sortWithinPartitions("name", "at").mapInArrow(
        _read(folder), f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)
