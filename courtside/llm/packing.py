"""Packing of tokenised documents into sequences of bounded length.

Each partition keeps a fixed number of open windows. A piece goes where it
leaves the least room; where none has room, the fullest window is closed and
a new one opened. What is still open at the end of a partition is laid end
to end in a second, small step, cut at the window length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import give_back
from courtside.llm.words import ENCODED, WordTokenizer, loaded, slices
from courtside.session import stored

OPEN_WINDOWS = 64
PIECE = "id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Set in the sequence ids of the second step.
SECOND = 1 << 62


class OpenWindows:
    """A fixed number of windows, filled best-fit."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.room: list[tuple[int, int]] = []  # (tokens free, window), least first
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, length: int, piece: tuple) -> list[tuple]:
        """Put a piece in a window; returns the pieces of a window that this closed."""
        closed: list[tuple] = []
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) >= self.most:
                closed = self.pieces.pop(self.room.pop(0)[1])
            free, window = self.size, self.next_id
            self.next_id += 1
        self.pieces.setdefault(window, []).append((*piece, window, self.size - free))
        if free == length:
            return closed + self.pieces.pop(window)
        insort(self.room, (free - length, window))
        return closed


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _schema(id_type: pa.DataType, *more: pa.Field) -> pa.Schema:
    return pa.schema([("id", id_type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                      ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), *more])


def _fill(model: str, end_id: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, schema = loaded(("tokenizer", model), lambda: WordTokenizer(model)), None
        windows = OpenWindows(size, OPEN_WINDOWS, TaskContext.get().partitionId() << 33)
        for batch in batches:
            schema = schema or _schema(batch.schema.field("id").type, pa.field("open", pa.bool_()))
            for part in slices(batch, "text", ENCODED):
                done: list[tuple] = []
                ids, lengths = tokens.encode(part.column("text"))
                ends = np.cumsum(lengths)
                for key, first, last in zip(part.column("id").to_pylist(), (ends - lengths).tolist(), ends.tolist()):
                    text, total = ids[first:last].tobytes() + end, last - first + 1
                    for start in range(0, total, size):
                        piece = text[4 * start:4 * (start + size)]
                        done += windows.place(len(piece) // 4, (key, start, len(piece) // 4, piece, total))
                if done:
                    yield _batch([(*row, False) for row in done], schema)
        if windows.pieces:
            yield _batch([(*row, True) for rows in windows.pieces.values() for row in rows], schema)
        give_back()

    return run


def _join_ends(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, used, schema, held = SECOND | TaskContext.get().partitionId() << 33, 0, None, []

        def cut(rows: list[tuple]) -> Iterator[tuple]:
            nonlocal window, used
            for key, start, length, ids, total in rows:
                at = 0
                while at < length:
                    take = min(length - at, size - used)
                    yield key, start + at, take, ids[4 * at:4 * (at + take)], total, window, used
                    at, used = at + take, used + take
                    if used == size:
                        window, used = window + 1, 0

        for batch in batches:
            schema = schema or _schema(batch.schema.field("id").type)
            for a in range(0, len(batch), 1024):
                part = batch.slice(a, 1024)
                for row in cut(list(zip(*(part.column(c).to_pylist() for c in ("id", "start", "length", "ids", "doc_tokens"))))):
                    held.append(row)
                    if used == 0:
                        yield _batch(held, schema)
                        held = []
        # The last window is cut into powers of two, which need no padding.
        left, rows = sum(r[2] for r in held), [r[:5] for r in held]
        while left:
            end, used, window = 1 << left.bit_length() - 1, 0, window + 1
            taken, rest = [], []
            for key, start, length, ids, total in rows:
                take = min(length, end - used)
                if take:
                    taken.append((key, start, take, ids[:4 * take], total, window, used))
                    used += take
                if take < length:
                    rest.append((key, start + take, length - take, ids[4 * take:], total))
            yield _batch(taken, schema)
            rows, left = rest, left - end

    return run


def pack(docs: DataFrame, model: str, end_id: int, size: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of all documents with their place in sequences of at most ``size`` tokens.

    ``model`` is the JSON of a tokenizer that lower-cases and whose tokens
    never span white space. Every document ends with ``end_id``; a null or empty text has
    that token alone. Documents longer than a sequence are cut, as are a few
    at the end of a partition. Each row holds the document's id, ``start``
    and ``length`` of the piece within it, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``. Sequence ids are unique
    but not gapless. Repeated rows are packed once each; other columns are
    ignored; an empty table gives an empty result.
    """
    schema = PIECE.format(id_type=docs.schema[id_col].dataType.simpleString())
    pieces = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _fill(model, end_id, size), f"{schema}, open boolean"), "packed")
    ends = pieces.where("open").drop("open").hint("rebalance").mapInArrow(_join_ends(size), schema)
    return pieces.where("not open").drop("open").unionByName(ends).withColumnRenamed("id", id_col)
