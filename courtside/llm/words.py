"""Words of whole batches of text as numbers, and the token ids of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Longest word kept.
LONGEST = 48
#: New words encoded as one text.
TOGETHER = 100
#: Texts in one call of the tokenizer, which takes far more memory than their ids.
CALL = 128
#: Lower-cases A-Z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Puts a space before punctuation at the end of a word, which leaves fewer distinct words.
APART = r"([a-z0-9])([.,;:!?])(\s|$)", r"\1 \2\3"
#: Bytes of words that a tokenizer keeps, some 13 each.
KNOWN_BYTES = 1 << 23
#: Bytes of text that :func:`slices` takes together, unless one text is longer; and those to encode together.
SLICE, ENCODED = 1 << 24, 1 << 22


class KnownWords:
    """Encodes texts given as lists of words whose ids do not depend on their neighbours.

    ``encode`` turns a list of words into the ids of each, as bytes. With
    more than ``most`` words the table starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int):
        self.encode, self.most, self.ids = encode, most, {}

    def texts(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.ids) > self.most:
            self.ids = {}
        new = list(set().union(*texts).difference(self.ids))
        self.ids.update(zip(new, self.encode(new)))
        out = [b"".join(map(self.ids.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > LONGEST:
                del self.ids[word]
        return out


_LOADED: dict[tuple, object] = {}


def loaded(key: tuple, make: Callable[[], object]) -> object:
    """The object that ``make`` gives, made once per worker process and key."""
    if key not in _LOADED:
        _LOADED[key] = make()
    return _LOADED[key]


def slices(batch: pa.RecordBatch, text: str, most: int | None = None) -> Iterator[pa.RecordBatch]:
    """A batch cut into runs of rows with a bounded length of text; null texts become empty."""
    texts = batch.column(text).fill_null("")
    batch = batch.set_column(batch.schema.get_field_index(text), text, texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, most = 0, most or SLICE
    while start < len(batch):
        used = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, used + most, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def replaced(texts: pa.Array, table: bytes) -> pa.Array:
    """Texts with every ASCII byte looked up in a table of 256 bytes that leaves the others alone."""
    if not len(texts):
        return texts
    texts = pa.concat_arrays([texts])  # a slice keeps the buffers of the whole
    _, offsets, data = texts.buffers()
    data = data.to_pybytes().translate(table) if data else b""
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data), offset=texts.offset)


def coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words between ASCII white space, the number of each word in turn, and the text it stands in."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(lists), dtype=np.int32), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    empty = pc.index(words.dictionary, "").as_py()  # beside white space at either end
    if empty >= 0:
        there = codes != empty
        codes, text = codes[there], text[there]
    return words.dictionary, codes, text


class WordTokenizer:
    """Little-endian 32-bit ids by a tokenizer that lower-cases and keeps words and the punctuation behind them apart.

    A text's ids are those of its words in a row, so each distinct word is
    encoded once and kept in a table of bounded size, a few dozen bytes each.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.between = np.array(self.tokenizer.encode("\0", add_special_tokens=False).ids, "<u4")
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.lengths = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int32)

    def encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for some in batched(texts, CALL) for e in self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has.

        Many words go into one text, with zero bytes between them, which is far cheaper than a text each.
        """
        listed = words.to_pylist()
        if len(self.between) != 1 or pc.any(pc.match_substring(words, "\0")).as_py():
            found = self.encode_plain(listed)
            return np.concatenate([np.zeros(0, "<u4"), *found]), np.array([len(f) for f in found], np.int32)
        lines = [" \0 ".join([*listed[a:a + TOGETHER], ""]) for a in range(0, len(listed), TOGETHER)]
        ids = np.concatenate([np.zeros(0, "<u4"), *self.encode_plain(lines)])
        ends = np.flatnonzero(ids == self.between)
        return ids[ids != self.between], (np.diff(ends, prepend=-1) - 1).astype(np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in a row, and how many each text has."""
        words, codes, text = coded_words(pc.replace_substring_regex(replaced(texts, LOWER), *APART))
        if self.known.nbytes > KNOWN_BYTES:
            self.forget()
        numbers = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy(zero_copy_only=False).copy()
        new = numbers < 0
        numbers[new] = len(self.known) + np.arange(new.sum())
        added = words.filter(pa.array(new))
        for name, more in zip(("ids", "lengths"), self.encode_words(added)):
            setattr(self, name, np.concatenate((getattr(self, name), more)))
        self.known = pa.concat_arrays([self.known, added])

        sizes = self.lengths[numbers][codes]
        # Ids of the words in turn: a run of places for each.
        ends = np.cumsum(sizes, dtype=np.int32)
        places = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
        starts = (np.cumsum(self.lengths, dtype=np.int32) - self.lengths)[numbers]
        places += np.repeat(starts[codes] - ends + sizes, sizes)
        return self.ids[places], np.bincount(text, sizes, len(texts)).astype(np.int64)
