import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import bpe, packing, words
from courtside.llm.queries import GPT2_PATTERN, vocabulary

LETTERS = "ab'st  \n\t\x1c\0é1２.,!あ𝒳\u0301İΣÀ"


def odd_texts(n):
    draw = random.Random(6)
    return ["".join(draw.choices(LETTERS, k=draw.randrange(15))) for _ in range(n)]


def test_byte_level_ids_match_tiktoken_and_decode(make_docs, odd_rows):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=GPT2_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    rows = odd_rows + [(i, t, "en", "a") for i, t in enumerate(odd_texts(3000) + ["unbroken" * 300, "The cat's 12 hats. " * 50, "<|endoftext|>"], 10)]
    docs = make_docs(rows).select("text", bpe.encoded(F.col("text"), ranks, GPT2_PATTERN).alias("found"))
    for r in docs.select("text", "found.*").collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == known.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_word_ids_match_the_tokenizer(monkeypatch):
    model = vocabulary("word_bpe_49k.json")
    texts = odd_texts(3000) + ["ΑΣ ΣΑΣ.", "It's <|endoftext|> HERE"]
    tokenizer = words.WordTokenizer(model)
    monkeypatch.setattr(words, "SLICE", 1000)
    found = []
    for part in words.slices(pa.RecordBatch.from_pydict({"text": pa.array([*texts, None])}), "text"):
        ids, lengths = tokenizer.encode(part.column("text"))
        found += [ids.tolist() for ids in np.split(ids, np.cumsum(lengths)[:-1])]
    assert found == [ids.tolist() for ids in tokenizer.encode_plain([*texts, ""])]


def test_packed_pieces_hold_every_token_once(make_docs, odd_rows, monkeypatch):
    draw = random.Random(8)
    rows = odd_rows + [(i, " ".join(draw.choices(["one", "Two", "thirteen's", "x9"], k=draw.randrange(400))), "en", "a") for i in range(10, 400)]
    rows = [r for r in rows if r[0] not in (1, 5, None)]  # one row for each id, to put documents together again
    pieces = packing.pack(make_docs(rows), vocabulary("word_bpe_49k.json"), 2, size=512).collect()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] > 0
        docs[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text, *_ in rows:
        ids = []
        for p in sorted(docs.pop(i), key=lambda p: p["start"]):
            assert p["start"] == len(ids)
            ids += np.frombuffer(p["ids"], "<u4").tolist()
        assert ids == known.encode(text or "", add_special_tokens=False).ids + [2] and p["doc_tokens"] == len(ids)
    assert not docs
    padding = total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
        total += end
        padding += 0 if end & (end - 1) == 0 else 512 - end
    assert padding < 0.03 * total


def test_packing_takes_repeated_rows_and_empty_tables(make_docs, odd_rows):
    model, docs = vocabulary("word_bpe_49k.json"), make_docs(odd_rows)
    assert packing.pack(docs, model, 2).where("start = 0").count() == len(odd_rows)
    assert packing.pack(docs.where("false"), model, 2).count() == 0
