import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import collocations, lexical_search, token_files
from courtside.llm.queries import vocabulary

WORDS = [f"{a}{b}" for a in ("ka", "To", "é", "12", "MI") for b in ("", "n", "ra", "x's", "ß")]


def prose(draw, n):
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", ", ", "\t", "\n", ". ", "-", " ", "  "]) for _ in range(n))


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_perfect_hash_gives_each_key_its_own_slot():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 1 << 63, (2, 5000), dtype=np.uint64)
    a[:100] = a[0]  # keys that differ in one half only
    hashed = token_files.PerfectHash.build(a, b)
    assert sorted(hashed.slots(a, b)) == list(range(5000))
    assert len(token_files.PerfectHash.build(a[:0], b[:0]).slots(a, b)) == 5000


def test_token_files_give_back_every_document(spark, make_docs, odd_rows, tmp_path, monkeypatch):
    draw = random.Random(2)
    monkeypatch.setattr(token_files, "HANDED", 1000)
    monkeypatch.setattr(token_files, "PART_KEYS", 50)
    rows = odd_rows + [(i, prose(draw, draw.randrange(60)), "en", "a") for i in range(10, 300)]
    model = vocabulary("word_bpe_49k.json")
    known = Tokenizer.from_str(model)
    docs = make_docs(rows)
    folder = f"file://{tmp_path}/ids"
    token_files.write_token_files(docs, folder, model, 1)
    found = {r["doc_id"]: r for r in token_files.read_documents(spark, folder, docs.select("doc_id").distinct()).collect()}
    ids, start = defaultdict(list), 0
    for i, text, *_ in rows:
        ids[i].append(known.encode(text or "", add_special_tokens=False).ids + [1])
    assert set(found) == set(ids)
    for i in sorted(ids, key=lambda i: (i is not None, i)):
        got = np.frombuffer(found[i]["ids"], "<u4").tolist()
        # Texts under one id stand in any order.
        assert sorted(got) == sorted(t for text in ids[i] for t in text) and (len(ids[i]) > 1 or got == ids[i][0])
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(got))
        start += len(got)
    strangers = spark.createDataFrame([(i, "x") for i in range(1000, 1500)], "doc_id int, ids string")
    assert token_files.read_documents(spark, folder, strangers).count() == 0
    assert token_files.read_documents(spark, folder, strangers.select(F.lit(12).alias("doc_id"))).count() == 500
    empty = f"{tmp_path}/empty"
    token_files.write_token_files(docs.where("false"), empty, model, 1)
    assert token_files.read_documents(spark, empty, docs).count() == 0


def plain_search(docs, items, count=20):
    """Every document scored for every item, straight from the definition."""
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text)))

    held = [(i, terms(t)) for i, t, *_ in docs if i is not None]
    n_docs, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n_docs // length
            scores.append((sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                               for t, n in terms(text).items() if c[t]), i))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1]))[:count]
        out += [(item, rank, i, s) for rank, (s, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("block, together", [(8192, 1000), (16, 3)])
def test_search_matches_scoring_everything(spark, make_docs, odd_rows, monkeypatch, block, together):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "FIRST_SCORED", 2)
    monkeypatch.setattr(lexical_search, "ITEMS", together)
    draw = random.Random(4)
    rows = odd_rows + [(i, prose(draw, draw.randrange(1, 30)) + f"rare{i % 50}", "en", "a") for i in range(10, 200)]
    rows += [(300 + i, "the same Words in many rows", "en", "a") for i in range(60)]
    items = [(i, prose(draw, 12) + f" rare{i} rare{i}") for i in range(5)] + [
        (7, " ".join(f"rare{i}" for i in range(50)) + " ka ton " * 3), (8, "the words"), (9, None), (9, "one"), (None, "two TWO word"), (10, "!?")]
    found = lexical_search.search(make_docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter(plain_search(rows, items))
    nothing = make_docs(rows).where("false")
    assert lexical_search.search(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(make_docs(rows), nothing, item_col="doc_id").count() == 0


def test_groups_that_cannot_be_listed_are_not_scored():
    ids, best = np.arange(1000), lexical_search.Best(3)
    held = [np.arange(1000), np.arange(10, 20)]
    scored = lexical_search.search_block(ids, held, [np.full(1000, 5), np.full(10, 100)], best)
    assert best.ids.tolist() == [10, 11, 12] and scored <= lexical_search.FIRST_SCORED


def plain_collocations(docs, least, count):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, known in counts.items():
        listed = []
        for p, a in known.items():
            if len(p) < 2 or a < least or len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * n >= 50 * a for q, n in known.items() if len(q) == 3 and n >= least):
                continue
            cuts = [(10 ** 6 * a * a // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            listed.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(listed)[:count], 1)]
    return out


@pytest.mark.parametrize("count", [2000, 25])
def test_collocations_match_plain_counts(make_docs, odd_rows, monkeypatch, count):
    from courtside.llm import words
    monkeypatch.setattr(words, "SLICE", 3000)
    draw = random.Random(5)
    rows = odd_rows + [(i, prose(draw, 40) + draw.choice(["New York City", "in New York City", "new york", "", "\x1c of\x85the"]), draw.choice(["en", "de", None]), "a")
                       for i in range(10, 400)]
    found = [tuple(r) for r in collocations.collocations(make_docs(rows), count=count).collect()]
    assert sorted(found) == sorted(plain_collocations(rows, 10, count)) and any(r[2] == "new york city" for r in found)
    assert collocations.collocations(make_docs(rows).where("false")).count() == 0
