import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from courtside.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables of made-up rows, with nulls and repeated texts."""
    path, draw = str(tmp_path_factory.mktemp("tables")), random.Random(15)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ver"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=2)) for _ in range(30)), lang, f"s{i % 7}") for i in range(150) for lang in [draw.choice(["aa", "bb"])]]
    rows += [(200 + i, text, "aa", "s1") for i, text in enumerate([None, "", " ", rows[3][1], rows[3][1], "12 34"])]
    draws = np.random.default_rng(16).normal(size=(250, 8))
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string"),
        "labels": ([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int"),
        "embeddings": ([(i, v.tolist()) for i, v in enumerate(draws)], "vec_id long, embedding array<float>"),
        "pages": ([(1, "http://a.net/x"), (2, None), (3, "http://b.org/")], "page_id long, url string"),
        "benchmark": ([(0, rows[5][1]), (1, None)], "item_id long, text string"),
    }
    for name, (found, schema) in tables.items():
        spark.createDataFrame(found, schema).write.parquet(f"{path}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{path}/empty/{name}.parquet")
    return path


RESULTS = {
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score double",
    queries.documents_without_boilerplate: "doc_id bigint, text string, lang string, source string, removed_lines int",
    queries.packed_documents: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.encoded_documents: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.sharded_documents: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.judged_pages: "page_id bigint, host string, path string, rule string, verdict string",
    queries.repeated_documents: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.near_duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.token_file_documents: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.documents_for_benchmark: "item_id bigint, rank int, doc_id bigint, score bigint",
    queries.document_collocations: "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint",
}


@pytest.mark.parametrize("query", RESULTS, ids=lambda q: q.__name__)
def test_columns_and_types(spark, folder, query):
    found = query(spark, folder)
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == RESULTS[query]
    if "doc_id" in found.columns and query not in (queries.packed_documents, queries.documents_for_benchmark):
        assert found.count() == found.select("doc_id").distinct().count() == 156
    assert query(spark, f"{folder}/empty").count() == 0


def test_folds_and_fixed_values(spark, folder):
    langs = {r["doc_id"]: r for r in queries.document_languages(spark, folder).collect()}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in langs.items())
    assert langs[200]["lang_pred"] == langs[205]["lang_pred"] == "und" and {r["lang_pred"] for r in langs.values()} == {"aa", "bb", "und"}
    assert all(r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in queries.document_quality(spark, folder).collect())
    assert {r["law"] for r in queries.sharded_documents(spark, folder).collect()} == {"rows"}
    judged = {r["page_id"]: (r["rule"], r["verdict"]) for r in queries.judged_pages(spark, folder).collect()}
    assert judged == {1: ("net/", "block"), 2: (None, "allow"), 3: (None, "allow")}
    best = queries.documents_for_benchmark(spark, folder).collect()
    assert {r["item_id"] for r in best} == {0} and next(r["doc_id"] for r in best if r["rank"] == 1) == 5


def test_the_whole_pipeline_takes_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


def test_only_chosen_languages_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder, languages=["bb"])
    assert {r["lang"] for r in kept.collect()} == {"bb"} and kept.count() == docs.where("lang = 'bb'").count()
