"""The corpus operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import bpe
from courtside.llm.collocations import collocations
from courtside.llm.common import is_held_out, text_or_empty
from courtside.llm.exact_dedup import exact_duplicates
from courtside.llm.language import learn_languages, predicted_language
from courtside.llm.lexical_search import search
from courtside.llm.line_dedup import remove_boilerplate
from courtside.llm.neighbours import nearest
from courtside.llm.packing import pack
from courtside.llm.quality import learn_quality, quality_score
from courtside.llm.sharding import even_shards
from courtside.llm.simhash import near_duplicates
from courtside.llm.token_files import read_documents, write_token_files
from courtside.llm.url_filter import Rule, judge_urls
from courtside.session import new_run_dir

#: The split pattern of the byte-level vocabularies.
GPT2_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The id that ends a document in packed sequences.
END_OF_DOCUMENT = 2
#: The id that ends a document in token files.
END_IN_FILES = 1
#: Scores from here on count as good.
GOOD = 0.3
SITE_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the one that TOKENIZER_DIR names; the executors get it from here."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(_table(spark, source, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """All documents less the lines that stand on four or more sites, with the number of lines removed."""
    return remove_boilerplate(_table(spark, source, "documents"), removed_col="removed_lines")


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Where each token piece of each document stands in sequences of 4096 tokens."""
    pieces = pack(_table(spark, source, "documents"), vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the bytes they decode to."""
    found = _table(spark, source, "documents").select(
        "doc_id", bpe.encoded(F.col("text"), vocabulary("byte_bpe_50k.tiktoken"), GPT2_PATTERN).alias("found"))
    return found.select("doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    return even_shards(_table(spark, source, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_pages(spark: SparkSession, source: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    return judge_urls(_table(spark, source, "pages"), SITE_RULES)


def repeated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents with identical text, and which one stays."""
    return exact_duplicates(_table(spark, source, "documents"))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = _table(spark, source, "documents")
    trees = learn_languages(docs.where(~is_held_out("doc_id")))
    return docs.select("doc_id", is_held_out("doc_id").alias("held_out"), predicted_language(F.col("text"), trees).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """The quality score of every document, learned from labels outside the held-out fold."""
    docs, labels = _table(spark, source, "documents"), _table(spark, source, "labels")
    model = learn_quality(docs, labels.where(~is_held_out("doc_id")))
    return docs.select("doc_id", is_held_out("doc_id").alias("held_out"), quality_score(text_or_empty("text"), model).alias("score")).select(
        "*", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def token_file_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document as read back by its id from token files: its place among all ids, its length and a checksum."""
    docs, folder = _table(spark, source, "documents"), new_run_dir(spark, "token-files")
    write_token_files(docs, folder, vocabulary("word_bpe_49k.json"), END_IN_FILES)
    return read_documents(spark, folder, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_for_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def document_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(_table(spark, source, "documents"))
