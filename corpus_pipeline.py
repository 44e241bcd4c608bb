"""From raw documents to packed training sequences, in five stages.

Documents without a language go, then those of poor quality,
then lines repeated across many sites; of near-duplicates one document
stays, and the rest is packed into sequences. Each stage's result is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import is_held_out, text_or_empty
from courtside.llm.language import UNKNOWN, learn_languages, predicted_language
from courtside.llm.line_dedup import remove_boilerplate
from courtside.llm.packing import pack
from courtside.llm.quality import learn_quality, quality_score
from courtside.llm.queries import END_OF_DOCUMENT, GOOD, vocabulary
from courtside.llm.simhash import one_of_each
from courtside.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: list[str] | None = None) -> DataFrame:
    """Documents in one of ``languages``; without a list, in any that the corpus names.

    Null and empty texts and those without a letter have no language and go.
    A text in a language that the corpus does not name counts as the nearest
    one. Where no document teaches a language, every text with a letter stays.
    Repeated rows are judged alike.
    """
    trees = learn_languages(docs.where(~is_held_out("doc_id")))
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_language(F.col("text"), trees)["lang"]
    return docs.where(found.isin(languages) if languages is not None else found != UNKNOWN)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    A null text is scored as the empty text. Repeated rows are judged alike.
    Without any label all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out("doc_id"))
    return docs.where(quality_score(text_or_empty("text"), learn_quality(docs, labels)) >= GOOD)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines that many sites share.

    Null and empty texts stay as they are, and repeated rows lose the same lines.
    """
    return remove_boilerplate(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    All null and empty texts are one group. Rows that repeat id and text stay or go together.
    """
    return one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their sequence and place in it.

    A null or empty text is packed as its end alone, and each repeated row by itself.
    """
    return pack(docs, vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("lines", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
