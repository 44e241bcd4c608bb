"""Landed feed tables and the decoding of their documents.

Each feed row is one landed document. Tabular documents (game finder,
standings, rosters) hold one result set whose rows are aligned with its
headers by position; values are matched to headers by name, so header
order may differ between documents. Box-score documents hold a JSON
payload with both teams' player lines.

Decoding happens inside each document row with array functions, so that a
document's acceptance (all of it or none of it) is decided without any
shuffle, and rows are only exploded afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside import schemas
from courtside.functions.text import clean_text, strip_text

FEED_NAMES = tuple(schemas.FEEDS)


def feed_path(source_dir: str, name: str) -> str:
    """Location of a landed feed table under a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


#: Session setting with the number of parts to deal landed documents out to before they are decoded.
DECODE_PARTS = "spark.courtside.decodeParts"


def spread(docs: DataFrame) -> DataFrame:
    """Documents dealt out to as many parts as the session's ``DECODE_PARTS`` asks; as they are without it.

    Decoding is CPU work per document. Set it where feeds land as a few
    files with few row groups, which give fewer tasks than there are cores.
    """
    parts = docs.sparkSession.conf.get(DECODE_PARTS, None)
    return docs.repartition(int(parts)) if parts else docs


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of one landed feed with its explicit schema, dealt out by :func:`spread`."""
    return spread(spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(source_dir, name)))


def read_feed_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Batch read of a feed stored at an explicit path (file, folder or glob)."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(path)


def stream_source(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    if path.endswith(".parquet") and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_feed(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing location; each new file is one increment, however old it is."""
    # By default the source skips files a week older than the newest it has seen.
    reader = spark.readStream.schema(schemas.FEEDS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source(path))


def decoding_settings(df: DataFrame) -> None:
    """Session settings needed to plan document decoding.

    Decoding builds wide expressions inside array lambdas. Catalyst's
    constraint propagation enumerates alias substitutions of such
    expressions and its planning time grows exponentially with them; the
    decoded rows carry no constraints worth inferring, so it is switched
    off for the session. JSON expression optimisation is switched off too:
    it splits one ``from_json`` into a separately parsed copy per extracted
    field, so each payload would be parsed many times instead of once.
    """
    df.sparkSession.conf.set("spark.sql.constraintPropagation.enabled", "false")
    df.sparkSession.conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")


def computed_once(df: DataFrame, keep: list[str | Column], exprs: dict[str, Column]) -> DataFrame:
    """Evaluate expensive expressions once per row, as new columns.

    The expressions go through a one-element ``inline`` generator, whose
    outputs are fresh attributes: the optimizer cannot copy the expression
    into every place that reads it (a parsed payload would otherwise be
    parsed once per extracted field).
    """
    packed = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


# --- tabular documents -------------------------------------------------------

def _index_col(header: str) -> str:
    return f"_ix_{header}"


def with_header_index(docs: DataFrame, headers: list[str]) -> DataFrame:
    """Adds ``_headers``, ``_rows`` (the first result set) and one 0-based index per wanted header.

    An absent header gets index -1, which reads as NULL.
    """
    decoding_settings(docs)
    first = F.get(F.col("result_sets"), 0)
    out = docs.withColumn("_headers", F.coalesce(first["headers"], F.array().cast("array<string>")))
    out = out.withColumn("_rows", F.coalesce(first["row_set"], F.array().cast("array<array<string>>")))
    return out.select("*", *[(F.array_position("_headers", h).cast("int") - 1).alias(_index_col(h))
                            for h in headers])


def missing_headers(required: list[str]) -> Column:
    """Array of the required headers a document lacks (empty when complete)."""
    return F.filter(F.array(*[F.lit(h) for h in required]),
                    lambda h: ~F.array_contains(F.col("_headers"), h))


def clean_rows(docs: DataFrame, keep: list[str | Column], headers: list[str]) -> DataFrame:
    """``keep``, the header index and ``_rows`` with every value cleaned once, for rows that are read as a whole."""
    rows = F.transform("_rows", lambda r: F.transform(F.transform(r, strip_text), lambda text: F.nullif(text, F.lit(""))))
    return computed_once(docs, [*keep, "_headers", *map(_index_col, headers)], {"_rows": rows})


def header_value(row: Column, header: str, cleaned: bool = False) -> Column:
    """Cleaned text of one header's value in a row of the current document, which may be ``cleaned`` already."""
    value = F.get(row, F.col(_index_col(header)))
    return value if cleaned else clean_text(value)


def unconvertible(value: Column, typed: Column) -> Column:
    """True when non-NULL text did not convert to its type."""
    return value.isNotNull() & typed.isNull()


def explode_rows(docs: DataFrame) -> DataFrame:
    """One row per result-set row, with its 0-based position in the document."""
    return docs.select("*", F.posexplode("_rows").alias("src_pos", "_row"))


# --- box-score documents -----------------------------------------------------

def box_json(schema: T.StructType = schemas.BOX_PAYLOAD) -> Column:
    """The current document's payload, decoded; what does not fit the schema is NULL."""
    return F.from_json("payload", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def parse_box(docs: DataFrame, keep: list[str] | None = None, schema: T.StructType = schemas.BOX_PAYLOAD) -> DataFrame:
    """Decodes each payload once: ``keep`` columns plus ``box`` and ``valid_json``.

    The decoder also reports JSON of another shape as corrupt, so what it
    reports is looked at again.
    """
    decoding_settings(docs)
    keep = keep if keep is not None else [c for c in docs.columns if c != "payload"]
    once = computed_once(docs, keep, {"_parsed": box_json(schema)})
    return once.select(*keep, valid_json(F.col("_parsed")).alias("valid_json"), F.col("_parsed.boxScoreTraditional").alias("box"))


def valid_json(parsed: Column) -> Column:
    """Whether a payload is JSON, given what :func:`box_json` made of it."""
    corrupt = parsed["_corrupt_record"]
    return F.when(corrupt.isNull(), parsed.isNotNull()).otherwise(F.try_parse_json(corrupt).isNotNull())


def box_lines(box: Column) -> Column:
    """Home players then away players, each tagged with its team's id and tricode."""
    def tagged(team: str) -> Column:
        side = box[team]
        return F.transform(F.coalesce(side["players"], F.array()),
                           lambda p: F.struct(p.alias("p"), side["teamId"].alias("teamId"),
                                              side["teamTricode"].alias("teamTricode")))
    return F.concat(tagged("homeTeam"), tagged("awayTeam"))
