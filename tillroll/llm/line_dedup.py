"""Removal of lines that repeat across documents.

Every long line is reduced to a hash of its key. The hashes are partitioned by
range together with the document, and sorted by document and position, so that
a scan of each partition meets the occurrences of a line in order and passes on
the first one of each document. Counting those tells which lines are shared.

The result is one compressed keep bitmap per document, as runs of dropped
lines; text is only touched where a caller applies the bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import materialise

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return (F.when(F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed))
            .otherwise(F.translate(trimmed, UPPER, LOWER)))


def text_lines(text: Column) -> Column:
    """The lines of a text; null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _with_row_key(documents: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text that tells rows of one doc_id apart."""
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def keep_bitmaps(documents: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """Which lines to drop: doc_id, text_key, n_dropped, dropped (array of first line and number of lines).

    A line whose key has ``least_chars`` characters and stands in
    ``least_documents`` documents is dropped everywhere but in the document with
    the largest id, which keeps all of its copies. Only documents that lose lines
    have a row. Rows with equal ids count as one document; null is an id below
    all others. ``text_key`` is xxhash64 of the text.
    """
    lines = materialise(
        _with_row_key(documents).where(F.octet_length("text") >= least_chars)
        .select("doc_id", "text_key", F.posexplode(text_lines(F.col("text"))).alias("line_no", "line"))
        .where(F.octet_length("line") >= least_chars)
        .select("doc_id", "text_key", "line_no", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= least_chars)
        .select("doc_id", "text_key", "line_no", F.unhex(F.md5("key")).alias("line_hash")))

    by_position = Window.partitionBy("line_hash", "doc_id").orderBy("line_no")
    shared = materialise(
        lines.select("line_hash", "doc_id", "line_no").repartitionByRange("line_hash", "doc_id")
        .withColumn("occurrence", F.row_number().over(by_position)).where("occurrence = 1")
        .groupBy("line_hash").agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= least_documents).select("line_hash", "keeper"))

    dropped = (lines.join(shared, "line_hash").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .select("doc_id", "text_key", "line_no"))
    by_line = Window.partitionBy("doc_id", "text_key").orderBy("line_no")
    return (dropped.withColumn("run", F.col("line_no") - F.dense_rank().over(by_line))
            .groupBy("doc_id", "text_key", "run")
            .agg(F.min("line_no").alias("first_line"), (F.max("line_no") - F.min("line_no") + 1).alias("n_lines"))
            .groupBy("doc_id", "text_key")
            .agg(F.sum("n_lines").alias("n_dropped"),
                 F.array_sort(F.collect_list(F.struct("first_line", "n_lines"))).alias("dropped")))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with the columns kept_text and n_dropped after their own, which must not have these names."""
    marks = bitmaps.select(F.col("doc_id").alias("_marked_id"), F.col("text_key").alias("_marked_text"),
                           F.col("n_dropped").alias("_n_dropped"), F.col("dropped").alias("_dropped"))
    # The lines between the dropped runs; a variable holds the lines, so the text is split once.
    runs = lambda lines: F.concat("_dropped", F.array(F.struct(F.size(lines).alias("first_line"), F.lit(0).alias("n_lines"))))
    last = lambda i: F.get("_dropped", i - 1)
    begin = lambda i: F.coalesce(last(i)["first_line"] + last(i)["n_lines"], F.lit(0))
    between = lambda lines: F.flatten(F.transform(
        runs(lines), lambda run, i: F.slice(lines, begin(i) + 1, run["first_line"] - begin(i))))
    kept = F.array_join(F.transform(F.array(text_lines(documents.text)), between)[0], "\n")
    return (documents.join(marks, documents.doc_id.eqNullSafe(marks._marked_id)
                           & (F.xxhash64(documents.text) == marks._marked_text), "left")
            .select(*[documents[c] for c in documents.columns],
                    F.when(F.col("_dropped").isNull(), F.coalesce(documents.text, F.lit(""))).otherwise(kept)
                    .alias("kept_text"),
                    F.coalesce("_n_dropped", F.lit(0)).alias("n_dropped")))


def drop_shared_lines(documents: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """``documents`` without their shared lines, other columns as they are; n_chars follows the text if present."""
    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("others")
    done = apply_bitmaps(documents.select("doc_id", "text", others), keep_bitmaps(documents, least_chars, least_documents))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(dict(documents.dtypes).get("n_chars", "long"))}
    return done.select(*[new[c].alias(c) if c in new else F.col("others").getField(c).alias(c) for c in documents.columns])


def shared_line_report(spark: SparkSession, location: str) -> DataFrame:
    """Lines, dropped lines and a digest of the kept text for every document in a folder of tables."""
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return apply_bitmaps(documents, keep_bitmaps(documents)).select(
        "doc_id", F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("kept_text", 256).alias("kept_sha256"))


#: The same result, stated for DuckDB.
SHARED_LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
