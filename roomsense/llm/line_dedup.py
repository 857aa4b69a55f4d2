"""Removing lines that many documents share, by range-partitioned hashes and keep bitmaps.

Only hashes travel.  Every long line becomes a row of its hash, document and position;
those rows are range-partitioned by hash and document and sorted by position, so that one
pass over a partition meets the first occurrence of a line in each document.  Counting
those per line tells which lines are common and which document keeps them.  The result is
one bitmap of kept lines per document, without its text: 64 lines a word, and only words
that lose a line.  Everything runs in built-in functions.

A line that a third of all documents hold is split over partitions by document, and is
merged before it is counted.

Defined results: a null or empty text is one empty line; rows with the same ``doc_id``
count as one document, and so do all rows without one, which never keep a common line that
a document with an id also holds; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus, stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What ``line_report`` returns, over a view ``documents``.
LINE_REPORT_SQL = r"""
WITH texts AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM texts
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
  FROM lines
), common AS (
  SELECT line_key, max(doc_id) AS last_doc FROM keyed WHERE length(line_key) >= 40
  GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT doc_id, line, position, coalesce(doc_id < last_doc, false) AS dropped
  FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What equal lines have in common: no outer white space, ASCII letters in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # Lower-casing is much faster than translating and does the same where all letters are ASCII.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def line_occurrences(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Rows (line_hash, line_check, doc_id, text_hash, position, first) of all long lines.

    The two hashes together have 128 bits.  ``first`` marks the first occurrence in a document.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    lines = lines.select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("key"))
    lines = lines.where(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("line_hash"), F.xxhash64(F.lit(1), "key").alias("line_check"),
        "doc_id", "text_hash", "position")
    of_document = ["line_hash", "line_check", "doc_id"]
    in_order = Window.partitionBy(*of_document).orderBy("text_hash", "position")
    return lines.repartitionByRange(*of_document).withColumn("first", F.row_number().over(in_order) == 1)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rows (doc_id, text_hash, n_dropped, kept) of documents that lose lines.

    A common line stays only in the document with the largest id.  ``kept`` lists words of
    64 lines as (word, bits), the lowest bit for the first line; words that keep all their
    lines are left out.
    """
    occurrences = stored(line_occurrences(docs, min_chars), "lines")
    common = occurrences.where("first").groupBy("line_hash", "line_check").agg(
        F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_doc"))
    common = stored(common.where(F.col("documents") >= min_documents).drop("documents"), "common_lines")
    dropped = occurrences.join(common, ["line_hash", "line_check"]).where(
        F.col("last_doc").isNotNull() & F.coalesce(F.col("doc_id") < F.col("last_doc"), F.lit(True)))
    word = F.shiftright("position", 6)
    bit = F.expr("shiftleft(1L, position & 63)")
    words = dropped.groupBy("doc_id", "text_hash", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("kept"))


def kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, with its ``lines``, those ``kept``, and ``n_dropped``."""
    # One word for every 64 lines up to the last word that loses one, so that a line finds its bit at once.
    words = F.expr("""flatten(transform(kept, (entry, i) -> concat(
        array_repeat(-1L, entry.word - if(i = 0, -1, kept[i - 1].word) - 1), array(entry.bits))))""")
    found = bitmaps.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "n_dropped",
                           words.alias("words"))
    same = F.col("document.doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("document.text") == F.col("of_text"))
    # The bitmaps grow with the documents, so they are not broadcast, however small they are.
    rows = docs.select(F.struct("*").alias("document")).join(found.hint("merge"), same, "left")
    stays = "(shiftright(coalesce(get(words, shiftright(i, 6)), -1L), i & 63) & 1) = 1"
    lines = lines_of(F.col("document.text"))
    return rows.select("document", lines.alias("lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), "words") \
        .withColumn("kept", F.when(F.col("words").isNull(), F.col("lines"))
                    .otherwise(F.expr(f"filter(lines, (line, i) -> {stays})"))).drop("words")


def without_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with common lines cut out of its texts; a text without such lines is unchanged."""
    rows = kept_lines(docs, keep_bitmaps(docs, min_chars, min_documents))
    text = F.when(F.col("n_dropped") == 0, F.col("document.text")).otherwise(F.array_join("kept", "\n"))
    return rows.select(*((text if name == "text" else F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many it loses, and a digest of the rest."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return kept_lines(docs, keep_bitmaps(docs)).select(
        "document.doc_id", F.size("lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long"),
        F.sha2(F.array_join("kept", "\n").cast("binary"), 256).alias("kept_sha256"))
