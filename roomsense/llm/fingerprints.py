"""Order-independent document fingerprints that can be updated in place.

A text is a multiset of passages: its paragraphs, cut further at sentence ends and after
``LONGEST_PASSAGE`` characters.  Each passage hashes to a vector of ``LANES`` entries of plus
or minus one, and the fingerprint is their sum modulo 2^16.  Equal multisets have equal
fingerprints in any order; adding or taking away a passage adds or subtracts its vector.

The squared difference of two fingerprints estimates how many passages differ, so it also
tells how alike two texts are.

Defined results: null texts are empty; the empty text has the all-zero fingerprint, is like
another empty text and unlike all others; repeated ids are ordered by their text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus

LANES = 128
LONGEST_PASSAGE = 60
PASSAGE = re.compile(rf"[^\n.!?]{{1,{LONGEST_PASSAGE}}}[.!?]*\s*|[.!?]+\s*|\s+")


def passages(text: str) -> list[str]:
    """The text's passages without the white space between them."""
    return [passage for found in PASSAGE.findall(text) if (passage := found.strip())]


def fingerprint(text: str) -> np.ndarray:
    """Sum of the vectors of all passages."""
    digest = xxhash.xxh3_128_digest
    parts = [digest(passage.encode()) for passage in passages(text)]
    bits = np.unpackbits(np.frombuffer(b"".join(parts), np.uint8).reshape(-1, LANES // 8), axis=1)
    return (2 * bits.sum(axis=0, dtype=np.int64) - len(parts)).astype(np.uint16)


def inserted(value: np.ndarray, text: str) -> np.ndarray:
    """Fingerprint after adding the passages of ``text``."""
    return value + fingerprint(text)


def deleted(value: np.ndarray, text: str) -> np.ndarray:
    """Fingerprint after taking away the passages of ``text``."""
    return value - fingerprint(text)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of passages in common, from 0 to 1."""
    if np.array_equal(a, b):
        return 1.0
    size = sum(float((value.view(np.int16).astype(np.int64) ** 2).sum()) for value in (a, b))
    apart = float(((a - b).view(np.int16).astype(np.int64) ** 2).sum())
    return min(1.0, max(0.0, 1 - apart / size)) if size else 0.0


def with_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal rows to ranges of ascending ``doc_id``, in ``range``, and close each range.

    The first row of a range is also sent, marked ``closing``, to the range before, and
    the very first row to the last range, so every row's successor is in its own range.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    shares = [part / ranges for part in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx(key, shares or [0.5], 10 * ranges).alias("bounds")).first()["bounds"]
    bounds = np.unique(np.array(bounds or [0], np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys, side="right").astype(np.int32))

    firsts = {row["range"]: row["first"] for row in
              docs.select(key.alias("key")).withColumn("range", range_of("key"))
              .groupBy("range").agg(F.min("key").alias("first")).collect()}
    filled = sorted(firsts)
    before = {firsts[number]: filled[at - 1] for at, number in enumerate(filled)}

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, keys, side="right").tolist()
        return pd.Series([[number, before[value]] if value in before else [number] for number, value in zip(own, keys)])

    return (docs.withColumn("key", key)
            .select("*", F.posexplode(ranges_of("key")).alias("closing", "range")))


def compare_with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Fingerprint each text, its edit and its successor.

    The edit replaces the last half of the characters by the first as many of the next
    document in ascending ``doc_id``; the first document follows the last.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    dealt = (with_ranges(docs.select("doc_id", "text"), ranges).repartition(ranges, "range")
             .sortWithinPartitions("range", "closing", "key", "text").select("doc_id", "text", "range", "closing"))

    def compare(batches):
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, number, closing in zip(*batch.columns):
                text, number, closing = text.as_py() or "", number.as_py(), closing.as_py()
                value = fingerprint(text)
                if before and before[3] == number:
                    last_id, last_text, last_value, _ = before
                    replaced = len(last_text) // 2
                    edited = last_text[:len(last_text) - replaced] + text[:replaced]
                    edited_value = fingerprint(edited)
                    rows.append((last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(),
                                 last_value.astype(">u2").tobytes().hex(), edited_value.astype(">u2").tobytes().hex(),
                                 likeness(last_value, edited_value), likeness(last_value, value)))
                before = None if closing else (doc_id.as_py(), text, value, number)
            columns = list(zip(*rows)) or [()] * 7
            types = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return dealt.mapInArrow(compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_next(read_corpus(spark, data_dir, "documents"), ranges)
