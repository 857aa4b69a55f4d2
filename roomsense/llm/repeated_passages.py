"""Removal of long passages that occur more than once, by a depth-limited radix sort.

A window is the first ``threshold`` bytes of a suffix.  Windows are ordered by most
significant digits only as far as needed to tell which are equal, and never deeper
than the threshold; groups that are still equal after the last digit are exactly the
repeated windows.

* First digit: a ``CORE`` of bytes inside the window, at the place where a hash of
  the content is smallest.  Equal windows choose equal places, and neighbouring windows
  mostly choose the same one, so a run of windows takes part as one row.  A run whose
  core occurs nowhere else is finished.
* Second digit: all bytes that the run's windows cover.  Runs that agree there are
  repeated as a whole.
* Last digit: single windows, for one run of each kind whose core others share with
  different surroundings.

Each digit is a hash, so a pass is one shuffle with counts summed before it; a passage
in a third of all texts makes no large group.  What later passes read again is written to the shared folder.

Windows can also be counted in words (what white space separates), each standing for
itself as a hash.  Passages then count as equal however their words are spaced.

Defined results: null texts are empty; texts shorter than the threshold stay whole;
repeated rows are copies of each other and lose all windows.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus, row_blocks, stored

THRESHOLD = 400
#: Share of a window that its first digit covers.
CORE = 0.7
#: Bytes of text whose runs a task holds at a time.
PORTION = 1 << 20
WORD = re.compile(r"\S+")
#: Bytes of a word's hash.
WORD_BYTES = 8
#: Marks the bytes that are white space by themselves.
SPACES = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
#: A row of the input: its id, and a hash that tells rows with a repeated id apart.
KEY = ["doc_id", "text_hash"]


def window_units(text: str, by_words: bool) -> tuple[bytes, int]:
    """What windows are counted in, the text's bytes or its words' hashes, and the bytes of each."""
    if not by_words:
        return text.encode(), 1
    return np.array([xxhash.xxh3_64_intdigest(word) for word in text.split()], "<u8").tobytes(), WORD_BYTES


def window_runs(text: bytes, threshold: int, core: int, step: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their core: first starts, last starts, places of the core."""
    places = len(text) // step - core + 1
    mixed = np.ndarray((places,), "<u8", text, 0, (step,)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    # The hash leads and the place follows, so a minimum also tells where it is.
    smallest = mixed >> np.uint64(32) << np.uint64(32) | np.arange(places, dtype=np.uint64)
    width, size = threshold - core + 1, 1
    while size < width:
        step = min(size, width - size)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        size += step
    chosen = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    return firsts, np.append(firsts[1:], len(chosen)) - 1, chosen[firsts]


def few_words(text: bytes, threshold: int, words: int) -> np.ndarray:
    """Whether each window of bytes may hold no more than ``words`` whole words."""
    # White space of several bytes is not seen, so words are never counted too many.
    space = SPACES[np.frombuffer(text, np.uint8)]
    begun = np.cumsum(np.append(False, space[:-1] & ~space[1:]), dtype=np.int32)
    # The word that begins last may be cut off by the window's end.
    return begun[threshold - 1:] - begun[:len(text) - threshold + 1] <= words + 1


def _digests(text: bytes, starts: np.ndarray, ends: np.ndarray, step: int) -> list[int]:
    view, digest = memoryview(text), xxhash.xxh3_64_intdigest
    return [digest(view[start:end]) for start, end in zip((starts * step).tolist(), (ends * step).tolist())]


def _long(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def first_digits(texts: DataFrame, threshold: int, core: int, by_words: bool, most_words: int | None) -> DataFrame:
    """A row for every run of windows: where it is, its core and all that it covers."""

    def runs(batches):
        for batch in batches:
            # A text has a run every few dozen bytes, so a batch's runs go out in portions.
            sizes = pc.binary_length(batch.column("text")).to_numpy()
            for begin, end in row_blocks(np.append(0, np.cumsum(sizes, dtype=np.int64)), PORTION):
                yield from runs_of(batch.slice(begin, end - begin))

    def runs_of(batch):
        owners, firsts, sizes, cores, wholes = [], [], [], [], []
        for row, value in enumerate(batch.column("text")):
            text, step = window_units(value.as_py(), by_words)
            few = None if most_words is None else few_words(text, threshold, most_words)
            if len(text) < threshold * step or few is not None and not few.any():
                continue
            first, last, place = window_runs(text, threshold, core, step)
            if few is not None:
                wanted = np.logical_or.reduceat(few, first)
                first, last, place = first[wanted], last[wanted], place[wanted]
            owners.append(np.full(len(first), row))
            firsts.append(first)
            sizes.append(last - first + 1)
            cores += _digests(text, place, place + core, step)
            wholes += _digests(text, first, last + threshold, step)
        if not owners:
            return
        keys = batch.select(KEY).take(pa.array(np.concatenate(owners)))
        yield pa.RecordBatch.from_arrays(
            [*keys.columns, pa.array(np.concatenate(firsts), pa.int32()),
             pa.array(np.concatenate(sizes), pa.int32()), _long(cores), _long(wholes)],
            [*KEY, "start", "size", "core", "whole"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    # Words have a byte at least, and one between them.
    shortest = 2 * threshold - 1 if by_words else threshold
    return texts.where(F.octet_length("text") >= shortest).mapInArrow(
        runs, f"doc_id {id_type}, text_hash int, start int, size int, core long, whole long")


def last_digits(texts: DataFrame, runs: DataFrame, threshold: int, by_words: bool) -> DataFrame:
    """A row for every single window of ``runs``: where it is and a hash of all its bytes."""
    wanted = runs.groupBy(*KEY).agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    rows = same_rows(texts, wanted, "inner").select(*KEY, "text", "runs")

    def windows(batches):
        for batch in batches:
            for row, (text, parts) in enumerate(zip(batch.column("text"), batch.column("runs"))):
                text, step = window_units(text.as_py(), by_words)
                starts = np.concatenate([np.arange(p["start"], p["start"] + p["size"]) for p in parts.as_py()])
                hashes = _digests(text, starts, starts + threshold, step)
                keys = batch.select(KEY).take(pa.array(np.full(len(starts), row)))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(starts, pa.int32()), _long(hashes)], [*KEY, "start", "whole"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(windows, f"doc_id {id_type}, text_hash int, start int, whole long")


def same_rows(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))
                      & (F.col("text_hash") == F.col("found_hash")), how)


def repeated_runs(texts: DataFrame, threshold: int = THRESHOLD, by_words: bool = False,
                  most_words: int | None = None) -> DataFrame:
    """Rows (doc_id, text_hash, start, size): windows from ``start`` on that occur elsewhere too.

    ``threshold``, ``start`` and ``size`` count bytes, or words if ``by_words``.  With
    ``most_words``, windows of bytes that hold more whole words may be left out.
    """
    core = max(1 if by_words else 8, int(threshold * CORE))
    # Read twice and not stored: hashing the texts again costs less than keeping every run.
    runs = first_digits(texts, threshold, core, by_words, most_words)
    shared_cores = runs.groupBy("core").count().where("count > 1").select("core")
    tied = stored(runs.join(shared_cores, "core"), "passages")
    kinds = stored(tied.groupBy("core", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct(*KEY, "start", "size")).alias("one")), "passages")
    whole_runs = tied.join(kinds.where("copies > 1").select("core", "whole"), ["core", "whole"])
    undecided = (kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
                 .where("kinds > 1 AND fewest = 1").select("core"))
    ones = kinds.join(undecided, "core").select("one.*")
    windows = stored(last_digits(texts, ones, threshold, by_words), "passages")
    repeated = windows.groupBy("whole").count().where("count > 1").select("whole")
    single = windows.join(repeated, "whole").withColumn("size", F.lit(1))
    columns = [*KEY, "start", "size"]
    return whole_runs.select(*columns).union(single.select(*columns))


def removed_spans(runs, threshold: int) -> list[tuple[int, int]]:
    """Maximal spans covered by the windows of ``runs``."""
    return joined_spans((run["start"], run["start"] + run["size"] - 1 + threshold) for run in (() if runs is None else runs))


def joined_spans(parts) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch made one."""
    spans: list[list[int]] = []
    for start, end in sorted(parts):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(start, end) for start, end in spans]


def word_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as spans of bytes, from the first word's start to the last one's end."""
    if not spans:
        return []
    words = [found.span() for found in WORD.finditer(text)]
    places, at, size = [], 0, 0
    for edge in (edge for first, last in spans for edge in (words[first][0], words[last - 1][1])):
        size += len(text[at:edge].encode())
        at = edge
        places.append(size)
    return list(zip(places[::2], places[1::2]))


def kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))


def with_repeats(docs: DataFrame, threshold: int, words: int | None = None) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``runs`` of repeated windows.

    With ``words``, runs of windows of one word more are there too, marked ``by_words``.
    """
    text_hash = F.hash("text").alias("text_hash")
    texts = docs.select("doc_id", "text", text_hash)
    found = repeated_runs(texts, threshold, most_words=words).withColumn("by_words", F.lit(False))
    if words is not None:
        found = found.union(repeated_runs(texts, words + 1, by_words=True).withColumn("by_words", F.lit(True)))
    found = found.groupBy(*KEY).agg(F.collect_set(F.struct("start", "size", "by_words")).alias("runs"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_hash)
    return same_rows(rows, found, "left").select("row", "runs")


def remove_repeated_passages(docs: DataFrame, threshold: int = THRESHOLD, words: int | None = None) -> DataFrame:
    """``docs`` with all copies of repeated passages cut out of ``text``.

    Passages of ``threshold`` bytes or more are cut, and with ``words`` also all of more
    than so many words, however short those are.  Of a passage that has that many words,
    parts of words at its ends may stay.

    A span may end inside a character; what is left of that character goes too.
    """

    def without(text, runs):
        if runs is None or not len(runs):
            return text
        spans = removed_spans([run for run in runs if not run["by_words"]], threshold)
        if words is not None:
            spans = joined_spans(spans + word_spans(text, removed_spans([run for run in runs if run["by_words"]], words + 1)))
        return kept_bytes(text.encode(), spans).decode(errors="ignore")

    @F.pandas_udf("string")
    def cut(texts, runs):
        import pandas as pd
        return pd.Series([without(text, found) for text, found in zip(texts, runs)], dtype=object)

    rest = F.col("row").withField("text", cut("row.text", "runs"))
    return with_repeats(docs, threshold, words).select(rest.alias("row")).select("row.*")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and spans that removing repeated passages takes from every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")

    def measure(batches):
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text, spans = (text.as_py() or "").encode(), removed_spans(runs.as_py(), THRESHOLD)
                kept = kept_bytes(text, spans)
                rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in columns[:3]),
                 pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_repeats(docs.select("doc_id", "text"), THRESHOLD).select("row.doc_id", "row.text", "runs").mapInArrow(
        measure, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
