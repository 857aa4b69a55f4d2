"""Packing token sequences: as few fixed-length sequences as possible, nothing dropped.

Documents are tokenised in parallel; only those longer than a sequence are cut.  A plan
depends on nothing but how many pieces there are of each length, and that table has at
most ``capacity`` rows however large the corpus is.  The driver therefore plans kinds of
bins, each with the number of times it is used, by best-two-fit: fill a bin greedily with
the longest piece that fits, then replace its smallest piece with two unpacked ones if
they fill the widened gap more tightly.  Pieces of one length are numbered in parallel,
and the number tells each piece its bin and place.

Defined results: a null or empty text is the end token alone; repeated rows are packed
like any other; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus, stored

CAPACITY = 2048
END_TOKEN = 0
VOCABULARY = "word_bpe_49k.json"
#: Words after which a task forgets those it has not met again since the last time.
REMEMBERED_WORDS = 200_000
#: Words whose ids the tokenizer's model gives by itself.
PLAIN_WORD = re.compile(rb"[a-z]+")
STOP_AFTER_WORD = re.compile(rb"(?<=[a-z])([,.])(?=[ \n])")
#: Texts that are encoded together.
TOGETHER = 64
#: A word that is one token, put between words that are encoded together.
BETWEEN = b"\x1f"


def token_encoder(vocabulary: str):
    """A function from a few texts to the ids of each as little-endian 32-bit integers.

    The tokenizer drops case and white space and never joins characters across it, nor a
    letter and a stop.  So a text's ids are those of its words and stops one after another,
    and each of them is encoded once.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    known: dict[bytes, bytes] = {}
    earlier: dict[bytes, bytes] = {}
    model = tokenizer.model

    def ids_of(text: bytes) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, "<u4")

    mark = ids_of(BETWEEN)[0]

    def encode_words(words: list[bytes]) -> None:
        # One call for many words, told apart by the token of a word between them.
        ids = ids_of((b" " + BETWEEN + b" ").join(words))
        ends = [*(4 * np.flatnonzero(ids == mark)).tolist(), 4 * len(ids)]
        ids = ids.tobytes()
        known.update(zip(words, (ids[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends))))

    def encode(texts: list[str]) -> list[bytes]:
        split = [STOP_AFTER_WORD.sub(rb" \1", text.encode().lower()).split() for text in texts]
        if len(known) > REMEMBERED_WORDS:
            earlier.clear()
            earlier.update(known)
            known.clear()
        new = set().union(*split).difference(known)
        met_again = new & earlier.keys()
        known.update((word, earlier[word]) for word in met_again)
        new -= met_again
        plain = [word for word in new if PLAIN_WORD.fullmatch(word)]
        known.update((word, b"".join([token.id.to_bytes(4, "little") for token in model.tokenize(word.decode())]))
                     for word in plain)
        new = list(new.difference(plain))
        together = [word for word in new if BETWEEN not in word]
        for at in range(0, len(together), 1000):
            encode_words(together[at:at + 1000])
        known.update((word, ids_of(word).tobytes()) for word in new if BETWEEN in word)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def cut_into_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32), with a number among equal lengths.

    ``number`` counts the pieces of one length within ``task``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches):
        encode, end = token_encoder(vocabulary), np.array([END_TOKEN], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            texts, rows = batch.column("text"), []
            encoded = (ids for at in range(0, len(texts), TOGETHER)
                       for ids in encode([text or "" for text in texts[at:at + TOGETHER].to_pylist()]))
            for owner, ids in enumerate(encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((owner, piece, at // 4, length, zlib.crc32(part), task, int(seen[length])))
                    seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                 *(pa.array(column) for column in columns[2:])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, task long, number long")


def _longest(counts: np.ndarray, room: int) -> int:
    """The largest length that is left and fits, or 0."""
    fitting = np.flatnonzero(counts[:room + 1])
    return int(fitting[-1]) if len(fitting) else 0


def _tighter_pair(counts: np.ndarray, gap: int, than: int) -> tuple[int, int] | None:
    """Two lengths left whose sum fits ``gap`` best, if it exceeds ``than``."""
    left = np.flatnonzero(counts[:gap])
    if not len(left):
        return None
    partner = np.searchsorted(left, gap - left, side="right") - 1
    partner = np.minimum(partner, np.arange(len(left)))
    partner = np.where((partner == np.arange(len(left))) & (counts[left] < 2), partner - 1, partner)
    sums = np.where(partner >= 0, left + left[partner], 0)
    best = int(sums.argmax())
    return (int(left[best]), int(left[partner[best]])) if sums[best] > than else None


def plan_bins(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Kinds of bins as (times used, lengths inside), using up ``counts`` by length.

    Packing one bin after another would repeat the same choices until a length runs
    out, so a bin is planned once and used as often as its lengths last.
    """
    counts, plan = counts.copy(), []
    while counts.any():
        inside, room = [], capacity
        while length := _longest(counts, room):
            inside.append(length)
            counts[length] -= 1
            room -= length
        if room and len(inside) > 1 and (pair := _tighter_pair(counts, room + inside[-1], inside[-1])):
            counts[inside.pop()] += 1
            inside += pair
            counts[list(pair)] -= 1 if pair[0] != pair[1] else 2
        lengths, uses = np.unique(inside, return_counts=True)
        again = int((counts[lengths] // uses).min())
        counts[lengths] -= again * uses
        plan.append((again + 1, inside))
    return plan


def places_by_length(plan: list[tuple[int, list[int]]]) -> dict[int, tuple[list[int], list[tuple[int, int, int]]]]:
    """For each length: first piece numbers, and (first bin, pieces in a bin, offset) of each range."""
    places: dict[int, tuple[list[int], list[tuple[int, int, int]]]] = {}
    used: dict[int, int] = {}
    first_bin = 0
    for times, inside in plan:
        offset = 0
        for length in sorted(set(inside), reverse=True):
            together = inside.count(length)
            starts, bins = places.setdefault(length, ([], []))
            starts.append(used.get(length, 0))
            bins.append((first_bin, together, offset))
            used[length] = used.get(length, 0) + times * together
            offset += length * together
        first_bin += times
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of a stored table its ``sequence_id`` and ``offset``."""
    tasks = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored(tasks.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "packing")
    counts = np.zeros(capacity + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("count").alias("pieces")).collect():
        counts[row["length"]] = row["pieces"]
    places = places_by_length(plan_bins(counts, capacity))
    numbered = pieces.join(tasks.drop("count"), ["length", "task"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32",
                               (F.col("number") + F.col("before")).alias("number"))

    def place(batches):
        for batch in batches:
            found = []
            for length, number in zip(batch.column("length").to_pylist(), batch.column("number").to_pylist()):
                starts, bins = places[length]
                at = bisect_right(starts, number) - 1
                (first_bin, together, offset), within = bins[at], number - starts[at]
                found.append((first_bin + within // together, offset + within % together * length))
            columns = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(columns[0]), pa.array(columns[1])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema.fields[:-1])
    return numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs``; the folder of vocabularies defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    return pack(stored(cut_into_pieces(docs, vocabulary, capacity), "packing"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of every document."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))
