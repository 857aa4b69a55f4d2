"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so tokens correspond between places where both have an
end.  Those shared cuts are found by divide and conquer: look for a common end near the
middle of an interval by bisecting the ends of both sides, split there, and go on with both
halves; an interval without a common end is a group.  Words between single spaces always
begin and end at shared cuts, so each different one is aligned once in a task, many together.

Every two tokens of a group are linked.  Each text's different links are stored once with
the number of times they occur; Spark counts the documents that hold a link and brings the
counts back to the documents, so no task or driver holds the links of the corpus.

Defined results: a text that is null or empty, or that a tokenizer changes, has no tokens;
repeated rows count as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus, row_blocks, stored, text_bytes

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text that are aligned together.
TOGETHER = 1 << 18
#: Links of a group beyond which its tokens are counted before they are multiplied.
MANY_LINKS = 4096
#: Two ids are kept as one number; each has at most so many bits.
SECOND_BITS = 20
#: A space between two characters that aren't white space; both sides have an end before it.
BETWEEN_PARTS = re.compile(r"(?<=\S) (?=\S)")
#: Parts that are aligned together, and those after which a task starts to remember anew.
PARTS_TOGETHER, REMEMBERED_PARTS = 10_000, 250_000

#: From texts to their ids; and the bytes of each id.
Tokenizer = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes follow from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(others)}


def byte_tokenizer(definition: str) -> Tokenizer:
    """A byte-level tokenizer from the contents of its file; texts get a space in front."""
    from tokenizers import Tokenizer as Definition

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Definition.from_str(definition)
    tokenizer.encode_special_tokens = True
    byte_of = byte_level_bytes()
    entries = [tokenizer.id_to_token(number) or "" for number in range(tokenizer.get_vocab_size())]

    def encode(texts: list[str]) -> list[list[int]]:
        encoded = tokenizer.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        return [tokens.ids for tokens in encoded]

    return encode, [bytes(byte_of.get(letter, 63) for letter in entry) for entry in entries]


def piece_tokenizer(model: bytes) -> Tokenizer:
    """A piece tokenizer from the contents of its file; it puts a space in front of texts itself."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)

    def piece_bytes(number: int) -> bytes:
        piece = tokenizer.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if tokenizer.is_byte(number) else piece.replace("▁", " ").encode()

    return (lambda texts: tokenizer.encode(texts, num_threads=1)), [piece_bytes(n) for n in range(len(tokenizer))]


def common_end(near: np.ndarray, limit: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each place, the next common end from it on and before ``limit``, or -1.

    ``first`` and ``second`` are ascending ends; each side in turn is bisected for the
    place that the other has reached.
    """
    found = np.full(len(near), -1, np.int64)
    open_ = np.arange(len(near))
    while len(open_):
        here = first[np.searchsorted(first, near[open_])]
        there = second[np.searchsorted(second, here)]
        same = (here == there) & (here < limit[open_])
        found[open_[same]] = here[same]
        near[open_] = there
        open_ = open_[~same & (there < limit[open_])]
    return found


def shared_cuts(first: np.ndarray, second: np.ndarray, known: np.ndarray) -> np.ndarray:
    """All common ends of two ascending lists, which both end at the last of the ``known`` ones."""
    cuts = [known]
    start, end = np.concatenate([[0], known[:-1]]), known
    while len(start):
        middle = (start + end) // 2
        cut = common_end(np.maximum(middle, start + 1), end, first, second)
        # Nothing in the right half: there may be a common end in the left one.
        left = np.flatnonzero((cut < 0) & (middle > start + 1))
        cut[left] = common_end(start[left] + 1, middle[left], first, second)
        split = cut >= 0
        start, cut, end = start[split], cut[split], end[split]
        cuts.append(cut)
        start, end = np.concatenate([start, cut]), np.concatenate([cut, end])
        wide = end - start > 1
        start, end = start[wide], end[wide]
    return np.sort(np.concatenate(cuts))


def links_of_groups(first: np.ndarray, second: np.ndarray, first_sizes: np.ndarray, second_sizes: np.ndarray,
                    owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links as (owner, pair of ids, times); a pair may come more than once.

    The ids of both sides are in order of groups, whose sizes and owners are given.
    """
    starts, others = np.cumsum(first_sizes) - first_sizes, np.cumsum(second_sizes) - second_sizes
    n_links = first_sizes * second_sizes
    few = n_links <= MANY_LINKS
    # Token by token, group by group.
    groups = np.repeat(np.flatnonzero(few), n_links[few])
    within = np.arange(len(groups)) - np.repeat(np.cumsum(n_links[few]) - n_links[few], n_links[few])
    at, other = np.divmod(within, second_sizes[groups])
    pairs = [first[starts[groups] + at] << SECOND_BITS | second[others[groups] + other]]
    owners, times = [owner[groups]], [np.ones(len(groups), np.int64)]
    for group in np.flatnonzero(~few):
        ids, uses = np.unique(first[starts[group]:starts[group] + first_sizes[group]], return_counts=True)
        ids2, uses2 = np.unique(second[others[group]:others[group] + second_sizes[group]], return_counts=True)
        pairs.append((ids[:, None] << SECOND_BITS | ids2).ravel())
        times.append((uses[:, None] * uses2).ravel())
        owners.append(np.full(len(pairs[-1]), owner[group]))
    return np.concatenate(owners), np.concatenate(pairs), np.concatenate(times)


def merged(owners: np.ndarray, values: np.ndarray, times: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """Different (owner, value) in ascending order, with their times added up; values have ``bits`` bits."""
    keys = owners << bits | values
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new] >> bits, keys[new] & (1 << bits) - 1, np.add.reduceat(times[order], new) if len(new) else times


class AlignedParts:
    """Parts of texts between single spaces, each aligned once and numbered.

    No token of either tokenizer reaches from a letter across a space, so both sides have
    an end before each such space, and a text is aligned part by part.
    """

    def __init__(self, first: Tokenizer, second: Tokenizer):
        self.first, self.second = first, second
        self.sizes = [np.fromiter(map(len, entries), np.int64) for _, entries in (first, second)]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        # Tokens on both sides, groups and links of each part; a changed part has -1 tokens.
        self.counts = array("q")
        self.links, self.times, self.link_ends = array("q"), array("q"), array("q", [0])

    def add(self, parts: list[str]) -> None:
        """Align and number new parts."""
        # Inner parts give the same tokens in a row as alone, so one call encodes many of them.
        inner = [part for part in parts if part.strip() == part != ""]
        if not self.add_row(inner):
            for part in inner:
                self.add_one(part)
        for part in set(parts).difference(inner):
            self.add_one(part)

    def add_one(self, part: str) -> None:
        if not self.add_row([part]):
            self.counts.extend([-1] * 4)
            self.groups.append("")
            self.numbers[part] = len(self.numbers)
            self.link_ends.append(len(self.links))

    def add_row(self, parts: list[str]) -> bool:
        """Align parts that follow each other; False if a tokenizer changes them."""
        if not parts:
            return True
        row = " ".join(parts)
        (ids,), (ids2,) = self.first[0]([row]), self.second[0]([row])
        if not (b"".join(map(self.first[1].__getitem__, ids)) == b" " + row.encode()
                == b"".join(map(self.second[1].__getitem__, ids2))):
            return False
        names, names2 = list(map(str, ids)), list(map(str, ids2))
        ids, ids2 = np.array(ids), np.array(ids2)
        ends, ends2 = np.cumsum(self.sizes[0][ids]), np.cumsum(self.sizes[1][ids2])
        part_ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        cuts = shared_cuts(ends, ends2, part_ends)
        upto, upto2 = np.searchsorted(ends, cuts, side="right"), np.searchsorted(ends2, cuts, side="right")
        sizes, sizes2 = np.diff(upto, prepend=0), np.diff(upto2, prepend=0)
        groups = [f"{names[end - 1]}|{names2[end2 - 1]}" if n == n2 == 1 else
                  f"{','.join(names[end - n:end])}|{','.join(names2[end2 - n2:end2])}"
                  for end, n, end2, n2 in zip(upto.tolist(), sizes.tolist(), upto2.tolist(), sizes2.tolist())]
        owner = np.searchsorted(part_ends, cuts)
        bounds = np.searchsorted(owner, np.arange(len(parts) + 1))
        counts = np.stack([sizes, sizes2, np.ones_like(sizes), sizes * sizes2], 1)
        owners, pairs, times = merged(*links_of_groups(ids, ids2, sizes, sizes2, owner), 2 * SECOND_BITS)
        self.numbers.update(zip(parts, range(len(self.numbers), len(self.numbers) + len(parts))))
        self.groups += [";".join(groups[start:end]) for start, end in pairwise(bounds.tolist())]
        self.counts.frombytes(np.add.reduceat(counts, bounds[:-1]).tobytes())
        self.link_ends.frombytes((len(self.links) + np.searchsorted(owners, np.arange(1, len(parts) + 1))).tobytes())
        self.links.frombytes(pairs.tobytes())
        self.times.frombytes(times.tobytes())
        return True

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], list[np.ndarray], list[np.ndarray]]:
        """For each text: (tokens on both sides, groups, links), digest, different links, and how often each occurs."""
        if len(self.numbers) > REMEMBERED_PARTS:
            self.forget()
        split = [BETWEEN_PARTS.split(text) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.numbers))
        for at in range(0, len(new), PARTS_TOGETHER):
            self.add(new[at:at + PARTS_TOGETHER])
        numbers = [list(map(self.numbers.__getitem__, parts)) for parts in split]
        # The arrays must not be viewed any more when the next parts are added.
        counts, link_ends = np.array(self.counts).reshape(-1, 4), np.array(self.link_ends)
        sums = np.zeros((len(texts), 4), np.int64)
        for row, parts in enumerate(numbers):
            own = counts[parts]
            if parts and (own[:, 0] >= 0).all():
                sums[row] = own.sum(axis=0)
            else:
                numbers[row] = []
        digests = [sha256(";".join(map(self.groups.__getitem__, parts)).encode()).hexdigest() if parts else ""
                   for parts in numbers]
        owners = np.repeat(np.arange(len(texts)), [len(parts) for parts in numbers])
        flat = np.fromiter(chain.from_iterable(numbers), np.int64, len(owners))
        owners, flat, uses = merged(owners, flat, np.ones(len(flat), np.int64), 32)
        sizes = link_ends[flat + 1] - link_ends[flat]
        places = np.arange(sizes.sum()) + np.repeat(link_ends[flat] - (np.cumsum(sizes) - sizes), sizes)
        owners, pairs, times = merged(np.repeat(owners, sizes), np.array(self.links)[places],
                                      np.array(self.times)[places] * np.repeat(uses, sizes), 2 * SECOND_BITS)
        bounds = np.searchsorted(owners, np.arange(1, len(texts)))
        return sums, digests, np.split(pairs, bounds), np.split(times, bounds)


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: bytes) -> DataFrame:
    """Rows (row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) of all documents.

    ``row`` numbers the rows of the result, and means nothing else; it lasts if the result is stored.
    """
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def lists(arrays: list[np.ndarray]) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum([len(values) for values in arrays])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))

    def aligned(batches):
        parts = AlignedParts(byte_tokenizer(byte_vocabulary), piece_tokenizer(piece_vocabulary))
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column("text")
            for first, last in row_blocks(text_bytes(texts)[1], TOGETHER):
                sums, digests, pairs, times = parts.align(texts.slice(first, last - first).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + last - first)), batch.column("doc_id").slice(first, last - first),
                     *map(pa.array, sums.T.copy()), pa.array(digests, pa.string()), lists(pairs), lists(times)], names)
                number += last - first

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "pairs array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Rows (pair, documents, best): how many documents hold a link, and whether its first id has no more frequent one."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("documents")), "link_counts")
    first_id = F.shiftright("pair", SECOND_BITS)
    most = counts.groupBy(first_id.alias("first_id")).agg(F.max("documents").alias("most"))
    return counts.join(most, first_id == F.col("first_id")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def count_links(aligned: DataFrame) -> DataFrame:
    """Rows of a stored alignment with ``n_best`` and ``count_sum`` in place of their links."""
    counts = stored(link_counts(aligned), "link_counts")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").drop("row").withColumns(
        {name: F.coalesce(name, F.lit(0).cast("long")) for name in ("n_best", "count_sum")})


def align_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align ``docs``; the folder of vocabularies defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
        byte_vocabulary = file.read()
    with open(os.path.join(folder, PIECE_VOCABULARY), "rb") as file:
        piece_vocabulary = file.read()
    return count_links(stored(align_documents(docs, byte_vocabulary, piece_vocabulary), "alignment"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_corpus(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
