"""Near-duplicate texts by SimHash fingerprints, linked with BK-trees.

A fingerprint bit is the majority of that bit over the XXH64 hashes of a text's word
shingles.  Equal fingerprints are merged first.  Fingerprints that differ in at most
``radius`` bits agree in at least two of ``radius + 2`` blocks of bits, so the members
of every pair of block values form one shard, and every link lies within a shard.  Each
shard's BK-tree (children keyed by their distance to the parent) is searched along the
edges that the triangle inequality leaves open.  Shards of many members are cut into
several trees, and each tree is sent to every part of the shard's members, so no task
holds more than two parts.  Trees are sent through the shuffle and not from the driver,
since all fingerprints together have no size bound.

A shard yields links that connect its components, not all pairs.

Defined results: a null or empty text has the all-zero fingerprint and is linked like
any other; repeated rows keep their own row; a group of null ids has a null id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus, stored
from roomsense.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints in one tree at most.
TREE_SIZE = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the ASCII-lower-cased text's word shingles, repeats included."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in
                       zip(starts[:len(tokens) - width + 1].tolist(), ends[width - 1:].tolist())], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def simhash_of(text, words: int = SHINGLE_WORDS):
    """Column of the fingerprints of a text column, as signed 64-bit integers."""

    @F.pandas_udf("long")
    def simhash(texts):
        return texts.map(lambda text: fingerprint(text, words)).astype("uint64").astype("int64")

    return simhash(text)


class BKTree:
    """Fingerprints under a root, children keyed by their distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        place = len(self.values)
        self.values.append(value)
        self.children.append({})
        node = 0
        while node != place:
            node = self.children[node].setdefault((value ^ self.values[node]).bit_count(), place)

    def within(self, value: int, radius: int) -> list[int]:
        """Places of all values at most ``radius`` bits away."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)
        return found


def connecting_links(tree_part: list[int], other_part: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what the tree's members connect: within it, and to the other part."""
    members = tree_part + other_part
    parent = list(range(len(members)))

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    tree, links = BKTree(), []
    for place, value in enumerate(members):
        for near in tree.within(value, radius):
            a, b = root(near), root(place)
            if a != b:
                parent[b] = a
                links.append((members[near], value))
        if place < len(tree_part):
            tree.add(value)
    return links


def shard_keys(column: str, radius: int):
    """One key for each pair of bit blocks, with the blocks' values in place."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [((1 << int(high)) - (1 << int(low))) for low, high in zip(edges[:-1], edges[1:])]
    signed = [(first | second) - (1 << BITS if (first | second) >> (BITS - 1) else 0)
              for first, second in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(number).alias("blocks"), F.col(column).bitwiseAND(F.lit(mask)).alias("value"))
                     for number, mask in enumerate(signed)])


def fingerprint_links(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) connecting all distinct ``simhash`` values within ``radius`` bits."""
    keyed = prints.select("simhash", F.explode(shard_keys("simhash", radius)).alias("shard"))
    sizes = keyed.groupBy("shard").count().where("count > 1")
    parts = F.ceil(F.col("count") / tree_size)
    own = F.pmod(F.xxhash64("simhash"), parts)
    members = (keyed.join(sizes, "shard")
               .select("shard", "simhash", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
               .select("shard", "simhash", "own", F.least("own", "other").alias("tree"),
                       F.greatest("own", "other").alias("part")))
    group = ["shard", "tree", "part"]
    dealt = members.repartition(*group).sortWithinPartitions(*group, "own", "simhash")
    flat = dealt.select(F.xxhash64(*group).alias("unit"), (F.col("own") == F.col("tree")).alias("in_tree"), "simhash")

    def link(batches):
        unit, tree_part, other_part = None, [], []
        for batch in batches:
            found = []
            for key, in_tree, value in zip(*(column.to_pylist() for column in batch.columns)):
                if key != unit:
                    found += connecting_links(tree_part, other_part, radius)
                    unit, tree_part, other_part = key, [], []
                (tree_part if in_tree else other_part).append(value & (1 << BITS) - 1)
            yield found
        yield connecting_links(tree_part, other_part, radius)

    def as_batches(batches):
        for found in link(batches):
            ends = np.array(found, np.uint64).reshape(-1, 2).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return flat.mapInArrow(as_batches, "a long, b long")


def group_fingerprints(marked: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """For rows (doc_id, simhash): each simhash's ``first_id`` and its group's ``component_id``.

    ``root`` is a fingerprint of the group and tells groups apart, also where ids repeat or are null.
    """
    prints = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = connected_components(fingerprint_links(prints, radius)).toDF("simhash", "root")
    grouped = prints.join(groups, "simhash")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "root").select("simhash", "root", "component_id")
    return (prints.join(members, "simhash", "left")
            .select("simhash", "first_id", F.coalesce("root", "simhash").alias("root"),
                    F.coalesce("component_id", "first_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_corpus(spark, data_dir, "documents")
    marked = stored(docs.select("doc_id", simhash_of("text").alias("simhash")), "simhash")
    groups = group_fingerprints(marked)
    return marked.join(groups, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest ``doc_id``."""
    marked = stored(docs.select("doc_id", simhash_of("text", words).alias("simhash")), "simhash")
    groups = group_fingerprints(marked, radius)
    # Several fingerprints can share the smallest id when ids repeat; one of them stays.
    chosen = (groups.where(F.col("first_id").eqNullSafe(F.col("component_id")))
              .groupBy("root").agg(F.min(F.struct("simhash", "component_id")).alias("kept"))
              .select(F.col("kept.component_id").alias("kept_id"), F.col("kept.simhash").alias("kept_simhash")))
    rows = docs.select(F.struct("*").alias("row"), simhash_of("text", words).alias("simhash"))
    kept = rows.join(chosen, F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("simhash") == F.col("kept_simhash")))
    return kept.dropDuplicates(["kept_id", "kept_simhash"]).select("row.*")
