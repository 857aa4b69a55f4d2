"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Vectors are centred, scaled to length one and rotated at random; of each coordinate only
the sign is kept, packed into 64-bit words, with two correction scalars: the vector's length
and how well its signs stand for it.  Bit counts then estimate every inner product with an
error bound, and only candidates whose upper bound reaches the best lower bounds are compared
with the original vectors.

Queries and candidates meet block by block, so each task holds one block of both.

Defined results: vectors that are null, empty, zero or have null or non-finite components
take no part, nor do rows with a null id; vectors are compared with those of the same length
only; repeated rows count once; a query with no candidate has no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus, stored

NEAREST = 20
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
#: Bits that each coordinate of a query is rounded to.
QUERY_BITS = 6
#: Standard errors that the bounds allow.
BOUND = 3.0


def rotation(size: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    words = np.zeros((len(bits), -(-bits.shape[1] // 64) * 8), np.uint8)
    words[:, :-(-bits.shape[1] // 8)] = np.packbits(bits, axis=1)
    return words.view(np.uint64)


class OneBitCodes:
    """Packed codes and correction scalars of a block of vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.centre = vectors.mean(axis=0)
        self.rotation = rotation(vectors.shape[1])
        apart = (vectors - self.centre) @ self.rotation
        self.lengths = np.linalg.norm(apart, axis=1)
        units = apart / np.maximum(self.lengths, 1e-300)[:, None]
        self.words = packed(units > 0)
        # Cosine between a unit vector and its signs: near 0.8, never 0 but for the centre itself.
        self.fit = np.maximum(np.abs(units).sum(axis=1) / np.sqrt(vectors.shape[1]), 1e-6)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the query's inner product with each vector."""
        size = len(query)
        turned = query @ self.rotation
        lowest = turned.min()
        step = max((turned.max() - lowest) / (2 ** QUERY_BITS - 1), 1e-300)
        levels = np.rint((turned - lowest) / step).astype(np.int64)
        total = np.zeros(len(self.words))
        for bit in range(QUERY_BITS):
            plane = packed((levels >> bit & 1).astype(bool)[None])[0]
            total += np.bitwise_count(self.words & plane).sum(axis=1, dtype=np.int64) * (1 << bit)
        ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        with_signs = (2 * (lowest * ones + step * total) - turned.sum()) / np.sqrt(size)
        estimate = with_signs / self.fit
        spread = np.sqrt(np.maximum(1 - self.fit ** 2, 0)) / self.fit / np.sqrt(max(size - 1, 1))
        error = BOUND * np.linalg.norm(query) * spread + step / self.fit
        middle = self.lengths * estimate + self.centre @ query
        return middle - self.lengths * error, middle + self.lengths * error


def nearest_in_block(query_ids, queries, ids, vectors, nearest: int) -> list[tuple[int, int, int, float]]:
    """(query number, query id, candidate id, score) of each query's best candidates."""
    codes, found = OneBitCodes(vectors), []
    for number, (query_id, query) in enumerate(zip(query_ids, queries)):
        lower, upper = codes.bounds(query)
        other = ids != query_id
        lower[~other] = -np.inf
        keep = min(nearest, len(ids)) - 1
        reach = -np.partition(-lower, keep)[keep]
        chosen = np.flatnonzero((upper >= reach) & other)
        # Summed row by row, so that equal vectors get equal scores.
        scores = (vectors[chosen] * query).sum(axis=1)
        best = np.lexsort((ids[chosen], -scores))[:nearest]
        found += [(number, int(query_id), int(ids[chosen[at]]), float(scores[at])) for at in best]
    return found


def search(vectors: DataFrame, is_query, nearest: int = NEAREST) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``nearest`` found for each row where ``is_query``."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"))
              .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
              .distinct().withColumn("draw", F.xxhash64("vec_id", "embedding")))
    usable = stored(usable, "nearest")
    queries = usable.where(is_query)
    sizes = [max(1, -(-rows.count() // block)) for rows, block in ((queries, QUERY_BLOCK), (usable, CANDIDATE_BLOCK))]

    def dealt(rows: DataFrame, own: int, name: str, other: str) -> DataFrame:
        """Rows with a block of their own, sent to every block of the other side."""
        return (rows.withColumn(name, F.pmod("draw", F.lit(sizes[own])))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sizes[1 - own] - 1).cast("long"))))
                .select("query_block", "block", F.size("embedding").alias("length"), F.lit(own == 0).alias("is_query"),
                        "vec_id", "draw", "embedding"))

    met = dealt(queries, 0, "query_block", "block").union(dealt(usable, 1, "block", "query_block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asked, against = rows[rows.is_query], rows[~rows.is_query]
        found = []
        if len(asked) and len(against):
            found = nearest_in_block(asked.vec_id.to_numpy(), np.stack(asked.embedding.to_list()),
                                     against.vec_id.to_numpy(), np.stack(against.embedding.to_list()), nearest)
        result = pd.DataFrame(found, columns=["draw", "query_id", "vec_id", "score"])
        result["draw"] = asked.draw.to_numpy()[result.draw.to_numpy(np.int64)] if found else result.draw
        return result.astype({"draw": "int64", "query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = met.groupBy("query_block", "block", "length").applyInPandas(
        compare, "draw long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id", "draw").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, searched among all."""
    return search(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
