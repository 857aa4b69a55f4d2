"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text becomes a vector of its byte trigrams (hashed to ``BUCKETS`` columns, square
root of the share, weighted by rarity), projected on the leading singular vectors of
a bounded sample of labelled texts.  The labelled vectors are broadcast; every
document's cosine with each of them is computed in blocks, and the labels of its
nearest ones are averaged with weights that rise with similarity.

Defined results: a null, empty or very short text has no trigram and gets the mean
label, as does every document when nothing is labelled (then 0.5).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import bounded_sample, filter_batches, key_remainder, read_corpus, row_blocks, text_bytes

BUCKETS = 8192
DIMENSIONS = 64
NEIGHBOURS = 9
#: Power that a cosine is raised to before it weighs a neighbour's label.
SHARPNESS = 8
#: Labelled documents that can vote at most; also bounds what is broadcast.
MAX_LABELLED = 4096
GOOD_FROM = 0.3


def repeated_words(text: np.ndarray, codes: np.ndarray) -> int:
    """Words that equal the word before in length and first three bytes."""
    gaps = np.flatnonzero(text <= 32)
    if len(gaps) < 2:
        return 0
    starts = np.concatenate([[0], gaps[gaps < len(codes) - 1] + 1])
    sizes = np.diff(starts)
    return int(((sizes[1:] == sizes[:-1]) & (codes[starts[1:-1]] == codes[starts[:-2]]) & (sizes[1:] > 1)).sum())


def text_features(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Square roots of each row's trigram shares, one row per text.

    The last column stands for immediate word repetitions, which trigrams miss; a
    repetition weighs as much as the trigrams of a word.
    """
    rows = len(offsets) - 1
    counts = np.zeros((rows, buckets + 1), np.float32)
    if len(data) >= 3:
        codes = data[:-2].astype(np.uint32)
        codes <<= 8
        codes |= data[1:-1]
        codes <<= 8
        codes |= data[2:]
        codes *= np.uint32(2654435761)
        codes >>= np.uint32(32 - int(buckets).bit_length() + 1)
        for row in range(rows):
            start, end = offsets[row], offsets[row + 1]
            if end - start >= 3:
                own = codes[start:end - 2]
                counts[row, :-1] = np.bincount(own, minlength=buckets)
                counts[row, -1] = 5 * repeated_words(data[start:end], own)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Projection into the latent space, and the labelled vectors that vote there."""

    projection: np.ndarray
    labelled: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def scores(self, shares: np.ndarray) -> np.ndarray:
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        result = np.full(len(shares), prior)
        known = np.flatnonzero(shares.any(axis=1))
        if not len(self.labels) or not len(known):
            return result
        cosines = unit_rows(shares[known] @ self.projection) @ self.labelled.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64) ** SHARPNESS
        result[known] = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.clip(result, 0, 1)


class FeatureRows:
    """Features of texts, kept as their places and values that are not zero.

    Whole rows take 32 kB each, so a few hundred are unpacked at a time.
    """

    def __init__(self, rows: list[tuple[bytes, bytes]]):
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)

    def blocks(self, size: int = 256):
        for first in range(0, len(self.rows), size):
            part = self.rows[first:first + size]
            block = np.zeros((len(part), BUCKETS + 1), np.float32)
            for row, (places, values) in enumerate(part):
                block[row, np.frombuffer(places, "<u2")] = np.frombuffer(values, "<f4")
            yield block


def packed(features: np.ndarray) -> tuple[bytes, bytes]:
    """Places and values of a row's features that are not zero."""
    return np.flatnonzero(features).astype("<u2").tobytes(), features[features != 0].astype("<f4").tobytes()


def fit_quality_model(features: FeatureRows, labels: np.ndarray, dimensions: int = DIMENSIONS) -> QualityModel:
    """Weight trigrams by rarity and find the leading right singular vectors."""
    known = [row for row, (places, _) in enumerate(features.rows) if places]
    features, labels = FeatureRows([features.rows[row] for row in known]), np.asarray(labels, np.float64)[known]
    if not len(labels):
        return QualityModel(np.zeros((BUCKETS + 1, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    holders = sum((block > 0).sum(axis=0) for block in features.blocks())
    rarity = np.log1p(len(features) / (1 + holders)).astype(np.float32)
    # Subspace iteration from a random start: few passes, no square matrix of texts.
    width = min(dimensions, len(features), BUCKETS + 1)
    basis = np.random.default_rng(3).normal(size=(BUCKETS + 1, width)).astype(np.float32)
    for _ in range(6):
        image = np.zeros_like(basis)
        for block in features.blocks():
            weighted = unit_rows(block * rarity)
            image += weighted.T @ (weighted @ basis)
        basis = np.linalg.qr(image)[0]
    projection = (rarity[:, None] * basis).astype(np.float32)
    labelled = np.concatenate([unit_rows(block @ projection) for block in features.blocks()])
    return QualityModel(projection, labelled.astype(np.float32), labels)


def packed_features(batches):
    """Batches with each text's features in place of it: the columns that are not zero, and their values."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        places, values = [], []
        for row in range(len(batch)):
            part = offsets[row:row + 2]
            for column, found in zip((places, values), packed(text_features(data[part[0]:part[1]], part - part[0])[0])):
                column.append(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places, pa.binary()), pa.array(values, pa.binary()),
             *(batch.column(name) for name in ("quality", "draw", "text_hash"))],
            ["places", "shares", "quality", "draw", "text_hash"])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int) -> tuple[FeatureRows, np.ndarray]:
    """Features and quality of at most ``max_labelled`` texts, drawn repeatably by key.

    The texts stay in the tasks; what is collected has a bounded size, however long they are.
    """
    draw = F.xxhash64("doc_id")
    chosen = bounded_sample(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL"), draw, max_labelled)
    chosen = chosen.select("doc_id", F.col("quality").cast("double").alias("quality"), draw.alias("draw"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = (texts.join(F.broadcast(chosen), "doc_id").select("text", "quality", "draw", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(packed_features, "places binary, shares binary, quality double, draw long, text_hash long")
            .orderBy("draw", "text_hash", "quality").limit(max_labelled).collect())
    return (FeatureRows([(bytes(found.places), bytes(found.shares)) for found in rows]),
            np.array([found.quality for found in rows]))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Score of each text of an Arrow column."""
    data, offsets = text_bytes(texts)
    scores = [np.zeros(0)]
    for start, end in row_blocks(offsets, 1 << 20):
        for first in range(start, end, 256):
            part = offsets[first:min(first + 256, end) + 1]
            scores.append(model.scores(text_features(data[part[0]:part[-1]], part - part[0])))
    return np.concatenate(scores)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Columns of ``docs`` but its text, with ``score`` from whole texts."""
    kept = [name for name in docs.columns if name not in ("text", "score")]
    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(score_texts(batch.column("text"), model), pa.float64())],
                [*kept, "score"])

    return docs.select(*kept, "text").mapInArrow(score, f"{fields}, score double")


def keep_good_texts(docs: DataFrame, model: QualityModel, good_from: float = GOOD_FROM) -> DataFrame:
    """Rows whose text scores at least ``good_from``."""
    return filter_batches(docs, lambda texts: score_texts(texts, model) >= good_from)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the keys is held out of the labels learned."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    held_out = F.coalesce(key_remainder("doc_id", 5) == 0, F.lit(False))
    model = fit_quality_model(*labelled_sample(docs, labels.where(~held_out), MAX_LABELLED))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
