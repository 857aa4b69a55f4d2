"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 in windows of ``WINDOW`` bytes.  One recurrent layer runs
over each window from the left and one from the right; their states label every
byte with language probabilities, and a document's probabilities are the mean over
all its bytes.  The network is trained in NumPy by backpropagation through time on
a bounded sample of labelled documents.

Defined results: a text that is null or has no letter gets ``und`` with score 0.
With no labelled text at all, every document gets ``und``.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import filter_batches, key_remainder, read_corpus, row_blocks, text_bytes

UNDETERMINED = "und"
WINDOW = 128
HIDDEN = 8
#: Labelled documents the network is trained on at most.
MAX_TRAINING_DOCUMENTS = 3000
#: Bytes of one training document that reach the trainer at most, from a random place.
TRAINING_PIECE = 4096
#: Score below which a text's language counts as unclear.
MIN_SCORE = 0.5
LETTER = re.compile(r"[^\W\d_]")


GATES = ("reset", "update", "candidate")


def new_network(languages: int, hidden: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    net = {"out_bias": np.zeros((languages, 1))}
    for side in ("left", "right"):
        for gate in GATES:
            net[f"{side}_{gate}_bytes"] = rng.normal(0, 0.5, (256, hidden))
            net[f"{side}_{gate}_state"] = rng.normal(0, hidden ** -0.5, (hidden, hidden))
        net[f"{side}_out"] = rng.normal(0, hidden ** -0.5, (languages, hidden))
    return {name: value.astype(np.float32) for name, value in net.items()}


def squash(x: np.ndarray) -> np.ndarray:
    """``x / (1 + |x|)`` in place: the shape of tanh at a fraction of its cost."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


def run_side(net: dict, side: str, steps: np.ndarray, tape: list | None = None):
    """States (batch, hidden) of one direction for ``steps`` (time, batch), in reading order.

    ``tape`` collects what the backward pass needs.
    """
    tables = [net[f"{side}_{gate}_bytes"] for gate in GATES]
    weights = [net[f"{side}_{gate}_state"] for gate in GATES]
    state = np.zeros((steps.shape[1], weights[0].shape[0]), np.float32)
    for column in steps:
        reset, update, candidate = (table.take(column, axis=0, mode="clip") for table in tables)
        for gate, weight in ((reset, weights[0]), (update, weights[1])):
            gate += state @ weight
            squash(gate)
            gate *= 0.5
            gate += 0.5
        carried = state @ weights[2]
        candidate += carried * reset
        squash(candidate)
        if tape is not None:
            tape.append((column, state, carried, reset, update, candidate))
        state = state - candidate
        state *= update
        state += candidate
        yield state


def softmax(scores: np.ndarray) -> np.ndarray:
    """Softmax over the second last axis, in place."""
    scores -= scores.max(axis=-2, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-2, keepdims=True)
    return scores


def position_probabilities(net: dict, steps: np.ndarray, tapes: dict | None = None) -> np.ndarray:
    """Language probabilities (time, language, batch) of every byte of ``steps``."""
    steps = steps.astype(np.intp)
    scores = np.empty((len(steps), len(net["out_bias"]), steps.shape[1]), np.float32)
    left, right = (tapes["left"], tapes["right"]) if tapes is not None else (None, None)
    for t, state in enumerate(run_side(net, "left", steps, left)):
        np.matmul(net["left_out"], state.T, out=scores[t])
    for t, state in enumerate(run_side(net, "right", steps[::-1], right), 1):
        scores[-t] += net["right_out"] @ state.T
    scores += net["out_bias"]
    return softmax(scores)


def gradients(net: dict, steps: np.ndarray, weights: np.ndarray, languages: np.ndarray) -> dict:
    """Backpropagation through time of the weighted cross-entropy of every position."""
    tapes = {"left": [], "right": []}
    error = position_probabilities(net, steps, tapes)
    error[:, languages, np.arange(steps.shape[1])] -= 1
    error *= weights[:, None, :]
    grads = {name: np.zeros_like(value) for name, value in net.items()}
    grads["out_bias"][:, 0] = error.sum(axis=(0, 2))
    for side, tape in tapes.items():
        errors = error if side == "left" else error[::-1]
        back = np.zeros_like(tape[0][1])
        seen = {gate: [] for gate in GATES}
        for t in range(len(tape) - 1, -1, -1):
            _, before, carried, reset, update, candidate = tape[t]
            state = candidate + update * (before - candidate)
            grads[f"{side}_out"] += errors[t] @ state
            back = back + errors[t].T @ net[f"{side}_out"]
            # The slope of x / (1 + |x|) is (1 - |value|)^2; gates are half of it.
            into = {"candidate": back * (1 - update) * (1 - np.abs(candidate)) ** 2}
            into["update"] = back * (before - candidate) * (1 - np.abs(2 * update - 1)) ** 2 / 2
            into["reset"] = into["candidate"] * carried * (1 - np.abs(2 * reset - 1)) ** 2 / 2
            back = back * update
            for gate in GATES:
                seen[gate].append(into[gate])
                through = into[gate] * reset if gate == "candidate" else into[gate]
                grads[f"{side}_{gate}_state"] += before.T @ through
                back += through @ net[f"{side}_{gate}_state"].T
        columns = np.concatenate([entry[0] for entry in tape[::-1]])
        order = np.argsort(columns, kind="stable")
        values, starts = np.unique(columns[order], return_index=True)
        for gate in GATES:
            grads[f"{side}_{gate}_bytes"][values] = np.add.reduceat(np.concatenate(seen[gate])[order], starts)
    return grads


def train(texts: list[bytes], languages: np.ndarray, n_languages: int, *, hidden: int = HIDDEN,
          rounds: int = 300, batch: int = 192, length: int = 64, seed: int = 7) -> dict:
    """Fit the network on random windows, each language drawn equally often (Adam)."""
    rng = np.random.default_rng(seed)
    net = new_network(n_languages, hidden, rng)
    first = {name: np.zeros_like(value) for name, value in net.items()}
    second = {name: np.zeros_like(value) for name, value in net.items()}
    members = [np.flatnonzero(languages == k) for k in range(n_languages)]
    for step in range(1, rounds + 1):
        chosen = np.array([rng.choice(members[k]) for k in rng.integers(n_languages, size=batch)])
        steps = np.full((length, batch), 32, np.uint8)
        weights = np.zeros((length, batch), np.float32)
        for column, row in enumerate(chosen):
            text = texts[row]
            start = int(rng.integers(max(1, len(text) - length + 1)))
            piece = np.frombuffer(text[start:start + length], np.uint8)
            steps[:len(piece), column] = piece
            weights[:len(piece), column] = 1
        grads = gradients(net, steps, weights / weights.sum(), languages[chosen])
        rate = 0.02 * min(1.0, 2 * (1 - step / (rounds + 1)))
        for name, grad in grads.items():
            first[name] += 0.1 * (grad - first[name])
            second[name] += 0.01 * (grad ** 2 - second[name])
            net[name] -= rate * (first[name] / (1 - 0.9 ** step)) / (
                np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
    return net


def document_probabilities(net: dict, data: np.ndarray, offsets: np.ndarray,
                           window: int = WINDOW, batch: int = 2048) -> np.ndarray:
    """Mean language probabilities over all bytes of each row (zeros for an empty row)."""
    lengths = np.diff(offsets)
    windows = -(-lengths // window)
    owner = np.repeat(np.arange(len(lengths)), windows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = offsets[owner] + number * window
    sizes = np.minimum(window, offsets[owner + 1] - starts)
    # Windows of like size share a batch, so little of it is padding.
    order = np.argsort(-sizes, kind="stable")
    totals = np.zeros((len(lengths), len(net["out_bias"])))
    for at in range(0, len(order), batch):
        rows = order[at:at + batch]
        size = int(sizes[rows[0]])
        places = np.arange(size)[:, None]
        inside = places < sizes[rows]
        steps = np.where(inside, data[np.minimum(starts[rows] + places, len(data) - 1)], 32)
        found = position_probabilities(net, steps)
        if not inside.all():
            found *= inside[:, None, :]
        np.add.at(totals, owner[rows], found.sum(axis=0).T)
    return totals / np.maximum(lengths, 1)[:, None]


def language_places(counts: dict[str, int], most: int) -> dict[str, int]:
    """How many of ``most`` places each language gets: equal parts, and what small ones leave goes to the others."""
    places, left = {}, most
    for done, (lang, count) in enumerate(sorted(counts.items(), key=lambda item: (item[1], item[0]))):
        places[lang] = min(count, max(1, left // (len(counts) - done)))
        left -= places[lang]
    return places


def training_sample(labelled: DataFrame, max_documents: int) -> tuple[list[bytes], list[str]]:
    """A bounded, repeatable sample of (text, lang), every row of a language equally likely.

    Copies of a text under other ids are drawn on their own.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    draw, scale = F.xxhash64("doc_id", "text"), 1 << 40
    # A little less than the places, so that chance seldom draws more rows than there are places.
    shares = {lang: scale if places == counts[lang] else int(scale * 0.95 * places / counts[lang])
              for lang, places in language_places(counts, max_documents).items()}
    share = F.create_map(*[F.lit(value) for item in shares.items() for value in item])[F.col("lang")]
    room = F.greatest(F.char_length("text") - TRAINING_PIECE, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod(draw, room) + 1).cast("int"), F.lit(TRAINING_PIECE))
    rows = labelled.where(F.pmod(draw, F.lit(scale)) < share).limit(max(max_documents, len(counts)))
    rows = rows.select("lang", piece.alias("text")).where(F.col("text").rlike(r"\p{L}")).collect()
    return [row.text.encode() for row in rows], [row.lang for row in rows]


def fit_language_model(labelled: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS,
                       **options) -> tuple[dict, list[str]]:
    """Train on the ``doc_id``, ``text`` and ``lang`` columns of ``labelled``; returns network and languages."""
    texts, langs = training_sample(labelled, max_documents)
    names = sorted(set(langs))
    if not names:
        return {}, []
    index = np.array([names.index(lang) for lang in langs])
    return train(texts, index, len(names), **options), names


def label_texts(texts: pa.Array, net: dict, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text of an Arrow column."""
    names, scores = [], []
    if languages:
        data, offsets = text_bytes(texts)
        for first, last in row_blocks(offsets, 1 << 22):
            part = offsets[first:last + 1]
            means = document_probabilities(net, data[part[0]:part[-1]], part - part[0])
            names += [languages[k] for k in means.argmax(axis=1)]
            scores += means.max(axis=1).tolist()
    for row, text in enumerate(texts):
        if not languages or not text.is_valid or not LETTER.search(text.as_py()):
            names[row:row + 1], scores[row:row + 1] = [UNDETERMINED], [0.0]
    return names, np.clip(scores, 0, 1)


def predict_language(docs: DataFrame, net: dict, languages: list[str]) -> DataFrame:
    """Columns of ``docs`` but its text, with ``lang_pred`` and ``score`` from whole texts."""
    kept = [name for name in docs.columns if name not in ("text", "lang_pred", "score")]
    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept)

    def label(batches):
        for batch in batches:
            names, scores = label_texts(batch.column("text"), net, languages)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*kept, "lang_pred", "score"])

    return docs.select(*kept, "text").mapInArrow(label, f"{fields}, lang_pred string, score double")


def keep_clear_language(docs: DataFrame, net: dict, languages: list[str], min_score: float = MIN_SCORE) -> DataFrame:
    """Rows whose text is in one of ``languages`` with at least ``min_score``."""
    def clear(texts):
        names, scores = label_texts(texts, net, languages)
        return [name != UNDETERMINED and score >= min_score for name, score in zip(names, scores)]

    return filter_batches(docs, clear)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of the keys is held out of training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.coalesce(key_remainder("doc_id", 3) == 1, F.lit(False))
    net, languages = fit_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), net, languages)
