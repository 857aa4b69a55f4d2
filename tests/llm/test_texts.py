"""Duplicates, tokens, packing, fingerprints and vectors against plain versions of the same."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roomsense.llm import byte_bpe, components, fingerprints, nearest_vectors, packing, repeated_passages, simhash

DOCS = "doc_id long, text string"


def words(count: int, seed: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(count))


def connected(nodes, linked) -> dict:
    """Smallest member of each node's component, by repeated search."""
    roots = {}
    for node in sorted(nodes):
        reached = [node] if node not in roots else []
        while reached:
            at = reached.pop()
            if at not in roots:
                roots[at] = node
                reached += [other for other in nodes if other not in roots and linked(at, other)]
    return roots


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {row.node: row.root for row in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_follows_its_definition():
    def plain(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text))
        shingles = [" ".join(found[at:at + 4]) for at in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))

    for text in ["", " \n", "One", "Ä b\x0bC", "a b c d", "a  B\tc d\xa0e f", words(300, 1)]:
        assert simhash.fingerprint(text) == plain(text)
    assert simhash.fingerprint(None) == 0


def test_tree_search_finds_all():
    rng = random.Random(4)
    tree, values = simhash.BKTree(), [rng.getrandbits(10) for _ in range(300)]
    for value in values:
        tree.add(value)
    for value in range(0, 1024, 7):
        assert sorted(tree.within(value, 3)) == [k for k, v in enumerate(values) if (v ^ value).bit_count() <= 3]


@pytest.mark.parametrize("tree_size", [2048, 5])
def test_links_connect_all_near_fingerprints(spark, tree_size):
    rng = random.Random(6)
    values = {0, -1} | {rng.getrandbits(64) - (1 << 63) for _ in range(40)}
    for value in list(values)[:15]:
        for _ in range(8):
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(63)
            values.add(value)
    prints = spark.createDataFrame([(value,) for value in values], "simhash long")
    links = simhash.fingerprint_links(prints, 4, tree_size)
    found = {row.node: row.root for row in components.connected_components(links).collect()}
    mask = (1 << 64) - 1
    assert {v: found.get(v, v) for v in values} == connected(values, lambda a, b: ((a ^ b) & mask).bit_count() <= 4)


def test_one_row_of_each_group_stays(spark):
    base = words(400, 2)
    rows = [(5, base), (3, base + " x"), (3, base + " x"), (8, "other words here now"), (9, None), (10, ""), (None, base)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS simhash", "2 AS component_id", "3 AS row")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.simhash) for row in kept.collect()) == [(3, 1), (8, 1), (9, 1)]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_groups_with_null_or_repeated_ids_keep_a_row_each(spark):
    texts = [words(200, seed) for seed in range(30, 35)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (5, texts[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(row.text for row in kept) == sorted(texts)


def test_repeated_passages_equal_brute_force(spark):
    shared, periodic, size = words(30, 3), "ab " * 40, 50
    texts = [words(60, 10), words(20, 11) + shared + words(9, 12), shared + words(30, 13), periodic, None, "", "short",
             "é" * 60, words(25, 14) + shared[7:90] + "é" + shared[9:], words(60, 10), "x" * size, words(40, 15)]
    rows = [(k, text) for k, text in enumerate(texts)] + [(3, periodic), (3, "another text with a repeated id " * 3)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'kept' AS runs", "1 AS text_hash")
    cut = repeated_passages.remove_repeated_passages(docs, size)
    assert cut.columns == docs.columns
    encoded = [(text or "").encode() for _, text in rows]
    counts = Counter(text[at:at + size] for text in encoded for at in range(len(text) - size + 1))
    expected = []
    for (doc_id, text), value in zip(rows, encoded):
        gone = {place for at in range(len(value) - size + 1) if counts[value[at:at + size]] > 1
                for place in range(at, at + size)}
        left = bytes(byte for place, byte in enumerate(value) if place not in gone).decode(errors="ignore")
        expected.append((doc_id, left if text is not None else None, "kept"))
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.text, r.runs)) for r in cut.collect())
    assert repeated_passages.remove_repeated_passages(docs.limit(0), size).count() == 0


def test_repeated_passages_of_many_short_words(spark):
    rng = random.Random(20)

    def short(count):
        return ["".join(rng.choice("abcdefghé") for _ in range(4)) for _ in range(count)]

    long, fifty, unspaced = short(51), short(50), "".join(short(110))
    own = [" ".join(short(60)) for _ in range(8)]
    assert len(" ".join(long).encode()) < repeated_passages.THRESHOLD < len(unspaced)
    texts = [f"{own[0]} {' '.join(long)} {own[1]}", f"{own[2]}\n{'  '.join(long)}", f"{own[3]} {' '.join(fifty)} {own[4]}",
             f"{' '.join(fifty)} {own[5]}", f"{own[6]} {unspaced}", f"{unspaced} {own[7]}", None, "", " ".join(long[:50])]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    cut = {row.doc_id: row.text for row in repeated_passages.remove_repeated_passages(docs, words=50).collect()}
    assert cut == dict(enumerate(texts)) | {0: f"{own[0]}  {own[1]}", 1: f"{own[2]}\n", 4: f"{own[6]} ", 5: f" {own[7]}"}


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_packing_keeps_every_token(spark, tokenizer_dir):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, packing.VOCABULARY))
    tokenizer.encode_special_tokens = True
    texts = [words(n, n) for n in range(0, 300, 7)] + [None, "", "a\x1cb\x85c", "Don't <|endoftext|>", "A, b., C.\nd ,e E\u0301. \u0130, f,",
                                                              words(3, 1), words(3, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)
    found = packing.pack_documents(docs, tokenizer_dir, 128).collect()
    ids = {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for k, text in enumerate(texts)}
    pieces = {k: sorted((r.piece, r.start, r.length) for r in found if r.doc_id == k) for k in ids}
    assert pieces == {k: [(at // 128, at, min(128, len(v) - at)) for at in range(0, len(v), 128)] for k, v in ids.items()}
    bins = {}
    for row in found:
        bins.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for inside in bins.values():
        ends = [0, *np.cumsum([length for _, length in sorted(inside)]).tolist()]
        assert [offset for offset, _ in sorted(inside)] == ends[:-1] and ends[-1] <= 128
    assert len(bins) <= -(-sum(map(len, ids.values())) // 128) + 1
    assert packing.pack_documents(docs.limit(0), tokenizer_dir).count() == 0


def test_two_pieces_replace_a_smallest_one():
    counts = np.zeros(11, np.int64)
    counts[[7, 2, 1]] = 1, 1, 1
    assert packing.plan_bins(counts, 10) == [(1, [7, 2, 1])]
    counts[:] = 0
    counts[[6, 3, 2]] = 2, 1, 4
    assert packing.plan_bins(counts, 10) == [(2, [6, 2, 2]), (1, [3])]


def test_bpe_equals_tiktoken_and_allows_edits(tokenizer_dir):
    import tiktoken
    with open(os.path.join(tokenizer_dir, byte_bpe.RANKS), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encode, decode, rng = byte_bpe.text_encoder(ranks), byte_bpe.text_decoder(ranks), random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choice("aab cdeé ñ日\n\t\x1c\x85   'sll12.!?#- the ing ") for _ in range(rng.randint(0, 60)))
        ids = encode(text)
        assert ids.decode() == ",".join(map(str, theirs.encode_ordinary(text))) and decode(ids) == text.encode()
    coder = byte_bpe.PrefixCoder(ranks)
    for _ in range(300):
        text = "".join(rng.choice("abcdeinghtoréñ") for _ in range(rng.randint(0, 150))).encode()
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.randint(0, 4))
        changed, table = coder.edited(text, coder.table(text), start, end, rng.choice([b"", b"ing", b"x"]))
        assert table == coder.table(changed)
        assert coder.tokens(table) == [ranks[token] for token in coder.merged(changed)]


def test_fingerprints_are_sums_of_passages():
    a, b, c = "First one.", "Second one here!", "Third"
    whole = fingerprints.fingerprint(f"{a} {b}\n{c}")
    assert (whole == fingerprints.fingerprint(f"{c}\n{a} {b}")).all()
    assert (fingerprints.deleted(whole, b) == fingerprints.fingerprint(f"{a}\n{c}")).all()
    assert (fingerprints.inserted(fingerprints.fingerprint(a), f"{b}{c}") == whole).all()
    assert fingerprints.likeness(whole, whole) == 1 and (fingerprints.fingerprint("") == 0).all()


@pytest.mark.parametrize("ranges", [1, 5])
def test_fingerprints_see_the_next_document(spark, ranges):
    rows = [(k * 3 % 41, words(k, k)) for k in range(41)] + [(None, "no id"), (50, None), (4, "id again")]
    found = fingerprints.compare_with_next(spark.createDataFrame(rows, DOCS), ranges).collect()
    texts = sorted((-1 if doc_id is None else doc_id, text or "") for doc_id, text in rows)
    expected = []
    for (doc_id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    assert fingerprints.compare_with_next(spark.createDataFrame([], DOCS), ranges).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = {k: rng.normal(size=16).tolist() for k in range(300)}
    vectors[41] = vectors[40]
    odd = [(500, None), (520, [0.0] * 16), (540, [None] * 16), (560, [float("nan")] * 16), (580, []), (None, vectors[1]),
           (600, [1.0, 2.0]), (40, vectors[40])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = {}
    for row in nearest_vectors.search(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), np.float32).astype(float)
    hits = 0
    for query in range(0, 300, 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        best = [int(ids[at]) for at in np.lexsort((ids, -scores)) if ids[at] != query][:10]
        hits += len(set(best) & set(found[query]))
    assert sorted(found) == list(range(0, 300, 20)) and hits >= 0.9 * 150
    assert nearest_vectors.search(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0
