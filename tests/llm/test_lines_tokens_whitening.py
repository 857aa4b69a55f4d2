"""Line dedup, token alignment and whitening against plain versions of the same."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from roomsense.llm import line_dedup, token_alignment, whitening

DOCS = "doc_id long, text string"
LONG = "A line that many of the made-up documents of this test hold, No. "


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_docs(spark, folder, rows, schema=DOCS) -> str:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def plain_line_report(rows):
    """Every line is looked up in all documents."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    found = []
    for doc_id, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            among = holders[key(line)]
            known = [holder for holder in among if holder is not None]
            if len(key(line)) < 40 or len(among) < 5 or doc_id == max(known):
                kept.append(line)
        found.append((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return sorted(found, key=repr)


def odd_texts():
    rng = random.Random(1)
    lines = [LONG + str(n) for n in range(8)] + ["short", "", "Ünï " * 12, "x" * 40, "x" * 39]
    texts = ["\n".join(rng.choice([str.upper, str.lower, str])(rng.choice(lines)) + rng.choice(["", " ", "\t", "\r"])
                       for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    long_text = "\n".join(LONG + str(n % 70 if n % 7 else n) for n in range(3000))
    return [*enumerate(texts), (100, None), (101, ""), (102, "\n\n"), (103, long_text), (104, long_text),
            (None, texts[0]), (None, texts[1]), (None, None), (3, texts[3]), (3, texts[4])]


def test_common_lines_stay_in_the_last_document(spark, tmp_path):
    rows = odd_texts()
    found = line_dedup.line_report(spark, write_docs(spark, tmp_path, rows))
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_line_report(rows)


def test_line_report_equals_its_sql(spark, small_dir):
    tables = duckdb.connect()
    tables.sql(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    expected = tables.sql(line_dedup.LINE_REPORT_SQL).fetchall()
    assert sorted(map(tuple, line_dedup.line_report(spark, small_dir).collect())) == sorted(expected)
    assert sum(row[2] for row in expected) > 0


def test_texts_without_common_lines_keep_their_columns(spark):
    rows = [(n, f"own {n}\n{LONG}\nend", n, "w", None) for n in range(6)]
    docs = spark.createDataFrame(rows, DOCS + ", position int, words string, kept int")
    found = {row.doc_id: row for row in line_dedup.without_common_lines(docs).collect()}
    assert found[5].text == rows[5][1] and found[2].text == "own 2\nend"
    assert found[2].position == 2 and found[2].words == "w" and found[2].kept is None
    assert line_dedup.without_common_lines(docs.limit(0)).collect() == []


def test_bitmaps_list_only_words_that_lose_lines(spark):
    text = "\n".join([LONG if n in (3, 130) else f"own line {n}" for n in range(200)])
    docs = spark.createDataFrame([(n, text) for n in range(5)], DOCS)
    found = {row.doc_id: row for row in line_dedup.keep_bitmaps(docs).collect()}
    assert set(found) == {0, 1, 2, 3} and found[0].n_dropped == 2
    assert [(word, bits) for word, bits in found[0].kept] == [(0, ~(1 << 3)), (2, ~(1 << 2))]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/{token_alignment.BYTE_VOCABULARY}", encoding="utf-8") as file:
        first = token_alignment.byte_tokenizer(file.read())
    with open(f"{folder}/{token_alignment.PIECE_VOCABULARY}", "rb") as file:
        return first, token_alignment.piece_tokenizer(file.read())


def plain_alignment(text, first, second):
    """Tokens on both sides, groups, digest and links, from sets of ends of the whole text."""
    if not text:
        return (0, 0, 0, 0), "", {}
    whole, ids, ends = b" " + text.encode(), [], []
    for encode, entries in (first, second):
        ids.append(encode([text])[0])
        if b"".join(entries[number] for number in ids[-1]) != whole:
            return (0, 0, 0, 0), "", {}
        ends.append(np.cumsum([len(entries[number]) for number in ids[-1]]))
    cuts = sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
    groups = [([], []) for _ in cuts]
    for side in (0, 1):
        for number, end in zip(ids[side], ends[side]):
            groups[int(np.searchsorted(cuts, end))][side].append(number)
    links = Counter((a, b) for left, right in groups for a in left for b in right)
    digest = sha(";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups))
    return (len(ids[0]), len(ids[1]), len(cuts), links.total()), digest, dict(links)


ODD_TEXTS = ["", None, " ", "  a  b ", "\n\n x\t\ty", "a" * 5000, " " * 3000, "<s> </s> <|endoftext|> <0x41>", "▁ x▁y",
             "é ́ ﬁ ½ 你好 世界 \U0001f600\U0001f468‍\U0001f469", "a\x1c b\x85 c\xa0 d　e", "'S don't  'll", "\x00 a",
             "10 000,5 %", "ab\r\n cd"]


def test_alignment_equals_sets_of_ends(tokenizers):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice("      ab é'\n\t.,1世😀́▁ſ") for _ in range(rng.randrange(1, 60)))
                         for _ in range(400)]
    parts = token_alignment.AlignedParts(*tokenizers)
    for at in range(0, len(texts), 50):
        found = zip(texts[at:at + 50], *parts.align(texts[at:at + 50]))
        for text, sums, digest, pairs, times in found:
            links = {(pair >> 20, pair & (1 << 20) - 1): count for pair, count in zip(pairs.tolist(), times.tolist())}
            assert (tuple(sums.tolist()), digest, links) == plain_alignment(text, *tokenizers), text


def test_shared_cuts_are_all_common_ends():
    rng = np.random.default_rng(3)
    for size in (2, 5, 50, 3000):
        for share in (0.05, 0.5, 0.95):
            first, second = (np.append(np.flatnonzero(rng.random(size) < share) + 1, size + 1) for _ in "ab")
            found = token_alignment.shared_cuts(first, second, np.array([size + 1]))
            assert found.tolist() == np.intersect1d(first, second).tolist()


def test_link_counts_cover_the_corpus(spark, tmp_path, tokenizers):
    texts = [*ODD_TEXTS, "the cat and the dog", "The cat, the dog", "the cat and the dog", "doghouse cats"] * 2
    rows = [(number if number % 9 else None, text, 7, 8) for number, text in enumerate(texts)]
    found = token_alignment.document_alignment(
        spark, write_docs(spark, tmp_path, rows, DOCS + ", pairs int, row int")).collect()
    plain = [plain_alignment(text, *tokenizers) for text in texts]
    counts = Counter(pair for _, _, links in plain for pair in links)
    best = {}
    for (first, _), count in counts.items():
        best[first] = max(best.get(first, 0), count)
    expected = [(row[0], *sums, sum(n for pair, n in links.items() if counts[pair] == best[pair[0]]),
                 sum(n * counts[pair] for pair, n in links.items()), digest)
                for row, (sums, digest, links) in zip(rows, plain)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_alignment_of_an_empty_table(spark, tmp_path, tokenizers):
    found = token_alignment.document_alignment(spark, write_docs(spark, tmp_path, []))
    assert found.collect() == []


def write_vectors(spark, folder, rows) -> str:
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, place int, part string") \
        .write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitening_equals_eigenvectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 40)) * np.linspace(1, 0.1, 40)).astype(np.float32)
    rows = [(n, vector.tolist(), 1, "x") for n, vector in enumerate(good)] + [(0, good[0].tolist(), 1, "x")]
    rows += [(900, None, 1, "x"), (901, [], 1, "x"), (902, [None] * 40, 1, "x"), (903, [math.nan] * 40, 1, "x"),
             (904, [math.inf] * 40, 1, "x"), (905, [3e38] * 40, 1, "x"), (906, [0.5] * 39, 1, "x")]
    found = whitening.whitened_embeddings(spark, write_vectors(spark, tmp_path, rows)).collect()
    grid = np.floor(64 * np.vstack([good, good[:1]]).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(grid), grid.sum(axis=0)
    centred = (n * grid - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :32] / np.sqrt(variances[::-1][:32])
    deviation = ((n * grid - sums) ** 2).sum(axis=1)
    assert len(found) == 32 * n and {row.n for row in found} == {n}
    assert max(row.identity_error for row in found) < 1e-9
    values = {(row.vec_id, row.component): row for row in found}
    sign = [np.sign(values[1, component + 1].whitened * expected[1, component]) for component in range(32)]
    for number in range(300):
        for component in range(32):
            row = values[number, component + 1]
            assert row.deviation == deviation[number]
            assert row.whitened == pytest.approx(sign[component] * expected[number, component], abs=1e-8)
            assert row.explained == pytest.approx(variances[::-1][component] / variances.sum(), rel=1e-9)


def test_directions_without_variance_have_no_component(spark, tmp_path):
    rng = np.random.default_rng(5)
    base = rng.integers(-50, 50, size=(60, 3)) / 64
    rows = [(n, [a, b, c, a, 0.5], 1, "x") for n, (a, b, c) in enumerate(base.tolist())]
    found = whitening.whitened_embeddings(spark, write_vectors(spark, tmp_path, rows)).collect()
    assert {row.component for row in found} == {1, 2, 3} and found[0].identity_error < 1e-6


@pytest.mark.parametrize("rows", [[], [(1, None, 1, "x")], [(n, [0.5, 1.0], 1, "x") for n in range(3)]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert whitening.whitened_embeddings(spark, write_vectors(spark, tmp_path, rows)).collect() == []


def test_deviations_are_exact_beyond_64_bits():
    model = whitening.Whitening(10**12, [10**18 + 1, 3])
    grid = np.array([[1_000_064, 5]])
    assert model.squared_deviations(grid) == [(10**12 * 1_000_064 - 10**18 - 1) ** 2 + (5 * 10**12 - 3) ** 2]
