"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that its encoding can end
with: the one that is compatible with the last token of the prefix before it.  Two tokens
are compatible if merging the bytes of both gives them back.  The table of last tokens is
the encoding, and it allows exact appends and edits: only the prefixes from the edit on
change, and only until as many of them as the longest token has bytes agree with the old
table again.

Texts are first split by the vocabulary's pattern, each match encoded separately, and every
distinct word is encoded once per task.

Defined results: a null or empty text has no tokens and decodes to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomsense.llm.common import read_corpus

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the pattern's \s has it.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Coarser cuts at which SPLIT always cuts too: words with the space before them, and white space.
WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
SPACES = [chr(code) for code in range(0x3001) if re.match(rf"[{SPACE}]", chr(code))]
#: Words, pieces and token pairs that a task remembers at most, each.
REMEMBERED = 1_000_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token ranks from lines of base64 bytes and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class PrefixCoder:
    """Last tokens of all prefixes, for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import ahocorasick

        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.compatible: dict[tuple[bytes, bytes], bool] = {}
        self.edges: dict[tuple[bytes, bool], list[bytes]] = {}
        # Finds all tokens that end at each byte; its texts are strings, one character a byte.
        self.endings = ahocorasick.Automaton()
        for token in ranks:
            self.endings.add_word(token.decode("latin-1"), token)
        self.endings.make_automaton()

    def merged(self, text: bytes, below: int | None = None) -> list[bytes]:
        """Plain merging of a short text, lowest rank first, by ranks under ``below``."""
        below = len(self.ranks) + 1 if below is None else below
        parts = [text[at:at + 1] for at in range(len(text))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, below) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest >= below:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, last: bool) -> list[bytes]:
        """Tokens at the last (or first) bytes of ``token`` while it is merged, shortest first."""
        known = self.edges.get((token, last))
        if known is None:
            if len(token) == 1:
                known = [token]
            else:
                # The last merge joins two parts; a rank above its own would come too late.
                halves = self.merged(token, self.ranks[token])
                known = [*self.edge(halves[-last], last), token] if len(halves) == 2 else []
            self.edges[token, last] = known
        return known

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether ``token`` can come right after ``before`` (empty at the start).

        It can't if, at some time of the merging, the tokens on both sides of the
        boundary would merge with each other before either merges within its own token.
        """
        if len(self.compatible) > REMEMBERED:
            self.compatible.clear()
        never = len(self.ranks) + 1
        lefts, rights = self.edge(before, True) if before else [], self.edge(token, False)
        known, left, right = bool(rights), 0, 0
        while known and lefts:
            joint = self.ranks.get(lefts[left] + rights[right], never)
            next_left = self.ranks[lefts[left + 1]] if left + 1 < len(lefts) else never
            next_right = self.ranks[rights[right + 1]] if right + 1 < len(rights) else never
            if joint < next_left and joint <= next_right and joint < never:
                known = False
            elif next_left == next_right == never:
                break
            elif next_left <= next_right:
                left += 1
            else:
                right += 1
        self.compatible[before, token] = known
        return known

    def extend(self, text: bytes, lasts: list[bytes]) -> None:
        """Add the last token of each further prefix to ``lasts`` (the empty prefix is first)."""
        compatible, end = self.compatible, len(lasts)
        begin = max(0, end - 1 - self.longest)
        for at, token in self.endings.iter(text[begin:].decode("latin-1") if begin else text.decode("latin-1")):
            if at + begin + 1 == end and (start := end - len(token)) >= 0:
                pair = (lasts[start], token)
                known = compatible.get(pair)
                if known or known is None and self.follows(*pair):
                    lasts.append(token)
                    end += 1
        if end <= len(text):
            raise ValueError(f"the vocabulary has no token for byte {text[end - 1]}")

    def table(self, text: bytes) -> list[bytes]:
        lasts = [b""]
        self.extend(text, lasts)
        return lasts

    def edited(self, text: bytes, lasts: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Text and table after replacing ``text[start:end]``; an append replaces the empty end."""
        changed, result, shift = text[:start] + new + text[end:], lasts[:start + 1], len(new) - (end - start)
        at = start + len(new)
        while at < len(changed):
            at += self.longest
            self.extend(changed[:at], result)
            if result[-self.longest:] == lasts[:at - shift + 1][-self.longest:]:
                return changed, result + lasts[at - shift + 1:]
        self.extend(changed, result)
        return changed, result

    def tokens(self, lasts: list[bytes]) -> list[int]:
        """Read the encoding off the table, from the whole text back to its start."""
        found, end = [], len(lasts) - 1
        while end:
            found.append(self.ranks[lasts[end]])
            end -= len(lasts[end])
        return found[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one match of the split pattern; a match that is a token stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.tokens(self.table(piece))


def text_encoder(ranks: dict[bytes, int]):
    """A function from text to its ids as decimal numbers joined by commas."""
    import regex

    coder, split = PrefixCoder(ranks), regex.compile(SPLIT)
    pieces: dict[str, bytes] = {}
    after_space: dict[str, bytes] = {}

    def encode_part(text: str) -> bytes:
        found = []
        for piece in split.findall(text):
            if (ids := pieces.get(piece)) is None:
                ids = pieces[piece] = ",".join(map(str, coder.encode_piece(piece.encode()))).encode()
            found.append(ids)
        return b",".join(found)

    def encode(text: str) -> bytes:
        for known in (pieces, after_space):
            if len(known) > REMEMBERED:
                known.clear()
        if any(f" {space}" in text or f"{space} " in text for space in SPACES if space in text) or text[-1:] == " ":
            return b",".join(map(encode_part, WORDS.findall(text)))
        # Every space stands alone between two words, and the second word takes it.
        first, *words = text.split(" ")
        for word in set(words).difference(after_space):
            after_space[word] = encode_part(" " + word)
        ids = list(map(after_space.__getitem__, words))
        return b",".join([encode_part(first), *ids] if first else ids)

    return encode


def text_decoder(ranks: dict[bytes, int]):
    """The inverse of ``text_encoder``'s function, giving bytes."""
    tokens = {str(rank).encode(): token for token, rank in ranks.items()}
    return lambda ids: b"".join(map(tokens.__getitem__, ids.split(b","))) if ids else b""


def token_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Encode and decode every text: rows (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def digest(batches):
        ranks = read_ranks(rank_lines)
        encode, decode = text_encoder(ranks), text_decoder(ranks)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = encode(text.as_py() or "")
                counts.append(ids.count(b",") + 1 if ids else 0)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return token_digests(read_corpus(spark, data_dir, "documents"), file.read())
