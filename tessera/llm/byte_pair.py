"""Byte-level BPE encoding and decoding as a tree reduction over each text.

A text is encoded by halves: short pieces directly, longer ones by joining the
encodings of their two halves. Only tokens near the seam can change in a join.
The seam's window grows to the nearest cut that no split-pattern match can
cross, so everything outside it is proven stable and is kept as it is. A very long run of one kind of
character around a seam is taken out and encoded on its own. Token
lists under this join form a monoid, so a text's ids do not depend on where it
was halved, and no step handles more than one window of raw text at once.
Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_blocks import blocks

#: How this vocabulary cuts a text before merging bytes: contractions, then runs of letters,
#: digits, other characters and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Positions that no match of ``SPLIT_PATTERN`` crosses, whatever stands around them: after
#: letters or digits that end, and between another visible character and a space or digit.
SAFE_CUT = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])")

#: Characters encoded in one go; longer texts are halved.
LEAF_CHARS = 512

#: Seams whose window is longer lie in one long run of spaces, letters, digits or other characters.
LONG_WINDOW = 1 << 13


class Encoder(tiktoken.Encoding):
    """An encoder that also takes windows with matches of any length."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.matches = regex.compile(SPLIT_PATTERN)
        self.one_match = tiktoken.Encoding("one match", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode_long_window(self, text: str, start: int, end: int) -> list[int]:
        """Encode match by match, since the library's own pattern search fails on very long runs of spaces."""
        return [token for match in self.matches.finditer(text, start, end) for token in self.one_match.encode_ordinary(match[0])]


@lru_cache(maxsize=4)
def encoding(ranks_file: bytes) -> Encoder:
    """The encoder for a rank file's content: lines of a base64 token and its rank."""
    return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())})


def _cut_before(text: str, end: int) -> int:
    """The last safe cut at or before ``end``, found in windows of growing size; 0 if there is none."""
    size = 64
    while True:
        start = max(0, end - size)
        cuts = [m.start() for m in SAFE_CUT.finditer(text, start + (start > 0), end)]
        if cuts or not start:
            return cuts[-1] if cuts else 0
        size *= 4


def _cut_after(text: str, start: int) -> int:
    """The first safe cut after ``start``; the text's end if there is none."""
    found = SAFE_CUT.search(text, start + 1)
    return found.start() if found else len(text)


def encode(text: str, encoder: Encoder, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of a whole text, without special tokens."""

    def tree(start: int, end: int) -> list[int]:
        if end - start <= leaf_chars:
            return encoder.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        low, high = max(start, _cut_before(text, middle)), min(end, _cut_after(text, middle))
        if high - low > LONG_WINDOW:  # encode the run once, instead of again in each join
            return tree(start, low) + encoder.encode_long_window(text, low, high) + tree(high, end)
        left, right = tree(start, middle), tree(middle, end)
        keep = len(left) - _tokens_spanning(reversed(left), text[low:middle], encoder)
        skip = _tokens_spanning(iter(right), text[middle:high], encoder)
        return left[:keep] + encoder.encode_ordinary(text[low:high]) + right[skip:]

    return tree(0, len(text))


def _tokens_spanning(tokens: Iterator[int], part: str, encoder: Encoder) -> int:
    """How many of the tokens, in the order given, make up the bytes of ``part``."""
    left, count = len(part.encode()), 0
    while left > 0:
        left -= len(encoder.decode_single_token_bytes(next(tokens)))
        count += 1
    return count


def decode(ids: list[int], encoder: Encoder, leaf_tokens: int = LEAF_CHARS) -> bytes:
    """The bytes that token ids stand for, concatenated up the tree."""
    if len(ids) <= leaf_tokens:
        return encoder.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(ids[:middle], encoder, leaf_tokens) + decode(ids[middle:], encoder, leaf_tokens)


def encode_column(docs: DataFrame, ranks_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every text as an array column; a null text counts as empty.

    Ids are decoded again before they leave the task, and any difference from
    the text is an error.

    ``ranks_file`` is the content of a tiktoken rank file, so executors need no
    file of their own. A column already named ``ids`` is replaced.
    """
    kept = docs.select([c for c in docs.columns if c != ids])
    schema = kept.select("*", F.lit(None).cast("array<int>").alias(ids)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks_file)
        for block in blocks(batches, text):
            texts = [t or "" for t in block.column(text).to_pylist()]
            tokens = [encode(t, encoder) for t in texts]
            if any(decode(own, encoder) != t.encode() for own, t in zip(tokens, texts)):
                raise ValueError("token ids do not decode to their text")
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(tokens, pa.list_(pa.int32()))], [*block.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode_column(tokens: DataFrame, ranks_file: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for as a binary column; null ids give no bytes."""
    kept = tokens.select([c for c in tokens.columns if c != out])
    schema = kept.select("*", F.lit(None).cast("binary").alias(out)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks_file)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                block = batch.slice(row, 500)
                texts = [decode(x or [], encoder) for x in block.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.binary())], [*block.schema.names, out])

    return kept.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, ranks_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; return its token count and digests of both results.

    ``ids_sha256`` digests the decimal ids joined by one space, and
    ``decoded_sha256`` the decoded bytes. A null text counts as empty. Both
    directions run in one task, so no token list leaves it.
    """
    schema = docs.select(F.col(key), F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"), F.lit("").alias("decoded_sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks_file)
        decimals = [str(i) for i in range(encoder.n_vocab)]
        for block in blocks(batches, text):
            rows = []
            for value in block.column(text):
                ids = encode(value.as_py() or "", encoder)
                spelled = " ".join([decimals[i] for i in ids])
                rows.append((len(ids), hashlib.sha256(spelled.encode()).hexdigest(), hashlib.sha256(decode(ids, encoder)).hexdigest()))
            counts, spelled, decoded = zip(*rows)
            yield pa.RecordBatch.from_arrays([block.column(key), pa.array(counts, pa.int64()), pa.array(spelled), pa.array(decoded)], schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
