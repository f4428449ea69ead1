"""Byte-level BPE of whole texts by a tree reduction.

A long text is encoded in halves, recursively, and neighbouring results are joined. A join encodes
only a window around the border again. The split pattern cuts a text into pieces that are encoded
separately, and where a piece ends depends on nothing further than one character behind it. So the
window starts at a piece border of the left half with at least one more character behind it, and it
ends at the first piece border behind a word or sign that the right half has too: from there on both scans run alike. If
the window holds no such border, it grows. Decoding joins the bytes of both halves.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WHITE_SPACE = regex.compile(r"\p{White_Space}")

LEAF_CHARS = 16_384
WINDOW_CHARS = 64


@dataclass(frozen=True)
class Encoded:
    """A stretch of text and its token ids."""

    text: str
    ids: np.ndarray


class TreeEncoder:
    """Encodes and decodes by the merge ranks in a .tiktoken file's content."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS, window_chars: int = WINDOW_CHARS):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})
        self.pattern = regex.compile(pattern)
        self.leaf_chars, self.window_chars = max(1, leaf_chars), max(1, window_chars)
        self.n_bytes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.n_bytes[rank] = len(token)

    def _leaf(self, text: str) -> Encoded:
        return Encoded(text, np.array(self.bpe.encode_ordinary(text), dtype=np.uint32))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as encoding it at once gives them."""
        return self._encode(text).ids

    def _encode(self, text: str) -> Encoded:
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        return self.join(self._encode(text[:middle]), self._encode(text[middle:]))

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of both texts together. Joining is associative; the empty text is neutral."""
        text, border = left.text + right.text, len(left.text)
        if not left.text or not right.text:
            return Encoded(text, left.ids if left.text else right.ids)
        width = self.window_chars
        while width < border + len(right.text):
            start, end = self._left_border(left, width), min(len(text), border + width)
            stable = None if end == len(text) else self._common_border(text, start, border, end)
            if stable:
                return self._joined(left, right, text, start, stable)
            width *= 4
        return self._leaf(text)

    def _left_border(self, left: Encoded, width: int) -> int:
        """A piece border of the left text about ``width`` characters before its end.

        Token borders are piece borders where a piece could start whatever stands before: at the
        change from a character that isn't white space to white space.
        """
        text = left.text
        at = max(0, len(text) - width)
        while at > 0 and not (_WHITE_SPACE.match(text, at) and not _WHITE_SPACE.match(text, at - 1)):
            at -= 1
        return at

    def _common_border(self, text: str, start: int, border: int, end: int) -> int | None:
        """The first place behind the border at which pieces start in the whole text and in the right half alone.

        It follows a character that isn't white space: a run of white space is cut before its last
        character only if something follows, so the window must not end within or after one.
        """
        whole = {m.end() for m in self.pattern.finditer(text, start, end) if border < m.end() < end - 1 and not _WHITE_SPACE.match(text, m.end() - 1)}
        return next((m.end() for m in self.pattern.finditer(text, border, end) if m.end() in whole), None)

    def _joined(self, left: Encoded, right: Encoded, text: str, start: int, stable: int) -> Encoded:
        border = len(left.text)
        sizes = self.n_bytes[left.ids]
        keep = int(np.searchsorted(np.cumsum(sizes), sizes.sum() - len(text[start:border].encode())) + 1) if start else 0
        skip = int(np.searchsorted(np.cumsum(self.n_bytes[right.ids]), len(text[border:stable].encode())) + 1)
        return Encoded(text, np.concatenate([left.ids[:keep], self._leaf(text[start:stable]).ids, right.ids[skip:]]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of ids: those of its first half, then those of its second."""
        if len(ids) <= self.leaf_chars:
            return self.bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=2)
def _encoder(file: str) -> TreeEncoder:
    with open(SparkFiles.get(file), "rb") as f:
        return TreeEncoder(f.read())


def _shared(docs: DataFrame, ranks_path: str) -> str:
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def _encoded(batches: Iterator[pa.RecordBatch], file: str, text_col: str, ids_col: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(file)
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text_col))
        for at in range(0, batch.num_rows, 500):
            ids = [encoder.encode(t or "") for t in texts.slice(at, 500).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            part = batch.slice(at, 500)
            yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*batch.schema.names, ids_col])


def _decoded(batches: Iterator[pa.RecordBatch], file: str, ids_col: str, bytes_col: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(file)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            rows = part.column(part.schema.get_field_index(ids_col))
            texts = [b"" if ids is None else encoder.decode(ids.values.to_numpy(zero_copy_only=False)) for ids in (r if r.is_valid else None for r in rows)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, bytes_col])


def _digested(batches: Iterator[pa.RecordBatch], ids_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(ids_col))
        digests = [hashlib.sha256(r.values.to_numpy(zero_copy_only=False).astype("<u4") if r.is_valid else b"").hexdigest() for r in column]
        sizes = pc.fill_null(pc.list_value_length(column), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, sizes, pa.array(digests, pa.string())], names=[*batch.schema.names, "n_tokens", "ids_sha256"])


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``, the token ids of each whole text; a null or empty text has none.

    ``ranks_path`` is a .tiktoken file of merge ranks; it is sent to the executors once. A column
    of that name is replaced. Strings of special tokens are ordinary text.
    """
    file, kept = _shared(docs, ranks_path), docs.drop(ids_col)
    schema = kept.select("*", F.lit(None).cast("array<int>").alias(ids_col)).schema
    return kept.mapInArrow(lambda batches: _encoded(batches, file, text_col, ids_col), schema)


def decode(docs: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the bytes that the ids in ``ids_col`` stand for; null ids give no bytes."""
    file, kept = _shared(docs, ranks_path), docs.drop(bytes_col)
    schema = kept.select("*", F.lit(None).cast("binary").alias(bytes_col)).schema
    return kept.mapInArrow(lambda batches: _decoded(batches, file, ids_col, bytes_col), schema)


def with_ids_digest(docs: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Add ``n_tokens`` and ``ids_sha256``, the hex digest of the ids as little-endian unsigned
    32-bit integers."""
    kept = docs.drop("n_tokens", "ids_sha256")
    schema = kept.select("*", F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256")).schema
    return kept.mapInArrow(lambda batches: _digested(batches, ids_col), schema)


def round_trip(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text by its ``ids``, the bytes ``decoded`` from them, ``n_tokens`` and ``ids_sha256``.

    The same as :func:`encode`, :func:`decode` and :func:`with_ids_digest` one after the other, but in
    one pass. That needs one Python process per task instead of three, each with an encoder.
    """
    file, kept = _shared(docs, ranks_path), docs.drop("ids", "decoded", "n_tokens", "ids_sha256")
    added = [F.lit(None).cast(kind).alias(name) for name, kind in (("ids", "array<int>"), ("decoded", "binary"), ("n_tokens", "long"), ("ids_sha256", "string"))]
    schema = kept.drop(text_col).select("*", *added).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _digested(_decoded(_encoded(batches, file, text_col, "ids"), file, "ids", "decoded"), "ids"):
            yield batch.select(schema.names)

    return kept.mapInArrow(run, schema)
