"""Token ids in ORC files that many readers can share.

Documents are written in ascending id order with their ids as integer columns, which ORC stores
run-length encoded. Each file has row indexes and a Bloom filter on the document id, so a reader
looks up documents by skipping files, stripes and row groups from metadata alone, and a scan can be
split by stripes. ``part_start`` places a document within its part; the parts' totals turn that into a
position in the whole token stream.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalake.llm.words import slices, without_nulls

CACHED_WORDS = 400_000  # each Python process keeps them between tasks
BYTES_AT_ONCE = 4 << 20
STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1_000



class _Recent:
    """A dictionary that forgets what was used neither in this nor in the last generation."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def learn(self, keys: set[str], make: Callable[[list[str]], Iterable[bytes]]) -> None:
        """Make sure that ``new`` holds all the keys; ``make`` gives the values of unknown ones."""
        missing = keys.difference(self.new)
        if len(self.new) + len(missing) > self.size:
            self.new, self.old = {}, self.new
            missing = keys
        unknown = []
        for key in missing:
            value = self.old.get(key)
            if value is None:
                unknown.append(key)
            else:
                self.new[key] = value
        self.new.update(zip(unknown, make(unknown), strict=True))


class WordCachingEncoder:
    """Encodes texts with a tokenizer whose split pattern drops white space and keeps letters together.

    Such a tokenizer encodes every match of the pattern alone. So matches, and the words between
    white space that hold them, are encoded once and remembered; memory stays bounded, as both
    caches keep a fixed number of entries for two generations.
    """

    def __init__(self, tokenizer_path: str, end_id: int | None = None, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as f:
            described = json.load(f)
        self.pattern = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        vocabulary, suffix = self.tokenizer.get_vocab(), described["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.words, self.pieces = _Recent(cached_words), _Recent(cached_words // 2)
        self.end = [] if end_id is None else [end_id]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, with the end id behind them. Each distinct word is looked up once."""
        split = pc.ascii_split_whitespace(texts)
        ends = np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))
        found = split.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist would take ten times as long
        self.words.learn(set(words), self._encode_words)
        known = [*map(self.words.new.__getitem__, words), np.array(self.end, "<u4").tobytes()]
        sizes = np.array([len(ids) // 4 for ids in known], np.int64)
        firsts, all_ids = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(known), "<i4")
        order = np.insert(found.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, len(words))  # the end follows each text's last word
        lengths = sizes[order]
        borders = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(firsts[order] - borders[:-1], lengths) + np.arange(borders[-1])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], borders[ends + np.arange(1, len(ends) + 1)]]).astype(np.int32)), pa.array(all_ids[places]))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        others = self._normalized([w for w in words if not w.isascii()])
        normalized = [(w if w.islower() else w.lower()) if w.isascii() else next(others) for w in words]  # both caches share lower-case words
        # Latin letters alone are one match.
        split = [[w] if w.isalpha() and (w.isascii() or max(w) < "\u0250") else self.pattern.findall(w) for w in normalized]
        self.pieces.learn({p for pieces in split for p in pieces}, self._encode_pieces)
        known = self.pieces.new
        return [known[pieces[0]] if len(pieces) == 1 else b"".join([known[p] for p in pieces]) for pieces in split]

    def _normalized(self, words: list[str]) -> Iterator[str]:
        """Normalize many words as one text, which costs less than a call each, unless one holds white space."""
        normalize = self.tokenizer.normalizer.normalize_str
        for at in range(0, len(words), 200):
            some = words[at : at + 200]
            text = " ".join(some)
            yield from normalize(text).split(" ") if text.split() == some else map(normalize, some)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Encode many pieces as one text, which costs less than a call each, and cut where words end."""
        groups = [pieces[at : at + 200] for at in range(0, len(pieces), 200)]
        for encoded in self.tokenizer.encode_batch_fast([" ".join(some) for some in groups], add_special_tokens=False):
            ids = np.array(encoded.ids, "<u4")
            cuts = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            yield from (ids[a:b].tobytes() for a, b in zip([0, *cuts], cuts))


@functools.lru_cache(maxsize=2)
def _encoder(file: str, end_id: int | None) -> WordCachingEncoder:
    return WordCachingEncoder(SparkFiles.get(file), end_id)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to a new ORC dataset at ``path`` in ascending id order.

    Null texts count as empty; each document gets ``end_id`` behind its ids if one is given. Rows
    with the same id are written one after the other, those with a null id first. Rows are dealt to
    parts by ranges of ids, so no part depends on how many documents a source or a text has.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    file = os.path.basename(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(file, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = without_nulls(batch.column(1))
            for at, to in slices(texts, BYTES_AT_ONCE):
                ids = encoder.encode(texts.slice(at, to - at))
                sizes = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                ends = start + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - sizes), pa.array(sizes), ids],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start = int(ends[-1])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, "doc_id BIGINT, part INT, part_start BIGINT, n_tokens BIGINT, ids ARRAY<INT>")
        .write.option("orc.create.index", "true")
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("compression", "zstd")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str, only: Column | None = None) -> DataFrame:
    """The documents written at ``path`` with ``start``, the number of ids of all documents before.

    ``only`` is a condition on ``doc_id``; Spark hands it to the ORC reader, which then reads only
    the row groups whose statistics and Bloom filters allow a match. Totals are taken from the
    small columns of each part. There is one per part, few enough to broadcast at any size, so the
    ids are read once and never shuffled.
    """
    tokens = spark.read.schema("doc_id BIGINT, part INT, part_start BIGINT, n_tokens BIGINT, ids ARRAY<INT>").orc(path)
    totals = tokens.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("of_part", F.coalesce(before, F.lit(0)).alias("base"))
    found = tokens if only is None else tokens.where(only)
    return found.join(F.broadcast(bases), found.part == bases.of_part).select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""
    others = [c for c in tokens.columns if c != "ids"]
    schema = tokens.select(*others, F.lit(0).cast("long").alias("ids_crc32")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in others), pa.array(sums, pa.int64())], names=[*others, "ids_crc32"])

    return tokens.mapInArrow(run, schema)
