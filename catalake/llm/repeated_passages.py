"""Removal of passages that an earlier document has already, by level-wise doubling.

A window of consecutive words can only repeat if every shorter run in it does. So each window is
first represented by one short run, and windows whose run occurs in one document alone are dropped
before anything longer is looked at. What is left is represented by a run of twice the length, and
so on, until the whole window is compared or no candidate is left.

The run that stands for a window depends on the window's words only: at first it's the one with the
smallest hash. Neighbouring windows mostly share it, so only a quarter of all positions is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.llm.scratch import Scratch
from catalake.llm.words import mixed, run_hashes, slices, word_hashes, word_spans

WINDOW_WORDS = 13
FIRST_RUN_WORDS = 7

_LAST = (1 << 63) - 1


def run_lengths(window_words: int, first_words: int) -> list[int]:
    """Lengths of the runs that are compared, each twice the one before, up to the window's own."""
    lengths = [min(max(1, first_words), window_words)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))
    return lengths


def window_runs(words: np.ndarray, first: np.ndarray, lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length (start, row, hash): where each window starts, whose it is, and the hash of its run.

    ``words`` are hashes of words, row r has those from first[r] to first[r + 1]; ``lengths`` ends
    with the window's own length.
    """
    window = lengths[-1]
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(0, len(words) - window + 1)
    start = np.flatnonzero(row[:n] == row[window - 1 : window - 1 + n])
    offset = np.zeros(len(start), np.int64)
    for length in lengths:
        hashes = run_hashes(words, length)
        if length == lengths[0] and len(start):
            offset = np.lib.stride_tricks.sliding_window_view(hashes, window - length + 1)[start].argmin(axis=1)
        offset = np.minimum(offset, window - length)
        yield start, row[start], hashes[start + offset]


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of each number in a column of lists; a null list is empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _of_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for a row and a hash together."""
    return mixed(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _candidates(lengths: list[int], level: int):
    """A function for ``mapInArrow``: the distinct runs of each document at a level, from columns
    place, text_key, text and, after the first level, the runs of the level before that repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column(2)):
                part = batch.slice(at, to - at)
                levels = window_runs(*word_hashes(part.column(2)), lengths)
                kept: np.ndarray | slice = slice(None)
                for i, (_, row, hashes) in enumerate(levels):
                    if i == level - 1:
                        kept = np.isin(_of_row(row, hashes), _of_row(*_lists(part.column(3))))
                    elif i == level:
                        row, hashes = row[kept], hashes[kept]
                        some = np.unique(_of_row(row, hashes), return_index=True)[1]
                        owner = pa.array(row[some])
                        yield pa.RecordBatch.from_arrays([pa.array(hashes[some].view(np.int64)), part.column(0).take(owner), part.column(1).take(owner)], names=["run", "place", "text_key"])
                        break

    return run


def _cut(lengths: list[int]):
    """A function for ``mapInArrow``: texts without the words that repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in slices(batch.column(1)):
                part = batch.slice(at, to - at)
                texts = part.column(1)
                words, first = word_hashes(texts)
                *_, (start, row, hashes) = window_runs(words, first, lengths)
                repeated = start[np.isin(_of_row(row, hashes), _of_row(*_lists(part.column(2))))]
                change = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(repeated + lengths[-1], minlength=len(words) + 1)
                stays = np.cumsum(change)[: len(words)] == 0
                data, starts, ends, _ = word_spans(texts)
                data = data.tobytes()
                kept = []
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    own = a + np.flatnonzero(stays[a:b])
                    kept.append(b" ".join([data[i:j] for i, j in zip(starts[own].tolist(), ends[own].tolist())]))
                n_words = np.diff(first)
                n_kept = np.diff(np.concatenate([[0], np.cumsum(stays)])[first])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words), pa.array(n_words - n_kept), pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    return run


def _per_text(runs: DataFrame, name: str) -> DataFrame:
    """Runs gathered into one list for each text."""
    return runs.groupBy(F.col("place").alias("of_place"), F.col("text_key").alias("of_text")).agg(F.collect_set("run").alias(name))


def _with(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    return texts.join(lists, (F.col("place") == F.col("of_place")) & (F.col("text_key") == F.col("of_text")), how)


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, first_run_words: int = FIRST_RUN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of words that also starts in a document with a smaller id.

    Words are separated by white space (space and the characters 9 to 13) and compared as they are.
    Windows are judged on the input, not on what is left of it. Returns a row per input row: the id,
    ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by one space. Texts with fewer
    words than a window stay whole, and null counts as an empty text. Rows that share an id don't
    affect each other. A null id counts as larger than any other.
    """
    scratch, lengths = Scratch(docs.sparkSession, "repeated-passages"), run_lengths(window_words, first_run_words)
    place: Column = F.coalesce(F.col("id"), F.lit(_LAST))
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), text.alias("text")).select("id", place.alias("place"), F.xxhash64("text").alias("text_key"), "text")

    repeated = None
    for level in range(len(lengths)):
        found = texts.select("place", "text_key", "text") if repeated is None else _with(texts, repeated, "inner").select("place", "text_key", "text", "runs")
        runs = found.mapInArrow(_candidates(lengths, level), "run BIGINT, place BIGINT, text_key BIGINT")
        if level:
            runs = scratch.stored(runs, f"runs-{lengths[level]}")
        # The negated key gives the smaller side a shuffle of its own; a run with many rows can then be split.
        shared = runs.groupBy("run").agg(F.min("place").alias("first_place"), F.max("place").alias("last_place")).where("first_place < last_place").select(F.bitwise_not("run").alias("key"), "first_place")
        again = runs.join(shared, F.bitwise_not(runs.run) == shared.key)
        if level == len(lengths) - 1:
            again = again.where("first_place < place")
        repeated = scratch.stored(_per_text(again, "runs"), f"repeated-{lengths[level]}")
    return _with(texts, repeated, "left").select("id", "text", "runs").mapInArrow(_cut(lengths), "id BIGINT, n_words BIGINT, n_removed BIGINT, kept_text STRING").withColumnRenamed("id", id_col)
