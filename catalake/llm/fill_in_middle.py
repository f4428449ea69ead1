"""Fill-in-middle documents by displacement scatter.

A text is cut twice between its words. The middle moves to the end, so that a model learns to write it
from what stands around it. Whole batches of texts are rearranged at once: differences between
neighbouring parts' displacements are put where the parts begin, their running sum tells every
byte how far it moves, and one scatter writes the outputs. The same displacements, worked out from the
marks in an output, gather the original text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.llm.words import slices, text_buffers, without_nulls, word_spans

SEED = 42
PLAIN_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = ["plain", "psm", "spm"]
"""Unchanged; prefix, suffix, middle; suffix, prefix, middle."""
BLOCK_BYTES = 1 << 20


def _marks(data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks stand in texts that end at ``stops``, and the texts that they are in."""
    if len(data) < 3:
        return np.zeros((2, 0), np.int64)
    marks = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]) & np.isin(data[1:-1], [PREFIX[1], SUFFIX[1], MIDDLE[1]]))
    owner = np.searchsorted(stops, marks, side="right")
    whole = marks + 3 <= stops[owner]
    return marks[whole], owner[whole]


def _displacements(starts: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray, forms: np.ndarray, out_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of the texts begin (prefix, middle, suffix of each), and how far each moves."""
    parts = np.stack([starts, starts + prefix, starts + prefix + middle], axis=1)
    to = parts + (out_starts - starts)[:, None]
    for form, (first, second) in ((1, (0, 2)), (2, (2, 0))):
        rows = forms == form
        sizes = np.stack([prefix, middle, suffix], axis=1)[rows]
        to[rows, first] = out_starts[rows] + 3
        to[rows, second] = out_starts[rows] + 6 + sizes[:, first]
        to[rows, 1] = out_starts[rows] + 9 + sizes[:, first] + sizes[:, second]
    return parts.ravel(), (to - parts).ravel()


def _targets(size: int, begins: np.ndarray, moves: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """For blocks of a batch's bytes, where each byte goes: its place plus the running sum of the
    differences between the parts' displacements."""
    differences, moved = np.diff(moves, prepend=0), 0
    for at in range(0, size, BLOCK_BYTES):
        end = min(size, at + BLOCK_BYTES)
        a, b = np.searchsorted(begins, [at, end])
        steps = np.zeros(end - at, np.int64)
        np.add.at(steps, begins[a:b] - at, differences[a:b])
        steps[0] += moved
        shifts = np.cumsum(steps)
        moved = int(shifts[-1])
        yield slice(at, end), shifts + np.arange(at, end)


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def rearrange(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int], list[int], pa.Array]:
    """(n, forms, prefix_chars, middle_chars, outputs) of texts without nulls.

    ``draws`` has four non-negative numbers per text: two for the cuts, one for leaving it plain and
    one for putting the suffix first.
    """
    data, _, ends, first = word_spans(texts)
    offsets = text_buffers(texts)[1]
    starts, stops = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    words = np.diff(first)
    last_end = np.where(words > 0, np.append(ends, 0)[np.maximum(first[1:] - 1, 0)], starts)
    n = words + (last_end < stops)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    behind = np.append(ends, 0)[np.clip(first[:-1, None] + cuts - 1, 0, len(ends))]
    cut_at = np.where(cuts == 0, starts[:, None], np.where(cuts <= words[:, None], behind, stops[:, None]))
    marked = np.bincount(_marks(data, stops)[1], minlength=len(texts)) > 0
    plain = (starts == stops) | marked | (draws[:, 2] % 100 >= PLAIN_PERCENT)
    forms = np.where(plain, 0, np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, 2, 1))

    prefix, middle, suffix = cut_at[:, 0] - starts, cut_at[:, 1] - cut_at[:, 0], stops - cut_at[:, 1]
    sizes = stops - starts + 9 * ~plain
    out_starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    begins, moves = _displacements(starts, prefix, middle, suffix, forms, out_starts)
    for block, to in _targets(len(data), begins, moves):
        out[to] = data[block]
    targets = (begins + moves).reshape(-1, 3)[~plain] - 3
    for mark, place in ((PREFIX, 0), (MIDDLE, 1), (SUFFIX, 2)):
        for i, byte in enumerate(mark):
            out[targets[:, place] + i] = byte
    letters = (data & 0xC0) != 0x80  # the first byte of each code point
    chars = [[int(np.count_nonzero(letters[a:b])) for a, b in zip(x.tolist(), y.tolist())] for x, y in ((starts, cut_at[:, 0]), (cut_at[:, 0], cut_at[:, 1]))]
    return n, forms, *chars, _strings(out, sizes)


def restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that :func:`rearrange` was given, from its outputs and forms alone."""
    offsets = text_buffers(outputs)[1]
    starts, stops = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    out = text_buffers(outputs)[0][offsets[0] : offsets[-1]]
    moved = forms > 0
    sizes = stops - starts - 9 * moved
    text_starts = np.cumsum(sizes) - sizes
    # Marks of the plain texts are text. Each of the others has its three marks and no more.
    marks, owner = _marks(out, stops)
    marks = marks[moved[owner]].reshape(-1, 3)
    first, second, middle = np.zeros((3, len(forms)), np.int64)
    first[moved], second[moved], middle[moved] = marks[:, 1] - marks[:, 0] - 3, marks[:, 2] - marks[:, 1] - 3, stops[moved] - marks[:, 2] - 3
    prefix, suffix = np.where(forms == 2, second, first), np.where(forms == 2, first, second)
    begins, moves = _displacements(text_starts, prefix, middle, suffix, forms, starts)
    data = np.zeros(int(sizes.sum()), np.uint8)
    for block, where in _targets(len(data), begins, moves):
        data[block] = out[where]
    return _strings(data, sizes)


def _draws(id_col: str, seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Add the rearranged ``output`` of each whole text and how it was made.

    A text has ``n`` units, its words with the white space before them and the white space at its end.
    Hashes of the seed and the id pick two cuts between units, leave half of the texts plain, and put
    the suffix first in four fifths of the others. Texts that are null or empty or hold a mark
    stay plain. ``prefix_chars`` and ``middle_chars`` count code points and are null for plain ones.
    Rows with the same id draw alike. Columns of these names are replaced.
    """
    kept = docs.drop("n", "form", "prefix_chars", "middle_chars", "output")
    schema = kept.select("*", F.lit(0).cast("long").alias("n"), F.lit("").alias("form"), *[F.lit(None).cast("long").alias(c) for c in ("prefix_chars", "middle_chars")], F.lit("").alias("output")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = without_nulls(batch.column(batch.schema.get_field_index(text_col)))
            draws = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(-1, 4)
            for at, to in slices(texts):
                n, forms, prefix, middle, outputs = rearrange(texts.slice(at, to - at), draws[at:to])
                chars = [pa.array([c if f else None for c, f in zip(x, forms.tolist())], pa.int64()) for x in (prefix, middle)]
                columns = [pa.array(n.astype(np.int64)), pa.array(np.array(FORMS)[forms].tolist(), pa.string()), *chars, outputs]
                yield pa.RecordBatch.from_arrays([*(c.slice(at, to - at) for c in batch.columns[:-1]), *columns], names=schema.names)

    return kept.withColumn("__draws", _draws(id_col, seed)).mapInArrow(run, schema)


def restore(docs: DataFrame, output_col: str = "output", form_col: str = "form", text_col: str = "restored") -> DataFrame:
    """Add ``text_col``, the text that an output was made from. A column of that name is replaced."""
    kept = docs.drop(text_col)
    schema = kept.select("*", F.lit("").alias(text_col)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = without_nulls(batch.column(batch.schema.get_field_index(output_col)))
            forms = np.array([FORMS.index(f or FORMS[0]) for f in batch.column(batch.schema.get_field_index(form_col)).to_pylist()], np.int64)
            for at, to in slices(outputs):
                yield pa.RecordBatch.from_arrays([*(c.slice(at, to - at) for c in batch.columns), restored(outputs.slice(at, to - at), forms[at:to])], names=schema.names)

    return kept.mapInArrow(run, schema)
