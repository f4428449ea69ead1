"""Near-duplicate vectors by exact cosine in blocks, cut short by principal components.

A rotation onto the principal components of a sample puts most of each unit vector's length into its
leading dimensions. The cosine of two vectors is at most the product over those dimensions plus the
product of the lengths of what remains. For a tile of vectors both come from one small matrix
product, and only pairs whose bound reaches the threshold are computed in full, in double precision.
Any rotation gives the same links, so the sample affects speed alone.

Blocks follow the first component. Two blocks meet only if their ranges of it come close enough for
a link, and each meeting returns one row per linked vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.llm.components import components
from catalake.llm.scratch import Scratch

THRESHOLD = 0.9
LEADING_SHARE = 4
"""One in this many dimensions is a leading one."""
SAMPLE_VECTORS = 20_000
BLOCK_VECTORS = 4_096
TILE_VECTORS = 512


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, scaled first so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of rotated unit vectors whose cosine reaches the threshold."""
    k = max(1, left.shape[1] // LEADING_SHARE)
    bounded = [np.column_stack([side[:, :k], np.linalg.norm(side[:, k:], axis=1)]).astype(np.float32) for side in (left, right)]
    i, j = np.nonzero(bounded[0] @ bounded[1].T >= np.float32(threshold - 1e-5))
    if len(i) * 8 > len(left) * len(right):
        return np.nonzero(left @ right.T >= threshold)
    found = np.concatenate([np.einsum("nd,nd->n", left[i[at : at + 65_536]], right[j[at : at + 65_536]]) for at in range(0, len(i) + 1, 65_536)]) >= threshold
    return i[found], j[found]


def smallest_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Each row's smallest label among the rows it reaches by the links (i, j)."""
    while True:
        before = labels.copy()
        least = np.minimum(labels[i], labels[j])
        np.minimum.at(labels, i, least)
        np.minimum.at(labels, j, least)
        if (labels == before).all():
            return labels


def mark_near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them by their links.

    Returns a row per input row: the id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (whether that's the row's own). Vectors that are null, empty
    or zero or that hold a null or non-finite number link with nothing, nor do vectors of different
    lengths with each other. Rows that share an id are separate vectors of one component.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)

    # Equal vectors are compared once; the count of each tells how many links it stands for.
    classes = rows.where(usable).groupBy("vector").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
    classes = classes.select(F.monotonically_increasing_id().alias("class"), "class_id", "copies", "vector", F.size("vector").alias("width"))
    classes = scratch.stored(classes, "classes")

    results = [_links_of_width(classes.where(F.col("width") == r.width), r.width, r.n, threshold) for r in classes.groupBy("width").agg(F.count("*").alias("n")).collect()]
    found = results[0] if results else spark.createDataFrame([], "class BIGINT, class_id BIGINT, others BIGINT, label BIGINT")
    for more in results[1:]:
        found = found.union(more)
    found = scratch.stored(found, "links")

    grouped = components(found.select(F.col("class_id").alias("a"), F.col("label").alias("b")))
    others = found.groupBy(F.col("class").alias("of_class")).agg(F.sum("others").alias("others"))
    per_class = classes.join(others, F.col("class") == F.col("of_class"), "left").join(grouped, F.col("class_id") == F.col("node"), "left")
    per_class = per_class.select(F.xxhash64("vector").alias("key"), F.col("vector").alias("of_vector"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component"))
    keyed = rows.withColumn("row_key", F.when(usable, F.xxhash64("vector")))
    joined = keyed.join(per_class, (keyed.row_key == per_class.key) & (keyed.vector == per_class.of_vector), "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _links_of_width(classes: DataFrame, width: int, n: int, threshold: float) -> DataFrame:
    """(class, class_id, others, label): linked rows of other classes, and the smallest id linked, for
    each meeting of two blocks in which the class has links."""
    sample = classes.sample(min(1.0, SAMPLE_VECTORS / n), seed=1).select("vector").toArrow()["vector"].combine_chunks()
    units = unit_rows(_matrix(sample, width)) if len(sample) else np.zeros((0, width))
    rotation = np.linalg.eigh(units.T @ units)[1][:, ::-1].copy()
    n_blocks = -(-n // BLOCK_VECTORS)
    cuts = np.quantile(units @ rotation[:, 0], np.arange(1, n_blocks) / n_blocks) if n_blocks > 1 and len(units) else np.zeros(0)
    reach = (2 - 2 * threshold) ** 0.5 + 1e-9 if threshold > -1 else np.inf
    # The last block that a block's vectors can link with; links to earlier ones are found from there.
    last = [len(cuts) if b == len(cuts) else int(np.searchsorted(cuts, cuts[b] + reach, side="right")) for b in range(len(cuts) + 1)]
    meetings = [[(a, b) for a in range(len(last)) for b in range(a, last[a] + 1) if own in (a, b)] for own in range(len(last))]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first = unit_rows(_matrix(batch.column(3), width)) @ rotation[:, 0]
                own = np.searchsorted(cuts, first, side="right")
                for block in np.unique(own).tolist():
                    rows = batch.take(pa.array(np.flatnonzero(own == block)))
                    for a, b in meetings[block]:
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(rows.num_rows, x, np.int32)) for x in (a, b, block)] + rows.columns[:4], names=["a", "b", "own", "class", "class_id", "copies", "vector"])

    def meet(met: pa.Table) -> pa.Table:
        ids, copies, own = (met[c].to_numpy() for c in ("class_id", "copies", "own"))
        a, b = met["a"][0].as_py(), met["b"][0].as_py()
        units = unit_rows(_matrix(met["vector"].combine_chunks(), width)) @ rotation
        left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
        others, labels = np.zeros(len(ids), np.int64), ids.copy()
        for at in range(0, len(left), TILE_VECTORS):
            some = left[at : at + TILE_VECTORS]
            against = right[at:] if a == b else right
            i, j = linked_pairs(units[some], units[against], threshold)
            i, j = some[i], against[j]
            if a == b:
                i, j = i[i < j], j[i < j]
            np.add.at(others, i, copies[j])
            np.add.at(others, j, copies[i])
            labels = smallest_labels(labels, i, j)
        linked = np.flatnonzero(others)
        return pa.table({"class": met["class"].take(pa.array(linked)), "class_id": ids[linked], "others": others[linked], "label": labels[linked]})

    dealt = classes.select("class", "class_id", "copies", "vector").mapInArrow(deal, "a INT, b INT, own INT, class BIGINT, class_id BIGINT, copies BIGINT, vector ARRAY<DOUBLE>")
    return dealt.groupBy("a", "b").applyInArrow(meet, "class BIGINT, class_id BIGINT, others BIGINT, label BIGINT")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)
