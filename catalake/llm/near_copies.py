"""Near-duplicate documents by MinHash banding and odd sketches, confirmed on whole shingle sets.

Documents with equal sets form a class with one representative. MinHash values, cut into bands, put
similar representatives into common buckets. An odd sketch keeps the parity of the MinHash samples
that fall on each of its bits; the bits in which two sketches differ tell precisely how many samples
differ when that's few, so most false candidates go before their sets are compared.

No bucket is expanded into all its pairs. First each member meets only its bucket's hub, the member
with the most company in all its buckets. Buckets whose members then belong to one component are
done. In the others, members of different components are compared in blocks of bounded size, whose
links come back as a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.llm.components import components
from catalake.llm.scratch import Scratch
from catalake.llm.words import mixed, run_hashes, slices, without_nulls, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
BLOCK_DOCS = 1_000

_SAMPLES = BANDS * ROWS
_FACTORS = (mixed(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mixed(np.arange(1_001, _SAMPLES + 1_001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def most_differing_bits(percent: int = SIMILARITY_PERCENT) -> int:
    """So many sketch bits may differ between sets of that similarity, four deviations above the mean.

    Each of two sets' samples that differ flips two bits, some of them the same ones.
    """
    unlike = 1 - percent / 100
    differing = _SAMPLES * unlike + 4 * (_SAMPLES * unlike * (1 - unlike)) ** 0.5
    flipped = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return int(flipped + 2 * flipped**0.5)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, first) for slices of the column: row r has the distinct shingles first[r] to first[r + 1], sorted."""
    for at, to in slices(texts):
        words, first = word_hashes(texts.slice(at, to - at), fold_case=True)
        runs, sets = run_hashes(words, SHINGLE_WORDS), []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
            else:  # too short for a shingle: the whole sequence is one
                sets.append(run_hashes(words[a:b], b - a) if b > a else words[:0])
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bands, sketches) of non-empty sets: a 64-bit key per band, and the odd sketch as 64-bit words."""
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    samples = np.stack([np.minimum.reduceat(small * f + o, first[:-1]) for f, o in zip(_FACTORS, _OFFSETS)], axis=1).astype(np.uint64)
    keys = np.zeros((len(samples), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mixed(keys + samples[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 40))
    bits = mixed(samples + np.arange(_SAMPLES, dtype=np.uint64) * np.uint64(1 << 32)) % np.uint64(SKETCH_BITS)
    at = (np.arange(len(samples))[:, None] * SKETCH_BITS + bits.astype(np.int64)).ravel()
    odd = np.bincount(at, minlength=len(samples) * SKETCH_BITS).astype(np.uint8) & 1
    return keys, np.packbits(odd.reshape(len(samples), SKETCH_BITS), axis=1).view(np.uint64)


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width, dtype=np.int32)), pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for hashes, first in shingle_sets(without_nulls(batch.column(1))):
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            if len(full):
                bands, sketches = signatures(hashes, np.append(first[full], len(hashes)))
                set_keys = np.add.reduceat(mixed(hashes), first[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sizes)).take(pa.array(full)), pa.array(sizes[full]), pa.array(mixed(set_keys).view(np.int64)), _lists(bands, BANDS), _lists(sketches, SKETCH_BITS // 64)],
                    names=["id", "n_shingles", "set_key", "bands", "sketch"],
                )
            empty = batch.column(0).slice(at, len(sizes)).take(pa.array(np.flatnonzero(sizes == 0)))
            nothing = [pa.nulls(len(empty), kind) for kind in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([empty, pa.array(np.zeros(len(empty), np.int64)), *nothing], names=["id", "n_shingles", "set_key", "bands", "sketch"])
            at += len(sizes)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for hashes, first in shingle_sets(without_nulls(batch.column(1))):
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(lists)), lists], names=["id", "shingles"])
            at += len(lists)


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of each left set's intersection with each right one, by a product of 0/1 matrices."""
    vocabulary = np.unique(np.concatenate(left))
    counts = np.zeros((len(left), len(right)), np.float32)
    rows = [np.searchsorted(vocabulary, s) for s in left]
    columns = []
    for s in right:
        at = np.minimum(np.searchsorted(vocabulary, s), len(vocabulary) - 1)
        columns.append(at[vocabulary[at] == s])
    shared = np.flatnonzero(np.bincount(np.concatenate(columns), minlength=len(vocabulary)))
    for at in range(0, len(shared), 4_096):
        some = shared[at : at + 4_096]
        place = np.full(len(vocabulary), -1)
        place[some] = np.arange(len(some))
        a, b = (np.zeros((len(sets), len(some)), np.float32) for sets in (rows, columns))
        for matrix, sets in ((a, rows), (b, columns)):
            for i, s in enumerate(sets):
                found = place[s]
                matrix[i, found[found >= 0]] = 1
        counts += a @ b.T
    return counts


def _compare(block: pa.Table) -> pa.Table:
    """Links between members of different components in two blocks of a bucket, a forest of them."""
    ids, roots = block["id"].to_numpy(), block["component"].to_numpy().copy()
    sketches = np.array(block["sketch"].to_pylist(), np.int64)
    sides, sets = block["side"].to_numpy(), [np.array(s, np.int64) for s in block["shingles"].to_pylist()]
    alone = block["alone"][0].as_py()
    left, right = (np.arange(len(ids)),) * 2 if alone else (np.flatnonzero(sides == 0), np.flatnonzero(sides == 1))
    links = []
    if len(left) and len(right):
        for at in range(0, len(left), 128):
            some = left[at : at + 128]
            likely = (np.bitwise_count(sketches[some][:, None] ^ sketches[right][None]).sum(axis=2) <= most_differing_bits()) & (roots[some][:, None] != roots[right][None])
            some, others = some[likely.any(axis=1)], right[likely.any(axis=0)]
            if len(some):
                common = intersections([sets[i] for i in some], [sets[i] for i in others])
                sizes = np.array([len(s) for s in sets])
                alike = 100 * common >= SIMILARITY_PERCENT * (sizes[some][:, None] + sizes[others][None] - common)
                for i, j in zip(*np.nonzero(alike & (roots[some][:, None] != roots[others][None]))):
                    a, b = some[i], others[j]
                    if roots[a] != roots[b]:
                        links.append((ids[a], ids[b]))
                        roots[roots == roots[b]] = roots[a]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share three quarters of their shingles, directly or through others.

    A shingle is five consecutive words after lower-casing A-Z; a shorter text is one shingle, and a
    null or empty one has none and stays alone. Returns a row per input row: the id, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (whether that's the row's own id). Rows
    that share an id count as one document and are kept or dropped together; a null id is kept and
    linked with nothing. Similar pairs meet in at least one of 32 buckets with a chance above
    99.999 % and pass the sketches with one above 99.99 %.
    """
    stored = Scratch(docs.sparkSession, "near-copies").stored

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_sign, "id BIGINT, n_shingles BIGINT, set_key BIGINT, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>"), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("class_id"))
    # The inverted key gives the classes a shuffle of their own, so a class with many rows can be split.
    classes = stored(classes.where("class_id is not null").select(F.bitwise_not("set_key").alias("class_key"), "class_id"), "classes")
    of_class = signed.join(classes, F.bitwise_not(signed.set_key) == classes.class_key)
    first = stored(of_class.where("id = class_id").select("id", "bands", "sketch").dropDuplicates(["id", "bands"]), "representatives")

    placed = first.select("id", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(F.bitwise_not("bucket").alias("key"), "n")
    members = stored(placed.join(sizes, F.bitwise_not(placed.bucket) == sizes.key).select("id", "bucket", "n"), "members")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    hubs = members.join(company, "id").groupBy("bucket").agg(F.bitwise_not(F.max(F.struct("company", F.bitwise_not("id").alias("id")))["id"]).alias("hub"))
    hubs = hubs.select(F.bitwise_not("bucket").alias("key"), "hub")
    pairs = members.join(hubs, F.bitwise_not(members.bucket) == hubs.key).where("id <> hub").select("id", "hub").distinct()

    some = members.select(F.col("id").alias("member")).distinct()
    sets = stored(texts.join(some, texts.id == some.member, "left_semi").mapInArrow(_sets, "id BIGINT, shingles ARRAY<BIGINT>"), "sets").dropDuplicates(["id"])
    sketch = first.select("id", "sketch").dropDuplicates(["id"])
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("hub_sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    of_hub = lambda side: F.bitwise_not(side.hub) == F.col("hub_key")
    likely = pairs.join(sketch, "id")
    likely = likely.join(sketch.select(F.bitwise_not("id").alias("hub_key"), F.col("sketch").alias("hub_sketch")), of_hub(likely)).where(differing <= most_differing_bits()).select("id", "hub")
    both = likely.join(sets, "id")
    both = both.join(sets.select(F.bitwise_not("id").alias("hub_key"), F.col("shingles").alias("hub_shingles")), of_hub(both))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    alike = 100 * common >= SIMILARITY_PERCENT * (F.size("shingles") + F.size("hub_shingles") - common)
    links = stored(both.where(alike).select(F.col("id").alias("a"), F.col("hub").alias("b")), "hub_links")

    roots = components(links)
    known = members.where("n > 2").join(roots, members.id == roots.node, "left").select("id", "bucket", "n", F.coalesce("component", "id").alias("component"))
    divided = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select(F.bitwise_not("bucket").alias("key"))
    open_members = known.join(divided, F.bitwise_not(known.bucket) == divided.key, "left_semi")
    blocks = F.ceil(F.col("n") / BLOCK_DOCS).cast("int")
    dealt = open_members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "bucket", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("own") == F.col("other")).alias("alone"))
    found = dealt.join(sketch, "id").join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(_compare, "a BIGINT, b BIGINT")

    grouped = components(links.union(found))
    result = signed.join(classes, F.bitwise_not(signed.set_key) == classes.class_key, "left").join(grouped, F.col("class_id") == grouped.node, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "class_id", "id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`mark_near_copies` keeps, one of each group, with all their columns."""
    marked = mark_near_copies(docs, id_col, text_col)
    dropped = marked.where("not kept").select(F.col(f"`{id_col}`").alias("__dropped_id")).distinct()
    return docs.join(dropped, F.col(f"`{id_col}`").cast("long") == F.col("__dropped_id"), "left_anti")
