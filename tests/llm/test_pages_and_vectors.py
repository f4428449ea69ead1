"""Web archives and near-duplicate vectors against direct computations."""

import gzip
import hashlib
import io
import os
import struct
import zipfile

import numpy as np

from catalake.llm import archives, near_vectors

PAGES = "page_id BIGINT, url STRING, html STRING"


def test_archives_give_back_all_pages(spark, scratch):
    html = ["é" * 60, "é" * 60, "short", "short", None, "", "<p>\r\n\r\n" * 5_000, "é" * 60]
    pages = spark.createDataFrame([(i, f"http://h.example/{i} x" if i else None, h) for i, h in enumerate(html)], PAGES).repartition(3)
    archives.write_archives(pages, f"{scratch}/a")
    got = {r.page_id: r for r in archives.read_archives(spark, f"{scratch}/a").collect()}
    for i, h in enumerate(html):
        payload, first = (h or "").encode(), html.index(h)
        revisit = len(payload) >= 100 and first != i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", first) if revisit else ("response", None))
        assert got[i].payload == (None if revisit else payload)
    assert len(got) == len(html)


def test_archives_of_an_empty_table(spark, scratch):
    archives.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/e")
    assert archives.read_archives(spark, f"{scratch}/e").count() == 0


def test_zip_directories_are_read_with_and_without_zip64(monkeypatch):
    for limit in (None, 10):
        if limit:  # makes the writer use ZIP64 records for a small package
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
            monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            package.writestr("first", b"x" * 50)
            package.writestr("packed", b"y" * 50, zipfile.ZIP_DEFLATED)
            package.writestr("last", b"z" * 20)
            package.comment = b"a note"
        data = out.getvalue()
        found = archives.stored_members(io.BytesIO(data), len(data))
        assert {name: data[at : at + n] for name, (at, n) in found.items()} == {"first": b"x" * 50, "last": b"z" * 20}
        assert (struct.pack("<L", 0x06064B50) in data) == bool(limit)


def test_near_vectors_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(near_vectors, "TILE_VECTORS", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = np.concatenate([centres[rng.integers(12, size=150)] + 0.25 * rng.normal(size=(150, 8)), np.repeat(centres[:1], 30, axis=0)])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    label = np.arange(len(vectors))
    for _ in range(len(vectors)):
        label = np.array([label[row].min() for row in linked])
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None, *[0.0] * 6]), (1004, []), (1005, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    got = near_vectors.mark_near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"))
    expected = {i: (int(linked[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(vectors))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == expected | {i: (0, i, True) for i, _ in odd}
    assert near_vectors.mark_near_vectors(spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>")).count() == 0


def test_gzip_members_of_any_size():
    contents = [b"", b"a", os.urandom(30_000), b"b" * 100_000, b""]
    packed = b"".join(gzip.compress(c) for c in contents)
    assert list(archives.gzip_members(packed)) == contents and list(archives.gzip_members(b"")) == []
