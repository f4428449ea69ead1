"""Exact and near copies and repeated passages against brute-force versions."""

import hashlib
import re

import pytest

from catalake.llm import near_copies
from catalake.llm.components import components
from catalake.llm.exact_copies import DigestIndex, drop_copies, mark_copies
from catalake.llm.repeated_passages import remove_repeated_passages, run_lengths

from .corpus import SCHEMA, documents, edited_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def folded(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def shingles(text):
    w = WORD.findall(folded(text))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def grouped(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_copies_match_all_pairs(spark):
    texts = edited_copies()
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = grouped(len(texts), links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.mark_near_copies(documents(spark, texts)).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    assert {r.doc_id for r in near_copies.drop_near_copies(documents(spark, texts)).collect()} == set(label)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCS", 3)
    texts = edited_copies(seed=8, groups=4) * 2
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = {r.doc_id: r.component_id for r in near_copies.mark_near_copies(documents(spark, texts)).collect()}
    assert got == dict(enumerate(grouped(len(texts), links)))


def test_near_copies_of_odd_rows(spark):
    copy = " ".join(map(str, range(30)))
    rows = near_copies.mark_near_copies(documents(spark, [(None, copy), (4, copy), (4, copy), (7, copy), (9, None)])).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in rows), key=str) == [(4, 4, True), (4, 4, True), (7, 4, False), (9, 9, True), (None, None, True)]
    assert near_copies.mark_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5)], "a BIGINT, b BIGINT")
    assert {tuple(r) for r in components(links).collect()} == {(i, 100) for i in range(100, 161)} | {(7, 3), (3, 3)}


def test_exact_copies_keep_the_largest_id(spark, scratch):
    texts = ["Same", "same", "SAME", None, "", "É", "é", "other"]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in mark_copies(docs, DigestIndex(spark, f"{scratch}/a", 4)).collect()}
    same = {i: [j for j, t in enumerate(texts) if folded(t) == folded(texts[i])] for i in range(len(texts))}
    assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(folded(texts[i]).encode()).hexdigest()) for i, g in same.items()}


def test_digest_index_persists_between_batches(spark, scratch):
    first = drop_copies(documents(spark, [(1, "a"), (2, "A"), (2, "A"), (None, "b")]), DigestIndex(spark, f"{scratch}/b", 4))
    assert {(r.doc_id, r.text) for r in first.collect()} == {(2, "A"), (None, "b")} and first.count() == 2
    later = DigestIndex(spark, f"{scratch}/b", 4)
    assert {(r.doc_id, r.keep_id, r.kept) for r in mark_copies(documents(spark, [(8, "a"), (9, "c")]), later).collect()} == {(8, 2, False), (9, 9, True)}
    assert drop_copies(spark.createDataFrame([], SCHEMA), later).count() == 0


@pytest.mark.parametrize(("window", "first"), [(13, 7), (13, 2), (4, 9), (1, 1)])
def test_repeated_passages_match_a_scan_in_id_order(spark, window, first):
    texts = edited_copies(seed=window) + ["x y " * 30, "Y " + "x y " * 9]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        runs = [tuple(w[a : a + window]) for a in range(len(w) - window + 1)]
        gone = {a + k for a, run in enumerate(runs) if run in seen for k in range(window)}
        seen.update(runs)
        expected[i] = (len(w), len(gone), " ".join(x for a, x in enumerate(w) if a not in gone))
    got = remove_repeated_passages(documents(spark, texts), window, first)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got.collect()} == expected


def test_repeated_passages_of_odd_rows(spark):
    text = " ".join(map(str, range(20)))
    rows = remove_repeated_passages(documents(spark, [(5, text), (5, text), (None, text), (6, f"new {text}")])).collect()
    assert sorted((str(r.doc_id), r.n_removed, r.kept_text) for r in rows) == [("5", 0, text), ("5", 0, text), ("6", 20, "new"), ("None", 20, "")]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert run_lengths(50, 7) == [7, 14, 28, 50]
