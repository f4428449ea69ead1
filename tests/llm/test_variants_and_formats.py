"""Spelling variants, fill-in-middle documents and chat windows against plain versions of each."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalake.llm import chat, fill_in_middle, spelling

from .corpus import SCHEMA, documents


def one_edit(a, b):
    """Whether two different words differ by one code point inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len, reverse=True)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[same + 1 :] == b[same + (len(a) == len(b)) :]


def plain_variants(counts):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return rows


def test_composition_accepts_exactly_the_pairs_one_edit_apart():
    rng = random.Random(2)
    for _ in range(200):
        words = sorted({"".join(rng.choice("aé\U0001f600") for _ in range(rng.randrange(6))) for _ in range(rng.randrange(1, 30))})
        pairs = [tuple(sorted(p)) for p in spelling.one_edit_pairs(spelling.minimal_acceptor(words))]
        assert sorted(pairs) == [p for p in itertools.combinations(words, 2) if one_edit(*p)]


@pytest.mark.parametrize("partition_words", [1, 3, 5_000])
def test_near_words_in_partitions_of_any_size(spark, partition_words):
    rng = random.Random(partition_words)
    counts = {"".join(rng.choice("abc") for _ in range(rng.randrange(1, 8))): rng.randrange(1, 9) for _ in range(250)}
    found = spelling.near_words(spark.createDataFrame(list(counts.items()), "word STRING, n BIGINT"), partition_words)
    expected = {(w, n_near, best) for w, n_near, best in ((w, sum(one_edit(w, o) for o in counts), min((o for o in counts if one_edit(w, o)), key=lambda o: (-counts[o], o), default=None)) for w in counts) if n_near}
    assert {(r.word, r.n_near, r.best) for r in found.collect()} == expected


def test_variants_of_words(spark):
    rng = random.Random(8)
    counts = Counter({"straße": 40, "strasse": 9, "strase": 4, "strasen": 3, "rares": 2, "word": 9, "a" * 3_000: 6, "a" * 3_001: 3})
    counts.update({"".join(rng.choice("ab") for _ in range(rng.randrange(5, 9))): rng.randrange(3, 30) for _ in range(60)})
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word STRING, n INT").repartition(3))
    assert {tuple(r) for r in found.collect()} == plain_variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert spelling.group_variants(spark.createDataFrame([], "word STRING")).count() == 0


def test_letter_runs(spark):
    runs = spark.createDataFrame([("Don't ÉTÉ_ça 9x\nŁódź",), (None,)], "t STRING").select(spelling.letter_runs(F.col("t"))).collect()
    assert [r[0] for r in runs] == [["don", "t", "ÉtÉ", "ça", "x", "ód"], []]


UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_middle(doc_id, text):
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 80 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h[3] % 100 < 80 else "psm", len(prefix), len(middle), out


def test_fill_in_middle_and_back(spark):
    rng = random.Random(6)
    signs = ["a", "é", "中", "\U0001f600", " ", "\n", "\x0b", "\x85", "<", "P", ">", "<P", "S>"]
    texts = [None, "", " ", "x", "<M>", "long text\n" * 30_000, *("".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(400))]
    pairs = [*enumerate(texts), (None, "no id"), (4, "again"), (4, "again")]
    docs = documents(spark, pairs).withColumn("form", F.lit("replaced")).withColumn("n", F.lit("replaced"))
    rows = fill_in_middle.restore(fill_in_middle.fill_in_middle(docs)).collect()
    expected = Counter((i, t, *plain_middle(i, t or ""), t or "") for i, t in pairs)
    assert Counter((r.doc_id, r.text, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in rows) == expected
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("block", [1, 7])
def test_displacements_carry_over_blocks(monkeypatch, block):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", block)
    texts, draws = ["ab cd ef", "é ü ñ ", "", "x y"], pa.array([5, 2, 1, 90, 1, 2, 1, 1, 0, 0, 0, 0, 1, 1, 1, 1]).to_numpy().reshape(-1, 4)
    _, forms, _, _, outputs = fill_in_middle.rearrange(pa.array(texts), draws)
    assert outputs.to_pylist() == ["<P>ab<S> ef<M> cd", "<S> ñ <P>é<M> ü", "", "<S> y<P>x<M>"] and fill_in_middle.restored(outputs, forms).to_pylist() == texts


# Made-up conversations; some texts imitate the template's control strings.
TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def made_up_turns():
    rng = random.Random(5)
    rows = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]"), (-6, 0, None, None), (-5, None, "assistant", "<\\s> <\\\\/s> [\\INST] <s"), (-5, 1, "assis</s>tant", "<s>x")]
    for conv in range(12):
        first = [(conv, -1, "system", "rule " * rng.choice([3, 20, 90]))] if conv % 3 else []
        rows += first + [(conv, i, ("user", "assistant")[i % 2], "w " * rng.choice([0, 5, 30, 400 if i % 7 == 0 else 9]) + f"é{i}") for i in range(rng.randrange(1, 60))]
    return rows


def digests(rows):
    expected = {}
    for conv, turns in itertools.groupby(sorted(rows, key=lambda r: (r[0], -9 if r[1] is None else r[1])), key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv] = (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return expected


def test_chat_windows_hold_every_turn_once(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, TURNS).repartition(4).withColumn("window", F.lit("ignored"))
    windows = chat.format_conversations(turns, window_tokens=200, history_tokens=40).persist()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(windows).collect()}
    assert got == digests(rows)

    size = lambda text: len(re.findall(r"[^\W\d_]+|\d|[^\s\w]", text)) + 3
    by_conv = {}
    for r in sorted(windows.collect(), key=lambda r: (r.conv_id, r.window)):
        by_conv.setdefault(r.conv_id, []).append(re.findall(r"(?s)<s>(.*?)\[INST\](.*?)</s>", r.formatted))
        assert sum(map(size, (t for _, t in by_conv[r.conv_id][-1]))) <= 200 or any(size(t) > 50 for _, t in by_conv[r.conv_id][-1])
    system = {conv: text for conv, turn, role, text in rows if role == "system" and size(text) <= 50}
    assert all(w[0] == ("system", system[conv]) for conv, all_of_it in by_conv.items() if conv in system for w in all_of_it)
    assert max(map(len, by_conv.values())) > 3 and windows.where("n_repeated > 1").count() > 3


def test_chat_windows_of_odd_tables(spark):
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).count() == 0
    twice = spark.createDataFrame([(None, 0, "assistant", "a"), (None, 0, "assistant", "a")], TURNS)
    assert [(r.n_turns, r.loss_chars) for r in chat.conversation_digests(chat.format_conversations(twice)).collect()] == [(2, 2)]


def test_escaping_is_reversible(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["<", "[", "\\", "/", "s>", "INST]", "x", "$1"]) for _ in range(rng.randrange(12))) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", chat.escaped(F.col("t")).alias("e")).select("t", "e", chat.unescaped(F.col("e")).alias("u")).collect()
    assert all(r.t == r.u and not re.search(r"</?s>|\[/?INST\]", r.e) for r in rows)
