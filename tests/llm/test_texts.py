"""Languages, personal data, mixing and the whole pipeline."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from catalake.llm import jobs, language, mixing, personal_data

from .corpus import SCHEMA, documents


def test_held_out_documents_get_their_language(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    parser = language.CrossParser.learned({"aa": ["lorem ipsum dolor sit amet " * 9], "bb": ["quick brown foxes jump over dogs " * 9]})
    docs = documents(spark, [None, "", "123 !", "IPSUM dolor", "brown dogs " * 9_000]).withColumn("score", F.lit("replaced"))
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, parser).collect()} == {0: "und", 1: "und", 2: "und", 3: "aa", 4: "bb"}
    nothing = language.learn(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_languages_of_short_and_long_texts_are_learned(spark):
    # Texts and languages made up for the test.
    short = [(i, f"lorem ipsum {word}", "aa") for i, word in enumerate("dolor sit amet elit sed".split())]
    long = [(i, "42 " * 3_000 + "quick brown foxes jump over dogs " * 900, "bb") for i in range(10, 13)]
    docs = spark.createDataFrame([(i, text, lang, "s", len(text)) for i, text, lang in short + long], SCHEMA)
    parser = language.learn(docs)
    assert parser.languages == ["aa", "bb"]
    assert parser.predict(["ipsum dolor", "brown dogs jump"])[0] == ["aa", "bb"]
    assert language.learn(docs, sample_docs=0).languages == ["aa", "bb"]


def test_rare_letters_tell_languages_apart():
    # Languages made up for the test, with 600 letters each.
    letters = {lang: [chr(0x4E00 + 600 * i + j) for j in range(600)] for i, lang in enumerate(["aa", "bb", "cc"])}
    parser = language.CrossParser.learned({lang: ["".join(own)] for lang, own in letters.items()})
    texts = ["".join(own[at : at + 40]) for own in letters.values() for at in (0, 300, 560)]
    assert parser.predict(texts)[0] == ["aa"] * 3 + ["bb"] * 3 + ["cc"] * 3
    assert parser.phrases(texts)[0][1].tolist() == [40.0] * 3 + [1.0] * 3 + [40.0] * 3
    assert parser.phrases(["".join(letters["bb"][300:310] + letters["bb"][100:110])])[0][:, 0].tolist() == [20.0, 2.0, 20.0]


@pytest.mark.parametrize("letters", [12, 400])
def test_phrases_equal_a_plain_longest_match_search(letters):
    # Languages made up for the test; with 400 letters, some are beyond the frequent ones.
    rng = random.Random(letters)
    alphabet = [chr(0x4E00 + i) for i in range(letters)] + [" "] * (letters // 6)
    write = lambda known, n: "".join(rng.choice(known) for _ in range(n))
    samples = {"aa": write(alphabet, 3_000), "bb": write(alphabet[letters // 3 :], 3_000)}
    parser = language.CrossParser.learned({lang: [text] for lang, text in samples.items()})
    texts = ["", write(alphabet, 1), samples["aa"][700:1_500], samples["bb"][:400] + "zq" + write(alphabet, 600), write(alphabet, 2_000)]
    as_text = lambda text: "".join(chr(0x100 + int(c)) for c in language._symbols(text, parser.symbol_of))

    def phrases(text, sample):
        count, text, sample = 0, as_text(text), as_text(sample)
        for stretch in (text[at : at + language.STRETCH] for at in range(0, len(text), language.STRETCH)):
            while stretch:
                longest = 1
                while longest < len(stretch) and stretch[: longest + 1] in sample:
                    longest += 1
                count, stretch = count + 1, stretch[longest:]
        return count

    counts, sizes = parser.phrases(texts)
    assert counts.tolist() == [[phrases(text, samples[lang]) for text in texts] for lang in parser.languages]
    assert sizes.tolist() == [len(as_text(text)) for text in texts]


def test_only_texts_without_letters_leave_an_unlabelled_corpus(spark):
    docs = documents(spark, [None, "", "123 !", "hello", "x" * 9_000]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(3, "und"), (4, "und")}


# Addresses and numbers made up for the test.
PRIVATE = [
    "Write to a.b+c@mail.example.org, or x@y, or @z.org.",
    "é 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5 and 7.7.7",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112 now",
    "call +49 (30) 1234-5678 or +1 2",
    "4111111111111111@shop.example.com +4111111111111111",
    None,
    "",
    "a" * 50_000 + "@" + "b-" * 2_000,
]


def spans_of(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(s))) % 10 == 0
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), i, m.end()) for i, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m.group()))


def test_personal_data_matches_plain_patterns(spark):
    texts = PRIVATE[:-1]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert got == {i: spans_of(t or "") for i, t in enumerate(texts)}
    long = personal_data.find_personal_data(documents(spark, PRIVATE[-1:])).first()
    assert long.spans == []
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_that_disclose_an_entity_go_with_it(spark):
    texts = [f"note {'abc'[i]} from Zanzibarius at zed@mail.example.org today" for i in range(3)]
    texts += [f"note from someone at p{i}@mail.example.org today" for i in range(40)] + ["note from nobody today"] * 200
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs)
    shown = found.join(docs.select("doc_id", "text"), "doc_id").select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("shown"))
    shown = {r.doc_id: r.shown for r in shown.collect()}
    assert shown[0] == "note a from [term] at [email] today"
    assert shown[5] == "note from someone at [email] today" and shown[100] == "note from nobody today"


def redacted(docs):
    found = personal_data.find_personal_data(docs).join(docs.select("doc_id", "text"), "doc_id")
    return {r.doc_id: r.shown for r in found.select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("shown")).collect()}


def test_disclosing_words_go_from_the_whole_text(spark):
    # Names and addresses made up for the test.
    far = " and so on" * 30
    texts = [f"Zanzibarius at zed@mail.example.org {'abc'[i]}{far} yours, ZANZIBARIUS" for i in range(3)]
    texts += [f"note {i} from someone at p{i}@mail.example.org today{far} yours" for i in range(40)] + ["Zanzibarius alone"]
    shown = redacted(documents(spark, texts))
    assert shown[0] == f"[term] at [email] a{far} yours, [term]"
    assert shown[43] == "Zanzibarius alone"


def test_copies_hide_no_disclosing_word(spark):
    # Names and addresses made up for the test.
    texts = [f"note {'abc'[i]} from Zanzibarius at zed@mail.example.org today" for i in range(3)]
    texts += [f"note {i} from someone at p{i}@mail.example.org today" for i in range(40)]
    shown = redacted(documents(spark, texts + texts[:1] * 200))
    assert {shown[i] for i in (0, 43, 242)} == {"note a from [term] at [email] today"}
    assert shown[1] == "note b from [term] at [email] today"


def test_a_long_log_full_of_addresses(spark):
    # Hosts and addresses made up for the test; the name in front of the repeated address discloses it.
    rng = random.Random(5)
    lines = [f"host{'𝒳é'[i % 2]} 10.{i % 250}.{i // 250}.{rng.randrange(400)} +49 170 {rng.randrange(10**6, 10**7)} ok\n" for i in range(6_000)]
    lines[3_000] = lines[5_900] = "Zanzibarius zed@mail.example.org\n"
    text = "".join(lines)
    docs = documents(spark, [text, "nothing here"] + [f"host ok {i}" for i in range(50)])
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [s for s in spans[0] if s[1] < 4] == spans_of(text) and len(spans_of(text)) > 9_000
    assert [text[a:b] for a, rank, b in spans[0] if rank == 4].count("Zanzibarius") == 2
    expected, at = "", 0
    for start, rank, end in spans[0]:
        if start >= at:
            expected += text[at:start] + f"[{['email', 'ip', 'card', 'phone', 'term'][rank]}]"
        at = max(at, end)
    assert redacted(docs)[0] == expected + text[at:]


def test_counts_and_digests_of_personal_data(spark, scratch):
    # Addresses and numbers made up for the test.
    documents(spark, ["ask a@b.org or 10.0.0.1", None, "card 4111 1111 1111 1111, call +49 170 1234567"]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, scratch).collect()}
    listed = {0: "email:4:11,ip:15:23", 1: "", 2: "card:5:24,phone:31:46"}
    assert {i: r.spans for i, r in rows.items()} == listed
    assert {i: r.base_sha256 for i, r in rows.items()} == {i: hashlib.sha256(s.encode()).hexdigest() for i, s in listed.items()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(rows.items())] == [(1, 1, 0, 0), (0, 0, 0, 0), (0, 0, 1, 1)]


def test_rare_entities_are_disclosed_too(spark):
    # Names and addresses made up for the test.
    texts = ["note from Li at once@mail.example.org today", "note from agent47 at twice@mail.example.org today", "today agent47 at twice@mail.example.org note from"]
    texts += [f"note from someone at p{i}@mail.example.org today" for i in range(60)]
    shown = redacted(documents(spark, texts))
    assert shown[0] == "note from [term] at [email] today" and shown[1] == shown[0]
    assert shown[2] == "today [term] at [email] note from" and shown[3] == "note from someone at [email] today"


def test_mixture_reaches_its_target_shares(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small").alias("source"), F.lit("x").alias("copy"))
    mixed = mixing.mix(docs, {"big": 1, "small": 2, None: 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert counts[source] == pytest.approx(30_000 * share, rel=0.05)
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(7), {"big": 1, "small": 2, None: 1}).collect()), key=str)


def test_mixtures_of_odd_tables(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mix(documents(spark, [None, "", "a"]), {"unknown": 1.0}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix(documents(spark, ["a"]), {"s0": -1.0})


def test_pipeline_keeps_one_of_each_group_and_tokenizes_it(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    assert rows and all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() and r.n_tokens == len(r.ids) for r in rows)
    kept = [texts[i].lower() for i in {r.doc_id for r in rows}]
    assert len(set(kept)) == len(kept)


def test_pipeline_of_an_empty_table(spark, scratch):
    assert "TOKENIZER_DIR" in os.environ
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def plain_count(mean, draw):
    """The inverse of the Poisson distribution by adding up its terms."""
    count, term = 0, math.exp(-mean)
    total = term
    while total <= draw:
        count += 1
        term *= mean / count
        total += term
    return count


def test_mixed_counts_equal_a_plain_inversion(spark):
    texts = [(i, "x" * (1 + i % 50) if i % 9 else None) for i in range(600)]
    docs = documents(spark, [*texts, (7, "again"), (7, "again")]).withColumn("steps", F.lit("kept")).withColumn("of_source", F.lit("kept"))
    rates = {r.of_source: r.rate for r in mixing.source_rates(docs, {"s0": 5, "s1": 1}).collect()}
    draws = docs.select("doc_id", "text", "source", mixing.uniform("doc_id", "text", seed=mixing.SEED).alias("draw")).collect()
    expected = Counter()
    for r in draws:
        expected[r.doc_id, r.text] += plain_count(rates[r.source], r.draw)
    mixed = mixing.mix(docs, {"s0": 5, "s1": 1}).collect()
    assert Counter((r.doc_id, r.text) for r in mixed) == +expected and {r.steps for r in mixed} == {r.of_source for r in mixed} == {"kept"}


def test_a_tiny_source_beside_a_huge_one(spark):
    docs = spark.createDataFrame([(1, "ten signs.", "tiny"), (2, "long " * 1_000_000, "huge")], "doc_id BIGINT, text STRING, source STRING")
    counts = {r.source: r["count"] for r in mixing.mix(docs, {"tiny": 1, "huge": 1}).groupBy("source").count().collect()}
    assert counts["tiny"] in (250_000, 250_001)


def test_documents_are_not_shuffled_by_source(spark):
    plan = mixing.mix(documents(spark, ["a", "b", "c"]))._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
