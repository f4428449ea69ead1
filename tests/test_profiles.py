"""Release-version sets, source-type profile and tag frequencies against brute-force recounts of
small hand-built tables with NULLs, exact copies, case and blank variants and a hot key."""

from collections import Counter, defaultdict

from catalake.plans import profiles as P

RESOURCES = [(1,), (2,), (3,), (3,), (4,)]
RELEASES = [
    (10, "3.9", 1),
    (11, "3.14", 1),
    (12, "3.14", 1),
    (13, None, 1),
    (14, "3.10", 2),
    (15, "3.2", None),
    (16, "3.3", 99),
    (17, None, 3),
]


def test_release_versions_sorted_as_text_with_null_last(spark):
    resources = spark.createDataFrame(RESOURCES, "id bigint")
    releases = spark.createDataFrame(RELEASES, "id bigint, release_version string, resource_id bigint")
    got = {r.resource_id: (r.release_versions, r.n_release_rows) for r in P.resource_release_versions(resources, releases).collect()}
    assert got == {
        1: (["3.14", "3.9", None], 4),
        2: (["3.10"], 1),
        3: ([None], 1),
        4: ([], 0),
    }


SOURCES = [
    (1, "FASTA", 1),
    (2, "FASTA", 1),
    (3, "fasta", 2),
    (4, " Fasta ", 2),
    (5, "bed ", 3),
    (6, "BED", None),
    (7, None, 4),
    (8, None, None),
    (9, "\tbed", 5),
]


def brute_source_profile(rows):
    stored = defaultdict(list)
    for _, t, rid in rows:
        stored[t].append(rid)
    norm = lambda t: None if t is None else t.strip(" ").lower()
    by_norm = defaultdict(list)
    for t, rids in stored.items():
        by_norm[norm(t)].append(len(rids))
    return {
        t: (norm(t), len(rids), len({r for r in rids if r is not None}), sum(by_norm[norm(t)]), len(by_norm[norm(t)]))
        for t, rids in stored.items()
    }


def test_source_type_profile_matches_brute_force(spark):
    df = spark.createDataFrame(SOURCES, "id bigint, sourcetype string, resource_id bigint")
    got = {
        r.sourcetype: (r.normalized_sourcetype, r.rows, r.resources, r.normalized_rows, r.variants)
        for r in P.source_type_profile(df).collect()
    }
    assert got == brute_source_profile(SOURCES)
    assert got["FASTA"] == ("fasta", 2, 1, 4, 3)
    assert got["\tbed"][0] == "\tbed"


# A hot tag on most rows, exact copies (same id), the same tag under two ids, NULL tags and ids.
TAGS = [(i, "Hot", i % 3 + 1) for i in range(30)] + [
    (100, "Cell", 1),
    (100, "Cell", 1),
    (101, "Cell", 1),
    (102, "cell", 2),
    (103, None, 2),
    (103, None, 2),
    (104, None, None),
    (105, " Cell", None),
]


def test_tag_frequencies_count_exact_copies_once(spark):
    df = spark.createDataFrame(TAGS, "id bigint, tag string, resource_id bigint")
    got = {r.tag: (r.rows, r.stored_rows, r.resources) for r in P.tag_frequencies(df).collect()}
    distinct = set(TAGS)
    stored = Counter(t for _, t, _ in TAGS)
    expected = {
        tag: (sum(1 for row in distinct if row[1] == tag), stored[tag], len({row[2] for row in distinct if row[1] == tag and row[2] is not None}))
        for tag in stored
    }
    assert got == expected
    assert got["Cell"] == (2, 3, 1) and got[None] == (2, 3, 1) and got["Hot"] == (30, 30, 3)


def _feeds_of_exchanges(df, capsys):
    df.explain(mode="simple")
    plan = [line.strip(" :+-") for line in capsys.readouterr().out.splitlines()]
    return [plan[i + 1] for i, line in enumerate(plan[:-1]) if line.startswith("Exchange hashpartitioning")]


def test_hot_tag_is_reduced_before_every_shuffle(spark, capsys):
    # A third of all rows carry one tag on one resource; every 97th row is stored twice.
    def row(i):
        return (i, "Hot", 1) if i % 3 == 0 else (i, f"t{i % 50}", i % 700)

    rows = [row(i) for i in range(30_000)]
    rows += [row(i) for i in range(0, 30_000, 97)]
    df = spark.createDataFrame(rows, "id bigint, tag string, resource_id bigint").repartition(8)
    result = P.tag_frequencies(df)

    distinct = set(rows)
    stored = Counter(t for _, t, _ in rows)
    expected = {
        t: (sum(1 for r in distinct if r[1] == t), stored[t], len({r[2] for r in distinct if r[1] == t}))
        for t in stored
    }
    assert {r.tag: (r.rows, r.stored_rows, r.resources) for r in result.collect()} == expected
    assert expected["Hot"] == (10_000, 10_000 + len(range(0, 30_000, 291)), 1)

    feeds = _feeds_of_exchanges(result, capsys)
    assert feeds and all("HashAggregate" in f for f in feeds), feeds


def test_hot_resource_release_sets_are_reduced_before_every_shuffle(spark, capsys):
    # Resource 1 is named by a third of the release rows; versions cycle through 20 texts.
    releases = [(i, f"3.{i % 20}", 1 if i % 3 == 0 else i % 900) for i in range(30_000)]
    resources = spark.createDataFrame([(i,) for i in range(1, 1000)], "id bigint")
    rel = spark.createDataFrame(releases, "id bigint, release_version string, resource_id bigint").repartition(8)
    result = P.resource_release_versions(resources, rel)

    by_resource = defaultdict(list)
    for _, v, rid in releases:
        by_resource[rid].append(v)
    expected = {rid: (sorted(set(by_resource[rid])), len(by_resource[rid])) for rid in range(1, 1000)}
    assert {r.resource_id: (r.release_versions, r.n_release_rows) for r in result.collect()} == expected
    assert expected[1][1] == sum(1 for i in range(30_000) if i % 3 == 0 or i % 900 == 1) and expected[950] == ([], 0)

    feeds = _feeds_of_exchanges(result, capsys)
    assert feeds and all("HashAggregate" in f for f in feeds), feeds


def test_hot_source_type_is_reduced_before_every_shuffle(spark, capsys):
    # One stored type on a third of the sources, the rest spread over case and blank variants.
    variants = ["bed", "BED", "bed ", " Bed", "gtf", "GTF", None]
    sources = [(i, "FASTA" if i % 3 == 0 else variants[i % 7], i % 500) for i in range(30_000)]
    df = spark.createDataFrame(sources, "id bigint, sourcetype string, resource_id bigint").repartition(8)
    result = P.source_type_profile(df)

    got = {r.sourcetype: (r.normalized_sourcetype, r.rows, r.resources, r.normalized_rows, r.variants) for r in result.collect()}
    assert got == brute_source_profile(sources)
    assert got["FASTA"][1] == 10_000

    feeds = _feeds_of_exchanges(result, capsys)
    assert feeds and all("HashAggregate" in f for f in feeds), feeds


def test_source_summary_keeps_unknown_sizes_and_times_apart(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2024, 6, 7, 8, 9, 10)
    resources = spark.createDataFrame([(1,), (2,), (3,), (3,)], "id bigint")
    sources = spark.createDataFrame(
        [
            (10, 100, t1, "FASTA", 1),
            (11, None, t2, "fasta", 1),
            (12, 50, None, None, 1),
            (13, None, None, "BED", 2),
            (14, 7, t1, "BED", None),
            (15, 9, t2, "GTF", 99),
        ],
        "id bigint, sourcesize bigint, sourcelastmodifieddate timestamp_ntz, sourcetype string, resource_id bigint",
    )
    got = {r.resource_id: tuple(r)[1:] for r in P.resource_source_summary(resources, sources).collect()}
    assert got == {
        1: (3, 150, t2, ["FASTA", "fasta", None]),
        2: (1, None, None, ["BED"]),
        3: (0, None, None, []),
    }
