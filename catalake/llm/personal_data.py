"""Personal data and the words that give it away, found and removed with DataFrame operations only.

Patterns find addresses and numbers, the protected entities. A word near an entity discloses it if
the two occur together so often that the word alone tells most of what there is to know: their
pointwise mutual information, estimated from the whole corpus, is set against the information that
the entity carries. Words at or above a share of it are replaced like the entity itself, wherever they
stand in a text that holds the entity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.llm.scratch import Scratch

CONTEXT_CHARS = 60
"""Words within this many characters of an entity count as its company."""
DISCLOSURE_SHARE = 0.8
"""Share of an entity's information from which a word discloses it."""
UNSEEN_TEXTS = 1
"""Each word is taken to stand in so many more texts, without the entity: what is seen once proves less."""

# Runs are matched possessively and from their first character on, so long ones take linear time.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Most texts lack even these and are searched no further.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
_WORD = r"[\p{L}\p{M}\p{N}]++"
ENTITY_KINDS = [*_PATTERNS]
_KINDS = [*ENTITY_KINDS, "term"]
_BLOCK = 1024  # characters; reading a part of a long text takes time from its beginning, so parts are read from blocks
_SPAN = "struct<start:int,rank:int,end:int>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array. Each step doubles the number of values behind every total, so long
    arrays take few steps; ``combine`` gets null for what lies before the first value."""

    def total(values: Column) -> Column:
        steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
        return F.aggregate(steps, values, lambda so_far, step: F.transform(so_far, lambda value, i: combine(value, F.get(so_far, i - step))))

    return _bound(values, total)


def _sum(value: Column, earlier: Column) -> Column:
    return value + F.coalesce(earlier, F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and without overlaps: structs of start, end (exclusive, in code points) and value."""

    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = _running(F.zip_with(between, found, lambda gap, value: F.char_length(gap) + F.char_length(value)), _sum)
        return F.zip_with(ends, found, lambda end, value: F.struct((end - F.char_length(value)).alias("start"), end.alias("end"), value.alias("value")))

    return _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def entities(text: Column) -> Column:
    """The protected entities of a text: structs of start, rank (of the kind), end and value, in order.

    Addresses are e-mail and IPv4 ones, numbers those of cards (12 to 19 digits with a right check
    digit) and phones (+, then 9 to 15 digits). Different kinds may overlap.
    """

    def of(kind: str) -> Column:
        rank = F.lit(_KINDS.index(kind))
        kept = F.filter(matches(text, _PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        spans = F.transform(kept, lambda m: F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end"), m["value"].alias("value")))
        return F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>"))

    return F.array_sort(F.concat(*map(of, _PATTERNS)))


def _company(text: Column, found: Column) -> Column:
    """The words outside all entities (``words``), and for each entity how many of them stand before it (``near``)."""

    def item(at: Column, rank: Column, m: Column) -> Column:
        return F.struct(at.alias("at"), rank.alias("rank"), m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value"), F.lit(False).alias("free"))

    # Words in order of their ends among entities in order of their starts: an entity overlaps a word
    # if it stands before the word and reaches beyond the word's start.
    words = F.transform(matches(text, _WORD), lambda w: item(w["end"], F.lit(-1), w))
    items = F.array_sort(F.concat(words, F.transform(found, lambda e: item(e["start"], e["rank"], e))))

    def marked(items: Column) -> Column:
        reach = _running(F.transform(items, lambda i: F.when(i["rank"] >= 0, i["end"]).otherwise(0)), F.greatest)
        return F.zip_with(items, reach, lambda i, reached: i.withField("free", (i["rank"] < 0) & (reached <= i["start"])))

    def parted(items: Column) -> Column:
        before = _running(F.transform(items, lambda i: i["free"].cast("int")), _sum)
        counted = F.filter(F.zip_with(items, before, lambda i, n: F.struct(i.alias("of"), n.alias("before"))), lambda i: i["of"]["rank"] >= 0)
        near = F.transform(counted, lambda i: F.struct(F.xxhash64(i["of"]["rank"], i["of"]["value"]).alias("entity"), i["of"]["start"].alias("start"), i["of"]["end"].alias("end"), i["before"].alias("before")))
        free = F.transform(F.filter(items, lambda i: i["free"]), lambda i: F.struct(i["start"].alias("start"), i["end"].alias("end"), i["value"].alias("term")))
        return F.struct(free.alias("words"), near.alias("near"))

    return _bound(_bound(items, marked), parted)


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))), F.lower))


def _disclosing(contexts: DataFrame, found: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """(entity, term): the words that give an entity away. All is counted in different texts, so copies
    of a document change nothing."""
    met = scratch.stored(contexts.groupBy("entity", "term").agg(F.countDistinct("digest").alias("n_both")), "met")
    different = texts.dropDuplicates(["digest"]).select(F.explode(_words(F.col("text"))).alias("asked"))
    with_term = different.groupBy("asked").agg(F.count("*").alias("n_term"))
    with_entity = found.select("digest", F.explode("near.entity").alias("of_entity")).groupBy("of_entity").agg(F.countDistinct("digest").alias("n_entity"))
    total = found.agg(F.countDistinct("digest").alias("n_all"))
    known = met.join(with_term, met.term == with_term.asked).join(with_entity, met.entity == with_entity.of_entity).join(F.broadcast(total))
    shared = F.log2(F.col("n_all") * F.col("n_both") / (F.col("n_entity") * (F.col("n_term") + UNSEEN_TEXTS)))
    return known.where(shared >= DISCLOSURE_SHARE * F.log2(F.col("n_all") / F.col("n_entity"))).where("n_all > n_entity").select("entity", "term")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``spans``, all that must go, as structs of start, rank and end.

    ``rank`` counts through email, ip, card, phone and term, the words that disclose an entity of the
    same document. Words within an entity's own span are not terms. Null counts as an empty text, which
    has no spans. Rows that repeat an id are judged one by one.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.md5("text")))

    found = texts.withColumn("found", entities(F.col("text"))).withColumn("row", F.monotonically_increasing_id())
    base = F.transform("found", lambda e: F.struct(e["start"].alias("start"), e["rank"].alias("rank"), e["end"].alias("end")))
    company = F.when(F.size("found") > 0, _company(F.col("text"), F.col("found")))
    found = scratch.stored(found.select("id", "row", "digest", base.alias("base"), company.alias("company")).select("id", "row", "digest", "base", "company.*"), "found")

    def around(e: Column) -> Column:
        most = (CONTEXT_CHARS + 1) // 2  # no more words fit in on one side
        closest = F.slice("words", F.greatest(e["before"] - most, F.lit(0)) + 1, F.lit(2 * most))
        inside = F.filter(closest, lambda w: (w["start"] > e["start"] - CONTEXT_CHARS) & (w["end"] <= e["end"] + CONTEXT_CHARS))
        return F.struct(e["entity"].alias("entity"), inside["term"].alias("terms"))

    contexts = found.select("digest", F.explode(F.transform("near", around)).alias("near")).select("digest", "near.entity", F.explode("near.terms").alias("term"))

    # By the term first: it discloses few entities, while a frequent entity may have many terms. What
    # is found is stored, so that Spark knows its size and can spare the words a shuffle.
    told = _disclosing(contexts, found, texts, scratch).select(F.col("entity").alias("of_entity"), F.col("term").alias("of_term"))
    held = found.select(F.col("row").alias("of_row"), F.explode(F.array_distinct("near.entity")).alias("entity"))
    terms = found.select("row", F.explode(F.array_distinct("words.term")).alias("term")).join(scratch.stored(told, "told"), F.col("term") == F.col("of_term"))
    terms = terms.join(held, (F.col("row") == F.col("of_row")) & (F.col("of_entity") == F.col("entity")), "left_semi")
    terms = scratch.stored(terms.select(F.col("row").alias("of_row"), F.col("term").alias("of_term")).distinct(), "terms")
    places = found.select("row", F.explode("words").alias("word")).join(terms, (F.col("row") == F.col("of_row")) & (F.col("word.term") == F.col("of_term")), "left_semi")
    place = F.struct(F.col("word.start").alias("start"), F.lit(_KINDS.index("term")).alias("rank"), F.col("word.end").alias("end"))
    added = places.groupBy(F.col("row").alias("of_row")).agg(F.collect_list(place).alias("added"))

    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))))
    return found.select("id", "row", "base").join(added, F.col("row") == F.col("of_row"), "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names it."""
    kinds = F.array(*map(F.lit, _KINDS))

    def pieces(blocks: Column, reach: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = F.floor(start / _BLOCK).cast("int")
            near = F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * _BLOCK + 1, end - start)

        # Before each span, the text since the end of all earlier ones; a span that begins within them isn't shown.
        def piece(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(s["start"] >= at, F.concat(part(at, s["start"]), F.lit("["), F.get(kinds, s["rank"]), F.lit("]"))).otherwise("")

        end = F.coalesce(F.get(reach, F.size(reach) - 1), F.lit(0))
        return F.concat(F.array_join(F.transform(spans, piece), ""), part(end, F.char_length(text)))

    reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    return _bound(blocks, lambda blocks: _bound(reach, lambda reach: pieces(blocks, reach)))
