"""Spelling variants by finite-state composition.

A minimal acceptor of the vocabulary is composed with a transducer that makes one edit (a code point
inserted, deleted or replaced) and with the acceptor again. What the composition accepts are the pairs of
words one edit apart. Up to the edit, both words take the same path from the initial state.

The composition is enumerated in partitions. Two words one edit apart share their first half or
their second one, so a partition holds the words with a common half, and its initial state is the one
behind that half. Partitions with too many words are divided again by halves of what is left. Each pair
belongs to one partition only, and partitions return a summary per word, never their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.llm.exact_copies import normalized
from catalake.llm.scratch import Scratch

LEAST_CHARS = 5
LEAST_COUNT = 3
PARTITION_WORDS = 5_000
"""A partition with more words is divided, as long as more than one code point is left to differ."""
FORM_RATIO = 2
"""A word is a variant of a near one that occurs at least so many times as often."""

State = tuple[bool, dict[str, int]]


def letter_runs(text: Column) -> Column:
    """The unbroken runs of Latin letters in a text, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(normalized(text), F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))


def minimal_acceptor(words: list[str]) -> list[State]:
    """The smallest automaton that accepts just the given words, which must be sorted and distinct.

    States are (accepting, moves by letter); the last one is initial.
    """
    states: list[State] = []
    known: dict[tuple, int] = {}
    path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]  # along the latest word; still growing
    latest = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            (accepting,), moves = path.pop()
            key = (accepting, *moves.items())
            if key not in known:
                known[key] = len(states)
                states.append((accepting, moves))
            path[-1][1][latest[len(path) - 1]] = known[key]

    for word in words:
        same = 0
        while same < len(latest) and same < len(word) and latest[same] == word[same]:
            same += 1
        close(same)
        path.extend(([False], {}) for _ in word[same:])
        path[-1][0][0] = True
        latest = word
    close(0)
    return [*states, (path[0][0][0], path[0][1])]


def _both_accept(states: list[State], one: int, other: int, not_first: str = "") -> Iterator[str]:
    """What both states accept, once the edit is made and only equal letters may follow."""
    todo = [(one, other, "")]
    while todo:
        one, other, read = todo.pop()
        (ends, moves), (also_ends, also_moves) = states[one], states[other]
        if ends and also_ends:
            yield read
        for letter, to in moves.items():
            if letter in also_moves and (read or letter != not_first):
                todo.append((to, also_moves[letter], read + letter))


def _edits(states: list[State], state: int) -> list[tuple[str, str]]:
    """How two words may go on that differ from this state on, the longer one first."""
    found, moves = [], list(states[state][1].items())
    for i, (letter, to) in enumerate(moves):
        found += [(letter + rest, rest) for rest in _both_accept(states, to, state, letter)]
        for other, other_to in moves[i + 1 :]:
            found += [(letter + rest, other + rest) for rest in _both_accept(states, to, other_to)]
    return found


def one_edit_pairs(states: list[State], differ_before: int | None = None) -> Iterator[tuple[str, str]]:
    """The pairs of accepted words one edit apart, each once with the longer word first.

    ``differ_before`` leaves out the pairs whose first so many code points are equal. What follows an
    edit is worked out once per state, however many paths lead there.
    """
    edits: dict[int, list[tuple[str, str]]] = {}
    todo = [(len(states) - 1, "")]
    while todo:
        state, read = todo.pop()
        if differ_before is not None and len(read) >= differ_before:
            continue
        if state not in edits:
            edits[state] = _edits(states, state)
        yield from ((read + a, read + b) for a, b in edits[state])
        todo.extend((to, read + letter) for letter, to in states[state][1].items())


def _divided(words: DataFrame) -> DataFrame:
    """Deal words to partitions by the first or the last half of what their partition leaves open.

    ``shorter`` is the length of the shorter word of a pair, ``head`` and ``tail`` are how many code
    points all words of the partition share at either end, and pairs must differ before ``bound``.
    """
    half = F.expr("(shorter - head - tail) DIV 2").cast("int")
    first = F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"), F.col("bound").alias("bound"))
    last = F.struct(F.col("head").alias("head"), (F.col("shorter") - F.col("head") - half).alias("tail"), F.least("bound", F.col("head") + half).alias("bound"))
    dealt = words.select("word", "n", "shorter", F.explode(F.array(first, last)).alias("to")).select("word", "n", "shorter", "to.*").where("head < bound")
    shared = F.concat(F.expr("substring(word, 1, head)"), F.lit(" "), F.expr("substring(word, char_length(word) - tail + 1, tail)"))
    return dealt.withColumn("partition", F.concat_ws(" ", "shorter", "head", "tail", "bound", shared))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of each partition: its near words there and the most frequent of them."""

    def summarized(counts: dict[str, int], shorter: int, head: int, tail: int, bound: int) -> dict[str, tuple]:
        example = next(iter(counts))
        before, after = example[:head], example[len(example) - tail :]
        middles = sorted(w[head : len(w) - tail] for w in counts)
        found: dict[str, tuple] = {}
        for pair in one_edit_pairs(minimal_acceptor(middles), bound - head):
            if len(pair[1]) == shorter - head - tail:
                a, b = (before + middle + after for middle in pair)
                for word, other in ((a, b), (b, a)):
                    n, *best = found.get(word, (0, 0, ""))
                    found[word] = (n + 1, *min(tuple(best) if n else (0, ""), (-counts[other], other)))
        return found

    def out(found: dict[str, tuple]) -> pa.RecordBatch:
        columns = zip(*((w, *f) for w, f in found.items())) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["word", "n_near", "rank", "best"])

    current, counts, shape = None, {}, ()
    for batch in batches:
        for partition, word, n, *new_shape in zip(*(c.to_pylist() for c in batch.columns)):
            if partition != current:
                if len(counts) > 1:
                    yield out(summarized(counts, *shape))
                current, counts, shape = partition, {}, new_shape
            counts[word] = n
    if len(counts) > 1:
        yield out(summarized(counts, *shape))


def near_words(vocabulary: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """For each row (word, n) that has near words: ``n_near``, and ``best`` and ``best_n``, the most
    frequent one with its count (of equals the first by code point). Words must be distinct and not null."""
    scratch = Scratch(vocabulary.sparkSession, "near-words")
    lengths = F.char_length("word")
    start = vocabulary.select("word", "n", F.explode(F.array(lengths, lengths - 1)).alias("shorter")).where("shorter > 0")
    todo, ready = start.select("*", F.lit(0).alias("head"), F.lit(0).alias("tail"), (F.col("shorter") + 1).alias("bound")), []
    while True:
        dealt = _divided(todo)
        sizes = dealt.groupBy(F.col("partition").alias("of")).agg(F.count("*").alias("words")).where("words > 1")
        dealt = scratch.stored(dealt.join(sizes, F.col("partition") == F.col("of")).drop("of"), f"partitions-{len(ready)}")
        large = (F.col("words") > partition_words) & (F.col("shorter") - F.col("head") - F.col("tail") > 1)
        ready.append(dealt.where(~large))
        todo = dealt.where(large)
        if todo.isEmpty():
            break
    rows = ready[0]
    for more in ready[1:]:
        rows = rows.union(more)
    rows = rows.select("partition", "word", "n", "shorter", "head", "tail", "bound").repartition("partition").sortWithinPartitions("partition")
    found = rows.mapInArrow(_summaries, "word STRING, n_near BIGINT, rank BIGINT, best STRING")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "best")).alias("first"))
    return best.select("word", "n_near", F.col("first.best").alias("best"), (-F.col("first.rank")).alias("best_n"))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow forms to the last one, twice as far with every turn. Counts grow along the way, so it ends."""
    steps, turn = scratch.stored(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        turn += 1
        further = steps.select(F.col("word").alias("from"), F.col("root").alias("to"))
        moved = steps.join(further, steps.root == further["from"], "left").select("word", F.coalesce("to", "root").alias("root"), F.col("to").isNotNull().alias("moved"))
        moved = scratch.stored(moved, f"roots-{turn}")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        steps = moved.select("word", "root")


def group_variants(words: DataFrame, word_col: str = "word", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Group the spellings of words, given a row for each occurrence.

    Words of fewer than ``least_chars`` code points or ``least_count`` occurrences are left out, as are
    nulls. Returns per word its count ``n``, its ``form``, the most frequent word one edit away if that
    is at least twice as frequent (else null), its ``root``, the last form when forms are followed, or
    the word itself, ``n_near``, the number of words one edit away, and ``form_n``, the form's count.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    counts = words.select(F.col(f"`{word_col}`").alias("word")).where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = scratch.stored(counts.where(F.col("n") >= least_count), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    is_form = F.col("best_n") >= FORM_RATIO * F.col("n")
    forms = scratch.stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    roots = _roots(forms.where("form IS NOT NULL"), scratch)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
