"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its texts. A document is
read once per language and cut into phrases, each the longest stretch that occurs in the sample plus
nothing else. The fewer phrases a language needs, the closer the text is to it. The automata become
one table of transitions, so thousands of stretches of text advance together, a character a step.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 24
"""About so many documents of each language are learned from, and more if they are short."""
PIECE_CHARS = 1_500
"""At most so many characters of each of them, from its middle."""
STRETCH = 256
"""Texts are parsed in stretches of this many characters; a phrase ends where its stretch ends."""
ROWS_AT_ONCE = 400
FREQUENT_LETTERS = 250
"""So many letters have a column each in the table of transitions."""
UNKNOWN = "und"


def suffix_automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring; state 0 is its start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols.tolist():
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return moves


@dataclass(frozen=True)
class CrossParser:
    """``symbol_of[character]`` is 0 for what isn't a letter, 1 for letters that the samples lack, and so on;
    ``steps[language][state * n_symbols + symbol]`` is 4 * (next state * n_symbols) + phrases ended.

    Symbols from ``n_symbols`` on stand for the rarer letters. A table of all their transitions would be
    mostly empty, so ``rare[language]`` has only those that exist: sorted keys (see ``_key``) and steps."""

    languages: list[str]
    symbol_of: np.ndarray
    n_symbols: int
    steps: list[np.ndarray]
    rare: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def learned(cls, samples: dict[str, list[str]]) -> CrossParser:
        """A parser for the languages that have samples."""
        languages = sorted(samples)
        seen = Counter(c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha())
        letters = sorted(seen, key=lambda c: (-seen[c], c))
        n_symbols = min(len(letters), FREQUENT_LETTERS) + 3
        symbol_of = _letters().astype(np.min_scalar_type(len(letters) + 3))
        for i, c in enumerate(letters):
            symbol_of[[ord(c), *(ord(u) for u in [c.upper()] if len(u) == 1)]] = i + 2 + (i >= FREQUENT_LETTERS)
        steps, rare = [], []
        for language in languages:
            moves = suffix_automaton(np.concatenate([np.zeros(0, np.uint8), *(_symbols(t, symbol_of) for t in samples[language])]))
            table = np.zeros((len(moves), n_symbols), np.int64)
            fresh = np.zeros(n_symbols, np.int64)
            fresh[1:-1] = 1  # a character that the sample lacks is a phrase of its own
            for c, to in moves[0].items():
                if c < n_symbols:
                    fresh[c] = 4 * to * n_symbols
            table[:] = fresh + 1
            table[0] = fresh
            for state, known in enumerate(moves):
                for c, to in known.items():
                    if c < n_symbols:
                        table[state, c] = 4 * to * n_symbols
            table[:, -1] = 4 * np.arange(len(moves)) * n_symbols  # behind the end of a text nothing moves
            steps.append(table.ravel().astype(np.int32 if table.max() < 2**31 else np.int64))
            pairs = sorted((_key(state * n_symbols, c), 4 * to * n_symbols) for state, known in enumerate(moves) for c, to in known.items() if c >= n_symbols)
            rare.append((np.array([k for k, _ in pairs], np.int64), np.array([to for _, to in pairs], steps[-1].dtype)))
        return cls(languages, symbol_of, n_symbols, steps, rare)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(phrases, sizes): phrases[language, text] needed for each text, and the symbols read in it."""
        rows = [_symbols(t, self.symbol_of) for t in texts]
        sizes = np.array([len(r) for r in rows], np.int64)
        stretches = -(-sizes // STRETCH)
        grid = np.full(int(stretches.sum()) * STRETCH, self.n_symbols - 1, self.symbol_of.dtype)
        at = 0
        for row, n in zip(rows, stretches.tolist(), strict=True):
            grid[at : at + len(row)] = row
            at += n * STRETCH
        columns = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
        owner = np.repeat(np.arange(len(texts)), stretches)
        rare_at = [np.flatnonzero(column >= self.n_symbols) for column in columns] if (columns >= self.n_symbols).any() else [np.zeros(0, np.int64)] * STRETCH
        rare_symbols = [column[at].astype(np.int64) for column, at in zip(columns, rare_at, strict=True)]
        columns = np.where(columns < self.n_symbols, columns, 1).astype(np.uint8)  # as if the samples lacked the rare ones
        counts = np.zeros((len(self.languages), len(texts)))
        for i, (steps, (keys, known)) in enumerate(zip(self.steps, self.rare, strict=True)):
            state, ended = np.zeros(columns.shape[1], steps.dtype), np.zeros(columns.shape[1], steps.dtype)
            for column, at, symbols in zip(columns, rare_at, rare_symbols, strict=True):
                step = steps[state + column]
                if len(at) and len(keys):
                    # A phrase goes on if its state has the letter; else the letter begins the next one.
                    for start, phrases in ((np.zeros(len(at), np.int64), state[at] > 0), (state[at].astype(np.int64), 0)):
                        wanted = _key(start, symbols)
                        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        step[at] = np.where(keys[place] == wanted, known[place] + phrases, step[at])
                ended += step & 3
                state = step >> 2
            counts[i] = np.bincount(owner, ended + (state > 0), minlength=len(texts))
        return counts, sizes

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language needing the fewest phrases and how sure that is; ties go to the first by name.

        A phrase costs about the logarithm of the sample's size to write down. The score is the
        share of the best language when each weighs 2 to the power of minus its phrases' cost.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        counts, sizes = self.phrases(texts)
        cost = counts * np.log2([[len(s) / self.n_symbols + 1] for s in self.steps])
        best = cost.argmin(axis=0)
        share = 1 / np.exp2(np.maximum(cost.min(axis=0) - cost, -1_000)).sum(axis=0)
        known = sizes > np.array([t == "" or not t[0].isalpha() for t in texts], bool)  # more than one run of other characters
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)], np.where(known, share, 0.0)


def _key(start, symbol):
    """One number for a state's first place in the table and a symbol."""
    return (start << 21) + symbol


@functools.cache
def _letters() -> np.ndarray:
    """1 for each letter of Unicode, 0 for every other character."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)


def _symbols(text: str, symbol_of: np.ndarray) -> np.ndarray:
    """The text's letters, with each run of other characters as one 0."""
    found = symbol_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    return found[(found > 0) | np.concatenate([[True], found[:-1] > 0])[: len(found)]]


def has_letter(text: Column) -> Column:
    """Whether the text holds a letter of any script."""
    return text.rlike(r"\p{L}")


def learn(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> CrossParser:
    """Learn the languages in ``lang_col`` from about as much text of each as ``sample_docs`` pieces hold.

    Every labelled document with a letter can take part, whatever its length, and each language has
    one at least. Which are picked depends on a hash of the text, so the same texts give the same parser.
    The sample is all that reaches Spark's driver, whatever the size of the table.
    """
    usable = labelled.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"))
    usable = usable.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    usable = usable.withColumn("chance", F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30))
    sizes = usable.groupBy(F.col("lang").alias("of_lang")).agg(F.sum(F.least(F.char_length("text"), F.lit(PIECE_CHARS))).alias("chars"), F.min("chance").alias("least"))
    # One row per language, each of which has its sample in memory below: few enough to broadcast.
    picked = usable.join(F.broadcast(sizes), usable.lang == sizes.of_lang)
    picked = picked.where((F.col("chance") * F.col("chars") < sample_docs * PIECE_CHARS) | (F.col("chance") == F.col("least")))
    letters = picked.select("lang", F.regexp_replace("text", r"\P{L}+", " ").alias("text"))
    middle = F.greatest(F.char_length("text") - PIECE_CHARS, F.lit(0)) / 2
    picked = letters.select("lang", F.substring("text", middle.cast("int") + 1, F.lit(PIECE_CHARS)).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in picked.select("lang", "text").distinct().orderBy("lang", "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return CrossParser.learned(samples)


def identify(docs: DataFrame, parser: CrossParser, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and a score from 0 to 1.

    Texts that are null or hold no letter get ``und`` and 0, as does every text if no language was
    learned. Columns of the two names are replaced. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict([t or "" for t in texts.slice(at, ROWS_AT_ONCE).to_pylist()]) for at in range(0, len(texts), ROWS_AT_ONCE)]
            languages, scores = [lang for langs, _ in found for lang in langs], np.concatenate([np.zeros(0), *(s for _, s in found)])
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], names=["lang", "score"])

    # Declared non-deterministic so that Spark never evaluates it twice, once for a filter on the result.
    predicted = F.arrow_udf(predict, "lang STRING, score DOUBLE").asNondeterministic()
    kept = docs.drop(lang_col, score_col)
    found = kept.withColumn("__found", predicted(F.col(f"`{text_col}`").cast("string")))
    return found.select(*[F.col(f"`{c}`") for c in kept.columns], F.col("__found.lang").alias(lang_col), F.col("__found.score").alias(score_col))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that is kept for measuring accuracy."""
    return F.crc32(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).cast("binary")) % 4 == 2
