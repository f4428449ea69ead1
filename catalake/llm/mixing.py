"""Mixing sources to target weights by Poisson replication.

A source's mean repetition rate is its target size over its own size. Each document draws how often
it appears from the Poisson distribution with that mean: a hash of the document and the seed gives a
number from 0 to 1, which the inverse of the distribution turns into a count. The copies are then
shuffled over the whole corpus. The same seed gives the same mixture on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.llm.scratch import Scratch

EVENNESS = 0.5
LARGEST_DRAWN_RATE = 1_000
"""Above this mean, a count hardly strays from it: it is the mean, rounded up or down by the draw."""
SEED = 17


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number from 0 (included) to 1 (excluded) that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def poisson_steps(rate: Column) -> Column:
    """The chances of drawing at most 0, 1, 2, ... from a Poisson distribution, to well beyond its mean."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def step(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate) - F.log(k.cast("double"))
        total = so_far["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(so_far["all"], F.array(total)).alias("all"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["all"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_col: str = "source", text_col: str = "text", evenness: float = EVENNESS) -> DataFrame:
    """For each source its number of characters, target share and mean repetition rate.

    The mixture has as many characters as the input. ``weights`` gives the sources' shares in any
    unit, and sources that it doesn't name get none; without it, shares follow the source's size to
    the power of ``evenness`` (1 keeps the proportions, 0 makes all sources equal). Null is a source.
    Empty texts count as one character, so that a source of those has a size.
    """
    size = F.greatest(F.char_length(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))), F.lit(1))
    sizes = docs.groupBy(F.col(f"`{source_col}`").alias("of_source")).agg(F.sum(size).alias("chars"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("chars", F.lit(evenness)))
    else:
        if any(not 0 <= w < math.inf for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        given = docs.sparkSession.createDataFrame([(name, float(w)) for name, w in weights.items()], "named STRING, weight DOUBLE")
        weighted = sizes.join(given, sizes.of_source.eqNullSafe(given.named), "left").select("of_source", "chars", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("chars").alias("all_chars"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return weighted.join(F.broadcast(total)).select("of_source", "chars", share.alias("share"), (share * F.col("all_chars") / F.col("chars")).alias("rate"))


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id", seed: int = SEED, evenness: float = EVENNESS) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in random order.

    Returns the columns of ``docs`` and ``copy`` (0, 1, ...), which replaces a column of that name.
    A document's count depends on its id, its text and the seed; rows that repeat both draw the same
    count. A copy's place depends on a hash as well: it decides the task that gets the copy and the
    order within it, so no source and no long run of copies stays together. A tiny source beside huge
    ones is repeated as often as its share asks for, which may be many thousand times.
    """
    kept = docs.drop("copy")
    # Stored, so that Spark knows how small the table of sources is and doesn't shuffle documents to it.
    rates = source_rates(docs, weights, source_col, text_col, evenness)
    steps = F.when(F.col("rate") <= LARGEST_DRAWN_RATE, poisson_steps(F.least("rate", F.lit(float(LARGEST_DRAWN_RATE)))))
    rates = Scratch(docs.sparkSession, "rates").stored(rates.select(F.col("of_source").alias("__of_source"), F.col("rate").alias("__rate"), steps.alias("__steps")), "rates")
    key = [F.col(f"`{id_col}`"), F.col(f"`{text_col}`")]
    drawn = kept.withColumn("__draw", uniform(*key, seed=seed)).join(rates, F.col(f"`{source_col}`").eqNullSafe(F.col("__of_source")))
    passed = F.size(F.filter("__steps", lambda chance: chance <= F.col("__draw")))
    count = F.when(F.col("__steps").isNotNull(), passed).otherwise(F.floor(F.col("__rate") + F.col("__draw")).cast("int"))
    copies = drawn.withColumn("__n", count).where("__n > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)))
    placed = copies.withColumn("__place", F.xxhash64(F.lit(seed + 1), *key, "copy"))
    return placed.repartition("__place").sortWithinPartitions("__place").select(*[F.col(f"`{c}`") for c in kept.columns], "copy")
