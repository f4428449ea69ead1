"""Small corpora made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def documents(spark: SparkSession, texts, partitions: int = 3) -> DataFrame:
    """Documents from texts or from (id, text) pairs."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in pairs], SCHEMA).repartition(partitions)


def words(rng: random.Random, n: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited_copies(seed: int = 3, groups: int = 12) -> list[str]:
    """Invented texts with exact copies, near copies, chains of them and unrelated ones, plus odd ones."""
    rng, texts = random.Random(seed), [None, "", "  \n", "one", "ONE", "one two three", "Ünï cödé", "Ünï cödé"]
    for _ in range(groups):
        base = words(rng, rng.randrange(20, 200))
        for _ in range(rng.randrange(1, 8)):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randrange(0, 4)):
                base[rng.randrange(len(base))] = f"new{rng.randrange(10**6)}"
    rng.shuffle(texts)
    return texts
