"""Turn raw documents into a mixed, tokenized training corpus.

Five stages run one after the other, each on all that the one before kept: language identification,
exact and near deduplication, mixing sources to target weights, and byte-level BPE. ``run`` writes
every stage's result to ``spark.checkpoint.dir``, so a lost executor costs part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.llm import byte_bpe, exact_copies, language, mixing, near_copies
from catalake.llm.jobs import BYTE_BPE
from catalake.llm.scratch import Scratch
from catalake.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language, or to ``und`` if no document is labelled. Only documents
    that hold no letter go."""
    found = language.identify(docs, language.learn(docs), lang_col="__lang", score_col="__score")
    return found.where((F.col("__lang") != language.UNKNOWN) | language.has_letter(F.col("text"))).withColumn("lang", F.col("__lang")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose texts differ in the case of A-Z at most, the one with the largest id stays."""
    index = exact_copies.DigestIndex(spark, f"{Scratch(spark, 'digest-index').root}/index")
    return exact_copies.drop_copies(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less, in random order."""
    return mixing.mix(docs).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document with their number and digest, and the digest of the bytes that
    they decode to. The ranks come from the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)
    decoded = byte_bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "lang", "source", "ids")


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet`` and return the last one's result."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
