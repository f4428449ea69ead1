"""The corpus operators applied to the tables of a folder, with the parameters of production runs.

Each job takes (spark, root) and reads ``<root>/<table>.parquet``. Jobs that write files put them
into a new folder under ``spark.checkpoint.dir``. Tokenizer files are looked up in the folder that
the environment variable TOKENIZER_DIR names, unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.llm import archives, byte_bpe, exact_copies, fill_in_middle, language, mixing, near_copies, near_vectors, personal_data, repeated_passages, token_files
from catalake.sources.tables import read_table, shared_scratch_root

WORD_BPE, WORD_BPE_END = "word_bpe_49k.json", 2
BYTE_BPE = "byte_bpe_multi_50k.tiktoken"


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_positions(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the documents' token ids to ORC files and read them back: per document doc_id, start
    (ids of all documents before it), n_tokens and ids_crc32, a checksum of the ids as read."""
    path = f"{shared_scratch_root(spark, 'tokens')}/tokens"
    token_files.write_tokens(read_table(spark, root, "documents"), _tokenizer(WORD_BPE, tokenizers), path, WORD_BPE_END)
    return token_files.with_ids_crc32(token_files.read_tokens(spark, path))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document its number of shingles, its group of near copies and whether it represents it."""
    return near_copies.mark_near_copies(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document its predicted language and a score. A quarter of the documents is held out from
    learning, so comparing their predictions with ``lang`` measures accuracy."""
    docs = read_table(spark, root, "documents")
    parser = language.learn(docs.where(~language.held_out()))
    return language.identify(docs.select("doc_id", "text"), parser).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many of its words an earlier document has in a passage of 13 words or more,
    and a digest of the text without them."""
    removed = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many addresses and numbers it holds, and the spans to remove: those and the
    words that disclose them."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.ENTITY_KINDS)]
    base = F.filter("spans", lambda s: s["rank"] < len(personal_data.ENTITY_KINDS))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(base), 256).alias("base_sha256"), personal_data.span_list(F.col("spans")).alias("spans"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Register all documents in a new digest index: per document the id that stays for its text, how
    many documents have that text, whether it stays itself, and the digest."""
    index = exact_copies.DigestIndex(spark, f"{shared_scratch_root(spark, 'digest-index')}/index")
    return exact_copies.mark_copies(read_table(spark, root, "documents"), index)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages to packaged web archives and list the records read back from them."""
    path = f"{shared_scratch_root(spark, 'archives')}/pages"
    archives.write_archives(read_table(spark, root, "pages"), path)
    return archives.read_archives(spark, path).drop("payload", "url")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix(read_table(spark, root, "documents"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding its links to similar ones, its group and whether it represents it."""
    return near_vectors.mark_near_vectors(read_table(spark, root, "embeddings"))


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode the documents by byte-level BPE and decode the ids again: per document the number of
    ids and digests of the ids and of the decoded bytes."""
    ranks = _tokenizer(BYTE_BPE, tokenizers)
    decoded = byte_bpe.round_trip(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def middle_filling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange the documents for filling in the middle and restore them again: per document its
    units, its form, the sizes of its parts and digests of the output and of the restored text."""
    arranged = fill_in_middle.fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    back = fill_in_middle.restore(arranged)
    return back.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
