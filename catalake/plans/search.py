"""A keyword index over the catalog's descriptive text and tags.

A term is a run of letters and decimal digits of any script, in lower case. The index has one row per
term and resource with the fields that hold the term, so even the most common term is spread over as
many rows, and tasks, as it has resources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_FIELDS = ["dataprovider", "description", "genome", "species", "title"]
FIELDS = sorted([*TEXT_FIELDS, "tag"])


def terms(text: Column) -> Column:
    """The distinct terms of a text; none for NULL."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def search_index(resources: DataFrame, tags: DataFrame) -> DataFrame:
    """``(term, resource_id, fields)``: the sorted names of the fields that hold the term.

    Every term counts, whatever its length or frequency. Tags of no known resource are left out.
    While grouping, the fields are bits of a number, which keeps the aggregation fixed in size.
    """

    def marked(field: str) -> Column:
        return F.transform(terms(F.col(field)), lambda term: F.struct(term.alias("term"), F.lit(1 << FIELDS.index(field)).alias("bits")))

    known = resources.select(F.col("id").alias("resource_id")).where("resource_id IS NOT NULL")
    in_text = resources.where("id IS NOT NULL").select(F.col("id").alias("resource_id"), F.inline(F.concat(*map(marked, TEXT_FIELDS))))
    in_tags = tags.select("resource_id", "tag").join(known, "resource_id", "left_semi").select("resource_id", F.inline(marked("tag")))
    found = in_text.unionByName(in_tags).groupBy("term", "resource_id").agg(F.bit_or("bits").alias("bits"))
    names = [F.when(F.col("bits").bitwiseAND(1 << i) != 0, F.lit(field)) for i, field in enumerate(FIELDS)]
    return found.select("term", "resource_id", F.array_compact(F.array(*names)).alias("fields"))


def write_index(index: DataFrame, path: str) -> None:
    """Write the index ordered by term, so a search reads only the row groups that may hold its terms."""
    index.repartitionByRange("term", "resource_id").sortWithinPartitions("term", "resource_id").write.mode("overwrite").parquet(path)


def find_resources(spark: SparkSession, path: str, words: str) -> DataFrame:
    """``(resource_id, fields)`` of the resources that have every term of ``words``, with the fields
    that hold any of them. Words without a term find nothing."""
    wanted = sorted({t.lower() for t in "".join(c if c.isalpha() or c.isdecimal() else " " for c in words).split()})
    hits = spark.read.schema("term STRING, resource_id BIGINT, fields ARRAY<STRING>").parquet(path).where(F.col("term").isin(wanted))
    found = hits.groupBy("resource_id").agg(F.count("*").alias("n"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("fields")))).alias("fields"))
    return found.where(F.col("n") == len(wanted)).select("resource_id", "fields")
