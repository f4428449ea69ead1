"""A cleaned copy of the raw catalog, with a report of what was cleaned."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalake.functions.columns import named
from catalake.operators.joins import encoded_key
from catalake.plans.audits import REFERENCES
from catalake.sources.tables import read_table, write_table

# Columns whose spelling varies, by table.
SPELLED = {"resources": "dataprovider", "tags": "tag", "input_sources": "sourcetype"}
OF_RESOURCES = [table for table, _, target in REFERENCES if target == "resources"]


def usual_spelling(df: DataFrame, column: str) -> DataFrame:
    """Replace values that differ in case or outer blanks only by the one among them that most rows have.

    Blanks (U+0020) are removed at both ends first. Of equally frequent spellings the first by code
    point stays; NULL stays NULL. Values are counted before they are compared, and a frequent one is
    split over tasks where rows and spellings meet.
    """
    trimmed = F.trim(named(column))
    counts = df.groupBy(trimmed.alias("__value")).agg(F.count("*").alias("__n")).where("__value IS NOT NULL")
    usual = counts.groupBy(F.lower("__value").alias("__folded")).agg(F.min(F.struct(-F.col("__n"), F.col("__value")))["__value"].alias("__usual"))
    usual = usual.select(encoded_key(F.col("__folded")).alias("__of"), "__usual")
    found = df.join(usual, encoded_key(F.lower(trimmed)) == F.col("__of"), "left")
    return found.select(*[F.col("__usual").alias(c) if c == column else named(c) for c in df.columns])


def publish_cleaned(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write cleaned tables to ``<out>/tables`` and set-aside rows to ``<out>/quarantine``.

    Of rows equal in all columns one stays. Rows that belong to no known resource are set aside
    unchanged. Then providers, tags and source types get one spelling each. Returns per table
    ``rows_in``, ``repeats`` dropped, rows ``quarantined``, rows ``respelled`` and ``rows_out``. The given
    tables stay as they are, and cleaning the result again changes nothing.
    """
    known = tables["resources"].select(F.col("id").alias("__known")).where("__known IS NOT NULL")
    report = []
    for name, df in tables.items():
        rows = df.distinct()
        if name in OF_RESOURCES:
            matches: Column = F.col("resource_id") == F.col("__known")
            write_table(rows.join(known, matches, "left_anti"), f"{out}/quarantine", name)
            rows = rows.join(known, matches, "left_semi")
        respelled, column = Observation(), SPELLED.get(name)
        changed = F.lit(False)
        if column:
            rows = usual_spelling(rows.withColumn("__stored", named(column)), column)
            changed = ~F.col("__stored").eqNullSafe(named(column))
        write_table(rows.observe(respelled, F.count_if(changed).alias("n"), F.count(F.lit(1)).alias("out")).select(*map(named, df.columns)), f"{out}/tables", name)
        aside = read_table(spark, f"{out}/quarantine", name).count() if name in OF_RESOURCES else 0
        given, written = df.count(), respelled.get
        report.append((name, given, given - aside - written["out"], aside, written["n"], written["out"]))
    return spark.createDataFrame(report, "table_name STRING, rows_in BIGINT, repeats BIGINT, quarantined BIGINT, respelled BIGINT, rows_out BIGINT")
