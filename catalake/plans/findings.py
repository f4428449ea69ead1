"""Reports that lead a curator to records worth a look: odd dates and species, links that can't work,
upstream hosts that resources depend on, and resources that are due for a rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.operators.joins import encoded_key, lookup
from catalake.operators.running import running

_NEXT_URL = r",(?=\s*[A-Za-z][A-Za-z0-9+.\-]*://)"


def date_anomalies(resources: DataFrame) -> DataFrame:
    """Resources removed before they were added, or dated earlier than one before them in their batch.

    A batch is all resources with the same ``record_id``; those without one belong to none. Within it,
    a resource is late when a lower id has a later ``rdatadateadded``; ``days_late`` counts from its
    own date to the latest of those. Missing dates are passed over. The running maximum is taken in
    parts, so a batch of any size is spread over tasks.
    """
    dates = resources.select(F.col("id").alias("resource_id"), "record_id", "rdatadateadded", "rdatadateremoved")
    in_batch = running(dates.where(F.col("record_id").isNotNull()), "record_id", ["resource_id"], "rdatadateadded", "max", "latest", below=True)
    alone = dates.where(F.col("record_id").isNull()).withColumn("latest", F.lit(None).cast("date"))
    late = F.coalesce(F.col("rdatadateadded") < F.col("latest"), F.lit(False))
    flagged = in_batch.unionByName(alone).select(
        "resource_id",
        "record_id",
        "rdatadateadded",
        "rdatadateremoved",
        F.coalesce(F.col("rdatadateremoved") < F.col("rdatadateadded"), F.lit(False)).alias("removed_before_added"),
        late.alias("late_in_batch"),
        F.when(late, F.datediff("latest", "rdatadateadded")).alias("days_late"),
    )
    return flagged.where("removed_before_added OR late_in_batch")


def unusable_links(downloadlinks: DataFrame) -> DataFrame:
    """Files whose download link lacks its prefix or path, or is the link of other files too.

    ``same_link`` counts the files with exactly this ``full_path``. Links are counted first, map-side,
    and only shared ones meet the files again, on a key of their own: a link of millions of files is
    split over tasks.
    """
    links = downloadlinks.select("rdatapath_id", "resource_id", "full_path", _blank("location_prefix").alias("no_prefix"), _blank("rdatapath").alias("no_path"))
    shared = links.groupBy("full_path").agg(F.count("*").alias("same_link")).where("same_link > 1")
    shared = shared.select(encoded_key(F.col("full_path")).alias("__link"), "same_link")
    counted = links.join(shared, encoded_key(links["full_path"]) == shared["__link"], "left")
    return counted.where("no_prefix OR no_path OR same_link IS NOT NULL").select(
        "rdatapath_id", "resource_id", "full_path", "no_prefix", "no_path", F.coalesce("same_link", F.lit(1)).cast("bigint").alias("same_link")
    )


def _blank(column: str) -> Column:
    return F.coalesce(F.trim(column), F.lit("")) == ""


def urls_in(text: Column) -> Column:
    """The URLs in a text. A comma separates two when another scheme follows it, else it belongs to a URL."""
    return F.filter(F.transform(F.split(text, _NEXT_URL, -1), lambda u: F.regexp_replace(u, r"^\s+|\s+$", "")), lambda u: u != "")


def host_of(url: Column) -> Column:
    """A URL's host in lower case, without user and port; NULL if it has none."""
    place = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(place, r"(?s)^.*@", ""), r":[0-9]+$", ""))
    return F.nullif(host, F.lit(""))


def host_dependencies(resources: DataFrame, sources: DataFrame) -> DataFrame:
    """Per upstream host: its distinct URLs, the resources built from it, and those built from it alone.

    URLs without a host count under NULL, which is a host like any other. Sources of no known
    resource count in ``urls`` only. All three counts are sums over distinct rows, combined map-side, so
    a host that most resources use is no hot spot.
    """
    urls = sources.select("resource_id", F.explode(urls_in(F.col("sourceurl"))).alias("url")).withColumn("host", host_of(F.col("url")))
    known = resources.select(F.col("id").alias("resource_id"))
    uses = urls.select("host", "resource_id").distinct().join(known, "resource_id", "left_semi")
    alone = uses.groupBy("resource_id").agg(F.count("*").alias("hosts"), F.first("host").alias("host")).where("hosts = 1")

    def counted(rows: DataFrame, column: str) -> DataFrame:
        return rows.select("host", *[F.lit(int(c == column)).alias(c) for c in ("urls", "resources", "sole_resources")])

    each = counted(urls.select("host", "url").distinct(), "urls").union(counted(uses, "resources")).union(counted(alone, "sole_resources"))
    return each.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("urls", "resources", "sole_resources")])


def taxonomy_repairs(resources: DataFrame) -> DataFrame:
    """Resources whose species or taxonomy id is missing or unusual, with the value that most others have.

    The usual id of a species is the one that most of its resources have (of equals the smallest), and
    the usual species of an id likewise (of equals the first). ``problem`` is ``no_id``, ``no_species``
    or ``other_id``; ``backing`` counts the resources that have the proposed value with what it follows from.
    """
    pairs = resources.where("species IS NOT NULL AND taxonomyid IS NOT NULL").groupBy("species", "taxonomyid").agg(F.count("*").alias("n"))

    def usual(of: str, value: str) -> DataFrame:
        best = pairs.groupBy(encoded_key(F.col(of)).alias(f"of_{of}")).agg(F.min(F.struct((-F.col("n")).alias("rank"), value)).alias("best"))
        return best.select(f"of_{of}", F.col(f"best.{value}").alias(f"usual_{value}"), (-F.col("best.rank")).alias(f"{value}_backing"))

    rows = resources.select(F.col("id").alias("resource_id"), "species", "taxonomyid")
    rows = rows.join(usual("species", "taxonomyid"), encoded_key(F.col("species")) == F.col("of_species"), "left")
    rows = rows.join(usual("taxonomyid", "species"), encoded_key(F.col("taxonomyid")) == F.col("of_taxonomyid"), "left")
    problem = (
        F.when(F.col("species").isNotNull() & F.col("taxonomyid").isNull() & F.col("usual_taxonomyid").isNotNull(), "no_id")
        .when(F.col("species").isNull() & F.col("usual_species").isNotNull(), "no_species")
        .when(F.col("taxonomyid") != F.col("usual_taxonomyid"), "other_id")
    )
    by_species = F.col("problem") != "no_species"
    return rows.withColumn("problem", problem).where("problem IS NOT NULL").select(
        "resource_id",
        "species",
        "taxonomyid",
        "problem",
        F.when(by_species, F.col("usual_taxonomyid")).alias("proposed_taxonomyid"),
        F.when(~by_species, F.col("usual_species")).alias("proposed_species"),
        F.when(by_species, F.col("taxonomyid_backing")).otherwise(F.col("species_backing")).alias("backing"),
    )


def rebuild_plan(resources: DataFrame, sources: DataFrame, recipes: DataFrame, rdatapaths: DataFrame) -> DataFrame:
    """Resources still offered of which a source changed on a later day than they were added.

    Each comes with its recipe, the number of changed and of all sources, the latest change, the known
    size of its sources and the number of files that a rebuild replaces.
    """
    offered = resources.where("rdatadateremoved IS NULL").select(F.col("id").alias("resource_id"), "recipe_id", "rdatadateadded")
    dated = sources.select(F.col("resource_id").alias("of_resource"), "sourcesize", "sourcelastmodifieddate")
    dated = dated.join(offered.select("resource_id", "rdatadateadded"), F.col("of_resource") == F.col("resource_id"))
    changed = F.to_date("sourcelastmodifieddate") > F.col("rdatadateadded")
    plan = dated.groupBy("resource_id").agg(
        F.count_if(changed).alias("changed_sources"),
        F.max(F.when(changed, F.col("sourcelastmodifieddate"))).alias("last_change"),
        F.count("*").alias("sources"),
        F.sum("sourcesize").alias("source_bytes"),
    )
    files = rdatapaths.where("resource_id IS NOT NULL").groupBy("resource_id").agg(F.count("*").alias("files"))
    planned = plan.where("changed_sources > 0").join(offered.drop("rdatadateadded"), "resource_id").join(files, "resource_id", "left")
    return lookup(planned, recipes, "recipe_id", "id", ["recipe", "package"]).select(
        "resource_id", "recipe", "package", "changed_sources", "last_change", "sources", "source_bytes", F.coalesce("files", F.lit(0)).cast("bigint").alias("files")
    )


def newest_files(full: DataFrame) -> DataFrame:
    """The files of the newest public resource for every genome and class of data.

    The newest has the latest ``rdatadateadded`` and, of equals, the greatest id. Removed resources and
    files without a genome, class or date take no part.
    """
    usable = full.where("status = 'Public' AND rdatadateremoved IS NULL AND genome IS NOT NULL AND file_rdataclass IS NOT NULL AND rdatadateadded IS NOT NULL")
    newest = usable.groupBy("genome", "file_rdataclass").agg(F.max(F.struct("rdatadateadded", "resource_id")).alias("newest"))
    newest = newest.select("genome", "file_rdataclass", F.col("newest.resource_id").alias("resource_id"))
    return usable.join(newest, ["genome", "file_rdataclass", "resource_id"]).select(
        "rdatapath_id", "genome", "file_rdataclass", "resource_id", "ah_id", "title", "rdatadateadded", "full_path"
    )
