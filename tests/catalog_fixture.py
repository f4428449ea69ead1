"""A small catalog with every edge case of the curated datasets (all values made up for tests)."""

import datetime as dt

from pyspark.sql import SparkSession

RESOURCES_DDL = (
    "id bigint, ah_id string, title string, dataprovider string, species string, taxonomyid bigint, "
    "genome string, description string, coordinate_1_based bigint, maintainer string, status_id bigint, "
    "location_prefix_id bigint, recipe_id bigint, rdatadateadded date, rdatadateremoved date, "
    "record_id bigint, preparerclass string"
)
RDATAPATHS_DDL = "id bigint, rdatapath string, rdataclass string, resource_id bigint, dispatchclass string"


def resource_row(i, status_id, prefix_id):
    return (
        i, f"R{i}", f"title {i}", f"provider {i}", f"species {i}", 1000 + i, f"g{i}", f"description {i}",
        i % 2, f"maintainer {i}", status_id, prefix_id, 7, dt.date(2020, 1, i), None, 100 + i, f"Preparer{i}",
    )


RESOURCES = [
    resource_row(1, 1, 1),
    resource_row(2, 2, 2),
    resource_row(3, 1, 1),
    resource_row(4, 9, 9),
    resource_row(5, None, 3),
]

RDATAPATHS = [
    (10, "a.bin", "B", 1, "d10"),
    (11, "b.bin", "A", 1, "d11"),
    (12, "c.bin", "A", 1, "d12"),
    (13, "d.bin", "A", 2, "d13"),
    (14, None, None, 2, "d14"),
    (15, "e.bin", "C", 4, "d15"),
    (16, None, None, 5, "d16"),
    (17, "f.bin", "A", 99, "d17"),
    (18, "g.bin", "B", None, "d18"),
]


def catalog(spark: SparkSession, resources=RESOURCES, rdatapaths=RDATAPATHS, statuses=None, prefixes=None):
    return {
        "resources": spark.createDataFrame(resources, RESOURCES_DDL),
        "rdatapaths": spark.createDataFrame(rdatapaths, RDATAPATHS_DDL),
        "statuses": spark.createDataFrame(statuses or [(1, "Public"), (2, "Removed")], "id bigint, status string"),
        "location_prefixes": spark.createDataFrame(
            prefixes or [(1, "https://a.example"), (2, "https://b.example/"), (3, None)], "id bigint, location_prefix string"
        ),
    }
