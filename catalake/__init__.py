"""catalake: turn relational catalog snapshots into validated, analysis-ready Parquet datasets on Spark.

The package reads SQLite snapshots in parallel, exports their tables to Parquet, denormalizes
resources, their files and lookup tables into three curated datasets with download links, and
publishes those only after data-quality gates pass. The joins, aggregates and checks are plain
DataFrame-to-DataFrame functions that work on any table.
"""

from catalake.functions.columns import full_path, spark_type_for_declared
from catalake.operators.aggregates import collect_distinct
from catalake.operators.joins import attach_parent, attach_summary, expand_children, lookup
from catalake.plans.curated import resource_downloadlinks, resource_full_from_tables, resource_metadata

__all__ = [
    "attach_parent",
    "attach_summary",
    "collect_distinct",
    "expand_children",
    "full_path",
    "lookup",
    "resource_downloadlinks",
    "resource_full_from_tables",
    "resource_metadata",
    "spark_type_for_declared",
]
