"""Single-column left outer equi-joins in the four roles a catalog denormalization needs.

All joins keep every row of the driving side: a NULL or unmatched key gives NULL columns from the
other side, and a key matching several rows fans out (that fan-out is what the grain checks catch).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def encoded_key(c: Column, mask: int = 1) -> Column:
    """A join key of any type wrapped into a struct; NULL stays NULL.

    Joining on the encoded key on both sides gives the same matches as the plain key, but Spark
    can no longer reuse a partitioning of the smaller side that already hashes the plain key
    (an aggregate or another join on it). That side then gets a shuffle stage of its own, which
    is what adaptive execution needs to split a skewed key of the larger side across tasks.
    A join over a result that was itself joined on an encoded key takes another ``mask``.
    """
    return F.when(c.isNotNull(), F.struct(c.alias("key"), F.lit(mask).alias("mask")))


def _columns(columns: Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(columns, Mapping):
        return list(columns.items())
    return [(c, c) for c in columns]


def lookup(
    df: DataFrame,
    dim: DataFrame,
    fk: str,
    key: str,
    columns: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Decode foreign key ``fk`` of ``df`` through the small table ``dim`` on ``dim[key]``.

    Adds ``columns`` of ``dim`` (a list, or a mapping of source name to output name). A NULL or
    dangling key gives NULLs; a key present twice in ``dim`` gives two rows. Spark broadcasts ``dim``
    while its size in bytes is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it beyond.
    """
    picked = _columns(columns)
    right = dim.select(F.col(key).alias("__lookup_key"), *[F.col(s).alias(o) for s, o in picked])
    joined = df.join(right, df[fk] == right["__lookup_key"], "left")
    return joined.drop("__lookup_key")


def expand_children(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    fk: str,
    columns: Sequence[str] | Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per (parent, matching child); a childless parent stays as one NULL-padded row.

    Children whose ``fk`` is NULL or matches no parent are not returned. ``columns`` picks and
    renames the child columns to add (all of them by default, except ``fk``).

    Written as an inner join plus the childless parents rather than one left outer join: a
    parent owning a large share of all children then sits on a side that adaptive skew handling
    may split (an outer join can only split its preserved side), and the childless parents come
    from an anti join against the children's distinct keys, which combine map-side.
    """
    picked = _columns(columns) if columns is not None else [(c, c) for c in child.columns if c != fk]
    right = child.select(F.col(fk).alias("__child_fk"), *[F.col(s).alias(o) for s, o in picked])
    right = right.where(F.col("__child_fk").isNotNull())
    matched = parent.join(right, parent[key] == right["__child_fk"], "inner").drop("__child_fk")
    child_keys = right.select(F.col("__child_fk")).distinct()
    childless = parent.join(child_keys, parent[key] == child_keys["__child_fk"], "left_anti")
    schema = {f.name: f.dataType for f in right.schema.fields}
    padded = childless.select("*", *[F.lit(None).cast(schema[o]).alias(o) for _, o in picked])
    return matched.unionByName(padded)


def attach_parent(
    child: DataFrame,
    parent: DataFrame,
    fk: str,
    key: str,
    columns: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Add ``columns`` of the parent row whose ``key`` equals the child's ``fk``; orphans are kept.

    A child with a NULL or dangling ``fk`` keeps its own columns and gets NULL parent columns.
    Keys of any type are joined through :func:`encoded_key`, so a parent owning a large share of
    the children is split by adaptive skew handling.
    """
    picked = _columns(columns)
    right = parent.select(encoded_key(F.col(key)).alias("__parent_key"), *[F.col(s).alias(o) for s, o in picked])
    right = right.where(F.col("__parent_key").isNotNull())
    return child.join(right, encoded_key(child[fk]) == right["__parent_key"], "left").drop("__parent_key")


def attach_summary(detail: DataFrame, summary: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Join a per-group summary back to its detail rows on ``key``, so each row sees its group's values.

    Detail rows with a NULL or unmatched key get NULL summary columns. The result has one column
    ``key`` (the detail's value) followed by the detail's other columns and the summary columns.
    A summary usually comes out of an aggregate already hashed on ``key``; joining through
    :func:`encoded_key` gives it its own shuffle stage so that a large group of detail rows can
    still be split across tasks.
    """
    keep = columns if columns is not None else [c for c in summary.columns if c != key]
    right = summary.select(encoded_key(F.col(key)).alias("__summary_key"), *keep)
    right = right.where(F.col("__summary_key").isNotNull())
    return detail.join(right, encoded_key(detail[key]) == right["__summary_key"], "left").drop("__summary_key")
