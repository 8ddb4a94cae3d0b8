"""Skew-resistant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions import named

# Maximum size of a lookup table that will be broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024

# A hot key gets one salt per ROWS_PER_SALT rows. Only the MAX_HOT_KEYS most frequent keys are
# salted, which bounds the broadcast size. Any other key has at most 1/MAX_HOT_KEYS of the rows and
# is joined unsalted.
ROWS_PER_SALT = 10_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 10_000


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's broadcast size as a fixed overhead plus its variable-length data."""
    size = F.lit(24 * len(rows.columns)).cast("bigint")
    for name, type_name in rows.dtypes:
        if type_name.startswith(("string", "binary", "array", "map", "struct")):
            size += F.zeroifnull(F.octet_length(named(name).cast("string")))
    return size


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    lookup_bytes: int | None = None,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise fall back to ``salted_join``.

    Unless ``lookup_bytes`` is given, the lookup is scanned to estimate its size, so it should be a
    stored or materialized table.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(F.sum(estimate_row_bytes(lookup))).first()[0] or 0
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, key_rows=key_rows)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to reduce skew.

    The salt is derived from the input partition ID, which is stable across task retries and also
    spreads out identical rows. ``key_rows`` has one row per key: the join columns followed by the
    row count. Passing it avoids an extra scan of ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}")
    on = list(on)
    if key_rows is None:
        key_rows = rows.groupBy(*on).count()
    hot_key_salts = F.least(
        F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)
    ).cast("int")
    hot_keys = F.broadcast(
        key_rows.toDF(*on, "_rows")
        .filter(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), *on)
        .limit(MAX_HOT_KEYS)
        .select(F.struct(*on).alias("_key"), hot_key_salts.alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Compare keys as structs so that null keys can also be salted.
        joined = df.withColumn("_key", F.struct(*on)).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.spark_partition_id() % num_salts)
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
