"""Recover the original row order of text files, which Spark does not preserve.

Spark reads the largest files first and splits them into blocks, so scan order does not reflect
source order. Row numbers are derived from cumulative per-block row counts, taken in file order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigtally.operators.joins import lookup_join
from rigtally.operators.ordering import with_ordered_sums
from rigtally.sources.scratch import materialize

PATH_COLUMN = "_path"

_BLOCK_KEYS = [PATH_COLUMN, "_block_start"]


def with_source_row_number(
    source_df: DataFrame, output_col: str, per_file: bool
) -> DataFrame:
    """Add the source file path as ``PATH_COLUMN`` and a 1-based row number as ``output_col``.

    Numbering restarts in each file if ``per_file`` is set; otherwise it continues across files in
    path order. ``source_df`` must be an unfiltered file scan. It is checkpointed so that counting
    and numbering use the same blocks.
    """
    df = materialize(
        source_df.select(
            "*",
            F.col("_metadata.file_path").alias(PATH_COLUMN),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_read_order"),
        )
    )
    # A plus sign is literal in a URI path, so escape it to avoid decoding it as a space.
    decoded_path = F.url_decode(F.replace(PATH_COLUMN, F.lit("+"), F.lit("%2B")))
    blocks_df = with_ordered_sums(
        df.groupBy(*_BLOCK_KEYS).agg(
            F.count("*").alias("rows"), F.max("_read_order").alias("last")
        ),
        order_by=[decoded_path, "_block_start"],
        running={"end": "rows"},
        by=[PATH_COLUMN] if per_file else [],
    )
    offset = (F.col("end") - F.col("last")).alias("_shift")
    offsets_df = materialize(
        blocks_df.select(*_BLOCK_KEYS, offset, decoded_path.alias("_plain_path"))
    )
    return (
        lookup_join(df, offsets_df, _BLOCK_KEYS, "inner")
        .withColumns(
            {
                output_col: F.col("_read_order") + F.col("_shift"),
                PATH_COLUMN: F.col("_plain_path"),
            }
        )
        .drop("_block_start", "_read_order", "_shift", "_plain_path")
    )
