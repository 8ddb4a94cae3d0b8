"""Read delivered CSV files as a table of numbered lines for ``operators.deliveries``.

An input directory contains deliveries either as raw files under ``exports/<feed>/<file>`` or
already ingested into the ``export_lines`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.schemas import EXPORT_LINES
from rigtally.sources import filesystem, row_order
from rigtally.sources.tables import locate_table, read_table

DELIVERY_FOLDER = "exports"


def locate_deliveries(spark: SparkSession, input_dir: str) -> str:
    """Return the path to the deliveries in an input directory."""
    folder = f"{input_dir}/{DELIVERY_FOLDER}"
    return (
        folder
        if filesystem.exists(spark, folder)
        else locate_table(spark, input_dir, EXPORT_LINES)
    )


def load_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the deliveries in an input directory as one row per line."""
    location = locate_deliveries(spark, input_dir)
    if location.endswith(f"/{DELIVERY_FOLDER}"):
        return read_lines(spark, location)
    return read_table(spark, location, EXPORT_LINES)


def read_lines(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Read the lines of ``<folder>/<feed>/<file>``, numbered from 1 within each file.

    If ``feed`` is given, files are read directly from ``folder`` and assigned to that feed.
    """
    lines_df = spark.read.text(folder if feed else f"{folder}/*/*")
    path_parts = F.split(row_order.PATH_COLUMN, "/")
    return row_order.with_source_row_number(lines_df, "line_no", per_file=True).select(
        F.substring_index(row_order.PATH_COLUMN, "/", -1).alias("file_name"),
        (F.lit(feed) if feed else F.element_at(path_parts, -2)).alias("feed"),
        "line_no",
        F.col("value").alias("line"),
    )
