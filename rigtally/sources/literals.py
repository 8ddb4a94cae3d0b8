"""Build small DataFrames from driver-side values, such as column names or model scores."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Embed rows in the query plan as a literal; ``createDataFrame`` would start Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.tvf.inline(F.from_json(F.lit(json.dumps(records)), ArrayType(schema)))


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, int | float]
) -> DataFrame:
    """Create a single-row DataFrame with a ``bigint`` or ``double`` column for each value."""
    spark_types = {int: "bigint", float: "double"}
    ddl = ", ".join(
        f"{name} {spark_types[type(value)]}" for name, value in values.items()
    )
    return create_literal_df(spark, [list(values.values())], ddl)
