"""Column expressions that use only Spark built-ins, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks, as in CSV headers."""
    return F.col("`" + name.replace("`", "``") + "`")
