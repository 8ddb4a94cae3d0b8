"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigtally.functions import named

# Space, tab, line feed, vertical tab, form feed and carriage return, for use in a regex class.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(text_col).cast("string"), F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return an array of the words in ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes documents even with duplicate or null IDs.

    Rows with the same key have the same text, so a result computed for one applies to all.
    """
    return F.struct(
        named(id_col).alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("digest"),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise inlines the expression at every use, including inside higher-order array
    functions, where it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
