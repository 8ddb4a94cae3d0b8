"""Ticket join keys, CSV record splitting and strict string parsers.

Each ``parse_*`` function returns null for invalid input and never raises.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigtally.functions import ColumnLike, as_column

# Strings that the source systems use to represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

INTEGER_PATTERN = r"-?[0-9]{1,18}"
AMOUNT_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = _DATE_PATTERN + r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_YEAR_MONTH_PATTERN = r"(?!0000)[0-9]{4}/(?:0?[1-9]|1[0-2])"

# RFC 4180 fields. Possessive quantifiers keep matching linear and avoid stack overflows on
# long input.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_TEXT_AFTER_COMMA = f',"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+'


def base_ticket(ticket_id: ColumnLike) -> Column:
    """Extract the ticket-to-ledger join key: the part of the ticket ID before the second dot."""
    return F.substring_index(ticket_id, ".", 2)


def matches(text: ColumnLike, pattern: str) -> Column:
    """Return whether the entire string matches the regex pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_if_missing(
    text: ColumnLike, tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null."""
    text = as_column(text)
    # Over many columns, ``isin`` would generate a method too large for the JVM to compile.
    is_missing = F.array_contains(F.array(*map(F.lit, tokens)), text)
    max_token_bytes = max(len(token.encode()) for token in tokens)
    return F.when((F.octet_length(text) > max_token_bytes) | ~is_missing, text)


def split_record(line: ColumnLike) -> Column:
    """Split a CSV line into fields without outer quotes, or return null if quoting is malformed.

    Embedded quotes remain escaped; call ``unescape`` on the fields that are needed.
    Spark's CSV reader is unsuitable here because it silently repairs malformed quoting.
    """
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_TEXT_AFTER_COMMA), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(line, _RECORD), quoted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_record``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_amount(text: ColumnLike) -> Column:
    """Parse digits with an optional leading minus sign and decimal fraction as a double."""
    return F.when(matches(text, AMOUNT_PATTERN), as_column(text).try_cast("double"))


def parse_date(text: ColumnLike) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return F.when(matches(text, _DATE_PATTERN), as_column(text).try_cast("date"))


def parse_timestamp(text: ColumnLike, time_format: str | None = None) -> Column:
    """Parse a ``timestamp_ntz`` using a Spark datetime pattern.

    If ``time_format`` is None, the input must be ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.
    """
    if time_format is None:
        return F.when(
            matches(text, _TIME_PATTERN), as_column(text).try_cast("timestamp_ntz")
        )
    # Spark's only non-throwing parser is time-zone aware. Parse as UTC to avoid DST gaps.
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit("|Z")), F.lit(f"{time_format}|X")
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(utc_timestamp), epoch)


def parse_year_month(text: ColumnLike) -> Column:
    """Parse a string such as ``2023/04`` or ``2023/4`` as the first day of that month."""
    first_day = F.translate(text, "/", "-").try_cast("date")
    return F.when(matches(text, _YEAR_MONTH_PATTERN), first_day)
