"""Line deduplication based on per-host frequency.

Menus, footers and cookie notices appear on a large fraction of a site's pages even when they are
rare in the corpus as a whole, so line frequency is computed per host.

Lines are shuffled as 64-bit hashes and pre-aggregated on the map side to avoid skew from large
hosts or very common lines. The text is shuffled once, by document key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.llm.columns import bind, document_key, indices
from rigtally.operators.joins import salted_join
from rigtally.sources.scratch import materialize

MAX_RATIO = 0.02
MIN_PAGES = 3

_PADDING = " \t\v\f\r"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def strip_boilerplate(
    pages: DataFrame,
    *,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    host_col: str = "host",
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str | None = None,
) -> DataFrame:
    """Remove boilerplate lines from the text of each page, preserving all rows.

    A line is boilerplate if it appears on more than ``max_ratio`` of its host's pages and on at
    least ``min_pages`` of them. The minimum prevents small hosts from losing all their content.
    Lines are split on line feeds and trimmed for comparison. Blank lines are kept. If set,
    ``count_col`` is added or overwritten with the number of lines removed.

    Every row counts as a page, including duplicates and rows without text. Rows with a null host
    are grouped as one site. Null text stays null, and a page containing only boilerplate becomes
    empty. IDs may be null or duplicated. All other columns pass through regardless of their names,
    and empty input produces empty output.
    """
    keyed = pages.select(
        document_key(id_col, text_col).alias("key"),
        F.xxhash64(named(host_col)).alias("site"),
        F.struct("*").alias("page"),
    )
    text = F.col("page")[text_col].cast("string")
    hashed_pages = keyed.select("key", "site", _hash_lines(text).alias("lines"))
    boilerplate = _find_boilerplate_lines(hashed_pages, max_ratio, min_pages)

    lines = hashed_pages.select(
        "key", "site", F.posexplode("lines").alias("line_no", "line")
    )
    lines_to_remove = (
        salted_join(
            lines.filter(F.col("line").isNotNull()),
            boilerplate.drop("pages"),
            ["site", "line"],
            "left_semi",
            key_rows=boilerplate,
        )
        .groupBy("key", "site")
        .agg(F.collect_set("line_no").alias("doomed"))
    )

    cleaned_text = F.when(F.col("doomed").isNull(), text).otherwise(
        _remove_lines(text, F.col("doomed"))
    )
    page = F.col("page").withField(_quote_identifier(text_col), cleaned_text)
    if count_col:
        removed_count = F.zeroifnull(F.array_size("doomed")).cast("bigint")
        page = page.withField(_quote_identifier(count_col), removed_count)
    return keyed.join(lines_to_remove, ["key", "site"], "left").select(
        F.inline(F.array(page))
    )


def _find_boilerplate_lines(
    hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``site``, ``line`` and the ``pages`` count for each boilerplate line.

    A null sentinel line is added to every page so the same aggregation yields per-site totals.
    """
    distinct_lines = F.array_union(
        F.coalesce("lines", F.array()), F.array(F.lit(None).cast("bigint"))
    )
    is_total = F.col("line").isNull()
    counts = materialize(
        hashed_pages.select("site", F.explode(distinct_lines).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    site_totals = counts.filter(is_total).select(
        "site", F.col("pages").alias("site_pages")
    )
    return materialize(
        salted_join(counts.filter(~is_total), site_totals, ["site"], "inner")
        .filter(F.col("pages") / F.col("site_pages") > max_ratio)
        .select("site", "line", "pages")
    )


def _hash_lines(text: Column) -> Column:
    """Return an array with the hash of each trimmed line, using null for blank lines."""
    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(lines)), line_numbers), lambda i: lines[i]
        )

    return F.concat_ws("\n", bind(F.split(text, "\n"), filter_lines))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
