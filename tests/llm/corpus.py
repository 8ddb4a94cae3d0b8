"""Small test corpora and assertion helpers. All texts are synthetic."""

import random
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from rigtally.sources.literals import create_literal_df
from tests.comparison import SPARK_TYPES, assert_same_rows

COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]
SYLLABLES = [
    "ba",
    "ker",
    "lin",
    "mo",
    "sut",
    "ra",
    "vel",
    "pon",
    "di",
    "gar",
    "ish",
    "ul",
    "é",
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """key row page site lines line doomed size start end origin source_size target taken
    data spans kept fingerprint leader verdict n_words n_tokens n_bytes words hash item label draw
    shard score matches position length conversation count _salt _key _slice a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "no break here\x85or\x1chere",
    "İstanbul ÀÉ Straße K 𝒳y 😀😀 日本語のテキスト",
    "nul\x00inside and\r\nline ends\r\n",
    "x" * 3000,
]


def generate_text(
    seed, n_words, per_line=None, syllables=SYLLABLES, common_words=COMMON_WORDS
):
    """Generate synthetic text, drawing about a quarter of the words from ``common_words``."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(common_words)
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    step = per_line or max(n_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, n_words, step))


def table(spark, rows, ddl="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_literal_df(spark, rows, ddl).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def with_edge_case_rows(texts):
    """Assign ids to the texts and add edge-case texts, a duplicate row, a reused id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, texts[-1]),
        (None, None),
    ]


def assert_rows_equal(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))


def assert_matches_sql(df, input_dir, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(sql)
        assert df.dtypes == [
            (c, SPARK_TYPES[str(t)]) for c, t in zip(result.columns, result.types)
        ]
        assert_same_rows(df.collect(), result.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
