"""Rule-based quality filtering, with threshold rules compiled into a single projection.

Every count is a built-in row-level expression, so evaluating a corpus takes one scan with no
shuffle and no Python UDFs. The cost per document is O(n log n) in its word count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.llm.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    bind,
    indices,
    text_or_empty,
    extract_words,
)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that for it with as was on be by are this from at or have
    der die das und den von zu mit ist nicht ein eine sich auf für des dem im als
    le la les de du et un une en que qui dans pour est au sur
    el los las y del se por con para su al lo no es
    """.split())

SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
_NON_LETTER_PATTERN = rf"[^\p{{L}}\p{{M}}{WHITE_SPACE}]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count, or on its ratio to the count named in ``per``.

    A ratio with a zero denominator never violates a rule.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def broken(self, counts: Column) -> Column:
        """Return whether the counts struct violates this rule, or null if the ratio is undefined."""
        value = counts[self.count]
        if self.per:
            value = F.try_divide(value, counts[self.per])
        return ~value.between(self.at_least, self.at_most)


QUALITY_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_non_letters", per="word_chars", at_most=0.4),
    QualityRule("shouting", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns one row per input row: ``doc_id``, the counts, ``broken_rules`` in rule order and
    ``kept``.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds and are counted only
    if they contain a word. Rules can reference these counts:

    - ``n_words``, and ``word_chars``, the number of code points in those words;
    - ``n_symbols``, ``n_non_letters`` and ``n_capitals``, which count characters;
    - ``n_stop_words``: words in ``stop_words``, as given or capitalised;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text;
    - ``n_lines``, ``n_bullet_lines``, ``n_ellipsis_lines``, and ``n_dup_lines``, the lines that
      duplicate an earlier one.

    Null text is treated as empty, so all its counts are 0. Rows are evaluated independently, so
    null or duplicate ids have no effect. Other columns are ignored, and empty input produces an
    empty result.
    """
    evaluated = docs.select(
        named(id_col).alias("doc_id"),
        _evaluate_rules(text_col, rules, stop_words).alias("verdict"),
    )
    return evaluated.select(
        "doc_id",
        "verdict.counts.*",
        "verdict.broken_rules",
        (F.size("verdict.broken_rules") == 0).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with all columns unchanged."""
    return docs.filter(
        F.size(_evaluate_rules(text_col, rules, stop_words)["broken_rules"]) == 0
    )


def _evaluate_rules(
    text_col: str, rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        rule_names = F.array(
            *[F.when(rule.broken(counts), rule.name) for rule in rules]
        )
        violations = F.array_compact(rule_names.cast("array<string>"))
        return F.struct(counts.alias("counts"), violations.alias("broken_rules"))

    return bind(_compute_text_counts(text_or_empty(text_col), stop_words), apply_rules)


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        extract_words(text),
        lambda words: bind(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting truncated hashes yields a small set of candidates, which are then verified by sorting
    and comparing their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    packed_hashes = F.transform(
        indices(F.size(words) - _REPEAT_WINDOW + 1), pack_hash_and_start
    )
    candidates = _keep_duplicate_entries(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _keep_duplicate_entries(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + _REPEAT_WINDOW - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _keep_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind(F.sort_array(entries), keep_adjacent_duplicates)
