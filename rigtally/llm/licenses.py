"""Licence notice detection using a positional index of each template's rarest words.

The first pass computes the document frequency of each template word. Every template is then indexed
by its words with the highest inverse document frequency (IDF), along with their offsets. The second
pass looks up only those words in each document. A word at position p with a posting at offset o
votes for its template starting at p - o. When enough postings agree on a start position, the key
phrases are verified around it.

The index is no larger than the templates and is embedded in the query plan, so the texts are never
shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.llm.columns import bind, text_or_empty, extract_words
from rigtally.llm.license_templates import MARKERS, NOTICES, LicenseTemplate

# Runs of ASCII letters, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = "[0-9A-Za-z\x80-\U0010ffff]+"

# Number of words indexed per template, and how many of them must agree on its start position.
RARE_WORDS_PER_TEMPLATE = 8
MIN_MATCHING_POSTINGS = 3
# Number of extra words searched for key phrases on each side of an aligned template.
SLACK_WORDS = 6

_POSTINGS_DDL = "map<string, array<struct<template: int, offset: int>>>"
_CATALOG_DDL = """array<struct<label: string, quorum: int, phrases: array<string>,
    words: array<string>, weights: array<double>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*MARKERS, *NOTICES),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan for licence notices, returning ``doc_id``, ``n_words`` and ``matches`` per input row.

    Matches are sorted by template and start. Each has the ``template`` index in ``templates``, its
    ``label``, the zero-based ``start`` word position, and a ``score``: the fraction of the
    template's IDF weight matched at the expected positions. A notice missing its first words can
    have a negative start. Templates of up to ``MIN_MATCHING_POSTINGS`` words require an exact phrase
    match. Case and ASCII punctuation are ignored.

    Null and empty texts have no words and no matches. Every occurrence is reported, regardless of
    text length. Null or duplicate ids are allowed, other columns are ignored, and empty input gives
    an empty result.
    """
    template_words = [_tokenize(template.text) for template in templates]
    if not template_words or not all(template_words):
        raise ValueError("There must be templates, and each must have a word")
    doc_words = F.transform(
        extract_words(text_or_empty(text_col), LICENSE_WORD_PATTERN),
        lambda word: F.lower(word),
    )
    idf = _compute_idf(
        docs, doc_words, sorted({word for words in template_words for word in words})
    )
    postings = _build_postings(template_words, idf)
    catalog = _typed_literal(
        [_build_catalog_entry(template, idf) for template in templates], _CATALOG_DDL
    )

    def scan(words: Column) -> Column:
        alignments = _find_alignments(words, postings, catalog)
        verified = F.filter(
            alignments, lambda alignment: _has_key_phrases(words, alignment, catalog)
        )
        matches = F.transform(
            verified, lambda alignment: _score_alignment(words, alignment, catalog)
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    return docs.select(
        named(id_col).alias("doc_id"), F.inline(F.array(bind(doc_words, scan)))
    )


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in re.findall(LICENSE_WORD_PATTERN, text)]


def _typed_literal(value: object, ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Compute smoothed IDF, adding an empty-string sentinel to each document to count the total."""
    distinct_words = F.array_union(
        F.filter(words, lambda word: word.isin(vocabulary)), F.lit([""])
    )
    counts = dict(
        docs.select(F.explode(distinct_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_documents = counts.get("", 0)
    return {
        word: 1 + math.log((1 + n_documents) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    template_words: list[list[str]], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    postings = defaultdict(list)
    for template_index, words in enumerate(template_words):
        rarest_first = sorted(
            enumerate(words), key=lambda entry: (-idf[entry[1]], -len(entry[1]))
        )
        for offset, word in rarest_first[:RARE_WORDS_PER_TEMPLATE]:
            postings[word].append({"template": template_index, "offset": offset})
    return postings


def _build_catalog_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _tokenize(template.text)
    total_idf = sum(idf[word] for word in words)
    phrases = template.key_phrases or (template.text,)
    return {
        "label": template.label,
        "quorum": min(MIN_MATCHING_POSTINGS, len(words)),
        "phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in phrases],
        "words": words,
        "weights": [idf[word] / total_idf for word in words],
    }


def _find_alignments(
    words: Column, postings: Mapping[str, list[dict]], catalog: Column
) -> Column:
    """Return the distinct (template, start) pairs that have enough matching postings."""
    index = _typed_literal(postings, _POSTINGS_DDL)

    def get_votes(word: Column, position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            start = position - posting["offset"]
            return F.struct(posting["template"].alias("template"), start.alias("start"))

        return F.when(word.isin(list(postings)), F.transform(index[word], build_vote))

    def filter_by_vote_count(votes: Column) -> Column:
        def starts_qualifying_run(vote: Column, i: Column) -> Column:
            last_required = F.get(votes, i + catalog[vote["template"]]["quorum"] - 1)
            return (vote == last_required) & ~vote.eqNullSafe(F.get(votes, i - 1))

        return F.filter(votes, starts_qualifying_run)

    return bind(
        F.sort_array(F.flatten(F.array_compact(F.transform(words, get_votes)))),
        filter_by_vote_count,
    )


def _has_key_phrases(words: Column, alignment: Column, catalog: Column) -> Column:
    entry = catalog[alignment["template"]]
    start = F.greatest(alignment["start"] - SLACK_WORDS, F.lit(0))
    end = alignment["start"] + F.size(entry["words"]) + SLACK_WORDS
    search_text = F.concat_ws(
        " ", F.lit(""), F.slice(words, start + 1, end - start), F.lit("")
    )
    return F.forall(entry["phrases"], lambda phrase: F.contains(search_text, phrase))


def _score_alignment(words: Column, alignment: Column, catalog: Column) -> Column:
    entry = catalog[alignment["template"]]

    def get_matched_weight(word: Column, offset: Column) -> Column:
        is_match = F.get(words, alignment["start"] + offset) == word
        return F.when(is_match, entry["weights"][offset]).otherwise(0.0)

    weights = F.transform(entry["words"], get_matched_weight)
    score = F.round(
        F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight), 6
    )
    return alignment.withField("label", entry["label"]).withField("score", score)
