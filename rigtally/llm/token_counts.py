"""Count subword tokens without encoding the whole corpus.

A subword tokenizer first splits text into pre-tokens, roughly words, and never merges across them.
A corpus has far fewer distinct pre-tokens than words, so the merges run once per distinct
pre-token. A document's token count is the sum of frequency times piece count over its pre-tokens.

To handle skew, frequencies are joined to piece counts in two parts. The most common pre-tokens,
which would be hot keys, use a map-side join against a size-limited broadcast table; only the rest
are shuffled.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.llm.batches import Batches, slice_by_bytes
from rigtally.llm.columns import text_or_empty
from rigtally.llm.pre_tokenizers import PreTokenizer, load_pre_tokenizer
from rigtally.llm.storage import write_checkpoint
from rigtally.operators.joins import salted_join

# Broadcast table limits: number of pre-tokens, and bytes per pre-token.
MAX_COMMON_PRE_TOKENS = 500_000
MAX_COMMON_PRE_TOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    common_pre_tokens: int = MAX_COMMON_PRE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    ``tokenizer_path`` is a ``tokenizers`` JSON file or a SentencePiece ``.model``, and only needs
    to be readable from the submitting machine. Counts match the library's with no truncation,
    padding or added special tokens. With a JSON file, a special token that appears in the text
    counts as one token. ``common_pre_tokens`` caps the broadcast table and does not affect results.

    Null and empty texts have 0 tokens, and long texts are counted in full. Invalid UTF-8 bytes are
    tokenised as U+FFFD. Duplicate rows are counted separately, and ids may be null. Other columns
    are ignored, and empty input gives an empty result.
    """
    sc = docs.sparkSession.sparkContext
    splitter = load_pre_tokenizer(sc, tokenizer_path)
    texts = docs.select(
        named(id_col).alias("doc_id"),
        F.octet_length(text_or_empty(text_col)).cast("bigint").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    vocabulary = write_checkpoint(
        texts.select("text")
        .mapInArrow(
            functools.partial(_count_pre_tokens, splitter),
            "pre_token string, uses bigint",
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            functools.partial(_count_pieces, splitter),
            "pre_token string, uses bigint, pieces bigint",
        ),
        "pre-tokens",
    )
    common_broadcast = sc.broadcast(
        _collect_common_pre_tokens(vocabulary, common_pre_tokens)
    )
    partial_counts = write_checkpoint(
        texts.mapInArrow(
            functools.partial(_join_common, splitter, common_broadcast),
            f"{texts.drop('text').schema.toDDL()}, common_tokens bigint,"
            " rare array<struct<pre_token: string, frequency: bigint>>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "pre-token-frequencies",
    )
    rare_counts = (
        salted_join(
            partial_counts.select("row", F.inline("rare")),
            vocabulary.select("pre_token", "pieces"),
            ["pre_token"],
            "inner",
            key_rows=vocabulary.select("pre_token", "uses"),
        )
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("common_tokens") + F.zeroifnull("rare_tokens")
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pre_tokens(
    splitter: PreTokenizer, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "text"):
        counts = pc.value_counts(splitter.split(batch["text"])[0])
        yield pa.record_batch(counts.flatten(), ["pre_token", "uses"])


def _count_pieces(splitter: PreTokenizer, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece_counts = [
            splitter.pieces(pre_token) for pre_token in batch["pre_token"].to_pylist()
        ]
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _collect_common_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect piece counts for up to ``limit`` short pre-tokens, using a frequency histogram."""
    candidates = vocabulary.filter(
        F.octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_BYTES
    )
    banded = candidates.withColumn("band", F.floor(4 * F.log2("uses")))
    histogram = sorted(banded.groupBy("band").count().collect(), reverse=True)
    within_limit = np.cumsum([count for _, count in histogram]) <= limit
    selected_bands = [band for (band, _), fits in zip(histogram, within_limit) if fits]
    return (
        banded.filter(F.col("band").isin(selected_bands))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _lookup_piece_counts(pre_tokens: pa.Array, common: pa.Table) -> np.ndarray:
    """Look up piece counts for distinct pre-tokens (0 if rare), hashing the smaller side."""
    indices = pc.index_in(common["pre_token"], value_set=pre_tokens)
    piece_counts = np.zeros(len(pre_tokens), np.int64)
    piece_counts[indices.drop_null().to_numpy()] = (
        common["pieces"].filter(indices.is_valid()).to_numpy()
    )
    return piece_counts


def _join_common(
    splitter: PreTokenizer, common: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Sum each document's common pre-tokens and special tokens, and list its rare pre-tokens."""
    for batch in slice_by_bytes(batches, "text"):
        pre_tokens, doc_indices, special_counts = splitter.split(batch["text"])
        encoded = pre_tokens.dictionary_encode()
        pairs, frequency = np.unique(
            doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        pair_docs = pairs >> 32
        pair_codes = pairs & 0xFFFFFFFF

        piece_counts = _lookup_piece_counts(encoded.dictionary, common.value)[
            pair_codes
        ]
        common_counts = (
            np.bincount(pair_docs, piece_counts * frequency, len(batch)).astype(
                np.int64
            )
            + special_counts
        )
        is_rare = piece_counts == 0
        rare_pre_tokens = pa.ListArray.from_arrays(
            np.searchsorted(pair_docs[is_rare], np.arange(len(batch) + 1)),
            pa.StructArray.from_arrays(
                [encoded.dictionary.take(pair_codes[is_rare]), frequency[is_rare]],
                ["pre_token", "frequency"],
            ),
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["n_bytes"], common_counts, rare_pre_tokens],
            ["doc_id", "n_bytes", "common_tokens", "rare"],
        )
