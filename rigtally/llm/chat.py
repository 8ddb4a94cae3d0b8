"""Convert conversation logs into training text.

Chat services often log the full conversation after every exchange, producing a series of cumulative
snapshots. Training on all of them would overweight the opening turns. A rolling hash identifies
every conversation prefix, and an anti-join removes conversations that are a proper prefix of
another. The remaining conversations are rendered with a chat template.

Snapshots are detected using hashes only. To avoid skew from common openings and long conversations,
prefixes are deduplicated on the map side and long conversations are split into parts. The text is
shuffled once, unless long conversations account for a large fraction of it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.llm.columns import text_or_empty
from rigtally.operators.joins import lookup_join, salted_join
from rigtally.operators.ordering import with_ordered_sums
from rigtally.sources.scratch import materialize

TURNS_PER_ROW = 1024
UNKNOWN_ROLE = "unknown"

_TURN_KEY = ["conversation", "turn_key"]
_PART_KEY = ["conversation", "part"]
# The two 64-bit halves of a hash.
_HASH_COLUMNS = ["hash_a", "hash_b"]
_ROLE_ORDER = ["system", "user", "assistant"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening, role, separator, text, closing, gap``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defuse(self, text: Column) -> Column:
        """Escape each marker with a space after its first character to prevent turn injection."""
        markers = [
            marker for marker in (self.opening, self.closing) if len(marker.strip()) > 1
        ]
        if not markers:
            return text
        pattern = "|".join(
            f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in markers
        )
        return F.regexp_replace(text, pattern, " ")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Deduplicate conversations with ``collapse_snapshots`` and render each as one row.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``loss_spans``. Loss spans
    are half-open code point ranges covering the text and closing marker of each trained turn.
    Conversations longer than ``turns_per_row`` continue in rows with ``part`` 1, 2 and so on.
    """

    def render_turn(turn: Column) -> Column:
        header = (
            F.lit(template.opening),
            template.defuse(turn["role"]),
            F.lit(template.separator),
        )
        body = F.concat(template.defuse(turn["text"]), F.lit(template.closing))
        return F.struct(
            F.concat(*header, body, F.lit(template.gap)).alias("text"),
            F.length(F.concat(*header)).alias("head"),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    def add_loss_span(acc: Column, turn: Column) -> Column:
        start = acc["end"] + turn["head"]
        end = acc["end"] + F.length(turn["text"])
        span = F.struct(start.alias("start"), (end - len(template.gap)).alias("end"))
        spans = F.when(turn["trained"], F.array_append(acc["spans"], span))
        return F.struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<end: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    deduplicated = collapse_snapshots(turns, turns_per_row)
    return deduplicated.withColumn("turns", F.transform("turns", render_turn)).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        F.concat_ws("", "turns.text").alias("text"),
        F.aggregate("turns", initial_state, add_loss_span)["spans"].alias("loss_spans"),
    )


def collapse_snapshots(
    turns: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Deduplicate conversations and drop those that are a proper prefix of another.

    Takes rows of (conv_id, turn, role, text). Returns ``conv_id``, ``part``, ``n_copies`` and
    ``turns``, an array of up to ``turns_per_row`` (role, text) structs. Conversations are compared
    by their ordered roles and texts, so turn numbers may differ or have gaps. Among ``n_copies``
    identical conversations, the one with the smallest ID is kept.

    Null roles become ``unknown``, null text becomes empty, and long text is not truncated. Turns
    with a null number sort last. Ties on turn number are broken by role (system, user, assistant,
    others), then by content hash. Duplicate rows count once. Rows with a null ``conv_id`` form one
    conversation whose ID sorts first. Other columns are ignored, and empty input produces empty
    output.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct("turn", role.alias("role"), text_or_empty("text").alias("text")).alias(
            "said"
        ),
    ).withColumn("turn_key", _turn_sort_key(F.col("said")))
    turn_counts = keyed_turns.groupBy("conversation").count()
    long_chats = materialize(turn_counts.filter(F.col("count") > turns_per_row))
    turns_with_part = _with_part(keyed_turns, long_chats, turns_per_row)

    sorted_keys = F.sort_array(F.collect_set("turn_key"))
    parts = materialize(
        turns_with_part.groupBy(*_PART_KEY).agg(
            *[_rolling_hashes(sorted_keys[name]).alias(name) for name in _HASH_COLUMNS]
        )
    )
    prefixes = _compute_prefix_hashes(parts, turns_per_row)
    final_snapshots = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.min("conversation").alias("conversation"), F.count("*").alias("n_copies")
        )
        .join(
            prefixes.filter("NOT is_whole").select(*_HASH_COLUMNS).distinct(),
            _HASH_COLUMNS,
            "left_anti",
        )
        .drop(*_HASH_COLUMNS)
    )
    part_counts = long_chats.select("conversation", F.col("count") / turns_per_row)
    retained_parts = salted_join(
        parts.select(*_PART_KEY),
        final_snapshots,
        ["conversation"],
        "inner",
        key_rows=part_counts,
    )
    return (
        turns_with_part.groupBy(*_PART_KEY)
        .agg(F.collect_set("said").alias("said"))
        .join(retained_parts, _PART_KEY)
        .select(
            "conversation.conv_id",
            "part",
            "n_copies",
            _sort_turns(F.col("said")).alias("turns"),
        )
    )


def _turn_sort_key(turn: Column) -> Column:
    """Build a turn's sort key, with hashes of its role and text as the final tiebreaker."""
    turn_number = turn["turn"]
    role = turn["role"]
    text = turn["text"]
    return F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("turn"),
        (-F.array_position(F.lit(_ROLE_ORDER[::-1]), role)).alias("speaker"),
        F.xxhash64(role, text).alias("hash_a"),
        F.xxhash64(text, role, F.length(role)).alias("hash_b"),
    )


def _sort_turns(turns: Column) -> Column:
    keyed = F.transform(
        turns, lambda turn: F.struct(_turn_sort_key(turn), turn.alias("said"))
    )
    return F.transform(
        F.sort_array(keyed), lambda entry: entry["said"].dropFields("turn")
    )


def _with_part(
    keyed_turns: DataFrame, long_chats: DataFrame, turns_per_row: int
) -> DataFrame:
    """Add a ``part`` number to each turn. Only the conversations in ``long_chats`` need a sort."""
    keys = lookup_join(
        keyed_turns.select(*_TURN_KEY),
        long_chats,
        ["conversation"],
        "left_semi",
        key_rows=long_chats,
    )
    numbered = with_ordered_sums(
        keys.distinct(), ["turn_key"], {"position": F.lit(1)}, by=["conversation"]
    )
    part = F.floor((F.col("position") - 1) / turns_per_row)
    overflow_turns = materialize(
        numbered.filter(part > 0).select(*_TURN_KEY, part.alias("part"))
    )
    return lookup_join(keyed_turns, overflow_turns, _TURN_KEY).fillna({"part": 0})


def _rolling_hashes(hashes: Column) -> Column:
    """Return the cumulative hash at each turn of a part, seeded with the part number."""
    prefix_hashes = F.aggregate(
        hashes,
        F.array("part").cast("array<bigint>"),
        lambda acc, turn_hash: F.array_append(
            acc, F.xxhash64(F.element_at(acc, -1), turn_hash)
        ),
    )
    return F.slice(prefix_hashes, 2, F.size(hashes))


def _compute_prefix_hashes(parts: DataFrame, turns_per_row: int) -> DataFrame:
    """Hash every prefix of each ``conversation``, flagging the full-length one with ``is_whole``.

    Each hash incorporates the preceding parts through the running sum of their final hashes.
    """
    last_hashes = {
        f"before_{name}": F.element_at(name, -1).cast("decimal(28,0)")
        for name in _HASH_COLUMNS
    }
    is_single_part = (F.col("part") == 0) & (F.size("hash_a") < turns_per_row)
    count_exprs = {"n_parts": F.lit(1)}
    single_parts = parts.filter(is_single_part).withColumns(
        dict.fromkeys(last_hashes, F.lit(0)) | count_exprs
    )
    chained_parts = with_ordered_sums(
        parts.filter(~is_single_part),
        ["part"],
        last_hashes,
        count_exprs,
        by=["conversation"],
    ).withColumns(
        {name: F.col(name) - last_hash for name, last_hash in last_hashes.items()}
    )
    last_turn_index = F.when(
        F.col("part") == F.col("n_parts") - 1, F.size("hash_a") - 1
    )
    return (
        single_parts.unionByName(chained_parts)
        .select(
            "conversation",
            *last_hashes,
            last_turn_index.alias("ends_at"),
            F.posexplode(F.arrays_zip(*_HASH_COLUMNS)).alias("at", "rolled"),
        )
        .select(
            "conversation",
            F.col("at").eqNullSafe(F.col("ends_at")).alias("is_whole"),
            *[
                F.xxhash64(f"before_{name}", f"rolled.{name}").alias(name)
                for name in _HASH_COLUMNS
            ],
        )
    )
