"""Cutting texts into pre-tokens: the stretches, roughly words, that no token reaches across."""

import functools
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

SplitResult = tuple[pa.Array, np.ndarray, np.ndarray]

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# The planes from here on hold no letters, numbers or white space.
_LAST_PLANES = 0x40000
# SentencePiece writes a space as U+2581.
_SPACED_WORD_PATTERN = re.compile("▁+[^▁]*|[^▁]+")


class PreTokenizer(Protocol):
    """What tasks need of a tokenizer in order to count its tokens."""

    def split(self, texts: pa.Array) -> SplitResult:
        """All pre-tokens, the index of each one's text, and the special tokens per text."""

    def pieces(self, pre_token: str) -> int:
        """The number of tokens in one pre-token."""


def load_pre_tokenizer(context: SparkContext, path: str) -> PreTokenizer:
    """Read a SentencePiece ``.model`` or a JSON file of the ``tokenizers`` library.

    A tokenizer whose counts do not add up over pre-tokens is refused with a ``ValueError``.
    """
    load = (
        _load_sentencepiece_tokenizer
        if path.endswith(".model")
        else _load_json_tokenizer
    )
    return load(context, path)


@dataclass(frozen=True)
class ByteLevelPreTokenizer:
    """Cuts many texts at once where the byte-level pre-tokenizer cuts them.

    A pre-token is a run of letters, numbers, other signs or white space, and a single space joins
    the run after it. An apostrophe stays with the letters after it: whether they begin with a
    contraction is left to the tokenizer, when it counts the pieces.
    """

    tokenizer: Broadcast
    classes: Broadcast
    special_pattern: str

    def split(self, texts: pa.Array) -> SplitResult:
        parts_per_text = np.ones(len(texts), np.int64)
        if self.special_pattern:
            parts = pc.split_pattern_regex(texts, self.special_pattern)
            texts = parts.flatten()
            parts_per_text = pc.list_value_length(parts).to_numpy()
        joined = "".join(texts.to_pylist())
        part_ends = np.cumsum(pc.utf8_length(texts).to_numpy())
        cuts = self._cuts(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), part_ends
        )

        data = (joined + " ").encode()
        byte_of_character = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        offsets = pa.py_buffer(byte_of_character[cuts].astype(np.int32))
        pre_tokens = pa.StringArray.from_buffers(
            len(cuts) - 1, offsets, pa.py_buffer(data)
        )
        text_ends = np.searchsorted(cuts, part_ends[np.cumsum(parts_per_text) - 1])
        owners = np.repeat(np.arange(len(text_ends)), np.diff(text_ends, prepend=0))
        return pre_tokens, owners, parts_per_text - 1

    def pieces(self, pre_token: str) -> int:
        return len(self.tokenizer.value.encode(pre_token, add_special_tokens=False))

    def _cuts(self, points: np.ndarray, part_ends: np.ndarray) -> np.ndarray:
        kind = self.classes.value[points]
        cut = np.zeros(len(points) + 1, bool)
        cut[0] = cut[part_ends] = True
        changes = (kind[1:] != kind[:-1]) & ~cut[1:-1]
        joins_next = (points[:-1] == ord(" ")) | (points[:-1] == ord("'")) & (
            kind[1:] == _LETTER
        )
        cut[1:-1] |= changes & ~joins_next
        # The last character of inner white space is cut off from the rest of its run.
        cut[:-2] |= changes & (kind[:-1] == _SPACE)
        return np.flatnonzero(cut)


@dataclass(frozen=True)
class LibraryPreTokenizer:
    """Leaves the cuts to a tokenizer's own normalizer and pre-tokenizer, one text at a time.

    Some special tokens are looked for in the text as it is, and the others once it is normalised.
    """

    tokenizer: Broadcast
    raw_specials: str
    normalised_specials: str

    def split(self, texts: pa.Array) -> SplitResult:
        return _split_each(texts, self._cut)

    def pieces(self, pre_token: str) -> int:
        return len(self.tokenizer.value.model.tokenize(pre_token))

    def _cut(self, text: str) -> tuple[list[str], int]:
        tokenizer = self.tokenizer.value
        parts = [
            part
            for raw in _split_on_pattern(self.raw_specials, text)
            for part in _split_on_pattern(
                self.normalised_specials, _normalize(tokenizer, raw)
            )
        ]
        cut = tokenizer.pre_tokenizer.pre_tokenize_str
        return [word for part in parts if part for word, _ in cut(part)], len(parts) - 1


@dataclass(frozen=True)
class SentencePreTokenizer:
    """Cuts a normalised text before each run of spaces."""

    processor: Broadcast

    def split(self, texts: pa.Array) -> SplitResult:
        normalise = self.processor.value.normalize
        return _split_each(
            texts, lambda text: (_SPACED_WORD_PATTERN.findall(normalise(text)), 0)
        )

    def pieces(self, pre_token: str) -> int:
        # At the start of a text, the library would add a space of its own.
        lead = "a" if pre_token.startswith("▁") else ""
        encode = self.processor.value.encode
        return len(encode(lead + pre_token)) - len(encode(lead))


def _load_json_tokenizer(context: SparkContext, path: str) -> PreTokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cutter = tokenizer.pre_tokenizer
    specials = tokenizer.get_added_tokens_decoder().values()
    if cutter is None or b'"prepend_scheme":"first"' in cutter.__getstate__():
        raise ValueError(
            f"{path} has no pre-tokenizer that cuts all parts of a text alike"
        )
    if any(token.lstrip or token.rstrip or token.single_word for token in specials):
        raise ValueError(
            f"{path} has special tokens that depend on the text around them"
        )

    shared = context.broadcast(tokenizer)
    is_byte_level = isinstance(cutter, ByteLevel) and cutter.use_regex
    if is_byte_level and not cutter.add_prefix_space and tokenizer.normalizer is None:
        pattern = _build_alternation_pattern(token.content for token in specials)
        return ByteLevelPreTokenizer(
            shared, context.broadcast(_build_character_classes()), pattern
        )
    return LibraryPreTokenizer(
        shared,
        _build_alternation_pattern(
            token.content for token in specials if not token.normalized
        ),
        _build_alternation_pattern(
            _normalize(tokenizer, token.content)
            for token in specials
            if token.normalized
        ),
    )


def _load_sentencepiece_tokenizer(context: SparkContext, path: str) -> PreTokenizer:
    processor = SentencePieceProcessor(model_file=path)
    vocabulary = map(processor.id_to_piece, range(len(processor)))
    if not all(map(_SPACED_WORD_PATTERN.fullmatch, vocabulary)):
        raise ValueError(f"{path} has pieces that reach across words")
    return SentencePreTokenizer(context.broadcast(processor))


def _split_each(
    texts: pa.Array, cut: Callable[[str], tuple[list[str], int]]
) -> SplitResult:
    words, specials = zip(*map(cut, texts.to_pylist()))
    lists = pa.array(words, pa.list_(pa.string()))
    return lists.flatten(), pc.list_parent_indices(lists).to_numpy(), np.array(specials)


def _normalize(tokenizer: Tokenizer, text: str) -> str:
    return (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )


def _build_alternation_pattern(specials: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(specials, key=len, reverse=True)))


def _split_on_pattern(pattern: str, text: str) -> list[str]:
    return re.split(pattern, text) if pattern else [text]


@functools.cache
def _build_character_classes() -> np.ndarray:
    """The class of every code point, asked of the library so that its Unicode version applies."""
    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}

    def class_of(character: str) -> int:
        return next(
            (kind for kind, s in samples.items() if len(cut(s + character)) == 1),
            _SPACE,
        )

    classes = np.full(0x110000, _OTHER, np.uint8)
    classes[:0x80] = [class_of(chr(point)) for point in range(0x80)]
    for first in (*range(0x80, 0xD800, 0x80), *range(0xE000, _LAST_PLANES, 0x80)):
        stretch = "".join(map(chr, range(first, first + 0x80)))
        for _, (start, end) in cut(stretch):
            classes[first + start : first + end] = class_of(stretch[start])
    return classes
