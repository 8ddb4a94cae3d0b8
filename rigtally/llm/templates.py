"""Normalise texts to templates by replacing numbers, names and units with typed placeholders.

"Ana runs 5 km" and "Bo runs twelve miles" share the template ``<name> runs <number> <unit>``.
Matching ignores case, punctuation and whitespace. A token's type does not depend on its context, so
a question has the same template wherever it appears.
"""

import itertools
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rigtally.llm.quality import STOP_WORDS

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    """.split())

# Units of money, length, weight, volume, time and temperature; each may take a plural s.
UNITS = frozenset("""
    $ € £ ¥ % ° percent dollar euro pound yen cent usd eur gbp
    mm cm km meter metre centimeter centimetre kilometer kilometre
    inch inches foot feet yard mile mph kph acre hectare
    mg kg gram kilogram ounce oz lb ton tonne
    ml liter litre cup pint quart gallon
    second minute hour day week month year
    degree celsius fahrenheit kelvin
    """.split())

# Words that often start a sentence and are not treated as names when capitalised.
SENTENCE_OPENERS = frozenset(STOP_WORDS) | frozenset("""
    how what when where which who why if then there each every after before an but so now
    he she they we you his her their its these those do does did can will has had were
    find calculate compute solve determine given let suppose write explain
    """.split())

_GAP, _POINT, _LETTER, _DIGIT, _SIGN = range(5)
_CHARACTER_PATTERNS = {
    _POINT: "[.,]",
    _LETTER: r"[^\W\d_]",
    _DIGIT: r"\d",
    _SIGN: "[$€£¥%°]",
}


class Tokenizer:
    """Splits batches of texts into words, numbers and unit symbols.

    Texts are NFKC-normalised first. A period or comma between two digits is treated as part of
    the number.
    """

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "replace")
        self.kinds = np.full(len(code_points), _GAP, np.uint8)
        for kind, pattern in _CHARACTER_PATTERNS.items():
            for match in re.finditer(f"{pattern}+", all_chars):
                self.kinds[match.start() : match.end()] = kind

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all tokens and the offsets that delimit each text in it."""
        padded = [" ", *(unicodedata.normalize("NFKC", text) + " " for text in texts)]
        joined = "".join(padded)
        kind = self.kinds.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        kind[1:-1][
            (kind[:-2] == _DIGIT) & (kind[1:-1] == _POINT) & (kind[2:] == _DIGIT)
        ] = _DIGIT
        run_starts = np.flatnonzero(
            np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == _SIGN))
        )
        is_token = kind[run_starts[:-1]] >= _LETTER

        data = joined.encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            run_starts
        ]
        runs = pa.LargeStringArray.from_buffers(
            len(is_token), *map(pa.py_buffer, (byte_offsets, data))
        )
        text_offsets = np.searchsorted(
            run_starts[:-1][is_token], np.cumsum([*map(len, padded)])
        )
        return runs.filter(is_token), text_offsets


def get_slot_type(token: str) -> str | None:
    """Return the placeholder for a token, or None if it is a literal."""
    casefolded = token.casefold()
    if token[0].isdecimal() or casefolded in NUMBER_WORDS:
        return NUMBER
    if casefolded in UNITS or casefolded.removesuffix("s") in UNITS:
        return UNIT
    if (
        token[0].isupper()
        and not token.isupper()
        and casefolded not in SENTENCE_OPENERS
    ):
        return NAME
    return None


class Template(NamedTuple):
    """A text's tokens, with 64-bit hashes before (``values``) and after (``codes``) templating.

    The ``codes`` of placeholders are odd; all other codes equal the ``values`` and are even.
    """

    tokens: pa.Array
    values: np.ndarray
    codes: np.ndarray


class WindowHasher:
    """Converts texts to templates and hashes their sliding windows.

    A window with fewer than ``min_literals`` literal tokens would match any list of names or
    numbers, so it is hashed by its token values instead and has no slots.
    """

    def __init__(self, longest: int, min_literals: int) -> None:
        self.min_literals = min_literals
        self.tokenizer = Tokenizer()
        self.factors = _hash_tokens(map(str, range(longest))) | 1
        self.listed = _hash_tokens(
            [*NUMBER_WORDS, *UNITS, *(f"{unit}s" for unit in UNITS)]
        )
        self.placeholders = {
            slot_type: int(_hash_tokens([slot_type])[0]) | 1
            for slot_type in (NUMBER, NAME, UNIT)
        }

    def read(self, texts: Sequence[str]) -> Iterator[Template]:
        """Yield the template of each text."""
        tokens, text_offsets = self.tokenizer.split(texts)
        batch_template = self.template(tokens)
        for start, end in itertools.pairwise(text_offsets.tolist()):
            yield Template(*[field[start:end] for field in batch_template])

    def template(self, tokens: pa.Array) -> Template:
        """Build a template from tokens, hashing and classifying each distinct token once."""
        encoded = tokens.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = encoded.indices.to_numpy()
        values = _hash_tokens(distinct)
        is_plain = np.fromiter(map(str.islower, distinct), bool) & ~np.isin(
            values, self.listed
        )
        slot_codes = np.zeros_like(values)
        slot_codes[~is_plain] = [
            self.placeholders.get(get_slot_type(t), 0) for t in distinct[~is_plain]
        ]
        return Template(
            tokens, values[indices], np.where(slot_codes, slot_codes, values)[indices]
        )

    def windows(self, template: Template, width: int) -> np.ndarray:
        """Return the signed hash of each sliding window of ``width`` tokens."""
        if not max(self.min_literals, 1) <= width <= len(template.codes):
            return np.empty(0, np.int64)
        hashes = np.correlate(template.codes, self.factors[:width])
        too_few_literals = (
            np.correlate(template.codes & 1, np.ones(width)) > width - self.min_literals
        )
        if too_few_literals.any():
            hashes[too_few_literals] = np.correlate(
                template.values, self.factors[:width]
            )[too_few_literals]
        return hashes.view(np.int64)

    def slots(self, template: Template, start: int, width: int) -> list[str]:
        """Return a window's slot values, each prefixed with its type."""
        window = template.tokens[start : start + width].to_pylist()
        values = [
            slot_type + token.casefold()
            for token in window
            if (slot_type := get_slot_type(token))
        ]
        return values if width - len(values) >= self.min_literals else []


def _hash_tokens(tokens: Iterable[str]) -> np.ndarray:
    """Return a case-insensitive hash of each token, with the lowest bit cleared."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.casefold, tokens)), np.uint64
    )
    return hashes & ~np.uint64(1)
