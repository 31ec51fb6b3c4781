"""Converts text to typed tokens, and to a template in which numbers, names, units and pronouns are placeholders."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from sigmatide.llm.support.arrays import splitmix64
from sigmatide.llm.support.memo import ExpansionCache
from sigmatide.llm.support.texts import concat_text_bytes, split_words

WORD, NUMBER, NAME, UNIT, PRONOUN, NUMERAL, SUFFIX, OPERATOR = range(8)
TYPE_BITS = 3

# English numerals.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()
# Units of length, mass, volume, time, speed and others. Each also matches with a trailing "s".
UNITS = """mm cm km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft
yard mile acre hectare mg kg gram kilogram ounce oz pound lb ton tonne ml liter litre milliliter pint quart gallon cup
second sec minute min hour hr day week month year mph kph degree calorie watt volt joule kb mb gb""".split()
# Amount suffixes that may also be written as a symbol such as $ or %. Each also matches with a trailing "s".
AMOUNT_SUFFIXES = "dollar cent euro yen rupee peso usd eur gbp percent".split()
OPERATORS = "+-*/^=<>×÷−"
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)
# Words that often start an English sentence, so capitalisation does not indicate a name.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute determine did do does during each
every explain find for from given how i if in is it let now of on or since so solve suppose that the then there these
this to was we what when where which while who why with write you""".split()

_TOKEN_TYPE_BY_WORD = (
    dict.fromkeys(NUMBER_WORDS, NUMERAL)
    | dict.fromkeys([*UNITS, *(unit + "s" for unit in UNITS), "m", "g", "l", "h"], UNIT)
    | dict.fromkeys(
        [*AMOUNT_SUFFIXES, *(suffix + "s" for suffix in AMOUNT_SUFFIXES)], SUFFIX
    )
    | dict.fromkeys(OPERATORS, OPERATOR)
    | dict.fromkeys(PRONOUNS, PRONOUN)
    | dict.fromkeys(SENTENCE_OPENERS, WORD)
)
_TYPE_MASK = (1 << TYPE_BITS) - 1
# Lookup tables from token type to slot type, and from slot type to placeholder symbol. Operators stay literal.
_SLOT_TYPE = np.array([WORD, NUMBER, NAME, UNIT, PRONOUN, NUMBER, UNIT, WORD], np.uint8)
_PLACEHOLDERS = splitmix64(np.arange(len(_SLOT_TYPE)))
# Chinese and Japanese have no spaces, so each of their characters is a token.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = re.compile(
    rf"\d+(?:[.,:/]\d+)*|[{_CJK_RANGES}{re.escape(OPERATORS)}]|[^\W\d_{_CJK_RANGES}]+"
)


class TokenizedBlock(NamedTuple):
    """A tokenised block of texts: the symbols to match, their slot values (0 for literals), and per-text offsets."""

    symbols: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray
    is_template: bool


def token_codes(word: str) -> list[int]:
    """Encode each token of a word as a hash of its case-folded form, with the token type in the lowest bits."""
    codes = []
    for token in _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word)):
        folded = token.casefold()
        token_type = _TOKEN_TYPE_BY_WORD.get(
            folded,
            NUMBER if token[0].isdigit() else NAME if token[0].isupper() else WORD,
        )
        codes.append(
            xxhash.xxh3_64_intdigest(folded.encode()) >> TYPE_BITS << TYPE_BITS
            | token_type
        )
    return codes


def token_reader() -> ExpansionCache:
    return ExpansionCache(token_codes, np.uint64)


def iter_tokenizations(
    texts: pa.Array,
    reader: ExpansionCache,
    is_known: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[TokenizedBlock]:
    """Yield the literal tokenisation of the texts, ignoring case and punctuation, followed by their template.

    Arithmetic operators are kept only between two numbers. If given, ``is_known`` identifies the words that occur in
    the templates being matched against. Any other word is treated as a name, since it could match nothing else. This
    lets uncapitalised names match.
    """
    codes, offsets = reader(split_words(*concat_text_bytes(texts)))
    types = codes.astype(np.uint8) & _TYPE_MASK
    operator_idx = np.flatnonzero(types == OPERATOR)
    is_infix = (
        _follows_marked_token(_is_number(types), operator_idx, offsets)
        & np.append(_is_number(types), False)[operator_idx + 1]
    )
    if len(drop_idx := operator_idx[~is_infix | np.isin(operator_idx + 1, offsets)]):
        codes = np.delete(codes, drop_idx)
        types = np.delete(types, drop_idx)
        offsets = _adjust_offsets(offsets, drop_idx)
    yield TokenizedBlock(
        codes | _TYPE_MASK, np.zeros(len(codes), np.int64), offsets, is_template=False
    )

    if is_known:
        types += ((types == WORD) & ~is_known(codes)) * np.uint8(NAME)
    yield _build_template(codes, types, offsets)


def _build_template(
    codes: np.ndarray, types: np.ndarray, offsets: np.ndarray
) -> TokenizedBlock:
    """Collapse each run of names, units or pronouns, and each amount such as "3 million euros", into one slot."""
    typed_idx = np.flatnonzero(types != WORD)
    slot_types = _SLOT_TYPE[types[typed_idx]]
    after_number = _follows_marked_token(_is_number(types), typed_idx, offsets)
    after_same_type = _follows_marked_token(types != WORD, typed_idx, offsets) & (
        types[typed_idx - 1] == types[typed_idx]
    )
    extends_slot = np.where(
        types[typed_idx] >= NUMERAL,
        after_number,
        after_same_type & (slot_types != NUMBER),
    ) & (slot_types != WORD)
    slot_starts = typed_idx[~extends_slot]
    slot_types = slot_types[~extends_slot]
    slot_hashes = np.add.reduceat(
        splitmix64(codes[typed_idx]) * ~(extends_slot & (types[typed_idx] == SUFFIX)),
        np.flatnonzero(~extends_slot),
    )
    slots = np.zeros_like(codes)
    slots[slot_starts] = (slot_hashes << TYPE_BITS | slot_types) * (slot_types != WORD)
    codes[slot_starts] = np.where(
        slot_types != WORD, _PLACEHOLDERS[slot_types], codes[slot_starts]
    )
    merged_idx = typed_idx[extends_slot]
    symbols_and_slots = np.delete(codes, merged_idx), np.delete(slots, merged_idx).view(
        np.int64
    )
    return TokenizedBlock(
        *symbols_and_slots, _adjust_offsets(offsets, merged_idx), is_template=True
    )


def _is_number(types: np.ndarray) -> np.ndarray:
    return (types == NUMBER) | (types == NUMERAL)


def _follows_marked_token(
    mask: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return whether each position directly follows a token selected by ``mask`` within the same text."""
    shifted = np.append(False, mask)
    shifted[offsets] = False
    return shifted[positions]


def _adjust_offsets(offsets: np.ndarray, removed_idx: np.ndarray) -> np.ndarray:
    return offsets - np.searchsorted(removed_idx, offsets)
