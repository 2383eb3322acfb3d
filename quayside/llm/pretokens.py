"""Pre-tokenize text for byte-level BPE, deriving the split pattern's boundaries from character classes.

The pattern matches a run of letters, numbers or other symbols with an optional leading space; a run of
whitespace; or an English contraction such as 's. Each match is encoded independently.
"""

import unicodedata
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import concat_ranges
from quayside.llm.words import Words, text_bytes

# The split pattern used by GPT-2 and tokenizers derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UNSURE marks code points that are unassigned in Python's Unicode tables but may be assigned in a tokenizer's newer ones.
UNSURE, SPACE, LETTER, NUMBER, SIGN = range(5)


@cache
def char_class(char: str) -> int:
    category = unicodedata.category(char)
    if category == "Cn":
        return UNSURE
    if category[0] == "Z" or char in "\t\n\v\f\r\x85":
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(category[0], SIGN)


_ASCII_CLASSES = bytes(char_class(chr(byte)) for byte in range(128)) + bytes(128)


def split_pretokens(texts: pa.Array, special_tokens: Iterable[bytes] = ()) -> Words:
    """Split valid UTF-8 texts into pre-tokens that, encoded independently, give the same tokens as the full text.

    Nearly every pre-token is a single pattern match. Splits after an apostrophe, next to an UNSURE
    character, after non-ASCII whitespace, or at a special token are left to the tokenizer.
    """
    data, bounds = text_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    classes = _byte_classes(data)
    for token in special_tokens:
        position = -1
        while (position := data.find(token, position + 1)) >= 0:
            classes[position : position + len(token)] = UNSURE

    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[bounds] = True
    prev_class, next_class = classes[:-1], classes[1:]
    is_run_end = (
        (prev_class > SPACE)
        & (next_class != prev_class)
        & (next_class != UNSURE)
        & (byte_values[:-1] != ord("'"))
    )
    # The last whitespace character before a run joins that run if it is a plain space; otherwise it is its own pre-token.
    is_last_space = (
        (prev_class == SPACE)
        & (next_class > SPACE)
        & (byte_values[:-1] < 0x80)
        & ~is_text_boundary[1:-1]
    )

    is_split = is_text_boundary
    is_split[1:-1] |= is_run_end | is_last_space & (byte_values[:-1] != ord(" "))
    is_split[:-2] |= is_last_space
    split_offsets = np.flatnonzero(is_split)
    return Words(data, bounds, split_offsets[:-1], split_offsets[1:])


def _byte_classes(data: bytes) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    byte_values = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(data.translate(_ASCII_CLASSES), np.uint8).copy()
    lead_positions = np.flatnonzero(byte_values >= 0xC0)
    n_bytes = (
        2
        + (byte_values[lead_positions] >= 0xE0)
        + (byte_values[lead_positions] >= 0xF0)
    )
    positions = concat_ranges(lead_positions, n_bytes)
    code_points = np.frombuffer(
        byte_values[positions].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    classes[positions] = np.repeat(
        np.array(
            [char_class(chr(code_point)) for code_point in unique_code_points], np.uint8
        )[inverse],
        n_bytes,
    )
    return classes
