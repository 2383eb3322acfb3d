"""Byte-level BPE encoding and decoding as a tree reduction over recursively halved text.

Encodings form a monoid: `join` combines the token ids of two texts into those of their concatenation. It
re-encodes a window around the split point and expands it until the tokens outside provably can't change.
The merge rules therefore only run on short strings, even if the text is a single very long word.

A window boundary is stable in either of two cases:

- A run of one character class ends there, so the pre-tokenizer pattern splits there regardless of context.
- It is well inside such a run, and so within one pre-token, and the boundary token is unchanged. A token
  sequence is the encoding of a pre-token if and only if every adjacent pair re-encodes to itself, and
  in this case there are no new adjacent pairs outside the window.
"""

from base64 import b64decode
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from quayside.llm.corpus import with_result_columns, valid_utf8_text
from quayside.llm.pretokens import SPACE, SPLIT_PATTERN, UNSURE, char_class
from quayside.llm.workers import apply_text_udf, to_struct_array
from quayside.sources.shipping import distribute_package

LEAF_SIZE = 1024

_INITIAL_REACH = 2

# This many characters of the same class on both sides of a boundary rule out a contraction or a leading
# space of the next word. One character can span up to four tokens.
_DEPTH = 3
_CONTEXT_TOKENS = 4 * _DEPTH


class TreeCodec:
    """A BPE codec, built from the contents of a `.tiktoken` rank file, that matches tiktoken on the full text.

    Special tokens are treated as ordinary text. Leaves hold up to `leaf_size` characters, or ids when decoding.
    """

    def __init__(self, rank_data: bytes, leaf_size: int = LEAF_SIZE):
        lines = (line.split() for line in rank_data.splitlines() if line)
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._encode_short = encoding.encode_ordinary
        self._bytes_of = encoding.decode_bytes
        self._continues_character = {
            rank for token, rank in ranks.items() if b"\x80" <= token < b"\xc0"
        }
        self._leaf_size = leaf_size

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf_size:
            return self._encode_short(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._leaf_size:
            return self._bytes_of(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Merge the encodings of two texts into the encoding of their concatenation."""
        start = max(len(left) - _INITIAL_REACH, 0)
        end = min(_INITIAL_REACH, len(right))
        while True:
            while start and left[start] in self._continues_character:
                start -= 1
            while end < len(right) and right[end] in self._continues_character:
                end += 1
            window = self._encode_short(
                self._bytes_of(left[start:] + right[:end]).decode()
            )
            left_stable = start == 0 or self._holds(
                left, start, window[0] == left[start]
            )
            right_stable = end == len(right) or self._holds(
                right, end, window[-1] == right[end - 1]
            )
            if left_stable and right_stable:
                return left[:start] + window + right[end:]
            if not left_stable:
                start = max(2 * start - len(left), 0)
            if not right_stable:
                end = min(2 * end, len(right))

    def _holds(self, ids: list[int], boundary: int, token_unchanged: bool) -> bool:
        """Check whether the token ids beyond a window boundary are guaranteed not to change."""
        before = self._bytes_of(
            ids[max(boundary - _CONTEXT_TOKENS, 0) : boundary]
        ).decode(errors="ignore")[-_DEPTH:]
        after = self._bytes_of(ids[boundary : boundary + _CONTEXT_TOKENS]).decode(
            errors="ignore"
        )[:_DEPTH]
        prev_class = char_class(before[-1])
        next_class = char_class(after[0])
        if UNSURE in (prev_class, next_class):
            return False
        if prev_class != next_class:
            return prev_class != SPACE and before[-1] != "'"
        return token_unchanged and list(map(char_class, before + after)) == [
            prev_class
        ] * (2 * _DEPTH)


def encode_documents(
    docs: DataFrame, rank_file: str, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add `token_ids`, which is empty for null or empty text. Rows are encoded independently, regardless of id.

    `rank_file` is a local path on the driver. Invalid UTF-8 bytes are encoded as U+FFFD.
    """
    rank_data = _read_ranks(rank_file, leaf_size)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_worker_codec(rank_data, leaf_size).encode, texts.to_pylist()),
            pa.list_(pa.int32()),
        )

    return docs.withColumn(
        "token_ids", apply_text_udf(encode, "array<int>", valid_utf8_text())
    )


def decode_documents(
    df: DataFrame, rank_file: str, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is empty for null. Unknown token ids raise an error."""
    rank_data = _read_ranks(rank_file, leaf_size)
    distribute_package()

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        codec = _get_worker_codec(rank_data, leaf_size)
        python_lists = (
            ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in id_lists
        )
        return pa.array(map(codec.decode, python_lists), pa.binary())

    return df.withColumn("decoded", decode("token_ids"))


def encode_and_decode(
    docs: DataFrame, rank_file: str, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Encode as in `encode_documents` and decode the result, in a single pass.

    Adds `n_tokens`, `id_bytes` (the ids as little-endian unsigned 32-bit integers) and `decoded`.
    """
    rank_data = _read_ranks(rank_file, leaf_size)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        codec = _get_worker_codec(rank_data, leaf_size)
        packed = []
        decoded = []
        for ids in map(codec.encode, texts.to_pylist()):
            packed.append(np.fromiter(ids, "<u4", len(ids)).tobytes())
            decoded.append(codec.decode(ids))
        return to_struct_array(
            id_bytes=pa.array(packed, pa.binary()),
            decoded=pa.array(decoded, pa.binary()),
        )

    return with_result_columns(
        docs,
        apply_text_udf(
            round_trip, "id_bytes binary, decoded binary", valid_utf8_text()
        ),
        lambda result: {
            "n_tokens": (octet_length(result["id_bytes"]) / 4).cast("bigint"),
            "id_bytes": result["id_bytes"],
            "decoded": result["decoded"],
        },
    )


def _read_ranks(rank_file: str, leaf_size: int) -> bytes:
    if leaf_size < 1:
        raise ValueError(f"a leaf needs a size of at least 1, not {leaf_size}")
    return Path(rank_file).read_bytes()


@lru_cache(maxsize=1)
def _get_worker_codec(rank_data: bytes, leaf_size: int) -> TreeCodec:
    return TreeCodec(rank_data, leaf_size)
