"""Byte-level tokenization with the `tokenizers` library, encoding each distinct pre-token only once.

The library spends most of its time re-encoding repeated words. To avoid that, each batch is split into
pre-tokens with vectorized operations, and only those missing from a cache keyed by 64-bit hash are encoded.
"""

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayside.llm.arrays import counts_to_offsets
from quayside.llm.pretokens import split_pretokens
from quayside.llm.words import Words

_PRETOKENS_PER_BATCH = 512


def read_tokenizer_definition(path: str) -> str:
    """Read and validate a tokenizer file on the submitting machine. Its content is sent to executors with the job."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or is_context_sensitive
    ):
        raise ValueError(
            f"{path} is not a plain byte-level tokenizer, so its pre-tokens can't be encoded apart"
        )
    return definition


class PretokenEncoder:
    """Encodes pre-tokens without truncation or padding. Special tokens are recognized in the text but never inserted."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        special_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._library.get_added_tokens_decoder().items()
        }
        self._special = list(special_tokens.values())
        # A byte-level vocabulary represents each byte as one character.
        tokens_by_id = {
            token_id: token for token, token_id in self._library.get_vocab().items()
        } | special_tokens
        self._n_bytes = np.array(
            [
                len(tokens_by_id.get(token_id, ""))
                for token_id in range(max(tokens_by_id) + 1)
            ]
        )

    def split(self, texts: pa.Array) -> Words:
        return split_pretokens(texts, self._special)

    def encode(
        self, pretokens: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pre-tokens at `indices` and the token count of each."""
        texts = pretokens.take(indices).cast(pa.large_string())
        batches = (
            texts.slice(start, _PRETOKENS_PER_BATCH).to_pylist()
            for start in range(0, len(texts), _PRETOKENS_PER_BATCH)
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(self._encode_apart, batches)), np.int32
        )
        byte_offsets = counts_to_offsets(
            pretokens.ends[indices] - pretokens.starts[indices]
        )
        return token_ids, np.diff(
            np.searchsorted(counts_to_offsets(self._n_bytes[token_ids]), byte_offsets)
        ).astype(np.int32)

    def _encode_apart(self, texts: list[str]) -> list[int]:
        """Encode the pre-tokens as one pre-tokenized sequence, which costs half as much as one sequence each."""
        return self._library.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )[0].ids


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> PretokenEncoder:
    """Return this process's cached tokenizer, which is reused across tasks."""
    return PretokenEncoder(definition)


class PretokenTable:
    """Direct-mapped cache from pre-token hash to positive integer, with `2 ** bits` slots. Collisions evict the old entry."""

    def __init__(self, bits: int):
        self._shift = 64 - bits
        self._hashes = np.zeros(1 << bits, np.uint64)
        self._values = np.zeros(1 << bits, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 on a cache miss."""
        slots = self._slots(hashes)
        return self._values[slots] * (self._hashes[slots] == hashes)

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Store the values. If several of the hashes map to the same slot, only the first is stored."""
        slots, first_indices = np.unique(self._slots(hashes), return_index=True)
        self._hashes[slots], self._values[slots] = (
            hashes[first_indices],
            values[first_indices],
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
