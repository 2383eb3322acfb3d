"""Small synthetic test corpora and pure-Python reference word splitters."""

import re
import string
from random import Random

from quayside.session import create_local_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Texts that tend to break splitting, hashing and tokenizing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ß  no-break　space \x85 \x1c",
    "nul\0inside nul\0 \0",
    "日本語のテキストには空白がありません。😀😀 👩‍👩‍👧",
    "it's they'LL we've ''s 'tis o'clock'",
    "before  <|endoftext|>\n\n<|endoftext|>after",
    "trailing spaces  \n\n",
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "result",
    "Result_",
    "count",
    "key",
    "name",
    "size",
    "bucket",
    "fold",
    "labels",
    "row_key",
    "a.b",
)


def make_random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_tokenizer_fuzz_text(rng: Random, n_fragments: int) -> str:
    """Generate random text from fragments that exercise the split pattern of byte-level tokenizers."""
    fragments = [
        *"  \n\n\t'''.,!-0129aestmdé日😀 　͸\x1c²",
        "'ll",
        "'re",
        "'ve",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    return "".join(
        rng.choice(fragments) * rng.choice([1, 1, 1, 2, 9]) for _ in range(n_fragments)
    )


def documents(spark, texts, ids=None):
    """Create a multi-partition DataFrame of documents. IDs default to a sequence starting at 0."""
    texts = list(texts)
    return create_local_dataframe(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    ).repartition(3)


def collect_by_id(table, *columns) -> dict:
    """Map each document ID to its column value, or a tuple for multiple columns. IDs must be unique."""
    rows = table.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row[1] if len(columns) == 1 else row[1:] for row in rows}


def spaced_words(text, lower=True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def plain_words(text) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words, width) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
