from base64 import b64decode
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken

from quayside.llm.bpe import (
    TreeCodec,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from quayside.llm.pretokens import SPLIT_PATTERN
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_tokenizer_fuzz_text,
    make_random_text,
)


@pytest.fixture(scope="module")
def whole_text_ids(rank_file):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(rank_file).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("leaf_size", [1, 5, 32])
def test_tree_codec_matches_tiktoken_for_any_leaf_size(
    rank_file, whole_text_ids, leaf_size
):
    codec = TreeCodec(Path(rank_file).read_bytes(), leaf_size)
    rng = Random(leaf_size)
    runs = (
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ("ab", "etaoinsh", " \n", "019", "-='.", "日本語") * 20
    )
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *runs,
        *(make_tokenizer_fuzz_text(rng, 25) for _ in range(1500)),
    ]:
        ids = codec.encode(text)
        assert ids == whole_text_ids(text), repr(text)
        assert codec.decode(ids) == text.encode()


def test_join_is_associative_with_empty_identity(rank_file):
    codec = TreeCodec(Path(rank_file).read_bytes())
    rng = Random(0)
    for _ in range(1000):
        a, b, c = (
            codec.encode(make_tokenizer_fuzz_text(rng, rng.randrange(5)))
            for _ in range(3)
        )
        assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c))
        assert codec.join(a, []) == a == codec.join([], a)


def test_long_word_is_encoded_in_bounded_windows(
    rank_file, whole_text_ids, monkeypatch
):
    codec = TreeCodec(Path(rank_file).read_bytes(), 64)
    window_sizes = []
    monkeypatch.setattr(
        codec,
        "_encode_short",
        lambda text: window_sizes.append(len(text)) or whole_text_ids(text),
    )
    word = "".join(Random(1).choices("etaoinshrdlu", k=20_000))
    assert codec.encode(word) == whole_text_ids(word) and max(window_sizes) <= 128


def test_dataframe_encode_decode_round_trip(spark, rank_file, whole_text_ids):
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 50_000), " " * 30_000 + "x"]
    expected = {
        doc_id: (whole_text_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    docs_df = documents(spark, texts)
    assert (
        collect_by_id(
            decode_documents(encode_documents(docs_df, rank_file), rank_file),
            "token_ids",
            "decoded",
        )
        == expected
    )
    assert collect_by_id(
        encode_and_decode(docs_df, rank_file), "n_tokens", "id_bytes", "decoded"
    ) == {
        doc_id: (len(ids), np.array(ids, "<u4").tobytes(), text)
        for doc_id, (ids, text) in expected.items()
    }


def test_handles_invalid_utf8_and_null_token_ids(spark, rank_file):
    # The text deliberately contains an invalid UTF-8 byte.
    invalid_df = spark.sql(
        "SELECT string(x'61ff62') AS text, cast(null AS array<int>) AS token_ids"
    )
    assert encode_and_decode(invalid_df, rank_file).first().decoded == "a�b".encode()
    assert decode_documents(invalid_df, rank_file).first().decoded == b""
