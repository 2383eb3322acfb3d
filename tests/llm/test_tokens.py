"""Test token counts and the token store against the tokenizers library run on unsplit texts."""

from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc

from quayside.errors import MissingInputError
from quayside.llm.pretokens import split_pretokens
from quayside.llm.queries import tokenizer_path
from quayside.llm.token_counts import count_tokens, build_frequent_length_table
from quayside.llm.token_store import CachingEncoder, read_tokens, write_tokens
from quayside.llm.tokenizer import read_tokenizer_definition
from quayside.session import create_local_dataframe
from tests.compare import plan_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_tokenizer_fuzz_text,
    make_random_text,
)


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    return [
        *EDGE_CASE_TEXTS,
        "a\n\n",
        "b",
        "<|endof",
        "text|>",
        *(make_tokenizer_fuzz_text(rng, 12) for _ in range(4000)),
        make_random_text(1, 200_000),
    ]


def test_splits_plain_text_into_individual_pretokens():
    pretokens = split_pretokens(pa.array(["Café,  42 times!\n\nYes"]))
    assert (
        b"|".join(pretokens.take(np.arange(len(pretokens))).to_pylist()).decode()
        == "Café|,| | 42| times|!|\n|\n|Yes"
    )


def test_cache_overflow_does_not_change_token_ids(tokenizer_file, library_ids, texts):
    encoder = CachingEncoder(read_tokenizer_definition(tokenizer_file), capacity=3000)
    for start in range(0, 2000, 20):
        batch = texts[start : start + 20]
        token_ids, offsets = encoder.encode(pa.array(batch))
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == list(
            map(library_ids, batch)
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("n_candidates", [0, 500])
def test_token_counts_are_independent_of_broadcast_table(
    spark, tokenizer_file, library_ids, texts, n_candidates
):
    counts_df = count_tokens(documents(spark, texts), tokenizer_file, n_candidates)
    assert collect_by_id(counts_df, "n_tokens") == {
        doc_id: len(library_ids(text)) for doc_id, text in enumerate(texts)
    }


def test_frequent_pretokens_are_broadcast_without_shuffle(
    spark, tokenizer_file, library_ids
):
    docs = create_local_dataframe(
        spark, [(1, " quayside" * 3)], "doc_id int, text string"
    )
    hashes = split_pretokens(pa.array([" quayside", " absent"])).hashes()
    length_table = build_frequent_length_table(
        docs, read_tokenizer_definition(tokenizer_file), 10
    )
    assert length_table.get(hashes).tolist() == [len(library_ids(" quayside")), 0]
    assert "Exchange" not in plan_of(count_tokens(docs, tokenizer_file))


def test_broadcast_table_includes_frequent_pretokens_from_every_partition(
    spark, tokenizer_file, library_ids
):
    text_expr = "CASE id WHEN 7 THEN repeat(' quayside', 5000) WHEN 8999 THEN repeat(' berth', 5000) ELSE ' a a b' END"
    docs = spark.range(0, 9000, numPartitions=3).selectExpr(f"{text_expr} AS text")
    pretokens = [" quayside", " berth", " a", " b"]
    length_table = build_frequent_length_table(
        docs, read_tokenizer_definition(tokenizer_file), 2
    )
    assert length_table.get(split_pretokens(pa.array(pretokens)).hashes()).tolist() == [
        len(library_ids(pretoken)) for pretoken in pretokens
    ]


def test_token_store_round_trips_ids_and_offsets(
    spark, tokenizer_file, library_ids, texts, tmp_path
):
    doc_ids = [None, *range(-10, 3 * len(texts) - 13, 3)]
    write_tokens(
        documents(spark, texts[::-1], doc_ids[::-1]),
        str(tmp_path),
        tokenizer_file,
        end_id=50256,
    )
    token_ids = [[*library_ids(text), 50256] for text in texts]
    offsets = accumulate(map(len, token_ids), initial=0)
    actual = collect_by_id(
        read_tokens(spark, str(tmp_path)), "start", "n_tokens", "token_ids"
    )
    assert actual == {
        doc_id: (offset, len(ids), ids)
        for doc_id, offset, ids in zip(doc_ids, offsets, token_ids)
    }
    doc_ids_per_file = [
        orc.read_table(file)["doc_id"].to_pylist()
        for file in sorted(tmp_path.glob("tokens/*.orc"))
    ]
    assert sum(doc_ids_per_file, []) == doc_ids
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(documents(spark, []), str(tmp_path), tokenizer_file)


def test_orc_files_have_stripes_indexes_and_bloom_filters(
    spark, tokenizer_file, tmp_path
):
    with pytest.raises(MissingInputError):
        read_tokens(spark, str(tmp_path))
    docs = spark.range(0, 80_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    write_tokens(docs, str(tmp_path), tokenizer_file, stripe_bytes=1 << 16)
    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert (
        len(files) > 1
        and orc.ORCFile(files[0]).nstripes > 1
        and orc.ORCFile(files[0]).row_index_stride == 1000
    )

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(files[0])), options
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert (
        "kind: BLOOM_FILTER_UTF8 column: 1 " in footer
        and "kind: ROW_INDEX" in footer
        and "DIRECT_V2" in footer
    )

    stored_df = read_tokens(spark, str(tmp_path))
    last_doc_df = stored_df.filter("doc_id = 79998")
    assert "EqualTo(doc_id,79998)" in plan_of(last_doc_df)
    assert (
        last_doc_df.selectExpr("start + n_tokens").first()
        == stored_df.groupBy().sum("n_tokens").first()
    )
