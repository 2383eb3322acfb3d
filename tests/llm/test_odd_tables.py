"""Test every operator on empty input and on input with nulls, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from quayside.llm.bpe import encode_and_decode
from quayside.llm.decontamination import find_contamination
from quayside.llm.exact_dedup import find_copies
from quayside.llm.jaccard_join import group_near_duplicates
from quayside.llm.language_model import KneserNeyModel
from quayside.llm.licenses import scan_licenses
from quayside.llm.queries import RANK_FILE, TOKENIZER_FILE, tokenizer_path
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.token_counts import count_tokens
from quayside.llm.token_store import read_tokens, write_tokens
from quayside.llm.toxicity import ToxicityChain
from quayside.sources.scratch import create_scratch_dir
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, documents

# Name -> (operator, one of its output columns, whether it merges rows with the same ID).
OPERATORS = {
    "toxicity": (
        lambda docs: ToxicityChain.train(
            docs, docs.selectExpr("doc_id", "0 AS rude"), ["rude"]
        ).score(docs),
        "p_rude",
        False,
    ),
    "decontamination": (
        lambda docs: find_contamination(docs, docs.selectExpr("1 item_id", "text")),
        "n_hit",
        False,
    ),
    "exact_dedup": (find_copies, "group_size", True),
    "bpe": (
        lambda docs: encode_and_decode(docs, tokenizer_path(RANK_FILE)),
        "n_tokens",
        False,
    ),
    "licenses": (scan_licenses, "matches", False),
    "language_model": (
        lambda docs: KneserNeyModel.train(
            docs, create_scratch_dir(docs.sparkSession, "model")
        ).score(docs),
        "score",
        False,
    ),
    "jaccard_join": (group_near_duplicates, "component_id", True),
    "substring_dedup": (remove_repeated_passages, "removed_spans", True),
    "token_counts": (
        lambda docs: count_tokens(docs, tokenizer_path(TOKENIZER_FILE)),
        "n_tokens",
        False,
    ),
}


@pytest.fixture
def odd_docs(spark):
    docs = documents(
        spark,
        ["a b", "a b", "a b", None, "", "c", None],
        ids=[1, 1, 2, 3, 4, None, None],
    )
    return docs.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"lang": lit(None).cast("string")}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_columns_and_schema_on_empty_input(odd_docs, name):
    operator, result_column, merges_rows = OPERATORS[name]
    docs = odd_docs.withColumn(result_column, lit("to be replaced"))
    result_df = operator(docs)
    empty_result_df = operator(docs.limit(0))
    rows = result_df.collect()
    assert (
        len(rows) == 7 - merges_rows
        and result_df.columns[: len(docs.columns)] == docs.columns
    )
    assert all(
        row[column] == column and row[result_column] != "to be replaced"
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
    )
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )


def test_token_store_preserves_all_rows(spark, odd_docs, tokenizer_file, tmp_path):
    for name, docs in {"odd": odd_docs, "empty": odd_docs.limit(0)}.items():
        write_tokens(docs, f"{tmp_path}/{name}", tokenizer_file)
    stored_rows = read_tokens(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [None, None, 1, 1, 2, 3, 4]
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]
    assert read_tokens(spark, f"{tmp_path}/empty").collect() == []
