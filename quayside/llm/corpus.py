"""Helpers for preparing the documents DataFrame and adding operator results alongside its input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    getbit,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from quayside.operators.dedup import first_per_key
from quayside.operators.sizing import is_small_when_loaded
from quayside.sources.scratch import materialize

DOC_ID = "doc_id"
TEXT = "text"

# Expands an intermediate result into output columns, keyed by name.
ColumnExpander = Callable[[Column], dict[str, Column]]

# The bitmap filter uses 16 bits per result id, capped at 8 MB in total.
_IDS_PER_BITMAP_WORD = 4
_MOST_BITMAP_WORDS = 1 << 20


def text_or_empty() -> Column:
    return coalesce(col(TEXT).cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, since tokenizers reject them."""
    return make_valid_utf8(text_or_empty())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each id. All rows with a null id are kept.

    In the common case where ids are already unique, only the id column is read and no text is shuffled.
    """
    has_id = col(DOC_ID).isNotNull()
    if docs.filter(has_id).groupBy(DOC_ID).count().filter("count > 1").isEmpty():
        return docs
    keyed = docs.filter(has_id).select(DOC_ID, struct("*").alias("row"))
    deduplicated = first_per_key(keyed, [DOC_ID], [desc(f"row.{TEXT}")]).select("row.*")
    return materialize(deduplicated.union(docs.filter(~has_id)))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select the id and text of rows with a non-null id."""
    return docs.select(col(DOC_ID).cast("bigint"), text_or_empty().alias(TEXT)).filter(
        col(DOC_ID).isNotNull()
    )


def ensure_deterministic_order(texts: DataFrame) -> DataFrame:
    """Ensure that rows with unique ids keep the same order when a task is retried.

    File scans are already deterministic. Order after a shuffle or join is not, so rows are sorted within partitions.
    """
    plan = texts._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        texts
        if plan.nodeName() == "LogicalRelation" and texts.inputFiles()
        else texts.sortWithinPartitions(DOC_ID)
    )


def with_result_columns(
    docs: DataFrame, result: Column, expand: ColumnExpander
) -> DataFrame:
    """Compute `result` once per row and add the columns that `expand` derives from it."""
    temp_col = unused_column_name(docs)
    return (
        docs.withColumn(temp_col, result)
        .withColumns(expand(col(temp_col)))
        .drop(temp_col)
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    expand: ColumnExpander,
    key: Column | None = None,
) -> DataFrame:
    """Left join materialized `results` and expand the matching row as in `with_result_columns`.

    Their first column is matched to `key` (the document id by default), and `expand` receives null for
    unmatched rows. The texts are shuffled only if the results are too large to broadcast.
    """
    temp_col = unused_column_name(docs)
    lookup = results.select(struct("*").alias(temp_col))
    join_condition = (docs[DOC_ID] if key is None else key) == col(temp_col)[
        results.columns[0]
    ]
    return (
        docs.join(_apply_join_hint(lookup), join_condition, "left")
        .withColumns(expand(col(temp_col)))
        .drop(temp_col)
    )


def join_sparse_results(
    docs: DataFrame, results: DataFrame, expand: ColumnExpander
) -> DataFrame:
    """Join by id like `join_results`, for results that grow with the corpus but match a minority of documents.

    Only a bounded-size bitmap of the hashed result ids is broadcast. Documents that pass this filter
    are shuffled and joined on the exact id, and the rest skip the shuffle. Scans `docs` twice.
    """
    temp_col = unused_column_name(docs)
    n_words = min(1 + results.count() // _IDS_PER_BITMAP_WORD, _MOST_BITMAP_WORDS)
    bit_idx = pmod(xxhash64(col(DOC_ID).cast("bigint")), 64 * n_words).cast("int")
    word_idx = shiftright(bit_idx, 6)
    bit_offset = bit_idx % 64
    bits = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_offset))
    bitmap = (
        results.groupBy(word_idx.alias("word"))
        .agg(bits.alias("bits"))
        .select(struct("*").alias(temp_col))
    )
    probed = docs.join(broadcast(bitmap), word_idx == col(temp_col)["word"], "left")
    is_candidate = getbit(col(temp_col)["bits"], bit_offset).eqNullSafe(1)

    lookup = results.select(struct("*").alias(temp_col)).hint("merge")
    joined = (
        probed.filter(is_candidate)
        .drop(temp_col)
        .join(lookup, col(DOC_ID) == col(temp_col)[DOC_ID], "left")
    )
    unmatched = probed.filter(~is_candidate).withColumn(temp_col, lit(None))
    return joined.union(unmatched).withColumns(expand(col(temp_col))).drop(temp_col)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in `ids`."""
    ids = materialize(ids.select(DOC_ID))
    return docs.join(_apply_join_hint(ids), docs[DOC_ID] == ids[DOC_ID], "left_anti")


def _apply_join_hint(df: DataFrame) -> DataFrame:
    """Defer to the broadcast threshold if `df` is small in memory, not just on disk; otherwise hint a merge join."""
    return df if is_small_when_loaded(df) else df.hint("merge")


def unused_column_name(docs: DataFrame) -> str:
    existing_names = {name.lower() for name in docs.columns}
    name = "result"
    while name in existing_names:
        name += "_"
    return name
