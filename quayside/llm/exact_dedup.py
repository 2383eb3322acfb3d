"""Exact deduplication by hierarchical block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns identical blocks the same integer content ID
(the `name` column). Adjacent IDs are paired and ranked the same way, level by level, until each document has
a single ID. Only identical content shares an ID. Hashes are used for partitioning, never for equality, so the
result is collision-free, and row size is bounded by the block size regardless of text length.

Uses only built-in DataFrame operations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from quayside.llm.corpus import (
    DOC_ID,
    TEXT,
    join_results,
    select_texts_with_id,
    deduplicate_by_id,
    exclude_ids,
)
from quayside.operators.columns import union_by_name
from quayside.sources.scratch import materialize

BLOCK_BYTES = 2048

_FINGERPRINT_COLUMNS = ["level", "name"]
_SORT_BUCKETS = 1 << 20
_NULL_CONTENT_ID = 0

# To avoid skew, content that occurs at least this often gets its ID from a broadcast dictionary, most
# frequent first. The dictionary size is capped; content that doesn't fit falls back to sorting.
_FREQUENT_ROWS = 100
_DICTIONARY_BYTES = 32 << 20
_ENTRY_OVERHEAD_BYTES = 64


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `keep_id` (the largest ID among documents with identical text), `group_size` and `kept`.

    Null and empty texts are treated as equal. Rows are first deduplicated by ID, keeping the greatest
    text. Rows with a null ID are never compared: each is kept, with a group size of 1.
    """
    docs = deduplicate_by_id(docs)

    def to_columns(result: Column) -> dict[str, Column]:
        keep_id = coalesce(result["keep_id"], col(DOC_ID))
        size = coalesce(result["size"], lit(1))
        return {
            "keep_id": keep_id,
            "group_size": size,
            "kept": keep_id.eqNullSafe(col(DOC_ID)),
        }

    return join_results(
        docs, materialize(_find_duplicate_members(docs, block_bytes)), to_columns
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_copies` marks as kept, preserving the input schema."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _find_duplicate_members(docs, block_bytes).filter(
            col(DOC_ID) != col("keep_id")
        ),
    )


def fingerprint_documents(
    texts: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute a (`level`, `name`) fingerprint shared only by identical texts. Document IDs must be unique."""
    if block_bytes < 1:
        raise ValueError(f"a block needs at least one byte, not {block_bytes}")
    nodes = _split_into_blocks(texts, block_bytes)
    roots = []
    for level in count():
        labeled_nodes = materialize(
            _assign_content_ids(
                nodes, _DICTIONARY_BYTES // (block_bytes + _ENTRY_OVERHEAD_BYTES)
            )
        )
        roots.append(
            labeled_nodes.filter("last_place = 0").select(
                DOC_ID, lit(level).alias("level"), "name"
            )
        )
        pending_nodes = labeled_nodes.filter("last_place > 0")
        if pending_nodes.isEmpty():
            return union_by_name(roots)
        nodes = _pair_adjacent_nodes(pending_nodes)


def _find_duplicate_members(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return documents that have a duplicate. Both join sides are materialized so Spark can split skewed groups."""
    fingerprints = fingerprint_documents(select_texts_with_id(docs), block_bytes)
    groups = fingerprints.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.max(DOC_ID).alias("keep_id"), F.count("*").alias("size")
    )
    return fingerprints.join(
        materialize(groups.filter("size > 1")), _FINGERPRINT_COLUMNS
    ).drop(*_FINGERPRINT_COLUMNS)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into `content` blocks indexed by `place`, 0 to `last_place`. Empty text yields one empty block."""
    last_index = (greatest(octet_length(TEXT) - 1, lit(0)) / block_bytes).cast("int")
    return (
        texts.select(
            DOC_ID,
            col(TEXT).cast("binary").alias("content"),
            last_index.alias("last_place"),
        )
        .withColumn("place", explode(sequence(lit(0), "last_place")))
        .withColumn(
            "content", substring("content", col("place") * block_bytes + 1, block_bytes)
        )
    )


def _pair_adjacent_nodes(labeled_nodes: DataFrame) -> DataFrame:
    """Build the next level of nodes, each containing the content IDs of two adjacent children."""
    child_ids = (
        coalesce(
            F.max(when(col("place") % 2 == side, col("name"))), lit(_NULL_CONTENT_ID)
        )
        for side in (0, 1)
    )
    parent_indices = (
        shiftright(name, 1).alias(name) for name in ("last_place", "place")
    )
    return labeled_nodes.groupBy(DOC_ID, *parent_indices).agg(
        struct(*child_ids).alias("content")
    )


def _assign_content_ids(nodes: DataFrame, dictionary_size: int) -> DataFrame:
    """Replace content with an ID derived from its bucket and rank, or with a negative ID from the dictionary."""
    needs_sort = col("entry").isNull()
    partition_hash = when(needs_sort, xxhash64("content")).otherwise(
        xxhash64(DOC_ID, "place")
    )
    bucketed_nodes = nodes.join(
        broadcast(_frequent_content(nodes, dictionary_size)), "content", "left"
    ).withColumns(
        {
            "bucket": pmod(partition_hash, _SORT_BUCKETS),
            "content": when(needs_sort, col("content")),
        }
    )
    rank = dense_rank().over(
        Window.partitionBy("bucket").orderBy(asc_nulls_last("content"))
    )
    content_id = coalesce("entry", rank.cast("bigint") * _SORT_BUCKETS + col("bucket"))
    return bucketed_nodes.select(
        DOC_ID, "last_place", "place", content_id.alias("name")
    )


def _frequent_content(nodes: DataFrame, max_entries: int) -> DataFrame:
    """Return one `content` value for each of the most frequent hashes. `entry` is the hash with its sign bit set."""
    hashed = nodes.select(
        "content", xxhash64("content").bitwiseOR(-(1 << 63)).alias("entry")
    )
    hash_counts = hashed.groupBy("entry").count().filter(col("count") >= _FREQUENT_ROWS)
    hot_keys = hash_counts.orderBy(desc("count"), "entry").limit(max_entries)
    occurrences = hashed.join(broadcast(hot_keys), "entry", "left_semi")
    return occurrences.groupBy("entry").agg(F.min("content").alias("content"))
