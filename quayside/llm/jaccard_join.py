"""Near-duplicate detection using an exact Jaccard join with prefix filtering under multiple global orderings.

Two sets that meet the similarity threshold share a prefix shingle under any global shingle ordering.
Candidate pairs are generated using ascending frequency order, then filtered by prefix overlap under each
of the other orderings, and only then verified against their full sets (Rong et al., "Efficient and Scalable
Processing of String Similarity Join", 2013). The filters have no false negatives. Shingles are 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    count,
    posexplode,
    size,
    struct,
    zip_with,
)

from quayside.llm.candidates import candidate_pairs
from quayside.llm.components import connected_components
from quayside.llm.corpus import (
    DOC_ID,
    join_results,
    select_texts_with_id,
    deduplicate_by_id,
    exclude_ids,
)
from quayside.llm.exchange import materialize_and_clean_shuffles
from quayside.llm.shingle_sets import ShingleSets, SimilarityConfig
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import materialize

_PAIR_COLUMNS = ["left_id", "right_id"]


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` (the shingle set size) and `component_id` (the smallest ID in the connected component).

    Texts with no words never match. Rows are first deduplicated by ID, keeping the greatest text.
    Rows with a null ID are never compared and get null in both columns.
    """
    docs = deduplicate_by_id(docs)
    sets = ShingleSets.of(select_texts_with_id(docs), similarity)
    groups = sets.sizes.join(
        _find_components(sets, similarity).withColumnRenamed("node", DOC_ID),
        DOC_ID,
        "left",
    )

    def to_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result["size"],
            "component_id": coalesce(result["root"], col(DOC_ID)),
        }

    return join_results(docs, groups, to_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each `group_near_duplicates` group, plus all rows with a null ID."""
    docs = deduplicate_by_id(docs)
    duplicates = _find_components(
        ShingleSets.of(select_texts_with_id(docs), similarity), similarity
    )
    return exclude_ids(docs, duplicates.withColumnRenamed("node", DOC_ID))


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping of documents with identical sets.

    Pairs have `left_id` < `right_id`, `n_common` and `n_union`, and identify each set by its smallest document ID.
    The second DataFrame maps every other `doc_id` with that set to its `representative`. The pair count can be
    quadratic in the group size, which `group_near_duplicates` avoids.
    """
    sets = ShingleSets.of(select_texts_with_id(deduplicate_by_id(docs)), similarity)
    postings = _build_postings(sets.linkable).withColumn("component", col(DOC_ID))
    return (
        _verify(
            candidate_pairs(postings, sets.linkable, similarity.percent),
            sets.linkable,
            similarity,
        ),
        sets.copies,
    )


def _find_components(sets: ShingleSets, similarity: SimilarityConfig) -> DataFrame:
    """Compute connected components, skipping pairs that are already connected.

    Each document is first compared with the pivots of its prefix shingles, which connects most groups in
    linear time. A second pass verifies all candidate pairs that still span different components.
    """
    postings = _build_postings(sets.linkable)
    pivot_pairs = (
        postings.filter(col(DOC_ID) != col("pivot"))
        .select("pivot", DOC_ID)
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
    initial_components = connected_components(
        _verify(pivot_pairs, sets.linkable, similarity).select(_PAIR_COLUMNS)
    )

    postings = postings.join(
        initial_components.withColumnRenamed("node", DOC_ID), DOC_ID, "left"
    )
    component = coalesce("root", DOC_ID).alias("component")
    postings = materialize_and_clean_shuffles(
        postings.select("shingle", DOC_ID, "position", component)
    )
    cross_edges = _verify(
        candidate_pairs(postings, sets.linkable, similarity.percent),
        sets.linkable,
        similarity,
    )
    return connected_components(
        initial_components.union(cross_edges.select(_PAIR_COLUMNS)).union(sets.copies)
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index of shared prefix shingles. Each `pivot` is the document with the fewest rarer shingles."""
    postings = sets.select(
        DOC_ID, "n_private", posexplode("prefix").alias("place", "shingle")
    ).selectExpr("shingle", DOC_ID, "n_private + place AS position")
    pivot = F.min(struct("position", DOC_ID))[DOC_ID]
    pivots = postings.groupBy("shingle").agg(
        pivot.alias("pivot"), count("*").alias("n_documents")
    )
    pivots = materialize(pivots.filter("n_documents > 1").drop("n_documents"))
    return materialize_and_clean_shuffles(
        lookup_join(postings, pivots, ["shingle"], "inner")
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that meet the Jaccard threshold. Full sets are joined only for pairs that pass every prefix filter."""
    pairs = _join_pair_columns(
        materialize_and_clean_shuffles(pairs), sets, "other_prefixes"
    )
    overlaps = zip_with("left_other_prefixes", "right_other_prefixes", arrays_overlap)
    candidates = materialize_and_clean_shuffles(
        pairs.filter(array_min(overlaps)).select(_PAIR_COLUMNS)
    )
    pairs = _join_pair_columns(candidates, sets, "size", "shared")
    n_common = size(array_intersect("left_shared", "right_shared")).cast("bigint")
    pair_stats = materialize_and_clean_shuffles(
        pairs.select(
            *_PAIR_COLUMNS, "left_size", "right_size", n_common.alias("n_common")
        )
    )
    return pair_stats.selectExpr(
        *_PAIR_COLUMNS, "n_common", "left_size + right_size - n_common AS n_union"
    ).filter(100 * col("n_common") >= similarity.percent * col("n_union"))


def _join_pair_columns(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` onto both sides of each pair. Either join key may be heavily skewed, e.g. by a pivot."""
    joined = pairs
    for side in ("right", "left"):
        lookup = sets.select(DOC_ID, *columns).toDF(
            *(f"{side}_{name}" for name in ("id", *columns))
        )
        joined = lookup_join(
            joined,
            lookup,
            [f"{side}_id"],
            "inner",
            keys_from=pairs,
            spread_by=_PAIR_COLUMNS,
            is_repetitive=True,
        )
    return joined
