"""Call-level vectors: the means of each call's item text embeddings, weighted by gross weight.

Null and negative weights are treated as 0, and `weight_used` is the sum of the resulting weights. If
it is 0, all items of the call are weighted equally.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from quayside.embedding.encoder import EMBEDDING, Encoder
from quayside.operators.columns import union_by_name, add_missing_columns
from quayside.operators.joins import lookup_join, separate_hot_keys
from quayside.operators.sizing import (
    is_small,
    is_small_when_loaded,
    estimate_grouping_partitions,
)
from quayside.operators.vectors import (
    mean_vector,
    index_distinct_vectors,
    vector_widths,
)
from quayside.plans.code_lists import (
    CodeList,
    union_code_labels,
    get_available_code_lists,
)
from quayside.schema import CALL_KEY, WEIGHT, Tables, call_vector, item_vector
from quayside.sources.scratch import materialize

# Fallback for items without a positive weight. It is negligible next to any real weight, and yields an
# unweighted mean if no item in the call has one, so a single aggregation handles both cases.
_EPSILON_WEIGHT = 2.0**-200


def average_item_vectors(items: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Compute each call's weighted mean vectors from items that have a vector for each text column.

    Many items share a vector. If the distinct vectors are small enough to broadcast, only their ids are shuffled.
    """
    vector_columns = [item_vector(column) for column in text_columns]
    weights = _item_weights(items, vector_columns, EMBEDDING)
    entries = index_distinct_vectors(weights.select("slot", EMBEDDING))
    vector_exprs = {
        name: when(col("slot") == slot, col(EMBEDDING))
        for slot, name in enumerate(vector_columns)
    }
    widths = set(
        vector_widths(entries.withColumns(vector_exprs), vector_columns).values()
    ) - {0}
    if len(widths) > 1:
        raise ValueError(
            f"the item vectors come from encoders of different widths: {sorted(widths)}"
        )
    if is_small_when_loaded(entries):
        indexed = weights.join(broadcast(entries), ["slot", EMBEDDING], "left")
        weights = _sum_weights_partitioned_by_call(indexed, "slot", "entry").join(
            broadcast(entries.drop("slot")), "entry", "left"
        )
    return _weighted_mean_embeddings(weights, text_columns, max(widths, default=0))


@dataclass(frozen=True)
class CodeVectors:
    """Embedding lookup table with an `entry` id and a vector for each code and each code list's default text.

    `slot` is the index of the entry's list in `code_lists`.
    """

    code_lists: Sequence[CodeList]
    entries: DataFrame
    width: int

    @classmethod
    def of(cls, tables: Tables, encoder: Encoder) -> "CodeVectors":
        """Encode and materialize the code lists in `tables`."""
        entry_id = when(col("code").isNull(), _default_entry_id(col("slot"))).otherwise(
            monotonically_increasing_id()
        )
        entries = encoder.encode(union_code_labels(tables)).select(
            "slot", "code", entry_id.alias("entry"), EMBEDDING
        )
        return cls(
            get_available_code_lists(tables), materialize(entries), encoder.width
        )

    def per_call(self, items: DataFrame) -> DataFrame:
        """Compute each call's weighted mean vectors from its items' codes, without shuffling vectors.

        Weights are summed by call and entry, which bounds a call's row count by the size of the code lists.
        In a large table only hot keys are pre-aggregated, since the rest would spill for little benefit.
        """
        if is_small(items) or not is_small(self.entries, is_dense=True):
            weights = _sum_weights_partitioned_by_call(self._uses(items), "entry")
        else:
            weights = self._gathered_uses(items)
        weights = lookup_join(
            weights, self.entries.drop("code"), ["entry"], "inner", is_dense=True
        )
        return _weighted_mean_embeddings(
            weights, [code_list.text for code_list in self.code_lists], self.width
        )

    def _uses(self, items: DataFrame) -> DataFrame:
        """Return the `_item_weights` rows with the `entry` id of each code."""
        codes = _item_weights(
            items, [code_list.code for code_list in self.code_lists], "code"
        )
        indexed = lookup_join(
            codes, self.entries.drop(EMBEDDING), ["slot", "code"], is_dense=True
        )
        return indexed.withColumn(
            "entry", coalesce("entry", _default_entry_id(col("slot")))
        )

    def _gathered_uses(self, items: DataFrame) -> DataFrame:
        """Return rows of `entry`, `share` and `weight_used`, partitioned by call.

        Each item is shuffled as one row of entry ids, except that calls with hot keys are pre-aggregated.
        """
        df, hot_df = separate_hot_keys(items, CALL_KEY)
        entry_columns = [f"entry_{slot}" for slot in range(len(self.code_lists))]
        for slot, (code_list, name) in enumerate(zip(self.code_lists, entry_columns)):
            lookup = (
                self.entries.filter(col("slot") == slot)
                .select("code", "entry")
                .toDF(code_list.code, name)
            )
            entry_id = coalesce(name, _default_entry_id(lit(slot)))
            df = lookup_join(df, lookup, [code_list.code], is_dense=True).withColumn(
                name, entry_id
            )
        df = df.select(*CALL_KEY, WEIGHT, *entry_columns)
        if hot_df is not None:
            df = union_by_name(
                [
                    df,
                    _sum_weights(
                        self._uses(hot_df), col("entry").alias(entry_columns[0])
                    ),
                ]
            )
        df = df.repartition(estimate_grouping_partitions(items), *CALL_KEY)
        return (
            add_missing_columns(df, {"share": "double", "weight_used": "int"})
            .withColumn("share", coalesce("share", _effective_weight()))
            .select("*", posexplode(array(*entry_columns)).alias("slot", "entry"))
            .select(
                *CALL_KEY,
                "entry",
                "share",
                coalesce("weight_used", _weight_used()).alias("weight_used"),
            )
        )


def _item_weights(
    items: DataFrame, columns: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot `columns`, adding each item's effective weight as `share`. Only slot 0 has its exact `weight_used`."""
    return (
        items.withColumn("share", _effective_weight())
        .select(
            *CALL_KEY,
            "share",
            WEIGHT,
            posexplode(array(*columns)).alias("slot", value_column),
        )
        .withColumn("weight_used", _weight_used())
    )


def _effective_weight() -> Column:
    return greatest(col(WEIGHT).cast("double"), lit(_EPSILON_WEIGHT))


def _weight_used() -> Column:
    return when(col("slot") == 0, greatest(WEIGHT, lit(0)))


def _sum_weights(weights: DataFrame, *entry_keys: Column | str) -> DataFrame:
    """Sum `share` and `weight_used` by call and entry."""
    return weights.groupBy(*CALL_KEY, *entry_keys).agg(
        *(F.sum(name).alias(name) for name in ("share", "weight_used"))
    )


def _sum_weights_partitioned_by_call(
    weights: DataFrame, *entry_keys: Column | str
) -> DataFrame:
    """Sum weights by call and entry, then repartition by call."""
    return _sum_weights(weights, *entry_keys).repartition(*CALL_KEY)


def _default_entry_id(slot: Column) -> Column:
    """Return the fallback entry id for a code list's null and unknown codes."""
    return -1 - slot.cast("bigint")


def _weighted_mean_embeddings(
    df: DataFrame, text_columns: Sequence[str], width: int
) -> DataFrame:
    """Average `embedding` weighted by `share`, then pivot on `slot` (the text column index) to one row per call."""
    means = df.groupBy(*CALL_KEY, "slot").agg(
        mean_vector(EMBEDDING, "share", width).alias("mean"),
        F.sum("weight_used").alias("weight_used"),
    )
    return means.groupBy(*CALL_KEY).agg(
        F.max("weight_used").cast("decimal(28,2)").alias("weight_used"),
        *(
            first(when(col("slot") == slot, col("mean")), ignorenulls=True).alias(
                call_vector(column)
            )
            for slot, column in enumerate(text_columns)
        ),
    )
