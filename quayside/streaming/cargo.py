"""Streaming jobs that build the cargo fact table and the cargo embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from quayside.embedding.encoder import TEXT, Encoder, encode_distinct, look_up_vectors
from quayside.operators.combinations import Combinations
from quayside.operators.sizing import is_small
from quayside.plans.calls import build_calls
from quayside.plans.cargo import (
    CARGO_CATEGORIES,
    CARGO_FLAGS,
    assemble_fact,
    aggregate_item_totals,
    parse_cargo,
    with_totals,
)
from quayside.plans.code_lists import (
    union_code_labels,
    get_available_code_lists,
    join_code_labels,
    fill_missing_labels,
)
from quayside.schema import CALL_KEY, ITEM_ID, ITEM_KEY, YEAR, Tables, item_vector
from quayside.session import map_concurrently
from quayside.sources.scratch import materialize
from quayside.streaming.arrivals import (
    StreamConfig,
    append_batch,
    cached,
    deduplicate_cargo_stream,
)

_MAX_BROADCAST_KEYS = 500_000


class StreamingFactBuilder:
    """Builds the cargo fact table by joining a raw cargo stream to the other ten, static, raw tables.

    The static tables are parsed and aggregated once, at construction, and materialized partitioned
    by year, so that each micro-batch reads only the partitions it needs.
    """

    def __init__(self, tables: Tables):
        self._tables = tables
        lookups = [build_calls(tables), *aggregate_item_totals(tables)]
        self._calls, *self._totals = map_concurrently(
            lookups[0].sparkSession,
            lambda lookup_df: materialize(lookup_df, [YEAR]),
            lookups,
        )

    def start(
        self, cargo_df: DataFrame, path: str, config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that appends deduplicated items with a matching port call to the fact table at `path`."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as rows_per_year:
                append_batch(self._fact_of(batch_df, rows_per_year), path, batch_id)

        return config.start(deduplicate_cargo_stream(cargo_df), write_batch, "append")

    def _fact_of(self, batch_df: DataFrame, rows_per_year: dict[int, int]) -> DataFrame:
        is_large = sum(rows_per_year.values()) > _MAX_BROADCAST_KEYS

        def prune_lookup(lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
            """Filter a lookup by year and, for a small batch, by join key, to avoid shuffling unused rows."""
            lookup_df = lookup_df.filter(col(YEAR).isin(list(rows_per_year)))
            if is_large or is_small(lookup_df):
                return lookup_df
            return lookup_df.join(
                broadcast(batch_df.select(*join_keys)), join_keys, "left_semi"
            )

        parsed_df = parse_cargo(batch_df)
        combinations = (
            Combinations.of(parsed_df, (*CARGO_FLAGS, *CARGO_CATEGORIES))
            if is_large
            else Combinations()
        )
        items_df = with_totals(
            combinations.pack(parsed_df),
            (prune_lookup(totals_df, ITEM_KEY) for totals_df in self._totals),
        )
        return assemble_fact(
            items_df,
            prune_lookup(self._calls, CALL_KEY),
            self._tables | {"carga": batch_df},
            combinations,
        )


def embed_stream(
    cargo_df: DataFrame,
    code_lists: Tables,
    encoder: Encoder,
    path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Start a query that appends deduplicated cargo items to `path`, with one embedding per code list.

    The code lists are encoded once at startup, so micro-batches only need to look up their vectors.
    """
    vectors = encode_distinct(union_code_labels(code_lists), [TEXT], encoder)
    vector_columns = {
        code_list.text: item_vector(code_list.text)
        for code_list in get_available_code_lists(code_lists)
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            embedded_df = look_up_vectors(
                fill_missing_labels(join_code_labels(batch_df, code_lists)),
                vectors,
                vector_columns,
            )
            append_batch(
                embedded_df.select(YEAR, ITEM_ID, *vector_columns.values()),
                path,
                batch_id,
            )

    codes_df = parse_cargo(cargo_df).select(
        YEAR,
        ITEM_ID,
        *(code_list.code for code_list in get_available_code_lists(code_lists)),
    )
    return config.start(deduplicate_cargo_stream(codes_df), write_batch, "append")
