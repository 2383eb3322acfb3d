"""Port calls: their typed attributes and their durations."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    lit,
    translate,
)

from quayside.functions.numbers import (
    number_in,
    numeric_flag,
    parse_coordinates,
    parse_number,
)
from quayside.functions.temporal import (
    cyclical_encode,
    epoch_seconds,
    month_number,
    parse_timestamp,
)
from quayside.functions.text import outlier_mark_to_null, truthy_flag
from quayside.operators.columns import union_by_name
from quayside.operators.dedup import first_per_key
from quayside.schema import (
    CALL_ID,
    CALL_KEY,
    DURATIONS,
    ITEM_ID,
    PORT,
    YEAR,
    YEARLY_TABLES,
    Tables,
)

# Defaults for calls with a null state or navigation type.
DEFAULT_STATE = "São Paulo"
DEFAULT_NAVIGATION = "Longo Curso"


def parse_calls(raw_calls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each raw call row into typed columns. Shipowner nationality is 0 if domestic, otherwise 1."""
    return raw_calls.withColumns(_parsed_date_columns()).select(
        *_typed_call_columns(), *keep
    )


# Cached because building expressions from Python adds noticeable overhead to every micro-batch.
@cache
def _parsed_date_columns() -> dict[str, Column]:
    return {
        "ts_atrac": parse_timestamp(col("data_atracacao")),
        "mes_num": month_number(col("mes")),
    }


@cache
def _typed_call_columns() -> tuple[Column | str, ...]:
    lon, lat = parse_coordinates(col("coordenadas"))
    month_sin, month_cos = cyclical_encode(col("mes_num"), 12)
    is_domestic = numeric_flag(col("nacionalidade_armador"), default=False)
    return (
        YEAR,
        CALL_ID,
        lon.alias("lon"),
        lat.alias("lat"),
        "ts_atrac",
        epoch_seconds(col("ts_atrac")).alias("ts_atrac_epoch_s"),
        "mes_num",
        month_sin.alias("mes_sin"),
        month_cos.alias("mes_cos"),
        coalesce("uf", lit(DEFAULT_STATE)).alias("uf"),
        truthy_flag(col("instalacao_portuaria_em_rio")).alias(
            "instalacao_portuaria_em_rio"
        ),
        PORT,
        "tipo_autoridade_portuaria",
        "ano",
        coalesce("tipo_navegacao_atracacao", lit(DEFAULT_NAVIGATION)).alias(
            "tipo_navegacao_atracacao"
        ),
        (~is_domestic).cast("int").alias("nacionalidade_armador"),
    )


def aggregate_max_durations(
    raw_durations: DataFrame, in_text_order: bool = False
) -> DataFrame:
    """Return one row per call with its row count `n_rows` and the maximum of each duration.

    Outlier markers are non-numeric and are ignored. `in_text_order` compares as strings to match legacy tables.
    """
    max_exprs = (
        lexicographic_max(col(name)) if in_text_order else F.max(number_in(name))
        for name in DURATIONS
    )
    durations = (expr.alias(name) for name, expr in zip(DURATIONS, max_exprs))
    return raw_durations.groupBy(YEAR, CALL_ID).agg(
        count("*").alias("n_rows"), *durations
    )


def lexicographic_max(text: Column) -> Column:
    """Aggregate to the string maximum and parse it as a number, matching legacy tables, where '9,5' > '10,2'."""
    return parse_number(F.max(translate(outlier_mark_to_null(text), ",", ".")))


def merge_calls_and_durations(
    raw_calls: DataFrame, raw_durations: DataFrame
) -> DataFrame:
    """Return one typed row per call, with its `n_duration_rows` and its maximum durations.

    Uses a union and one aggregation instead of two aggregations and a join. Either input may be a stream.
    """
    attributes = YEARLY_TABLES["atracacao"][1:]
    durations = raw_durations.select(
        *CALL_KEY, *map(number_in, DURATIONS), lit(True).alias("is_report")
    )
    merged = (
        union_by_name([raw_calls.select(*CALL_KEY, *attributes), durations])
        .groupBy(*CALL_KEY)
        .agg(
            count("*").alias("n_rows"),
            count("is_report").alias("n_duration_rows"),
            *(first(name, ignorenulls=True).alias(name) for name in attributes),
            *(F.max(name).alias(name) for name in DURATIONS),
        )
    )
    return parse_calls(
        merged.filter("n_rows > n_duration_rows"), keep=["n_duration_rows", *DURATIONS]
    )


def build_calls(tables: Tables) -> DataFrame:
    """Return one typed row per call, including durations if `tables` has them."""
    if "tempos_atracacao" in tables:
        return merge_calls_and_durations(
            tables["atracacao"], tables["tempos_atracacao"]
        ).drop("n_duration_rows")
    return parse_calls(first_per_key(tables["atracacao"], CALL_KEY))


def get_call_keys_with_cargo(tables: Tables) -> DataFrame:
    """Return the keys of calls that have cargo in the same delivery, using a single shuffle."""
    sources = ("carga", "atracacao")
    tagged_keys = union_by_name(
        tables[name].select(*CALL_KEY, lit(True).alias(name)) for name in sources
    )
    in_both = bool_or("carga") & bool_or("atracacao")
    return (
        tagged_keys.groupBy(*CALL_KEY)
        .agg(in_both.alias("in_both"))
        .filter("in_both")
        .select(*CALL_KEY)
    )


def build_calls_with_item_counts(tables: Tables) -> DataFrame:
    """Return the known calls that have cargo, each with `n_items`, its row count in the cargo fact table."""
    counts = (
        tables["carga"].groupBy(*CALL_KEY).agg(count_distinct(ITEM_ID).alias("n_items"))
    )
    return build_calls(tables).join(counts, CALL_KEY)
