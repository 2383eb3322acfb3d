"""Data quality audits that check the raw deliveries against the build's assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from quayside.functions.numbers import number_in, parse_number
from quayside.functions.text import is_placeholder
from quayside.operators.columns import union_by_name
from quayside.operators.joins import lookup_join
from quayside.plans.calls import lexicographic_max
from quayside.plans.validation import collect_delivery_years
from quayside.schema import (
    CALL_ID,
    CALL_KEY,
    CONTAINER_CODE,
    DURATIONS,
    ITEM_ID,
    MOVEMENT_TABLES,
    OUTLIER_MARKER,
    PORT,
    WEIGHT,
    YEAR,
    YEARLY_TABLES,
    Tables,
)

# Maps each parent table to its key column and the child tables that reference it.
FOREIGN_KEYS = {
    "atracacao": (CALL_ID, ("carga", "tempos_atracacao")),
    "carga": (ITEM_ID, ("carga_conteinerizada", *MOVEMENT_TABLES)),
    "mercadoria": ("cd_mercadoria", ("carga",)),
    "instalacao_origem": ("origem", ("carga",)),
    "instalacao_destino": ("destino", ("carga",)),
    "mercadoria_conteinerizada": (CONTAINER_CODE, ("carga_conteinerizada",)),
}

# Numeric columns that are delivered as strings.
NUMERIC_TEXT = {
    "carga": ("teu", "qt_carga", WEIGHT),
    "tempos_atracacao": DURATIONS,
    "carga_conteinerizada": ("vl_peso_carga_conteinerizada",),
    **dict.fromkeys(MOVEMENT_TABLES, ("valor_movimentado",)),
}

# Maps each total duration to the components that should add up to it.
DURATION_PARTS = {
    "t_atracado": ("t_espera_inicio_op", "t_operacao", "t_espera_desatracacao"),
    "t_estadia": ("t_espera_atracacao", "t_atracado"),
}

_AUDIT_KEYS = ["table_name", "column_name", YEAR]


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Count rows per foreign key and year whose key is null, matched, found only in other years, or unknown."""
    return union_by_name(
        _count_key_matches(tables, parent, *relation)
        for parent, relation in FOREIGN_KEYS.items()
    )


def _count_key_matches(
    tables: Tables, parent: str, key: str, children: Sequence[str]
) -> DataFrame:
    """Count child rows by match status, pre-aggregating by key so that hot keys don't skew the join."""
    child_keys = union_by_name(
        tables[child].select(lit(child).alias("table_name"), key, YEAR)
        for child in children
    )
    if parent in YEARLY_TABLES:
        parent_keys = collect_delivery_years(tables[parent], key)
        in_same_year = array_contains("years", col(YEAR))
    else:
        parent_keys = tables[parent].select(key, lit(True).alias("is_listed"))
        in_same_year = col("is_listed")
    conditions = {
        "n_rows": lit(True),
        "n_null": col(key).isNull(),
        "n_matched": in_same_year,
        "n_other_year": ~in_same_year,
        "n_unknown": col(key).isNotNull() & in_same_year.isNull(),
    }
    return (
        child_keys.groupBy(key, YEAR, "table_name")
        .count()
        .join(parent_keys, key, "left")
        .groupBy("table_name", lit(key).alias("column_name"), YEAR)
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def profile_values(tables: Tables) -> DataFrame:
    """Count nulls, outlier markers, placeholders, numbers and invalid values per numeric string column and year."""
    text = col("text")
    unpivoted = union_by_name(
        tables[table]
        .unpivot(YEAR, list(columns), "column_name", "text")
        .withColumn("table_name", lit(table))
        for table, columns in NUMERIC_TEXT.items()
    )
    counts = {
        "n_null": count_if(text.isNull()),
        "n_outlier": count_if(text == OUTLIER_MARKER),
        "n_placeholder": count_if(is_placeholder(text)),
        "n_number": F.count("number"),
    }
    return (
        unpivoted.withColumn("number", parse_number(text))
        .groupBy(*_AUDIT_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            *(count.alias(name) for name, count in counts.items()),
            (F.count("*") - sum(counts.values())).alias("n_bad"),
            F.min("number").alias("least_value"),
            F.max("number").alias("greatest_value"),
        )
    )


def audit_duplicate_keys(tables: Tables) -> DataFrame:
    """Report duplicate rows, duplicate keys and the most frequent key per yearly table, id column and year."""
    most_frequent = F.min(struct(-col("n_rows"), "key"))
    return (
        union_by_name(_distinct_rows(tables[table], table) for table in YEARLY_TABLES)
        .filter(col("key").isNotNull())
        .groupBy("key", *_AUDIT_KEYS)
        .agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
        .groupBy(*_AUDIT_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_distinct_rows").alias("n_distinct_rows"),
            F.count("*").alias("n_keys"),
            count_if(col("n_rows") > 1).alias("n_repeated_keys"),
            most_frequent["key"].alias("heaviest_key"),
            F.max("n_rows").alias("heaviest_rows"),
        )
    )


def _distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Return one record per distinct row and id column, with the row's occurrence count in `n_copies`."""
    id_columns = (name for name in YEARLY_TABLES[table] if name in (ITEM_ID, CALL_ID))
    keys = array(
        *(
            struct(lit(name).alias("column_name"), col(name).alias("key"))
            for name in id_columns
        )
    )
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))
    return row_counts.select(
        lit(table).alias("table_name"), YEAR, "n_copies", inline(keys)
    )


def find_duration_conflicts(raw_durations: DataFrame) -> DataFrame:
    """Find durations that have conflicting numeric values for the same call.

    `legacy_value` is the lexicographic maximum, and `differs` flags rows where it isn't the
    numeric maximum.
    """
    duplicate_keys = raw_durations.groupBy(*CALL_KEY).count().filter(col("count") > 1)
    return (
        lookup_join(
            raw_durations.select(*CALL_KEY, *DURATIONS).distinct(),
            duplicate_keys,
            CALL_KEY,
            "inner",
            raw_durations,
        )
        .unpivot(CALL_KEY, list(DURATIONS), "target", "text")
        .withColumn("number", number_in("text"))
        .groupBy(YEAR, CALL_ID, "target")
        .agg(
            count_distinct("number").alias("n_values"),
            F.min("number").alias("least_value"),
            F.max("number").alias("greatest_value"),
            lexicographic_max(col("text")).alias("legacy_value"),
        )
        .filter(col("n_values") > 1)
        .withColumn("differs", ~col("legacy_value").eqNullSafe(col("greatest_value")))
    )


def find_inconsistent_durations(calls: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Find call durations that differ from the sum of their components by more than `tolerance` hours."""
    checks = (
        struct(
            lit(total).alias("target"),
            col(total).alias("reported"),
            sum(map(col, parts)).alias("of_parts"),
        )
        for total, parts in DURATION_PARTS.items()
    )
    comparisons = calls.select(YEAR, CALL_ID, PORT, inline(array(*checks)))
    return comparisons.filter(F.abs(col("reported") - col("of_parts")) > tolerance)
