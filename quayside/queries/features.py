"""Queries for model-ready port call features and the intermediate feature engineering steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.features.blocks import BASE, NUMERIC_FEATURES, as_features
from quayside.features.one_hot import CATEGORICAL_COLUMNS, OneHotEncoder, vocabulary
from quayside.features.port_encoding import PORT_ENCODED, PortEncoder
from quayside.features.scenarios import (
    fit_base_scaler,
    explode_scenarios,
    with_scaled_base,
)
from quayside.features.store import Features, summarize_splits
from quayside.features.targets import LABEL, TARGET, unpivot_labels
from quayside.jobs.datasets import store_features
from quayside.operators.sizing import shuffle_partitions_sized_for
from quayside.plans.calls import build_calls
from quayside.plans.port_calls import (
    build_observed_port_calls,
    build_port_call_categories,
)
from quayside.plans.splits import SPLIT, TRAIN, in_split_set, with_exact_split
from quayside.queries.cargo import CALL_DURATIONS_SQL
from quayside.queries.common import (
    load_cargo_and_calls,
    sql_list,
    sql_number,
    load_word_encoder,
)
from quayside.queries.datasets import PORT_CALLS_SQL, SPLITS_SQL
from quayside.schema import (
    CALL_ID,
    CALL_KEY,
    DURATIONS,
    FACILITY_LISTS,
    PORT,
    RAW_TABLES,
    STAY,
    YEAR,
    YEARLY_TABLES,
)
from quayside.sources.parquet import CODEC, load_tables
from quayside.sources.scratch import materialize, create_scratch_dir


def split_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port calls that have cargo, with their attributes, observed durations and split assignment."""
    tables = load_cargo_and_calls(spark, data_dir, "tempos_atracacao")
    return with_exact_split(build_calls(tables), tables)


def split_port_calls(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = tuple(RAW_TABLES)
) -> DataFrame:
    """Materialize the port call table with its embeddings, observed durations and split assignment."""
    tables = load_tables(spark, data_dir, table_names)
    with shuffle_partitions_sized_for(spark, tables.values()):
        return materialize(
            build_observed_port_calls(
                tables, load_word_encoder(spark, data_dir), with_split=True
            ),
            codec=CODEC,
        )


def _split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_cargo_and_calls(spark, data_dir)
    return with_exact_split(build_port_call_categories(tables), tables).select(
        *CALL_KEY, SPLIT, *CATEGORICAL_COLUMNS
    )


# The `calls` CTE used by the queries below: the port call table plus `split` and the observed (non-imputed) `stay`.
_CALLS_SQL = f"""
SELECT *, if(t_estadia_missing = 0, t_estadia, NULL) AS stay
FROM ({PORT_CALLS_SQL}) JOIN ({SPLITS_SQL}) USING (file_year, id_atracacao)
"""


def target_labels(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = ()
) -> DataFrame:
    """Return observed durations for `targets` by port call and split, or for all six if no name is recognised."""
    labels = unpivot_labels(
        split_durations(spark, data_dir), [*CALL_KEY, SPLIT], targets
    )
    return labels.select(YEAR, CALL_ID, TARGET, SPLIT, LABEL)


TARGET_LABELS_SQL = f"""
SELECT file_year, id_atracacao, target, split, label
FROM (UNPIVOT ({CALL_DURATIONS_SQL}) ON {", ".join(DURATIONS)} INTO NAME target VALUE label)
JOIN ({SPLITS_SQL}) USING (file_year, id_atracacao)
"""


def port_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each call's port as that port's median stay in the training set."""
    calls = materialize(
        split_durations(spark, data_dir).select(*CALL_KEY, SPLIT, PORT, STAY)
    )
    encoded = PortEncoder.fit(calls.filter(in_split_set(TRAIN))).transform(calls)
    return encoded.select(YEAR, CALL_ID, SPLIT, PORT, PORT_ENCODED, "used_fallback")


_PORTS_SQL = """
SELECT file_year, id_atracacao, split, porto_atracacao,
    ifnull(of_port, (SELECT median(stay) FROM calls WHERE split = 'train')) AS porto_encoded,
    of_port IS NULL AS used_fallback
FROM calls
LEFT JOIN (SELECT porto_atracacao, median(stay) AS of_port FROM calls WHERE split = 'train' GROUP BY 1)
    USING (porto_atracacao)
"""

PORT_ENCODING_SQL = f"WITH calls AS ({_CALLS_SQL}) {_PORTS_SQL}"


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port call's fourteen numeric features as finite 32-bit floats."""
    tables = load_tables(spark, data_dir, YEARLY_TABLES)
    numeric_columns = (name for name in NUMERIC_FEATURES if name != PORT_ENCODED)
    calls = build_observed_port_calls(tables, with_split=True)
    calls = materialize(calls.select(*CALL_KEY, SPLIT, PORT, STAY, *numeric_columns))
    encoded = PortEncoder.fit(calls.filter(in_split_set(TRAIN))).transform(calls)
    return encoded.select(YEAR, CALL_ID, *as_features(encoded, NUMERIC_FEATURES))


_MEASURES_SQL = f"""
SELECT file_year, id_atracacao, {sql_list("if(abs(@) < 3.4028235e38, @::DOUBLE, 0)::FLOAT AS @", NUMERIC_FEATURES)}
FROM (SELECT * REPLACE ({sql_number("ano")} AS ano) FROM calls) JOIN ({_PORTS_SQL}) USING (file_year, id_atracacao)
"""

NUMERIC_FEATURES_SQL = f"WITH calls AS ({_CALLS_SQL}) {_MEASURES_SQL}"


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed levels of the sixteen categorical columns in the training set."""
    return vocabulary(_split_categories(spark, data_dir).filter(in_split_set(TRAIN)))


_CATEGORY_CELLS_SQL = f"""
SELECT file_year, id_atracacao, split, unnest(range({len(CATEGORICAL_COLUMNS)})) AS column_no,
    unnest([{sql_list("'@'", CATEGORICAL_COLUMNS)}]) AS column_name,
    unnest([{sql_list("@::VARCHAR", CATEGORICAL_COLUMNS)}]) AS level_text
FROM calls
"""

_LEVELS_SQL = f"""
SELECT column_name, level_text, (row_number() OVER (ORDER BY column_no, level_text) - 1)::INT AS feature_no,
    column_name || '_' || level_text AS feature_name, count(*) AS n_train
FROM ({_CATEGORY_CELLS_SQL})
WHERE split = 'train' AND level_text IS NOT NULL
GROUP BY column_no, column_name, level_text
"""

VOCABULARY_SQL = f"WITH calls AS ({_CALLS_SQL}) {_LEVELS_SQL}"


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each port call's categorical columns using the training set vocabulary."""
    calls = materialize(_split_categories(spark, data_dir))
    encoded = OneHotEncoder.fit(calls.filter(in_split_set(TRAIN))).transform(calls)
    return encoded.select(YEAR, CALL_ID, SPLIT, "indicators", "n_unseen")


_INDICATORS_SQL = f"""
WITH levels AS ({_LEVELS_SQL})
SELECT file_year, id_atracacao, split, [list_contains(ones, place)::INT FOR place IN range(n_levels)] AS indicators,
    n_unseen
FROM (
    SELECT file_year, id_atracacao, split, list(ifnull(feature_no, -1)) AS ones,
        (count(level_text) - count(feature_no))::INT AS n_unseen, (SELECT count(*) FROM levels) AS n_levels
    FROM ({_CATEGORY_CELLS_SQL}) LEFT JOIN levels USING (column_name, level_text)
    GROUP BY file_year, id_atracacao, split
)
"""

INDICATORS_SQL = f"WITH calls AS ({_CALLS_SQL}) FROM ({_INDICATORS_SQL})"


def align_new_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the latest year's port calls using saved one-hot and port encoders fitted on earlier years."""
    calls = build_port_call_categories(
        load_cargo_and_calls(spark, data_dir, "tempos_atracacao")
    )
    calls = materialize(calls.select(*CALL_KEY, PORT, STAY, *CATEGORICAL_COLUMNS))
    (latest_year,) = calls.agg(F.max(YEAR)).first()
    historical_calls = calls.filter(col(YEAR) < latest_year)
    new_calls = calls.filter(col(YEAR) == latest_year).drop(STAY)

    encoder_dir = create_scratch_dir(spark, "encoders")
    OneHotEncoder.fit(historical_calls).save(spark, encoder_dir)
    PortEncoder.fit(historical_calls).save(encoder_dir)

    encoded = PortEncoder.load(spark, encoder_dir).transform(
        OneHotEncoder.load(spark, encoder_dir).transform(new_calls)
    )
    return encoded.select(
        YEAR, CALL_ID, "indicators", "n_unseen", PORT_ENCODED, "used_fallback"
    )


NEW_YEAR_ENCODING_SQL = f"""
WITH calls AS (SELECT * REPLACE (if(file_year < max(file_year) OVER (), 'train', 'new') AS split) FROM ({_CALLS_SQL}))
SELECT file_year, id_atracacao, indicators, n_unseen, porto_encoded, used_fallback
FROM ({_INDICATORS_SQL}) JOIN ({_PORTS_SQL}) USING (file_year, id_atracacao, split)
WHERE split = 'new'
"""


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each port call's three feature blocks and labels to the feature store and read them back as float32."""
    features = store_features(
        split_port_calls(spark, data_dir), create_scratch_dir(spark, "features")
    )
    return features.rows.withColumns(
        {target: col(target).cast("float") for target in features.targets}
    )


FEATURE_BLOCKS_SQL = f"""
WITH calls AS ({_CALLS_SQL})
SELECT file_year, id_atracacao, calls.split,
    [{sql_list("measures.@", NUMERIC_FEATURES)}] || indicators::FLOAT[]
        || origem_embedding_peso || destino_embedding_peso AS x_base,
    grupo_mercadoria_embedding_peso AS x_merc, grupo_mercadoria_conteinerizada_embedding_peso AS x_cont,
    {sql_list("if(@_missing = 0, @, NULL)::FLOAT AS @", DURATIONS)}
FROM calls
JOIN ({_MEASURES_SQL}) AS measures USING (file_year, id_atracacao)
JOIN ({_INDICATORS_SQL}) USING (file_year, id_atracacao)
"""


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call, item and label counts and feature dimensions of the stored dataset, overall and per split set."""
    calls = split_port_calls(spark, data_dir)
    stored_features = (
        Features.prepare(calls).save(create_scratch_dir(spark, "features")).rows
    )
    return summarize_splits(stored_features, calls)


DATASET_SHAPE_SQL = f"""
SELECT set_name, count(split) AS n_calls, ifnull(sum(n_items), 0)::BIGINT AS n_items, count(t_estadia) AS n_labelled,
    count(*) FILTER ({sql_list("@ IS NOT NULL", DURATIONS, " AND ")}) AS n_fully_labelled,
    max(len(x_base))::INT AS base_width, max(len(x_merc))::INT AS merc_width, max(len(x_cont))::INT AS cont_width
FROM (VALUES ('all'), ('train'), ('validation'), ('test'), ('refit')) AS named (set_name)
LEFT JOIN (
    FROM ({FEATURE_BLOCKS_SQL})
    JOIN (SELECT file_year, id_atracacao, count(DISTINCT id_carga) AS n_items FROM carga GROUP BY 1, 2)
        USING (file_year, id_atracacao)
) ON set_name IN ('all', split) OR (set_name = 'refit' AND split <> 'test')
GROUP BY set_name
"""


def _scaled_features(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    features = Features.prepare(split_port_calls(spark, data_dir, table_names)).rows
    return with_scaled_base(features, fit_base_scaler(features))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each port call's base features using the training set's means and population standard deviations."""
    scaled = _scaled_features(spark, data_dir, (*YEARLY_TABLES, *FACILITY_LISTS))
    return scaled.select(YEAR, CALL_ID, SPLIT, col(BASE).alias("x_base_scaled"))


_SCALED_SQL = f"""
WITH blocks AS ({FEATURE_BLOCKS_SQL}),
cells AS (
    SELECT file_year, id_atracacao, split, unnest(x_base)::DOUBLE AS x, generate_subscripts(x_base, 1) AS place
    FROM blocks
),
moments AS (
    SELECT place, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS deviation
    FROM cells WHERE split = 'train' GROUP BY place
),
scaled AS (
    SELECT file_year, id_atracacao, list(ifnull((x - mean) / deviation, x)::FLOAT ORDER BY place) AS x_base_scaled
    FROM cells LEFT JOIN moments USING (place)
    GROUP BY file_year, id_atracacao
)
FROM blocks JOIN scaled USING (file_year, id_atracacao)
"""

SCALED_BASE_SQL = (
    f"SELECT file_year, id_atracacao, split, x_base_scaled FROM ({_SCALED_SQL})"
)


def assemble_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector per port call for each of the four scenarios."""
    scenarios = explode_scenarios(_scaled_features(spark, data_dir, tuple(RAW_TABLES)))
    return scenarios.select(YEAR, CALL_ID, "scenario", SPLIT, "features", "n_features")


SCENARIO_FEATURES_SQL = f"""
SELECT *, len(features)::INT AS n_features
FROM (
    SELECT file_year, id_atracacao, unnest(['C1', 'C2', 'C3', 'C4']) AS scenario, split,
        x_base_scaled || unnest([[], x_merc, x_cont, x_merc || x_cont]) AS features
    FROM ({_SCALED_SQL})
)
"""
