"""Text embedding queries for cargo items and port calls, using the word-vector encoder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from quayside.embedding.encoder import Encoder, count_texts, embed_columns
from quayside.embedding.sentence_model import sentence_encoder
from quayside.jobs.cargo import store_clean_fact
from quayside.jobs.embedding import fill_vector_store, store_with_vectors
from quayside.jobs.work_units import UnitEmbedding
from quayside.operators.columns import select_in_order
from quayside.operators.vectors import expand_vectors
from quayside.plans.call_vectors import CodeVectors
from quayside.plans.cargo import build_cargo_items
from quayside.plans.code_lists import fill_missing_labels
from quayside.queries.cargo import CARGO_FACT_SQL, WIDE_CARGO_JOIN_SQL, wide_cargo_join
from quayside.queries.cleaning import CLEAN_FACT_SQL
from quayside.queries.common import (
    TEXT_TABLES,
    load_cargo_and_calls,
    build_fact_from_dir,
    sql_list,
    load_word_encoder,
)
from quayside.schema import (
    CALL_ID,
    CALL_KEY,
    CONTAINER_CODE,
    ITEM_ID,
    ITEM_KEY,
    STAY,
    TEXT_COLUMNS,
    YEAR,
    call_vector,
)
from quayside.sources.parquet import load_tables
from quayside.sources.scratch import materialize, create_scratch_dir
from quayside.sources.vector_store import VectorStore

# Embedding dimension of common small multilingual sentence models.
SENTENCE_WIDTH = 384


def materialize_fact_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fact table's key and four text columns."""
    return materialize(
        build_fact_from_dir(spark, data_dir, *TEXT_TABLES).select(
            *ITEM_KEY, *TEXT_COLUMNS
        )
    )


def text_embeddings_sql(source_sql: str) -> str:
    """Build SQL that computes `n_known` and `embedding` for each distinct `source_text` in `source_sql`."""
    return f"""
    WITH texts AS (SELECT DISTINCT source_text FROM ({source_sql})),
    words AS (
        SELECT source_text, unnest(regexp_extract_all(lower(source_text), '[\\pL\\pN]+')[:256]) AS token_text FROM texts
    ),
    known AS (
        SELECT source_text, list(token_vector) AS vectors
        FROM words JOIN encoder_vocab USING (token_text)
        WHERE len(token_vector) = 32 AND len([x FOR x IN token_vector IF isfinite(x)]) = 32
        GROUP BY source_text
    )
    SELECT source_text, ifnull(len(vectors), 0)::INT AS n_known,
        [ifnull(list_avg([vector[place] FOR vector IN vectors]), 0)::FLOAT FOR place IN range(1, 33)] AS embedding
    FROM texts LEFT JOIN known USING (source_text)
    """


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct commodity and facility text in the fact table with its occurrence count and embedding."""
    text_counts = count_texts(
        fill_missing_labels(build_fact_from_dir(spark, data_dir, *TEXT_TABLES)),
        TEXT_COLUMNS,
    )
    return load_word_encoder(spark, data_dir).encode(text_counts)


_TEXT_CELLS_SQL = f"""
SELECT file_year, id_carga, unnest([{sql_list("'@'", TEXT_COLUMNS)}]) AS text_column,
    unnest([{sql_list("ifnull(@, 'Não se aplica')", TEXT_COLUMNS)}]) AS source_text
FROM ({CARGO_FACT_SQL})
"""

TEXT_VECTORS_SQL = f"""
WITH cells AS ({_TEXT_CELLS_SQL})
SELECT source_text, n_uses, n_known, embedding
FROM (SELECT source_text, count(*) AS n_uses FROM cells GROUP BY source_text)
JOIN ({text_embeddings_sql("FROM cells")}) USING (source_text)
"""


def embed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's commodity group with an embedding column, for use without a vector store."""
    commodity_groups = fill_missing_labels(
        build_fact_from_dir(spark, data_dir, "mercadoria")
    ).select(YEAR, ITEM_ID, "grupo_mercadoria")
    output_columns = {"grupo_mercadoria": "grupo_mercadoria_embedding"}
    return embed_columns(
        materialize(commodity_groups),
        output_columns,
        load_word_encoder(spark, data_dir),
    )


COMMODITY_VECTORS_SQL = f"""
WITH cells AS (FROM ({_TEXT_CELLS_SQL}) WHERE text_column = 'grupo_mercadoria')
SELECT file_year, id_carga, source_text AS grupo_mercadoria, embedding AS grupo_mercadoria_embedding
FROM cells JOIN ({text_embeddings_sql("FROM cells")}) USING (source_text)
"""


def embed_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the fact table's four text columns into a vector store and return one row per item and column."""
    return _populate_vector_store(spark, data_dir, load_word_encoder(spark, data_dir))


def embed_with_sentence_model(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    width: int = SENTENCE_WIDTH,
) -> DataFrame:
    """Populate and read a vector store using a pretrained sentence model (default: `<data_dir>/sentence_model`)."""
    return _populate_vector_store(
        spark,
        data_dir,
        sentence_encoder(spark, model or f"{data_dir}/sentence_model", width),
    )


def _populate_vector_store(
    spark: SparkSession, data_dir: str, encoder: Encoder
) -> DataFrame:
    store = VectorStore(spark, create_scratch_dir(spark, "vectors"))
    fill_vector_store(materialize_fact_texts(spark, data_dir), store, encoder)
    return store.read_all().drop("run_no")


ITEM_VECTORS_SQL = f"""
WITH cells AS ({_TEXT_CELLS_SQL})
SELECT file_year, id_carga, text_column, embedding FROM cells JOIN ({text_embeddings_sql("FROM cells")}) USING (source_text)
"""


def fact_with_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned fact table to its four embeddings from the vector store and write it partitioned by year."""
    scratch_dir = create_scratch_dir(spark, "cargo")
    store = VectorStore(spark, f"{scratch_dir}/vectors")
    cleaned_fact = store_clean_fact(
        load_tables(spark, data_dir), f"{scratch_dir}/clean"
    )
    fill_vector_store(cleaned_fact, store, load_word_encoder(spark, data_dir))
    return store_with_vectors(
        spark, f"{scratch_dir}/clean", store, f"{scratch_dir}/with_vectors"
    )


FACT_WITH_VECTORS_SQL = f"""
SELECT * FROM ({CLEAN_FACT_SQL})
JOIN (
    SELECT file_year, id_carga,
        {sql_list("any_value(embedding) FILTER (text_column = '@') AS @_embedding", TEXT_COLUMNS)}
    FROM ({ITEM_VECTORS_SQL})
    GROUP BY file_year, id_carga
) USING (file_year, id_carga)
"""


def weighted_call_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each of the four cargo text embeddings per port call, weighted by gross weight."""
    return _call_vectors(spark, data_dir, *TEXT_TABLES)


def _call_vectors(spark: SparkSession, data_dir: str, *text_tables: str) -> DataFrame:
    tables = load_cargo_and_calls(spark, data_dir, *text_tables)
    vectors = CodeVectors.of(tables, load_word_encoder(spark, data_dir)).per_call(
        build_cargo_items(tables)
    )
    matched_vectors = vectors.join(
        tables["atracacao"].select(*CALL_KEY).distinct(), CALL_KEY
    )
    return select_in_order(matched_vectors, [YEAR, *matched_vectors.columns])


CALL_VECTORS_SQL = f"""
WITH weights AS (
    SELECT file_year, id_atracacao, id_carga, greatest(ifnull(vl_peso_carga_bruta, 0), 0) AS weight,
        (sum(weight) OVER (PARTITION BY file_year, id_atracacao))::DECIMAL(28, 2) AS weight_used
    FROM ({CARGO_FACT_SQL})
),
elements AS (
    SELECT file_year, id_atracacao, weight_used, text_column, if(weight_used = 0, 1, weight)::DOUBLE AS share,
        unnest(embedding) AS element, generate_subscripts(embedding, 1) AS place
    FROM weights JOIN ({ITEM_VECTORS_SQL}) USING (file_year, id_carga)
),
means AS (
    SELECT file_year, id_atracacao, weight_used, text_column, place, (sum(element * share) / sum(share))::FLOAT AS mean
    FROM elements
    GROUP BY ALL
)
SELECT file_year, id_atracacao, weight_used,
    {sql_list("list(mean ORDER BY place) FILTER (text_column = '@') AS @_embedding_peso", TEXT_COLUMNS)}
FROM means
GROUP BY ALL
"""


def expand_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each port call's commodity embedding into one column per dimension, for tools that can't read arrays."""
    vectors = _call_vectors(spark, data_dir, "mercadoria").drop("weight_used")
    return expand_vectors(materialize(vectors), list(map(call_vector, TEXT_COLUMNS)))


_ELEMENTS_SQL = ", ".join(
    f"vector[{i + 1}] AS grupo_mercadoria_embedding_peso_{i}" for i in range(32)
)

EXPANDED_VECTORS_SQL = f"""
SELECT file_year, id_atracacao, {_ELEMENTS_SQL}
FROM (SELECT *, grupo_mercadoria_embedding_peso AS vector FROM ({CALL_VECTORS_SQL}))
"""


def wide_join_embed_resume(
    spark: SparkSession, data_dir: str, pause_after_unit: int = 20
) -> DataFrame:
    """Add commodity embeddings to the uncleaned wide table in 50 resumable work units.

    The job runs three times: up to `pause_after_unit`, then to completion, then once more as a no-op.
    """
    wide_df = wide_cargo_join(spark, data_dir)
    encoder = load_word_encoder(spark, data_dir)
    job = UnitEmbedding(spark, create_scratch_dir(spark, "units"), "grupo_mercadoria")
    for last_unit in (pause_after_unit, None, None):
        job.run(wide_df, encoder, last_unit)
    return job.read().select(
        YEAR,
        ITEM_ID,
        CALL_ID,
        STAY,
        CONTAINER_CODE,
        "vl_peso_carga_conteinerizada",
        "grupo_mercadoria",
        "grupo_mercadoria_embedding",
        "unit_no",
        "run_no",
    )


# The assignment of rows to work units is unspecified, so `unit_no` and `run_no` are omitted.
WIDE_JOIN_VECTORS_SQL = f"""
WITH wide AS (SELECT *, ifnull(grupo_mercadoria, '') AS source_text FROM ({WIDE_CARGO_JOIN_SQL}))
SELECT file_year, id_carga, id_atracacao, t_estadia, cd_mercadoria_conteinerizada, vl_peso_carga_conteinerizada,
    grupo_mercadoria, embedding AS grupo_mercadoria_embedding
FROM wide JOIN ({text_embeddings_sql("FROM wide")}) USING (source_text)
"""
