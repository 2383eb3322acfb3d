"""Raw table schemas, column names and column groups shared across pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Raw tables by name.
Tables = dict[str, DataFrame]

YEAR = "file_year"
ITEM_ID = "id_carga"
CALL_ID = "id_atracacao"
PORT = "porto_atracacao"
WEIGHT = "vl_peso_carga_bruta"
CONTAINER_CODE = "cd_mercadoria_conteinerizada"
CONTAINER_WEIGHT = "vl_peso_carga_conteinerizada_total"
STAY = "t_estadia"

# IDs are only unique within a yearly extract. The ID comes first because sorts compare the first key fastest.
ITEM_KEY = [ITEM_ID, YEAR]
CALL_KEY = [CALL_ID, YEAR]

# The six port call durations, in hours. These are the model targets.
DURATIONS = (
    "t_estadia",
    "t_atracado",
    "t_espera_atracacao",
    "t_espera_inicio_op",
    "t_operacao",
    "t_espera_desatracacao",
)

# Cargo item text columns used to compute embeddings.
GROUP_COLUMNS = ("grupo_mercadoria", "grupo_mercadoria_conteinerizada")
ROUTE_COLUMNS = ("origem", "destino")
TEXT_COLUMNS = GROUP_COLUMNS + ROUTE_COLUMNS

# Maps each inland movement table to the column that holds its total per cargo item.
MOVEMENT_TABLES = {
    "carga_regiao": "valor_mov_regiao_total",
    "carga_hidrovia": "valor_mov_hidrovia_total",
    "carga_rio": "valor_mov_rio_total",
}
MOVEMENT_TOTAL = "valor_mov_total_hidrografia"
MOVEMENT_COLUMNS = (*MOVEMENT_TABLES.values(), MOVEMENT_TOTAL)

FEATURE_BLOCKS = ("x_base", "x_merc", "x_cont")

# Sentinel strings that the source data uses in place of a value.
NOT_APPLICABLE = "Não se aplica"
PLACEHOLDERS = ("", "-", NOT_APPLICABLE, "n/a")
OUTLIER_MARKER = "Valor Discrepante"

YEARLY_TABLES = {
    "carga": (
        "id_carga",
        "id_atracacao",
        "cd_mercadoria",
        "origem",
        "destino",
        "flag_cabotagem",
        "flag_cabotagem_movimentacao",
        "flag_longo_curso",
        "flag_mc_operacao_carga",
        "flag_transporte_via_interior",
        "teu",
        "qt_carga",
        "vl_peso_carga_bruta",
        "tipo_operacao_carga",
        "carga_geral_acondicionamento",
        "conteiner_estado",
        "percurso_transporte_interiores",
        "st_natureza_carga",
        "natureza_carga",
        "sentido",
    ),
    "atracacao": (
        "id_atracacao",
        "mes",
        "ano",
        "coordenadas",
        "data_atracacao",
        "uf",
        "instalacao_portuaria_em_rio",
        "porto_atracacao",
        "tipo_autoridade_portuaria",
        "tipo_navegacao_atracacao",
        "nacionalidade_armador",
    ),
    "tempos_atracacao": (
        "id_atracacao",
        "t_espera_atracacao",
        "t_espera_inicio_op",
        "t_operacao",
        "t_espera_desatracacao",
        "t_atracado",
        "t_estadia",
    ),
    "carga_conteinerizada": (
        "id_carga",
        "cd_mercadoria_conteinerizada",
        "vl_peso_carga_conteinerizada",
    ),
    "carga_regiao": ("id_carga", "valor_movimentado"),
    "carga_hidrovia": ("id_carga", "valor_movimentado"),
    "carga_rio": ("id_carga", "valor_movimentado"),
}

# The first column of each lookup table is its primary key (unique and non-null).
COMMODITY_LISTS = {
    "mercadoria": ("cd_mercadoria", "grupo_mercadoria"),
    "mercadoria_conteinerizada": (
        "cd_mercadoria_conteinerizada",
        "grupo_mercadoria_conteinerizada",
    ),
}
FACILITY_LISTS = {
    "instalacao_origem": (
        "origem",
        "origem_nome",
        "pais_origem",
        "continente_origem",
        "bloco_economico_origem",
    ),
    "instalacao_destino": (
        "destino",
        "nome_destino",
        "pais_destino",
        "continente_destino",
        "bloco_economico_destino",
    ),
}
CODE_LISTS = COMMODITY_LISTS | FACILITY_LISTS
RAW_TABLES = YEARLY_TABLES | CODE_LISTS


def raw_schema(table: str) -> StructType:
    """Return a raw table's schema: long IDs, string columns and, for yearly tables, a trailing year column."""
    fields = [
        StructField(name, LongType() if name in (ITEM_ID, CALL_ID) else StringType())
        for name in RAW_TABLES[table]
    ]
    if table in YEARLY_TABLES:
        fields.append(StructField(YEAR, IntegerType()))
    return StructType(fields)


def missing_flag(duration_column: str) -> str:
    """Return the name of the 0/1 column that flags a duration as imputed."""
    return f"{duration_column}_missing"


def item_vector(text_column: str) -> str:
    """Return the name of the item-level embedding column for `text_column`."""
    return f"{text_column}_embedding"


def call_vector(text_column: str) -> str:
    """Return the name of the column holding the weighted mean of a port call's item embeddings."""
    return f"{text_column}_embedding_peso"
