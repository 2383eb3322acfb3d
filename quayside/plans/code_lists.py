"""Look up labels for cargo codes in the four code lists."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quayside.embedding.encoder import TEXT
from quayside.functions.text import compose_label
from quayside.operators.columns import union_by_name
from quayside.operators.joins import lookup_join
from quayside.schema import (
    CALL_ID,
    CODE_LISTS,
    CONTAINER_CODE,
    FACILITY_LISTS,
    ITEM_ID,
    NOT_APPLICABLE,
    Tables,
)
from quayside.session import create_local_dataframe


@dataclass(frozen=True)
class CodeList:
    """A lookup table, with its join key in typed cargo (`code`) and its output label column (`text`)."""

    table: str
    code: str
    text: str

    @property
    def lists_facilities(self) -> bool:
        return self.table in FACILITY_LISTS

    @property
    def default_text(self) -> str:
        """The fallback used in cleaned tables and embeddings when a code has no label."""
        return "" if self.lists_facilities else NOT_APPLICABLE

    def texts(self, tables: Tables) -> DataFrame:
        """Return each code with its label: the commodity group or the combined facility details."""
        return tables[self.table].select(*self._code_and_text)

    @cached_property
    def _code_and_text(self) -> tuple[Column, Column]:
        code, *details = map(col, CODE_LISTS[self.table])
        label = compose_label(*details) if self.lists_facilities else details[0]
        return code.alias(self.code), label.alias(self.text)


ALL_CODE_LISTS = (
    CodeList("mercadoria", "cd_mercadoria", "grupo_mercadoria"),
    CodeList(
        "mercadoria_conteinerizada", CONTAINER_CODE, "grupo_mercadoria_conteinerizada"
    ),
    CodeList("instalacao_origem", "cd_origem", "origem"),
    CodeList("instalacao_destino", "cd_destino", "destino"),
)


def get_available_code_lists(tables: Tables) -> list[CodeList]:
    return [code_list for code_list in ALL_CODE_LISTS if code_list.table in tables]


def union_code_labels(tables: Tables) -> DataFrame:
    """Union the labels of all code lists in `tables`, including defaults, as `source_text`.

    `slot` is the index among the available code lists. `code` is null for each list's default label.
    """
    code_lists = get_available_code_lists(tables)
    labels = [
        fill_missing_labels(code_list.texts(tables))
        .toDF("code", TEXT)
        .withColumn("slot", lit(slot))
        for slot, code_list in enumerate(code_lists)
    ]
    defaults = [
        (slot, code_list.default_text) for slot, code_list in enumerate(code_lists)
    ]
    return union_by_name(
        [
            *labels,
            create_local_dataframe(
                labels[0].sparkSession, defaults, f"slot int, {TEXT} string"
            ),
        ]
    )


def join_code_labels(df: DataFrame, tables: Tables) -> DataFrame:
    """Join the labels from each code list in `tables` to items or calls.

    Rows with a null or unknown code are kept, with a null commodity group or an empty facility label.
    """
    id_column = ITEM_ID if ITEM_ID in df.columns else CALL_ID
    for code_list in get_available_code_lists(tables):
        df = lookup_join(
            df, code_list.texts(tables), [code_list.code], spread_by=[id_column]
        )
        if code_list.lists_facilities:
            df = df.fillna({code_list.text: code_list.default_text})
    return df


def fill_missing_labels(df: DataFrame) -> DataFrame:
    """Replace nulls with the default label in whichever label columns are present."""
    defaults = {
        code_list.text: code_list.default_text
        for code_list in ALL_CODE_LISTS
        if code_list.text in df.columns
    }
    return df.fillna(defaults) if defaults else df
