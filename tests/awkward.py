"""Small synthetic raw tables with deliberate data quality problems.

Keys are skewed: a third of the cargo belongs to one port call, and a third of the container lines
to one item. The data also includes duplicates, orphans, late-arriving and restated rows, extreme
IDs, a year with no durations, and strings designed to break parsers.
"""

import csv
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.schema import (
    CODE_LISTS,
    DURATIONS,
    MOVEMENT_TABLES,
    RAW_TABLES,
    YEAR,
    YEARLY_TABLES,
    raw_schema,
)

Rows = dict[str, list[dict]]

YEARS = (2019, 2020, 2021)
HOT_CALL = 2020_001

EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "-",
        "n/a",
        "Não se aplica",
        "Valor Discrepante",
        "valor discrepante",
        "NaN",
        "inf",
        "12d",
    ),
    *("0x1p3", "1.234,5", "1,2,3", "1e999", "١٢", "\xa01", "1 2", "1e", ","),
    *(
        "0",
        "-0",
        "+7",
        ",5",
        "5,",
        " 2,675\t",
        "1,005",
        "-3,125",
        "1,25E+02",
        "1e-3",
        "9,5",
        "10,2",
    ),
)
EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        "",
        "-",
        "05/03/2019",
        "2019-03-05 07:08:09",
        "31/02/2019 00:00:00",
        "01/01/2020 24:00:00",
    ),
    *(
        "01/01/2020 10:00:60",
        "01/01/0000 00:00:00",
        "1/1/20 1:1:1",
        "01/01/2020  10:00:00",
    ),
    *(
        "5/3/2019 7:8:9",
        " 29/02/2020 23:59:59 ",
        "04/11/2018 00:30:00",
        "31/12/1969 23:59:59",
    ),
)
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "-",
        " - ",
        "n/a",
        "N/A",
        "Não se aplica",
        "\xa0cais",
        'berço "2"; sul',
        "a\\b",
        '"',
        "#1",
    ),
    *(
        "cais\nnovo",
        "Porto de MAR",
        "porto de mar",
        "café",
        "cafe\u0301",
        "港 𝔹",
        "～",
        "\U0001d539",
    ),
    "sal " * 300 + "mar",
)
WORDS = (
    "cais",
    "porto",
    "de",
    "mar",
    "sal",
    "café",
    "berço",
    "2",
    "港",
    "não",
    "se",
    "sul",
    "novo",
)
PORTS = (
    "Sul",
    "Sul",
    "Sul",
    "sul",
    "Sul ",
    "Norte",
    'Ilha; "velha"',
    "Sem Tempos",
    "",
    None,
)
CODES = (
    "0101",
    "101",
    "9",
    "10",
    "A1",
    "a1",
    *(f"C{i}" for i in range(len(EDGE_CASE_TEXTS))),
)


def make_tables(seed: int = 7) -> Rows:
    rng = Random(seed)
    tables: Rows = {name: [] for name in RAW_TABLES}
    for name, (code_column, *detail_columns) in CODE_LISTS.items():
        for i, code in enumerate(CODES):
            texts = [
                EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
                *(rng.choice(EDGE_CASE_TEXTS) for _ in detail_columns[1:]),
            ]
            tables[name].append({code_column: code, **dict(zip(detail_columns, texts))})
    for year in YEARS:
        _generate_delivery(tables, year, rng)
    for name in YEARLY_TABLES:
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 10)
        rng.shuffle(tables[name])
    vectors = {word: [rng.randint(-64, 64) / 64 for _ in range(32)] for word in WORDS}
    vectors |= {
        "se": [0.5] * 31,
        "sul": [float("nan")] * 32,
        "novo": [None] + [1.0] * 31,
    }
    return tables | {
        "encoder_vocab": [
            {"token_text": word, "token_vector": vector}
            for word, vector in vectors.items()
        ]
    }


def _generate_delivery(tables: Rows, year: int, rng: Random) -> None:
    def add_row(table: str, **values) -> None:
        tables[table].append({**values, YEAR: year})

    def random_number() -> str | None:
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.3
            else f"{rng.uniform(0, 99):.3f}".replace(".", ",")
        )

    def random_code() -> str | None:
        return rng.choice((*CODES, None, "unknown", " 9"))

    restated_call_id, restated_item_id = 77, 2**62
    call_ids = [restated_call_id, -year, *range(year * 1000, year * 1000 + 45)]
    for call_id in call_ids:
        port = rng.choice(PORTS)
        add_row(
            "atracacao",
            id_atracacao=call_id,
            mes=rng.choice(("jan", "FEV", " dez ", "out", "feb", "2", "\xa0mai", None)),
            ano=rng.choice((str(year), "2.019,0", None)),
            coordenadas=rng.choice(
                (f"-{rng.random():.4f}, 3.5", "-46.3", "-46,3,-23,9", ",", "23°S", None)
            ),
            data_atracacao=rng.choice(
                (
                    rng.choice(EDGE_CASE_TIMESTAMPS),
                    f"{rng.randint(1, 28)}/06/{year} 10:00:0{call_id % 10}",
                )
            ),
            uf=rng.choice(("Alfa", "Beta", f"Só {year}", "", None)),
            instalacao_portuaria_em_rio=rng.choice(
                ("Sim", " YES ", "s", "Não", "0", None)
            ),
            porto_atracacao=port,
            tipo_autoridade_portuaria=rng.choice(("Público", "Privado", None)),
            tipo_navegacao_atracacao=rng.choice(("Interior", "Longo Curso", None)),
            nacionalidade_armador=rng.choice(("1", "1,0", "2", "0", "x", None)),
        )
        n_reports = 60 if call_id == HOT_CALL + 1 else rng.choice((0, 1, 1, 1, 2, 3))
        for _ in range(n_reports if year != YEARS[0] and port != "Sem Tempos" else 0):
            add_row(
                "tempos_atracacao",
                id_atracacao=call_id,
                **{name: random_number() for name in DURATIONS},
            )

    edge_case_call_ids = (
        None,
        5,
        (year - 1) * 1000 + 3,
        (year - 2) * 1000 + 4,
        (year + 1) * 1000 + 3,
    )
    item_call_ids = [
        *rng.choices(call_ids[:-3], k=110),
        *edge_case_call_ids,
        *[HOT_CALL] * (170 if year == 2020 else 0),
    ]
    item_ids = [
        restated_item_id,
        -year,
        *range(year * 10_000, year * 10_000 + len(item_call_ids) - 2),
    ]
    for item_id, call_id in zip(item_ids, item_call_ids):
        columns = YEARLY_TABLES["carga"]
        add_row(
            "carga",
            id_carga=item_id,
            id_atracacao=call_id,
            **{name: random_code() for name in columns[2:5]},
            **{
                name: rng.choice(("0", "1", "1", "1,0", " 1", "2", "x", None))
                for name in columns[5:10]
            },
            teu=random_number(),
            qt_carga=random_number() if item_id % 50 else "1e300",
            vl_peso_carga_bruta=random_number() if item_id % 40 else "1e17",
            **{
                name: rng.choice((*EDGE_CASE_TEXTS[:-1], None, None, "comum", "comum"))
                for name in columns[13:]
            },
        )
    for item_id in [
        *rng.choices([*item_ids, 9, (year - 1) * 10_000], k=120),
        *[item_ids[5]] * 60,
    ]:
        add_row(
            "carga_conteinerizada",
            id_carga=item_id,
            cd_mercadoria_conteinerizada=random_code(),
            vl_peso_carga_conteinerizada=random_number(),
        )
    for table in MOVEMENT_TABLES:
        for item_id in rng.choices([*item_ids, 9, (year - 1) * 10_000], k=60):
            add_row(table, id_carga=item_id, valor_movimentado=random_number())


def as_arrow(name: str, rows: list[dict]) -> pa.Table:
    vocab_schema = pa.schema(
        {"token_text": pa.string(), "token_vector": pa.list_(pa.float32())}
    )
    return pa.Table.from_pylist(
        rows, to_arrow_schema(raw_schema(name)) if name in RAW_TABLES else vocab_schema
    )


def write_parquet(tables: Rows, output_dir: Path) -> None:
    for name, rows in tables.items():
        pq.write_table(as_arrow(name, rows), output_dir / f"{name}.parquet")


def write_text(
    path: Path,
    header: list[str],
    rows: list,
    line_terminator: str = "\n",
    encoding: str = "utf-8",
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, delimiter=";", lineterminator=line_terminator).writerows(
            [header, *rows]
        )


def write_deliveries(tables: Rows, output_dir: Path) -> None:
    """Write the raw tables as delimited text files, reversing the column order for odd years."""
    for name, columns in CODE_LISTS.items():
        write_text(
            output_dir / "categories" / f"{name}.txt",
            columns,
            [row.values() for row in tables[name]],
        )
    for name, columns in YEARLY_TABLES.items():
        for year in YEARS:
            header = columns[::-1] if year % 2 else columns
            rows = [
                [row[column] for column in header]
                for row in tables[name]
                if row[YEAR] == year
            ]
            write_text(output_dir / str(year) / f"{year}{name}.txt", header, rows)
