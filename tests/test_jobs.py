import json

import pytest

from quayside.cli import main
from quayside.sources.parquet import read_table
from tests import awkward


@pytest.fixture
def delivered_tables(tmp_path):
    """Write the edge-case tables to `tmp_path`, replacing empty strings with nulls to match text input."""
    normalized_tables = {
        name: [
            {column: None if value == "" else value for column, value in row.items()}
            for row in rows
        ]
        for name, rows in awkward.make_tables().items()
    }
    awkward.write_parquet(normalized_tables, tmp_path)


def test_command_line(spark, raw_dir, tmp_path):
    assert main(["ingest", str(raw_dir), f"{tmp_path}/tables", "--years", "2020"]) == 0
    assert (
        main(
            [
                "query",
                "reports.leading_trade_lanes",
                f"{tmp_path}/tables",
                f"{tmp_path}/lanes",
            ]
        )
        == 0
    )
    assert read_table(spark, f"{tmp_path}/lanes").count() == 20
    assert main(["refresh", str(raw_dir), f"{tmp_path}/fact", "--years", "1999"]) == 1
    assert main(["tune", f"{tmp_path}/nothing", f"{tmp_path}/params"]) == 1
