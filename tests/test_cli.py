"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq

from tallyhouse.cli import main
from tests.support import make_line, write_tables


def test_lists_and_runs_named_queries(spark, tmp_path, capsys):
    main(["queries"])
    assert "The headline cards" in capsys.readouterr().out
    main(
        [
            "query",
            "top_countries",
            str(write_tables(tmp_path, invoice_lines=[make_line()])),
        ]
    )
    assert "Norland" in capsys.readouterr().out
