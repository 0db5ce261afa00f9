"""The command-line runner writes a query's full result."""

import pytest

from scoopline import jobs
from scoopline.__main__ import main, query_names


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "monthly_sales" in names and names == query_names()


def test_writes_the_result(spark, sf001, scratch):
    out = f"{scratch}/monthly"
    assert main(["monthly_sales", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.monthly_sales(spark, sf001).count()


def test_cards_take_their_parameters(spark, sf001, scratch, capsys):
    assert main(["week_tickets", sf001, "--period", "2023-W10", "--output", f"{scratch}/card"]) == 0
    assert spark.read.parquet(f"{scratch}/card").first() == jobs.week_tickets(spark, sf001, "2023-W10").first()
    with pytest.raises(SystemExit):
        main(["week_tickets", sf001, "--year", "2023"])
    assert "week_tickets has no year" in capsys.readouterr().err
