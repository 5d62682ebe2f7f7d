"""Each named query equals its reference SQL run by DuckDB on the same tables."""

import os

import pytest

from nftlens.plans import queries as Q
from nftlens.plans.reference_sql import reference_sql
from tests.conftest import duck_rows, norm_rows

SQL = reference_sql()


# Queries whose ordering work is spread by range over many tasks, on rows with
# nulls, repeated rows and repeated keys.
SPREAD = ["round_trip_trades", "token_flip_profit", "trade_lineage_graph", "wallet_daily_ranks"]


@pytest.mark.parametrize("name", [n for n in SPREAD if n in SQL])
def test_spread_form_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    df = getattr(Q, name)(spark, root)
    cols, expected = duck_rows(root, SQL[name])
    assert df.columns == cols
    assert norm_rows(df.collect()) == norm_rows(expected)
