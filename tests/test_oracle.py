"""Reports compared with their plain-SQL statements run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from courtside.operators import audits
from courtside.plans import reports


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_game_type_census_matches_sql(spark, data_root, size):
    src = os.path.join(data_root, size)
    if not os.path.isdir(src):
        pytest.skip(f"no {size} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW scoreboard_feed AS SELECT * FROM read_parquet('{src}/scoreboard_feed.parquet')")
    expect = sorted(tuple(r) for r in con.execute(audits.GAME_TYPE_CENSUS_SQL).fetchall())
    got = sorted(tuple(r) for r in reports.game_type_census(spark, src).collect())
    assert got == expect
