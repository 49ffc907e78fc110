"""Jobs that keep the first row in file order agree with DuckDB's file row numbers."""

import os

import duckdb
import pytest

from compare import assert_same_rows, canon, spark_rows
from loomkit.plans import matches
from loomkit.plans.base import Job


def first_rows(path: str, keys: list[str], columns: list[str]):
    con = duckdb.connect()
    part = ", ".join(keys)
    cols = ", ".join(columns)
    sql = (
        f"SELECT {cols} FROM read_parquet('{path}', file_row_number = true) "
        f"QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY file_row_number) = 1"
    )
    return [tuple(canon(v) for v in r) for r in con.sql(sql).fetchall()]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_match_details_keep_first_row(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job = Job(spark, data_dir, "file_order_test")
    rows = matches.player_match_rows(job)
    want = first_rows(os.path.join(data_dir, "match_details.parquet"), ["match_id", "player_gamertag"], rows.columns)
    assert_same_rows(spark_rows(rows), want, "match_details")
