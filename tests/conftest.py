import os
import sys

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = ["load_batches", "bar_lines", "watermarks", "models", "score_requests", "job_runs"]


def data_dir(name: str) -> str:
    """A folder of delivered tables: a scale (``sf0.001``) or the dirty sample (``odd``)."""
    path = os.path.join(TEST_DATA_DIR, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(TEST_DATA_DIR.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[8]")
        .appName("pricelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
