"""The sample tables, for Spark and for DuckDB."""

import os

import duckdb

TABLES = ("raw_events", "tiles", "chokepoints", "cities", "manufacturers", "place_types",
          "devices", "requests", "scenarios", "registry", "topic_records", "catalog_files")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df):
    """Rows of a Spark DataFrame as a sorted list of tuples."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
