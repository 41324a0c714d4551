"""Run reference SQL over the stored corpus tables."""

from __future__ import annotations

import duckdb


def corpus_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return sorted(con.execute(sql).fetchall(), key=str)
