import math


def rows(df, cols=None):
    """Rows of a Spark DataFrame as sorted tuples (floats rounded for comparison)."""
    cols = cols or df.columns
    return sorted(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    return v


def duck_rows(con, sql, cols):
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return sorted(tuple(_norm(v) for v in r) for r in res)


def duck(base, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con
