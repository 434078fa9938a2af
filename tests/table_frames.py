"""Frames from Spark and DuckDB in one form, and where the tables are."""

import os

import duckdb
import pandas as pd

TABLES = ("position_reports", "report_lines", "job_args")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(pdf):
    """Frames from Spark and DuckDB in one form: nullable 64-bit integers
    (integral columns with nulls can arrive as floats), naive UTC
    timestamps, nullable booleans; rows sorted."""
    pdf = pdf.copy()
    for c in pdf.columns:
        dtype = str(pdf[c].dtype)
        if dtype.startswith("datetime64"):
            if getattr(pdf[c].dt, "tz", None) is not None:
                pdf[c] = pdf[c].dt.tz_convert("UTC").dt.tz_localize(None)
            pdf[c] = pdf[c].astype("datetime64[us]")
        elif dtype.lower().startswith(("int", "uint")):
            pdf[c] = pdf[c].astype("Int64")
        elif dtype.lower().startswith("float") and pdf[c].isna().any():
            pdf[c] = pdf[c].astype("Int64")
        elif dtype in ("bool", "boolean"):
            pdf[c] = pdf[c].astype("boolean")
    return pdf.sort_values(list(pdf.columns), na_position="first").reset_index(drop=True)


def rows_of(df):
    """Collect a Spark DataFrame as a sorted pandas frame."""
    return normalise(df.toPandas())


def _same(a, b) -> bool:
    if pd.isna(a) or pd.isna(b):
        return bool(pd.isna(a) and pd.isna(b))
    return a == b


def assert_same_rows(spark_df, duck_pdf):
    got = rows_of(spark_df)
    want = normalise(duck_pdf)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    for c in got.columns:
        g = got[c].tolist()
        w = want[c].tolist()
        bad = [i for i, (a, b) in enumerate(zip(g, w)) if not _same(a, b)]
        assert not bad, f"column {c}: first mismatch at row {bad[0]}: {got.iloc[bad[0]].to_dict()} vs {want.iloc[bad[0]].to_dict()}"
