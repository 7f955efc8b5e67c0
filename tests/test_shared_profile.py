"""The generic profile of the other tables against a brute-force pandas count."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from relscope import jobs

TABLES = ("documents", "events", "embeddings", "conversations")


def hashable(value):
    if isinstance(value, (list, np.ndarray)):
        return tuple(hashable(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def is_missing(value):
    if isinstance(value, (list, np.ndarray)):
        return False
    return value is None or bool(pd.isna(value))


def brute_force(folder, name):
    frame = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()
    cells = frame.apply(lambda col: col.map(lambda v: None if is_missing(v) else hashable(v)))
    dups = int(cells.duplicated().sum())
    out = {}
    for col in frame.columns:
        values = frame[col]
        missing = int(values.map(is_missing).sum())
        present = [hashable(v) for v in values if not is_missing(v)]
        out[col] = (len(frame), missing, len(set(present)), dups)
    return out


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_shared_table_profile_matches_brute_force(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    got = {}
    for r in jobs.shared_table_profile(spark, folder).collect():
        got.setdefault(r.table_name, {})[r.column_name] = (r.n_rows, r.n_missing, r.n_unique, r.n_duplicates)
    for name in TABLES:
        assert got[name] == brute_force(folder, name), name
