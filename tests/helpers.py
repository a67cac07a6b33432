import json

import pyarrow.parquet as pq


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def as_naive(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo is not None else t


def parsed(text):
    return None if text is None else json.loads(text)
