"""What a query's physical plan does with a table."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame


def shuffles_above_scans(df: DataFrame, table: str) -> list:
    """For each scan of ``table``'s file in the plan of ``df``, how many shuffles its rows go through."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    path, found = [], []
    for line in text.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [(d, node) for d, node in path if d < depth] + [(depth, line.strip(" :+-"))]
        if "FileScan" in line and f"/{table}.parquet" in line:
            found.append(sum(node.startswith("Exchange hashpartitioning") for _, node in path))
    return found
