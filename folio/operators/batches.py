"""Applying a caller's pandas function to a table part by part."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_batches(df: DataFrame, f: Callable[[pd.DataFrame], pd.DataFrame], schema, parts: int | None = None,
                key: str | None = None) -> DataFrame:
    """Apply ``f`` to the parts of ``df`` and concatenate the results.

    With ``key``, a part is all rows of one key value, so they must fit into a task's
    memory. Without it, a part is a slice of rows as Arrow delivers them, and ``parts``
    spreads the rows first. ``f`` must return a frame matching ``schema``.
    """
    if key:
        return df.groupBy(key).applyInPandas(f, schema)
    if parts:
        df = df.repartition(parts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield f(batch)

    return df.mapInPandas(run, schema)
