"""User-supplied steps in a pipeline.

A step is a function from DataFrame to DataFrame, applied with
``DataFrame.transform`` so it joins the lazy plan. A step that needs plain
Python on batches of rows (for example a client library) runs through
``mapInPandas``, which keeps the work on the executors in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Step = Callable[[DataFrame], DataFrame]


def run_steps(df: DataFrame, steps: list[Step]) -> DataFrame:
    """Apply ``steps`` in order."""
    for step in steps:
        df = df.transform(step)
    return df


def pandas_step(fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> Step:
    """A step applying ``fn`` to each Arrow batch of rows on the executors."""
    def apply(df: DataFrame) -> DataFrame:
        def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in it:
                yield fn(pdf)
        return df.mapInPandas(batches, schema)
    return apply
