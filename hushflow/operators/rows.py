"""Selecting rows on conditions that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_if(df: DataFrame, condition: Column, columns=None) -> DataFrame:
    """The rows of ``df`` for which ``condition`` holds, checked where it is written.

    Catalyst pushes an ordinary ``filter`` below the projection that computes
    the columns it tests, substituting their expressions: a condition on
    validation results would then re-run the JSON parse and run it before any
    repartition meant to spread that work.  Emitting each row through a
    generator keeps the check after the projection, evaluated once.  Use
    ``filter`` for conditions on stored columns, which should reach the scan.

    ``columns`` (names or columns) limits what is kept; pass it whenever only
    some columns are needed, since Catalyst cannot prune through the generator.
    """
    kept = list(columns) if columns is not None else df.columns
    return df.select(F.inline(F.when(condition, F.array(F.struct(*kept)))))
