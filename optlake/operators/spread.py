"""Dealing rows over as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000


def deal(rows: DataFrame, *keys: str | Column, counted: tuple[DataFrame, ...] = ()) -> DataFrame:
    """``rows`` dealt by ``keys``, about ROWS_PER_TASK to a task.

    Sorting or grouping by these keys and more then needs no other shuffle, and the memory of a task
    doesn't grow with the table. The rows are counted first, which for a Parquet table reads no
    columns. ``counted`` names tables to count instead, where ``rows`` takes long to make.
    """
    number = sum(table.count() for table in counted or (rows,))
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-number // ROWS_PER_TASK)), *keys)
