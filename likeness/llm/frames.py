"""Small helpers for the operators' tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from likeness.workspace import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_columns(df: DataFrame, columns: str, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Append ``columns`` (a DDL string) made by ``compute`` from whole Arrow batches.

    Columns of ``df`` with the same names are replaced.
    """
    new = StructType.fromDDL(columns)
    df = df.drop(*new.names)
    return df.mapInArrow(compute, StructType(df.schema.fields + new.fields))


def with_arrays(batch: pa.RecordBatch, **arrays: object) -> pa.RecordBatch:
    """``batch`` with further columns; NumPy arrays and lists are converted."""
    made = [x if isinstance(x, pa.Array) else pa.array(x) for x in arrays.values()]
    return pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *arrays])


def on_documents(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that keeps, drops or repeats rows, and return the columns of ``docs``.

    The step sees doc_id, text and source under their names and all other columns
    under neutral ones, so they can't clash with the columns that it adds.
    """
    names = [c if c in ("doc_id", "text", "source") else f"given_{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names).toDF(*docs.columns)
