"""Words, and Arrow batches of texts, as every text operator here reads them.

A word is a run of characters other than the six ASCII white-space characters;
``bytes.split()`` cuts UTF-8 text at exactly those.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from siteledger.session import workspace_dir

WORD = r"[^\x20\x09-\x0D]+"

#: Rows that an operator handles together in a Python worker, so that its
#: temporary arrays stay small however large the Arrow batches are.
BATCH_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_results(rows: DataFrame, kept: list[str], **new: Column) -> DataFrame:
    """The ``kept`` columns and new ones; a kept one named like a new one gives way."""
    names = {name.lower() for name in new}
    return rows.select(*(F.col(f"`{c}`") for c in kept if c.lower() not in names),
                       *(value.alias(name) for name, value in new.items()))


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null reads as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def map_texts(rows: DataFrame, function: Callable[[list[bytes]], dict[str, object]],
              schema: str, text: str = "text", batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Replace the text column by what ``function`` returns for each text.

    ``function`` gets the UTF-8 texts of up to ``batch_rows`` rows and returns one
    array for each field of ``schema``.  All other columns of ``rows`` are passed on,
    except those that share a name with a new field.
    """
    fields = to_arrow_schema(T.StructType.fromDDL(schema))
    new = {name.lower() for name in fields.names}
    kept = [c for c in rows.columns if c != text and c.lower() not in new]
    source = rows.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias("__text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, batch_rows):
                batch = whole.slice(start, batch_rows)
                found = function(raw_texts(batch.column(len(kept))))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *(pa.array(found[f.name], f.type) for f in fields)],
                    names=[*kept, *fields.names])

    return source.mapInArrow(run, f"{kinds}, {schema}" if kept else schema)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back, which cuts their lineage."""
    path = workspace_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
