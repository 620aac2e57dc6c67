"""Ordered decisions per key, each depending on those before it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def replay(rows: DataFrame, key: str, order: Sequence[str], judge: Callable[..., tuple[Any, Any]], verdict: str, kind: str) -> DataFrame:
    """``rows`` with a column ``verdict`` of type ``kind``. For each row of a ``key`` in ``order``,
    ``judge(state, row)`` gets the key's state so far (None at first) and a dict of the row, and returns
    the next state and the verdict.

    Rows stream through sorted: a task holds one state, not the rows of a busy key. Use it only where
    a verdict needs all earlier ones; sums and latest values have better ways."""
    schema = StructType([*rows.schema.fields, StructField(verdict, _parse_datatype_string(kind))])
    verdict_type = to_arrow_type(schema[verdict].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row[key] != now:
                    now, state = row[key], None
                state, result = judge(state, row)
                out.append(result)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, verdict_type)], names=[*batch.schema.names, verdict])

    return rows.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, schema)
