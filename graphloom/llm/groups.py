"""Run a function over groups of rows, many groups in one Arrow stream."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for work that needs much memory a row."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def sorted_groups(df: DataFrame, key: str, work: Callable[[pa.Table], pa.Table | None], schema: str, rows: int = 1) -> DataFrame:
    """Apply ``work`` to the rows of each ``key`` (a long) and return its rows together.

    Rows are dealt out and sorted by the key, and each task then cuts its stream
    where the key changes. This costs far less per group than a grouped-map
    call, which counts when most groups have two rows. A group must fit in
    memory. With ``rows``, ``work`` gets several whole groups at once, as many as
    make that number of rows.
    """

    def run(batches):
        held: list[pa.RecordBatch] = []
        last, n = None, 0

        def finish():
            group = pa.Table.from_batches(held)
            held.clear()
            out = work(group)
            return out.combine_chunks().to_batches() if out is not None and out.num_rows else []

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if held and keys[low] != last and n >= rows:
                    yield from finish()
                    n = 0
                held.append(batch.slice(low, high - low))
                last, n = keys[low], n + high - low
        if held:
            yield from finish()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
