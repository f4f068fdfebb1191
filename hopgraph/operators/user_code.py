"""User functions per value, per row, per group and per partition, with declared output schemas.

User code runs in Python workers on Arrow batches: a per-value function receives a whole column
batch as a pandas Series, row and partition functions receive pandas DataFrames, and group folds
receive Arrow tables.
Nothing here sends rows to the Spark driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Python's "." also matches \r, U+0085, U+2028 and U+2029, so the link pattern spells out the
# line terminators that end a link.
PY_LINK_PATTERN = re.compile(r"(?<=\[\[)([^\n\r\u0085\u2028\u2029]*?)(?=\])")


def links_in_text(text: str | None) -> list[str]:
    """Every wiki link in ``text``, left to right; no text gives no links.

    Matches are found as a standard regex find does: after an empty match the next search starts
    one character later, so no second match can begin where an empty one stood.
    """
    if text is None:
        return []
    found = []
    pos = 0
    while pos <= len(text):
        m = PY_LINK_PATTERN.search(text, pos)
        if m is None:
            break
        found.append(m.group(1))
        pos = m.end() if m.end() > m.start() else m.end() + 1
    return found


def scalar_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a one-argument Python function as a vectorised column function of ``return_type``."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: fn(None if v is None or (isinstance(v, float) and pd.isna(v)) else v))

    return apply


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to batches of rows; it may return any number of output rows per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to batches of rows; it must return exactly one output row per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError(f"map_rows function returned {len(out)} rows for {len(batch)}")
            yield out

    return df.mapInPandas(run, schema)


def map_partitions(
    df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str | StructType
) -> DataFrame:
    """Apply ``fn`` to each partition's iterator of row batches (it also runs on empty partitions)."""
    return df.mapInPandas(fn, schema)


def grouped_fold(
    df: DataFrame, key: str, fold: Callable[[pa.Table], pa.Table], schema: str | StructType
) -> DataFrame:
    """Fold all rows sharing ``key`` into one row with user code, over the whole table.

    ``fold`` receives an Arrow table of the output schema, possibly holding several keys, and
    returns one row per key; it must also accept its own output rows.  It is applied first
    within each batch (a map-side combine, no shuffle) and then over those partial rows, sorted by
    key, so a hot key reaches its final fold as one partial row per batch instead of all its
    input rows, and rare keys are folded many at a time.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fold(pa.Table.from_batches([batch])).to_batches()

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if open_key is not None:
                rows = pa.concat_tables([open_key, rows])
            # The last key may go on in the next batch, so its rows wait.
            codes = rows.column(key).combine_chunks().dictionary_encode("encode").indices
            begin = pc.index(codes, codes[-1]).as_py()
            if begin:
                yield from fold(rows.slice(0, begin)).to_batches()
            open_key = rows.slice(begin)
        if open_key is not None:
            yield from fold(open_key).to_batches()

    return df.mapInArrow(partial, schema).repartition(key).sortWithinPartitions(key).mapInArrow(final, schema)


def fold_state_rows(rows: pa.Table) -> pa.Table:
    """Traversal-state fold: lists concatenated, least distance, greatest status, per name."""
    names = rows.column("name").combine_chunks().dictionary_encode("encode")
    codes = names.indices
    lists = rows.column("connections").combine_chunks().take(pc.array_sort_indices(codes))
    lengths = np.bincount(codes, pc.fill_null(pc.list_value_length(rows.column("connections")), 0), len(names.dictionary))
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype("int32")
    least = pa.table({"code": codes, "distance": rows.column("distance"), "status": rows.column("status")})
    least = least.group_by("code").aggregate([("distance", "min"), ("status", "max")]).sort_by("code")
    return pa.table(
        {
            "name": names.dictionary,
            "connections": pa.ListArray.from_arrays(pa.array(ends), lists.flatten()),
            "distance": least.column("distance_min"),
            "status": least.column("status_max"),
        }
    )


def both_directions_batch(rows: pd.DataFrame) -> pd.DataFrame:
    """Each edge row as itself and reversed, nulls kept."""
    forward = rows[["name", "friend"]]
    backward = pd.DataFrame({"name": rows["friend"], "friend": rows["name"]})
    return pd.concat([forward, backward], ignore_index=True)


def edge_as_pair(rows: pd.DataFrame) -> pd.DataFrame:
    """Each edge row as the pair ``(id, id2) = (friend, name)``."""
    return pd.DataFrame({"id": rows["friend"], "id2": rows["name"]})


def rows_per_load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Row counts per ``load_id`` seen in one partition."""
    counts: dict = {}
    for batch in batches:
        for load_id, n in batch["load_id"].value_counts(dropna=False).items():
            counts[load_id] = counts.get(load_id, 0) + int(n)
    if counts:
        yield pd.DataFrame({"load_id": list(counts.keys()), "edges": list(counts.values())})
