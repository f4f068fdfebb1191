"""Resumable traversal: advance a saved state table round by round, saving every round.

The store folder holds one Parquet table per finished round and a small progress log.  A round
is logged only after its table is fully written, so after a stop the job reads the last logged
round and continues with the next one; a round that was being written when the job stopped is
simply written again.  Each round reads the previous round's saved table, so no round ever
replays the plan of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.traversal import STATE_COLUMNS, bfs_merge, bfs_round, label_round, neighbour_arcs, next_round, with_connections
from hopgraph.session import path_exists

PROGRESS_SCHEMA = "round INT, first_round INT, last_round INT"


def _round_path(store: str, round_number: int) -> str:
    return f"{store.rstrip('/')}/rounds/round={round_number}"


def _progress_path(store: str) -> str:
    return f"{store.rstrip('/')}/progress"


def saved_progress(spark, store: str) -> tuple[int, int, int] | None:
    """``(last saved round, first round, last round)`` of the run in ``store``, or None if none."""
    if not path_exists(spark, _progress_path(store)):
        return None
    log = spark.read.schema(PROGRESS_SCHEMA).parquet(_progress_path(store))
    row = log.agg(F.max("round"), F.min("first_round"), F.max("last_round")).first()
    if row[0] is None:
        return None
    return int(row[0]), int(row[1]), int(row[2])


def resume_traversal(state: DataFrame, store: str, rounds: int = 3, stop_after: int | None = None) -> DataFrame:
    """Advance ``state`` ``rounds`` rounds past its greatest distance, saving each round in ``store``.

    The first round is 1 + the greatest non-null distance (1 if there is none).  If ``store``
    already holds saved rounds of this run, the job continues after the last of them instead.
    ``stop_after`` ends the run early after that many new rounds, as a stop would.  Returns the
    state after the last saved round, one row per name.
    """
    spark = state.sparkSession
    progress = saved_progress(spark, store)
    if progress is None:
        first = next_round(state).first()["first_round"]
        last = first + rounds - 1
        done = first - 1
        current = state.select(*STATE_COLUMNS)
    else:
        done, first, last = progress
        current = spark.read.parquet(_round_path(store, done))
    if last < first:
        return bfs_merge(state.select(*STATE_COLUMNS))
    ran, arcs = 0, None
    for i in range(done + 1, last + 1):
        if stop_after is not None and ran >= stop_after:
            break
        # The first round holds the merged neighbour lists; later ones hold only distance and status.
        if i > first and arcs is None:
            arcs = neighbour_arcs(spark.read.parquet(_round_path(store, first)))
        step = bfs_round(current, i) if i == first else label_round(current, arcs, i)
        step.write.mode("overwrite").parquet(_round_path(store, i))
        spark.createDataFrame([(i, first, last)], PROGRESS_SCHEMA).write.mode("append").parquet(_progress_path(store))
        current = spark.read.parquet(_round_path(store, i))
        ran += 1
        done = i
    if arcs is not None:
        arcs.unpersist()
    if done < first:
        return current
    return with_connections(current, spark.read.parquet(_round_path(store, first)))
