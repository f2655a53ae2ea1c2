"""Extraction by event time with an overlapping lookback, for events that arrive late.

Each run reads again what lies within the lookback before the mark, the greatest event time taken so far,
and leaves out the events that earlier runs took. A batch is written before the mark moves, and a run that
was cut off writes its batch anew, so no event is lost or taken twice.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from larder.functions.dates import ntz_literal
from larder.operators.dedupe import keep_per_key
from larder.streaming.incremental import MarkStore


def taken_events(spark: SparkSession, root: str, like: DataFrame, runs: int) -> DataFrame:
    """Events of the first ``runs`` batches, with their ``batch_no``."""
    schema = StructType([*like.schema, StructField("batch_no", IntegerType())])
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/extract").parquet(*[f"{root}/extract/batch_no={k}" for k in range(1, runs + 1)])


def run_with_lookback(spark: SparkSession, visible: Callable[[int], DataFrame], runs: Sequence[int], key: str, ts: str, root: str,
                      lookback: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Run the extractions ``runs`` (numbered from 1, ascending); ``visible`` gives the rows that a run can see.

    Rows equal in ``key`` are copies, of which one is taken. Returns all batches so far. Runs that the stored
    mark in ``root`` says are finished are not repeated.
    """
    store = MarkStore(spark, f"{root}/marks")
    for run in runs:
        mark = store.get("events")
        if run <= mark.run_no:
            continue
        rows = visible(run)
        if mark.value is not None:
            recent = F.col(ts) > ntz_literal(mark.value - lookback)
            earlier = taken_events(spark, root, rows, mark.run_no).where(recent).select(key)
            rows = rows.where(recent).join(earlier, key, "left_anti").select(*rows.columns)
        batch = f"{root}/extract/batch_no={run}"
        keep_per_key(rows, [key], [ts]).write.mode("overwrite").parquet(batch)
        newest = spark.read.schema(rows.schema).parquet(batch).agg(F.max(ts)).first()[0]
        times = [t for t in (mark.value, newest) if t is not None]
        if times:
            store.advance("events", max(times), run)
    return taken_events(spark, root, visible(runs[-1]), store.get("events").run_no)


def report_late(events: DataFrame, taken: DataFrame, key: str, path: str) -> int:
    """Write the events that came too late for every run to ``path``, and warn of them."""
    events.join(taken.select(key), key, "left_anti").dropDuplicates([key]).write.parquet(path)
    late = events.sparkSession.read.schema(events.schema).parquet(path).count()
    if late:
        warnings.warn(f"{late} events came too late for every run; they are in {path}", stacklevel=2)
    return late
