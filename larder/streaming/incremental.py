"""Incremental extraction by a stored high-water mark.

Each run reads the rows with ``mark < ts <= cutoff`` (no lower bound on the
first run), writes them as batch ``k`` and only then stores the new mark: the
greatest ``ts`` read. The mark is a literal in the filter, so Parquet row
groups outside the range are skipped. A batch folder is overwritten, never
appended, so a run repeated after a failure neither loses nor repeats rows.

Marks live in a small table of their own (one file per advance; the newest
run wins), so the path being read is never the path being written.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass
from typing import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import ntz_literal


LOG_SCHEMA = "source STRING, batch_no INT, rows BIGINT, seconds DOUBLE, rows_per_second DOUBLE"


@dataclass
class Mark:
    """A stored high-water mark: the greatest time read and the run that read it."""
    source: str
    value: dt.datetime | None
    run_no: int


class MarkStore:
    """High-water marks per source, kept as Parquet under ``root``."""

    SCHEMA = "source_name STRING, last_extracted_at TIMESTAMP_NTZ, run_no INT, metadata STRING"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        # An empty entry (rewritten idempotently) keeps the store readable before the first mark.
        spark.createDataFrame([], self.SCHEMA).write.mode("overwrite").parquet(f"{self.root}/entry=none")

    def get(self, source: str) -> Mark:
        """The stored mark of ``source``; none yet means a full read."""
        try:
            marks = self.spark.read.schema(self.SCHEMA).parquet(self.root)
        except AnalysisException:
            return Mark(source, None, 0)
        row = (marks.where(F.col("source_name") == source)
               .orderBy(F.col("run_no").desc(), F.col("last_extracted_at").desc()).limit(1).collect())
        return Mark(source, row[0]["last_extracted_at"], row[0]["run_no"]) if row else Mark(source, None, 0)

    def advance(self, source: str, value: dt.datetime, run_no: int, metadata: str = "") -> None:
        """Store a new mark (a new file; earlier marks stay as history)."""
        row = [(source, value, run_no, metadata)]
        (self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.root}/entry={source}-{run_no:08d}-{uuid.uuid4().hex[:8]}"))


def extract_increment(rows: DataFrame, ts: str, store: MarkStore, source: str, out_root: str, cutoff,
                      batch_no: int, transform: Callable[[DataFrame], DataFrame] | None = None,
                      rejects: Callable[[DataFrame], DataFrame] | None = None) -> dict:
    """Run one incremental extraction: read, write batch ``batch_no``, then advance the mark.

    ``transform`` shapes the rows before they are written; ``rejects`` selects
    rows of the same batch to write to a quarantine folder. Returns the batch's
    log entry: rows read, seconds and rows per second.
    """
    mark = store.get(source)
    cond = F.col(ts) <= ntz_literal(cutoff)
    if mark.value is not None:
        cond = cond & (F.col(ts) > ntz_literal(mark.value))
    batch = rows.where(cond)
    obs = Observation(f"extract_{source}_{batch_no}")
    batch = batch.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(ts).alias("max_ts"))
    out = transform(batch) if transform else batch
    started = time.time()
    out.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/batch_no={batch_no}")
    if rejects is not None:
        rejects(rows.where(cond)).write.mode("overwrite").parquet(
            f"{out_root.rstrip('/')}_quarantine/batch_no={batch_no}")
    seconds = time.time() - started
    try:
        stats = obs.get
    except Py4JJavaError:
        # The observation stays unfilled when adaptive execution prunes an empty
        # batch; count the same filtered range instead.
        stats = rows.where(cond).agg(F.count(F.lit(1)).alias("rows"), F.max(ts).alias("max_ts")).first().asDict()
    n = stats.get("rows", 0)
    if n:
        store.advance(source, stats["max_ts"], batch_no)
    return {"source": source, "batch_no": batch_no, "rows": n, "seconds": seconds,
            "rows_per_second": n / seconds if seconds > 0 else None}


def run_increments(spark: SparkSession, make_rows: Callable[[], DataFrame], ts: str, source: str, root: str,
                   cutoffs, transform: Callable[[DataFrame], DataFrame] | None = None,
                   rejects: Callable[[DataFrame], DataFrame] | None = None) -> list[dict]:
    """Run one extraction per cutoff (runs 1..n), as a scheduler would over time.

    The mark names the last batch that was written in full. A repeated call on the
    same ``root`` skips the batches up to it, so extracted rows are never overwritten;
    the log has the batches that this call ran.
    """
    store = MarkStore(spark, f"{root}/marks")
    finished = store.get(source).run_no
    log = []
    for k, cutoff in enumerate(cutoffs, start=1):
        if k <= finished:
            continue
        entry = extract_increment(make_rows(), ts, store, source, f"{root}/extract", cutoff, k, transform, rejects)
        (spark.createDataFrame([entry], LOG_SCHEMA).write.mode("overwrite")
         .parquet(f"{root}/log/source={source}/batch_no={k}"))
        log.append(entry)
    return log
