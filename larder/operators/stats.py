"""Row counts of pipeline steps and batch statistics, gathered while the data is written.

``StepLog`` attaches a named ``Observation`` after each step; the counts are
filled in by the single action that runs the plan, so counting costs no extra
pass over the data.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class StepLog:
    """Rows in, out and removed for each named step of one plan."""

    def __init__(self) -> None:
        self._steps: list[tuple[str, Observation]] = []

    def mark(self, df: DataFrame, step: str) -> DataFrame:
        obs = Observation(f"step_{len(self._steps)}_{step}")
        self._steps.append((step, obs))
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def report(self) -> list[dict]:
        """After the plan has run: one dict per step with rows_in, rows_out, removed."""
        out, prev = [], None
        for step, obs in self._steps:
            try:
                n = obs.get.get("rows", 0)
            except Py4JJavaError:
                # Adaptive execution prunes a step whose input turned out empty,
                # and its observation stays unfilled.
                n = 0
            rows_in = n if prev is None else prev
            out.append({"step": step, "rows_in": rows_in, "rows_out": n, "removed": rows_in - n})
            prev = n
        return out

    def as_frame(self, spark: SparkSession) -> DataFrame:
        schema = "step STRING, rows_in BIGINT, rows_out BIGINT, removed BIGINT"
        return spark.createDataFrame([tuple(r.values()) for r in self.report()], schema)


def column_null_stats(df: DataFrame) -> DataFrame:
    """One row per top-level column: name, type, NULL count and the table's row count.

    All counts come from a single aggregate over the table; a struct counts as
    NULL only when the struct itself is NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)]))
    return one.select(stack.alias("s"), "_rows").select("s.*", F.col("_rows").alias("rows"))
