"""Writers: CSV and JSON exports, and reading a written output back to check it.

Writes go through Spark's output committer: task files land in a temporary
folder and the job commit publishes them, so readers never see half a result.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that make a write/read round trip exact: quotes doubled, no
# trimming, NULL (empty, unquoted) distinct from empty text (quoted), line
# breaks inside quoted fields, timestamps with microseconds.
CSV_ROUNDTRIP_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 CSV files with a header."""
    df.write.mode(mode).options(**CSV_ROUNDTRIP_OPTIONS).csv(path)


# On reading, an unquoted empty field is the parser's NULL; naming that NULL by a
# control character keeps a quoted empty field as empty text instead of NULL.
_READ_NULL_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with a declared schema."""
    return (spark.read.schema(schema).options(**CSV_ROUNDTRIP_OPTIONS)
            .option("nullValue", _READ_NULL_MARK).option("emptyValue", "")
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def write_json_lines(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """JSON Lines output; an existing target is kept (save mode ``ignore``) unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "ignore").json(path)


def reconcile(spark: SparkSession, path: str, fmt: str, expected_rows: int | None = None,
              key: Sequence[str] | None = None, columns: Sequence[str] | None = None) -> dict:
    """Read a written output back and check it: non-empty, expected row count,
    expected columns and a unique key. Returns the findings; raises on failure."""
    back = spark.read.format(fmt).load(path)
    aggs = [F.count(F.lit(1)).alias("rows")]
    if key:
        aggs.append(F.count_distinct(*[F.col(k) for k in key]).alias("keys"))
    r = back.agg(*aggs).first().asDict()
    problems = []
    if r["rows"] == 0:
        problems.append("output is empty")
    if expected_rows is not None and r["rows"] != expected_rows:
        problems.append(f"{r['rows']} rows written, {expected_rows} expected")
    if key and r["keys"] != r["rows"]:
        problems.append(f"key {list(key)} is not unique")
    if columns:
        missing = [c for c in columns if c not in back.columns]
        if missing:
            problems.append(f"missing columns {missing}")
    if problems:
        raise ValueError("; ".join(problems))
    return r
