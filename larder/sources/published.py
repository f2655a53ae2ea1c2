"""Tables that are published together: readers see all of one run's tables or none.

Each run writes its tables to folders of their own and then one small manifest that names them. The
manifest's number is the next free one, and it appears by a rename, so a run that stops midway leaves
readers with the tables of the run before, and of two runs at once only one can succeed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.warehouse import upsert


class PublishedTables:
    """The tables below ``root``; each may be divided by a column, such as the day, and replaced in parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def last_number(self) -> int:
        """Number of the newest manifest, 0 if nothing was published yet."""
        found = self.files.globStatus(self.path(f"{self.root}/manifests/*.json")) or []
        return max((int(f.getPath().getName().removesuffix(".json")) for f in found), default=0)

    def manifest(self) -> dict:
        """For each table: its column types, the column that divides it, and the folder of each of its parts."""
        number = self.last_number()
        if not number:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/manifests/{number}.json", wholetext=True).first()[0])

    def publish(self, tables: Mapping[str, DataFrame], divided_by: str | None = None, replaced: list[str] | None = None,
                check: Callable[[dict[str, DataFrame]], None] | None = None) -> None:
        """Write the tables, then make them current together. Other tables stay as they are.

        Of tables with the column ``divided_by``, only the parts named in ``replaced`` (its values as text)
        are replaced, also by nothing; they must hold no rows of other parts. ``check`` gets the written
        tables, and nothing is published if it raises an error.
        """
        number, current, written = self.last_number(), self.manifest(), {}
        for name, df in tables.items():
            folder = f"{name}/{uuid.uuid4().hex[:12]}"
            column = divided_by if divided_by in df.columns else None
            # Rows of a part lie together, so that readers of it skip the rest, and many small parts share a file.
            rows = df.repartitionByRange(column, F.rand(1)).sortWithinPartitions(column) if column else df
            rows.write.option("compression", "zstd").parquet(f"{self.root}/{folder}")
            written[name] = self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")
            parts = dict(current.get(name, {}).get("parts", {})) if column else {}
            parts.update({part: folder for part in (replaced if column else ["all"])})
            current[name] = {"schema": df.schema.json(), "divided_by": column, "parts": parts}
        if check:
            check(written)
        self.commit(number + 1, current)

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str], part: str) -> None:
        """Replace rows by key with those of ``batch`` and insert new keys; a repeated batch changes nothing.

        The column ``part`` divides the table and must follow from the keys, such as a range of ids. Only
        parts that the batch touches are read and written anew.
        """
        touched = [str(r[0]) for r in batch.select(part).distinct().collect()]
        merged = batch
        if name in self.manifest():
            current = self.read(name)
            within = F.col(part).isin([F.lit(p).cast(current.schema[part].dataType) for p in touched])
            merged = upsert(current.where(within), batch, keys)
        self.publish({name: merged}, part, touched)

    def commit(self, number: int, manifest: dict) -> None:
        draft, target = self.path(f"{self.root}/manifests/draft-{uuid.uuid4().hex}"), self.path(f"{self.root}/manifests/{number}.json")
        out = self.files.create(draft, False)
        out.write(json.dumps(manifest).encode())
        out.close()
        if self.files.exists(target) or not self.files.rename(draft, target):
            raise RuntimeError(f"another run has published number {number} below {self.root}")

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        entry = self.manifest()[name]
        schema, column = StructType.fromJson(json.loads(entry["schema"])), entry["divided_by"]
        rows = self.spark.createDataFrame([], schema)
        for folder in sorted(set(entry["parts"].values())):
            found = self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
            if column:
                own = [part for part, place in entry["parts"].items() if place == folder]
                found = found.where(F.col(column).isin([F.lit(part).cast(schema[column].dataType) for part in own]))
            rows = rows.unionByName(found)
        return rows
