"""Exact deduplication of texts with Structured Streaming state on disk.

Documents land in a content table in the shared work folder. A stream reads the
table and keeps one state entry per text digest, without expiry: the smallest
document id, the locator of that row in the content table, and the number of
rows. The state lives in RocksDB and is combined map-side, so a text that makes
up a third of the corpus sends one row per input partition. Rows that hit an
existing digest are then compared with the retained row byte by byte; texts that
only share a digest are separated again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import scratch_dir, stored

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    "spark.sql.streaming.stateStore.maintenanceInterval": "5s",  # how soon executors close the stores of an ended run
}


def normalized_text(text: Column) -> Column:
    """NULL as empty text; every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def sha256_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def digest_state(content: DataFrame, path: str, root: str) -> DataFrame:
    """Run the stream over the content table at ``path`` to its end and return the state:
    ``digest``, ``first`` (struct: id, row) and ``n``."""
    spark = content.sparkSession
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        groups = (
            spark.readStream.schema(content.schema).parquet(path)
            .groupBy("digest")
            .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"), F.count("*").alias("n"))
        )
        query = (
            groups.writeStream.outputMode("update").trigger(availableNow=True)
            .option("checkpointLocation", f"{root}/state")
            .foreachBatch(lambda batch, k: batch.write.mode("overwrite").parquet(f"{root}/groups/batch={k}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    schema = "digest string, first struct<no_id: boolean, id: " + dict(content.dtypes)["id"] + ", row: bigint>, n bigint, batch bigint"
    changes = spark.read.schema(schema).parquet(f"{root}/groups") if content.take(1) else spark.createDataFrame([], schema)
    return changes.groupBy("digest").agg(F.max_by(F.struct("first", "n"), "batch").alias("s")).select("digest", "s.*")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256_digest) -> DataFrame:
    """One row per document, dropped ones included.

    Returns ``doc`` (struct of the document's own columns, so no name can clash),
    ``digest``, ``keep_id``, ``group_size`` and ``kept``. NULL counts as empty text.
    Of equal texts the row with the smallest id is kept, NULL ids last; of rows that
    repeat an id, exactly one is kept. An empty table gives an empty result.
    ``digest`` is a function of the normalised text; texts are equal only if their
    bytes are, whatever it returns.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "exact-dedup")
    path = f"{root}/content"
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"doc.`{id_col}`").alias("id"),
        digest(normalized_text(F.col(f"doc.`{text_col}`"))).alias("digest"), "doc",
    ).write.parquet(path)
    content = spark.read.parquet(path)
    state = stored(digest_state(content, path, root), "digest-state")

    marked = content.join(state, "digest").select("row", "id", "digest", "doc", F.col("first").alias("keeper"), "n")
    split = regroup_unequal(content, state, text_col)
    keeper = F.coalesce(F.col("own_first"), F.col("keeper"))
    return marked.join(split, "row", "left").select(
        "doc", "digest", keeper["id"].alias("keep_id"), F.coalesce("own_n", "n").alias("group_size"),
        (keeper["row"] == F.col("row")).alias("kept"),
    )


def regroup_unequal(content: DataFrame, state: DataFrame, text_col: str) -> DataFrame:
    """Compare each hit with the retained text; rows of digests under which different
    texts met are grouped anew by their bytes: ``row``, ``own_first``, ``own_n``."""
    hits = state.filter("n > 1").select("digest", F.col("first.row").alias("keeper_row"))
    members = stored(content.join(hits, "digest").select(
        "digest", "row", "id", "keeper_row", normalized_text(F.col(f"doc.`{text_col}`")).alias("text")), "digest-hits")
    retained = members.filter("row = keeper_row").select(F.col("digest").alias("d"), F.col("text").alias("retained"))
    unequal = members.join(retained, F.col("digest") == F.col("d")).filter("text != retained").select("digest").distinct()
    unequal = stored(unequal, "digest-collisions")
    mixed = members.join(unequal, "digest", "left_semi")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("own_first")
    texts = mixed.groupBy("digest", "text").agg(first, F.count("*").alias("own_n"))
    return mixed.join(texts, ["digest", "text"]).select("row", "own_first", "own_n")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies, with their own columns."""
    return find_copies(docs, id_col, text_col).filter("kept").select("doc.*")
