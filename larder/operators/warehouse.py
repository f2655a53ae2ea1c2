"""Warehouse loading: slowly changing dimensions (type 2), as-of lookups,
calendar dimensions, upserts and RFM scoring.

Versioned dimensions are built set-based: instead of applying daily batches
one after another, every key's daily rows are compared with the previous day's
row in one window partitioned by the key (at most one row per key and day, so
a partition is bounded by the number of days, whatever the key's share of the
raw rows). The batch-at-a-time merges (``apply_daily_batch``,
``apply_timestamp_batch``) give the same result and serve incremental loads.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.dedupe import earliest_per_key, latest_per_key
from larder.operators.ordered import last_known

OPEN_END = dt.date(9999, 12, 31)


def surrogate_key(*parts) -> Column:
    """A stable surrogate key: md5 of the natural key parts joined by '|'."""
    return F.md5(F.concat_ws("|", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string")
                                    for p in parts]))


def _norm_struct(tracked: Sequence[str], empty_equals_null: bool) -> Column:
    if empty_equals_null:
        return F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in tracked])
    return F.struct(*[F.col(c) for c in tracked])


def daily_rows(rows: DataFrame, key: str, ts: str, tie: Sequence[str], day: str = "_day") -> DataFrame:
    """One row per key and day: the latest of that day (ties by ``tie``, NULL least)."""
    return latest_per_key(rows.withColumn(day, F.to_date(ts)), [key, day], [ts, *tie])


def daily_dimension(rows: DataFrame, key: str, tracked: Sequence[str], ts: str, tie: Sequence[str],
                    key_name: str = "customer_key") -> DataFrame:
    """Daily-versioned dimension with closed date ranges, built from all batches.

    Batches are the days of ``ts``; a batch holds the latest row per key. A key's
    first row opens a version; a change of a tracked attribute (NULL equals '')
    closes the current version the day before and opens one from the batch day
    to 9999-12-31. Untracked changes and absent keys change nothing.
    """
    d = daily_rows(rows, key, ts, tie)
    w = Window.partitionBy(key).orderBy("_day")
    norm = _norm_struct(tracked, True)
    starts = d.withColumn("_prev", F.lag(norm).over(w)).where(F.col("_prev").isNull() | (F.col("_prev") != norm))
    out = starts.withColumn("_next", F.lead("_day").over(w))
    return out.select(
        surrogate_key(key, "_day").alias(key_name), key, *tracked, F.col("_day").alias("effective_date"),
        F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)).alias("expiration_date"),
        F.col("_next").isNull().alias("is_current"))


def timestamp_dimension(rows: DataFrame, key: str, tracked: Sequence[str], ts: str, tie: Sequence[str]) -> DataFrame:
    """Timestamp-versioned dimension with half-open ranges, built from all daily batches.

    A tracked change (NULL equals only NULL) closes the current version at the new
    row's time and opens one from it; the open version has valid_to NULL.
    """
    d = daily_rows(rows, key, ts, tie)
    w = Window.partitionBy(key).orderBy("_day")
    raw = _norm_struct(tracked, False)
    starts = d.withColumn("_prev", F.lag(raw).over(w)).where(F.col("_prev").isNull() | (F.col("_prev") != raw))
    out = starts.withColumn("_next", F.lead(ts).over(w))
    return out.select(key, *tracked, F.col(ts).alias("valid_from"), F.col("_next").alias("valid_to"),
                      F.col("_next").isNull().alias("is_current"))


def apply_daily_batch(dim: DataFrame, batch: DataFrame, effective_date: dt.date, key: str,
                      tracked: Sequence[str], key_name: str = "customer_key") -> tuple[DataFrame, DataFrame]:
    """Merge one day's batch (one row per key) into a daily-versioned dimension.

    Returns the new dimension and a table of ``action, keys`` (inserted, updated,
    unchanged). A rerun of the same batch changes nothing; a version opened on the
    batch day itself is replaced rather than closed. Raises when the batch is
    older than a current version.
    """
    eff = F.lit(effective_date)
    latest_start = dim.where("is_current").agg(F.max("effective_date").alias("m")).first()["m"]
    if latest_start is not None and effective_date < latest_start:
        raise ValueError(f"batch of {effective_date} is older than the current version of {latest_start}")
    cur = dim.where("is_current")
    hist = dim.where(~F.col("is_current"))
    b = batch.select(key, *[F.col(c).alias(f"_b_{c}") for c in tracked]).withColumn("_in_b", F.lit(True))
    j = cur.join(b, key, "full_outer").fillna(False, ["_in_b"])
    norm_cur = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in tracked])
    norm_new = F.struct(*[F.coalesce(F.col(f"_b_{c}").cast("string"), F.lit("")) for c in tracked])
    action = (F.when(F.col("effective_date").isNull(), "inserted")
              .when(~F.col("_in_b"), "absent")
              .when(norm_cur == norm_new, "unchanged").otherwise("updated"))
    j = j.withColumn("_action", action)
    keep = j.where(F.col("_action").isin("absent", "unchanged")).select(*dim.columns)
    closed = (j.where((F.col("_action") == "updated") & (F.col("effective_date") < eff))
              .withColumn("expiration_date", F.date_sub(eff, 1)).withColumn("is_current", F.lit(False))
              .select(*dim.columns))
    opened = j.where(F.col("_action").isin("inserted", "updated")).select(
        surrogate_key(F.col(key), eff).alias(key_name), key, *[F.col(f"_b_{c}").alias(c) for c in tracked],
        eff.alias("effective_date"), F.lit(OPEN_END).alias("expiration_date"), F.lit(True).alias("is_current"))
    new_dim = hist.unionByName(keep).unionByName(closed).unionByName(opened.select(*dim.columns))
    stats = j.where(F.col("_action") != "absent").groupBy(F.col("_action").alias("action")).agg(
        F.count(F.lit(1)).alias("keys"))
    return new_dim, stats


def apply_timestamp_batch(dim: DataFrame, batch: DataFrame, key: str, tracked: Sequence[str],
                          ts: str) -> tuple[DataFrame, DataFrame]:
    """Merge one batch (one row per key, with its change time ``ts``) into a
    timestamp-versioned dimension (half-open ranges, open end NULL).

    NULL-safe comparison; batch rows not newer than the current version are
    ignored, so replaying a batch changes nothing.
    """
    cur = dim.where("is_current")
    hist = dim.where(~F.col("is_current"))
    b = batch.select(key, F.col(ts).alias("_b_ts"), *[F.col(c).alias(f"_b_{c}") for c in tracked])
    j = cur.join(b, key, "full_outer")
    same = F.struct(*[F.col(c) for c in tracked]) == F.struct(*[F.col(f"_b_{c}") for c in tracked])
    action = (F.when(F.col("valid_from").isNull(), "inserted")
              .when(F.col("_b_ts").isNull(), "absent")
              .when(F.col("_b_ts") <= F.col("valid_from"), "unchanged")
              .when(same, "unchanged").otherwise("updated"))
    j = j.withColumn("_action", action)
    keep = j.where(F.col("_action").isin("absent", "unchanged")).select(*dim.columns)
    closed = (j.where(F.col("_action") == "updated").withColumn("valid_to", F.col("_b_ts"))
              .withColumn("is_current", F.lit(False)).select(*dim.columns))
    opened = j.where(F.col("_action").isin("inserted", "updated")).select(
        key, *[F.col(f"_b_{c}").alias(c) for c in tracked], F.col("_b_ts").alias("valid_from"),
        F.lit(None).cast(dim.schema["valid_to"].dataType).alias("valid_to"), F.lit(True).alias("is_current"))
    new_dim = hist.unionByName(keep).unionByName(closed).unionByName(opened.select(*dim.columns))
    stats = j.where(F.col("_action") != "absent").groupBy(F.col("_action").alias("action")).agg(
        F.count(F.lit(1)).alias("keys"))
    return new_dim, stats


def asof_lookup(facts: DataFrame, dim: DataFrame, key: str, at: Column, start: str, end: str,
                closed_end: bool = True, how: str = "left") -> DataFrame:
    """Attach to each fact the version of its key valid at ``at``.

    ``closed_end`` for inclusive ranges (daily dimensions), else half-open with
    an open end NULL (timestamp dimensions). The versions of a key must not overlap.

    Facts and versions are sorted together by key and time, and each version is carried
    forward to the facts after it. The order is cut into ranges anywhere, also within a
    key, so a key with very many facts and versions is split over tasks. Facts with a NULL
    key or time have no version.
    """
    names = [c for c in dim.columns if c != key]
    versions = dim.select(dim[key].alias("_key"), dim[start].alias("_at"), F.lit(0).alias("_kind"), F.lit(0).cast("bigint").alias("_tie"),
                          F.struct(*[dim[c] for c in dim.columns]).alias("_version"))
    sortable = [facts[c] for c, kind in facts.dtypes if not kind.startswith(("map", "variant", "struct", "array"))]
    rows = facts.select(facts[key].alias("_key"), at.alias("_at"), F.lit(1).alias("_kind"), F.xxhash64(*sortable).alias("_tie"),
                        F.struct(*[facts[c] for c in facts.columns]).alias("_fact"))
    carried = last_known(versions.unionByName(rows, allowMissingColumns=True), "_version", ["_key", "_at", "_kind", "_tie"])
    last = F.col(f"_version.{end}")
    valid = (F.col(f"_version.{key}") == F.col("_key")) & F.col("_at").isNotNull()
    valid = valid & ((F.col("_at") <= last) if closed_end else (last.isNull() | (F.col("_at") < last)))
    found = carried.where("_kind = 1").withColumn("_valid", F.coalesce(valid, F.lit(False)))
    if how == "inner":
        found = found.where("_valid")
    return found.select("_fact.*", *[F.when(F.col("_valid"), F.col(f"_version.{c}")).alias(c) for c in names])


def version_overlaps(dim: DataFrame, key: str, start: str = "effective_date", end: str = "expiration_date") -> DataFrame:
    """Per key, the number of version pairs whose closed date ranges share a day.

    A sweep over start and end events per key (no pairing of rows): each
    version overlaps the earlier-starting versions that have not ended before it.
    """
    starts = dim.select(key, F.col(start).alias("_at"), F.lit(1).alias("_kind"))
    ends = dim.select(key, F.date_add(end, 1).alias("_at"), F.lit(0).alias("_kind"))
    ev = starts.unionByName(ends)
    w = Window.partitionBy(key).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_started_before", F.coalesce(F.sum("_kind").over(w), F.lit(0))) \
        .withColumn("_ended_before", F.coalesce(F.sum(1 - F.col("_kind")).over(w), F.lit(0)))
    return ev.where(F.col("_kind") == 1).groupBy(key).agg(
        F.sum(F.col("_started_before") - F.col("_ended_before")).cast("bigint").alias("overlaps"))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with keys, names and calendar parts."""
    n = (end - start).days + 1
    d = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    dow = (F.dayofweek("full_date") - 1).cast("int")
    return d.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date")).cast("int")
        .alias("date_key"), "full_date", dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"), F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofyear("full_date").alias("day_of_year"), F.weekofyear("full_date").alias("week_of_year"),
        F.month("full_date").alias("month"), F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"), F.year("full_date").alias("year"),
        dow.isin(0, 6).alias("is_weekend"), F.lit(False).alias("is_holiday"),
        F.year("full_date").alias("fiscal_year"), F.quarter("full_date").alias("fiscal_quarter"))


def time_dimension(spark: SparkSession) -> DataFrame:
    """One row per minute of the day keyed 100*hour + minute, with part of day and business hours."""
    m = spark.range(1440).select((F.col("id") / 60).cast("int").alias("hour"), (F.col("id") % 60).cast("int")
                                 .alias("minute"))
    h = F.col("hour")
    part = (F.when(h.between(6, 11), "Morning").when(h.between(12, 17), "Afternoon")
            .when(h.between(18, 22), "Evening").otherwise("Night"))
    return m.select((h * 100 + F.col("minute")).cast("int").alias("time_key"), "hour", "minute",
                    part.alias("time_of_day"), h.between(9, 18).alias("is_business_hours"))


def missing_keys(dim: DataFrame, dim_key: str, needed: DataFrame, needed_key: str) -> int:
    """How many distinct keys of ``needed`` have no row in ``dim`` (one count to the driver)."""
    n = needed.select(F.col(needed_key).alias("_k")).where("_k IS NOT NULL").distinct()
    return n.join(dim.select(F.col(dim_key).alias("_k")), "_k", "left_anti").count()


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows by key with batch rows and insert new keys (idempotent)."""
    return target.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch.select(*target.columns))


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add only source rows whose key the target lacks; existing rows stay untouched."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


RFM_SEGMENTS = [(13, "Champions"), (10, "Loyal"), (7, "Potential"), (5, "At Risk")]


def rfm_scores(orders: DataFrame, as_of: dt.datetime, customer: str = "customer_id", when: str = "order_date",
               amount: str = "total_amount") -> DataFrame:
    """Recency, frequency and monetary value per customer scored 1-5 against
    interpolated 20/40/60/80th percentile edges, with a segment.

    The edges are exact quantiles from distributed ranks (one-row tables broadcast back).
    """
    per = orders.where(F.col(customer).isNotNull()).groupBy(customer).agg(
        F.datediff(F.lit(as_of.date()), F.to_date(F.max(when))).cast("int").alias("recency"),
        F.count(F.lit(1)).cast("int").alias("frequency"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("monetary"))
    from larder.operators.quantiles import exact_quantiles
    from larder.session import materialize
    per = materialize(per)
    probs = [0.2, 0.4, 0.6, 0.8]
    edges = None
    for name, alias in (("recency", "_re"), ("frequency", "_fe"), ("monetary", "_me")):
        e = exact_quantiles(per, name, probs).select(F.array("q0", "q1", "q2", "q3").alias(alias))
        edges = e if edges is None else edges.crossJoin(e)
    s = per.crossJoin(F.broadcast(edges))

    def below(edges_col: str, v: Column) -> Column:
        return F.size(F.filter(F.col(edges_col), lambda e: e < v.cast("double")))

    s = s.select(customer, "recency", "frequency", "monetary",
                 (5 - below("_re", F.col("recency"))).cast("int").alias("r_score"),
                 (1 + below("_fe", F.col("frequency"))).cast("int").alias("f_score"),
                 (1 + below("_me", F.col("monetary"))).cast("int").alias("m_score"))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    seg = None
    for threshold, name in RFM_SEGMENTS:
        seg = F.when(total >= threshold, name) if seg is None else seg.when(total >= threshold, name)
    return s.select(customer, "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                    F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")).alias("rfm_score"),
                    total.cast("int").alias("rfm_total"), seg.otherwise("Lost").alias("segment"))


__all__ = ["surrogate_key", "daily_dimension", "timestamp_dimension", "apply_daily_batch", "apply_timestamp_batch",
           "asof_lookup", "version_overlaps", "date_dimension", "time_dimension", "missing_keys", "upsert",
           "insert_if_absent", "rfm_scores", "earliest_per_key", "latest_per_key", "daily_rows"]
