"""Approximate distinct counts and medians stay within their stated bounds."""

from pyspark.sql import functions as F

from larder.plans import quality, reports
from larder.sources.tables import read_table


def test_approx_daily_visitors_within_five_percent(spark, sf001):
    got = reports.approx_daily_unique_visitors(spark, sf001)
    ev = read_table(spark, sf001, "site_events")
    exact = ev.groupBy(F.to_date("event_timestamp").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
    j = got.join(exact, ["day", "event_type"], "full_outer").collect()
    assert all(r["events"] == r["n"] for r in j)
    assert all((r["u"] == 0 and r["approx_visitors"] == 0) or abs(r["approx_visitors"] - r["u"]) <= 0.05 * r["u"]
               for r in j)


def test_approx_profile_bounds(spark, sf001):
    ev = read_table(spark, sf001, "site_events")
    got = {r["column_name"]: r for r in quality.approx_data_profile(spark, sf001).collect()}
    assert "metadata" not in got
    for c in [c for c in ev.columns if c != "metadata"]:
        exact = ev.agg(F.count(c).alias("nn"), F.count_distinct(c).alias("d")).first()
        r = got[c]
        assert r["non_null"] == exact["nn"] and r["missing"] == ev.count() - exact["nn"]
        assert abs(r["approx_distinct"] - exact["d"]) <= 0.05 * exact["d"]
    vals = sorted(x[0] for x in ev.where("view_duration_seconds IS NOT NULL").select("view_duration_seconds").collect())
    med = int(got["view_duration_seconds"]["approx_median"])
    lo = sum(v < med for v in vals)
    hi = sum(v <= med for v in vals)
    mid = len(vals) / 2
    assert lo - 0.01 * len(vals) <= mid <= hi + 0.01 * len(vals)
    assert got["event_id"]["approx_median"] is None
