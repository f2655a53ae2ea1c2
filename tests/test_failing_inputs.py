"""Jobs on sources that are broken or lack columns."""

import datetime as dt

from larder.plans import extracts, quality


def test_a_source_that_breaks_while_read_is_reported(spark, tmp_path):
    good = spark.range(3)
    good.write.parquet(f"{tmp_path}/bad")
    part = next((tmp_path / "bad").glob("part-*.parquet"))
    (tmp_path / "bad" / f".{part.name}.crc").unlink()
    part.write_bytes(part.read_bytes()[:20])  # cut short for this test
    frames = {"good": lambda: good, "bad": lambda: spark.read.schema("id bigint").parquet(f"{tmp_path}/bad")}
    merged, errors = extracts.merge_sources(spark, frames, None, f"{tmp_path}/merged")
    outcomes = {r.source: (r.records, r.status) for r in extracts.source_outcomes(spark, merged, errors, ["good", "bad"]).collect()}
    assert outcomes == {"good": (3, "success"), "bad": (0, "error"), "total": (3, "success")}


def test_sources_are_aligned_by_name_and_tagged(spark, tmp_path):
    frames = {"a": lambda: spark.createDataFrame([(1, "x")], "id int, name string"), "b": lambda: spark.createDataFrame([(2.5, True)], "id double, new boolean"),
              "none": lambda: spark.createDataFrame([], "id int")}
    at = dt.datetime(2025, 1, 1)
    merged, errors = extracts.merge_sources(spark, frames, at, f"{tmp_path}/merged")
    found = {tuple(r) for r in merged.select("id", "name", "new", "extracted_at", "source").collect()}
    assert found == {(1.0, "x", None, at, "a"), (2.5, None, True, at, "b")} and not errors
    outcomes = {r.source: (r.records, r.status) for r in extracts.source_outcomes(spark, merged, errors, list(frames)).collect()}
    assert outcomes == {"a": (1, "success"), "b": (1, "success"), "none": (0, "no_data"), "total": (2, "success")}


def test_rules_on_absent_columns_fail(spark):
    rows = spark.createDataFrame([(1, "a@b.io", "Ann", 30)], "customer_id bigint, email string, first_name string, age int")
    report = {(r.level, r.rule): r for r in quality.multilevel_report(rows).collect()}
    assert report["domain", "valid_phone"].pass_rate == 0 and report["business", "known_city"].pass_rate == 0
    assert report["domain", "valid_email"].pass_rate == 1 and report["overall", "score"].status == "FAILED"
