"""Findings about tables, with expected values worked out by hand."""

from larder.plans import overview


def test_column_grades(spark, tmp_path):
    rows = [(1, "a@b.io", 30), (1, None, 130), (2, "a@b.io", None), (3, "x", 5)]
    spark.createDataFrame(rows, "customer_id bigint, email string, age int").write.parquet(f"{tmp_path}/customer_extracts.parquet")
    found = {(r.metric, r.item): (r.value, r.grade) for r in overview.column_quality_grades(spark, str(tmp_path)).collect()}
    assert found == {
        ("completeness", "customer_id"): (1.0, "GOOD"), ("completeness", "email"): (0.75, "BAD"), ("completeness", "age"): (0.75, "BAD"),
        ("uniqueness", "customer_id"): (0.75, None), ("uniqueness", "email"): (0.75, None),
        ("validity", "valid_email"): (0.5, "BAD"), ("validity", "valid_age"): (0.5, "BAD")}


def test_schema_findings(spark, tmp_path):
    spark.createDataFrame([], "id int, day string").write.parquet(f"{tmp_path}/visits.parquet")
    found = overview.schema_findings(spark, str(tmp_path), {"visits": {"id": "INT", "day": "DATE", "place": "STRING"}})
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("visits", "day", "wrong_type", "warning", "DATE", "STRING"), ("visits", "place", "missing_column", "error", "STRING", None),
        ("visits", None, "empty_table", "warning", None, None)]
