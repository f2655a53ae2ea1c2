"""Tables published together stay whole when runs stop midway, meet, or are repeated."""

import datetime as dt

import pytest

from larder.sources.published import PublishedTables
from larder.plans.daily_load import load_days, publish_customer_repair

DAY = dt.date(2024, 5, 1)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_tables_change_together_or_not_at_all(spark, scratch):
    tables = PublishedTables(spark, scratch)
    one, two = spark.createDataFrame([(1,)], "n int"), spark.createDataFrame([(2,)], "n int")
    tables.publish({"a": one, "b": one})

    def stop(written):
        assert rows(written["a"]) == [(2,)]
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        tables.publish({"a": two, "b": two}, check=stop)
    assert rows(tables.read("a")) == rows(tables.read("b")) == [(1,)]
    tables.publish({"b": two})
    assert (rows(tables.read("a")), rows(tables.read("b"))) == ([(1,)], [(2,)])
    with pytest.raises(RuntimeError, match="another run"):
        tables.commit(2, {})


def test_only_the_named_days_are_replaced(spark, scratch):
    tables = PublishedTables(spark, scratch)
    days = lambda *values: spark.createDataFrame([(DAY + dt.timedelta(d), n) for d, n in values], "day date, n int")
    tables.publish({"t": days((0, 1), (1, 2), (2, 3))}, "day", ["2024-05-01", "2024-05-02", "2024-05-03"])
    tables.publish({"t": days((1, 20))}, "day", ["2024-05-02", "2024-05-03"])
    assert rows(tables.read("t")) == [(DAY, 1), (DAY + dt.timedelta(1), 20)]


def test_upsert_writes_only_the_parts_it_touches(spark, scratch):
    tables = PublishedTables(spark, scratch)
    table = lambda *values: spark.createDataFrame([(i, i // 10, v) for i, v in values], "id bigint, part bigint, v string")
    tables.upsert("t", table(*[(i, "old") for i in range(40)]), ["id"], "part")
    first = tables.manifest()["t"]["parts"]
    for _ in range(2):
        tables.upsert("t", table((12, "new"), (45, "added")), ["id"], "part")
        assert {r.id: r.v for r in tables.read("t").collect()} == dict.fromkeys(range(40), "old") | {12: "new", 45: "added"}
    now = tables.manifest()["t"]["parts"]
    assert {part for part, folder in now.items() if first.get(part) != folder} == {"1", "4"}


def test_a_day_run_again_changes_nothing(spark, tiny, scratch):
    report = rows(load_days(spark, tiny, target=scratch))
    tables = PublishedTables(spark, scratch)
    before = {name: sorted(map(str, tables.read(name).collect())) for name in ("orders", "rejected_orders", "feedback")}
    again = rows(load_days(spark, tiny, DAY, DAY, target=scratch))
    assert again == [r for r in report if r[0] == DAY] and again
    assert before == {name: sorted(map(str, tables.read(name).collect())) for name in before}
    assert {r.reason for r in tables.read("rejected_orders").collect()} >= {"unknown_status"}


def test_repair_keeps_original_values_of_quarantined_customers(spark, scratch):
    # Made-up customers, each with another fault.
    people = [(1, "a@b.co", 30), (2, " C@D.Org ", None), (3, "nobody", 50), (4, "e@f.de", 150), (5, "g@h.fr", None)]
    source = f"{scratch}/in"
    spark.createDataFrame([(i, "A", None, e, None, a, None, None, None, None, dt.datetime(2024, 1, 1)) for i, e, a in people],
                          "customer_id bigint, first_name string, last_name string, email string, phone string, age int, gender string, "
                          "city string, country string, registration_date string, last_updated timestamp_ntz").write.parquet(f"{source}/customer_extracts.parquet")
    found = {(r.table_name, r.customer_id): (r.status, r.email, r.age, r.table_rows) for r in publish_customer_repair(spark, source, target=f"{scratch}/out").collect()}
    assert found == {
        ("clean", 1): (None, "a@b.co", 30.0, 3), ("clean", 2): (None, "c@d.org", 50.0, 3), ("clean", 5): (None, "g@h.fr", 50.0, 3),
        ("quarantine", 3): (None, "nobody", 50.0, 2), ("quarantine", 4): (None, "e@f.de", 150.0, 2),
        ("audit", 2): ("fixed", "c@d.org", 50.0, 4), ("audit", 3): ("quarantined", "nobody", 50.0, 4),
        ("audit", 4): ("quarantined", "e@f.de", 150.0, 4), ("audit", 5): ("fixed", "g@h.fr", 50.0, 4)}
    audit = {r.customer_id: (r.errors, r.fixes) for r in PublishedTables(spark, f"{scratch}/out").read("audit").collect()}
    assert audit[2] == ("email_format, age_missing", "email, age") and audit[4] == ("age_out_of_range", None)
