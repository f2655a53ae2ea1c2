"""Readers over real files written by the test.

File contents below are made up for the test.
"""

import os

from larder.plans.files import file_inventory
from larder.sources.files import folder_inventory, landing_lines_from_folder, sql_query
from larder.sources.landing import scan_sales
from larder.sources.tables import read_table


def _write_landing(spark, base, folder):
    lines = read_table(spark, base, "landing_lines").orderBy("file_name", "line_number").collect()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append(r["line"])
    for name, body in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")
    return files


def test_folder_lines_equal_the_lines_table(spark, tiny, scratch):
    _write_landing(spark, tiny, scratch)
    got = landing_lines_from_folder(spark, scratch).select("file_name", "line_number", "line")
    want = read_table(spark, tiny, "landing_lines").select("file_name", "line_number", "line")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    a = scan_sales(landing_lines_from_folder(spark, scratch)).drop("modified_at")
    b = scan_sales(read_table(spark, tiny, "landing_lines"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_folder_inventory_matches_table_inventory(spark, tiny, scratch):
    _write_landing(spark, tiny, scratch)
    got = {r["file_name"]: (r["extension"], r["size_bytes"], r["data_rows"])
           for r in folder_inventory(spark, scratch).collect()}
    want = {r["file_name"]: (r["extension"], r["size_bytes"], r["data_rows"])
            for r in file_inventory(spark, tiny).collect()}
    assert got == want


def test_sql_query_binds_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    got = sql_query(spark, "SELECT v FROM t WHERE k > :lo", {"t": df}, {"lo": 1}).collect()
    assert [r["v"] for r in got] == ["b"]
