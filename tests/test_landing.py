"""Dropped delimited files: delimiters, quoting, header alignment and rejects.

File contents below are made up for the test.
"""

import datetime as dt

from larder.plans.extracts import landing_records, unknown_type_lines
from larder.sources.landing import file_headers, parse_lines, scan_sales

MOD = dt.datetime(2024, 5, 1, 12, 0)


def lines_frame(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, MOD))
    return spark.createDataFrame(rows, "file_name string, line_number int, line string, modified_at timestamp_ntz")


def test_delimiter_detection_and_ties(spark):
    df = lines_frame(spark, {"a.csv": ["x,y;z"], "b.csv": ["x;y;z|w"], "c.tsv": ["x\ty\tz"],
                             "d.csv": ["x|y|z"], "e.csv": ["single"]})
    got = {r["file_name"]: r["delimiter"] for r in file_headers(df).collect()}
    assert got == {"a.csv": ",", "b.csv": ";", "c.tsv": "\t", "d.csv": "|", "e.csv": ","}


def test_quotes_reordered_columns_and_bad_lines(spark):
    files = {
        "s.csv": [
            "PRICE;transaction_id;Customer_Name;quantity;sale_date;product_name;payment_method;email",
            '10.50;T1;"Doe; Jane";2;2024-01-05;"Lamp ""XL""";card;j@d.example',
            "5;T2;;1;2024-13-01;Mug;;",
            '1;T3;"unterminated;1;2024-01-01;Mug;card;x@y.example',
            "1;T4;too few",
        ],
        "h.csv": ["transaction_id,customer_name"],
        "r.csv": ["transaction_id,price,price,email", "T9,1.00,2.00,a@b.example"],
    }
    rows = {r["transaction_id"]: r for r in scan_sales(lines_frame(spark, files)).collect()}
    assert set(rows) == {"T1", "T2", "T9"}
    t1 = rows["T1"]
    assert t1["customer_name"] == "Doe; Jane" and t1["product_name"] == 'Lamp "XL"'
    assert float(t1["price"]) == 10.5 and t1["quantity"] == 2 and t1["sale_date"] == dt.date(2024, 1, 5)
    t2 = rows["T2"]
    assert t2["customer_name"] is None and t2["payment_method"] is None and t2["sale_date"] is None
    assert float(rows["T9"]["price"]) == 1.0 and rows["T9"]["product_name"] is None
    rejected = scan_sales(lines_frame(spark, files), quarantine=True).collect()
    assert sorted(r["line_number"] for r in rejected) == [4, 5]


def test_parse_lines_reports_wrong_field_counts(spark):
    df = lines_frame(spark, {"x.csv": ["a,b,c", "1,2,3", "1,2", "1,2,3,4", ",,"]})
    ok = {r["line_number"]: r["_ok"] for r in parse_lines(df, fields=["a"]).collect()}
    assert ok == {2: True, 3: False, 4: False, 5: True}


def test_quote_inside_a_plain_field_is_text(spark):
    files = {"q.csv": ["transaction_id,product_name,price", 'T1,Viv"id Helmet,3.00', 'T2,"a ""b"", c",4.00', 'T3,"open,5.00']}
    rows = {r["transaction_id"]: r["product_name"] for r in scan_sales(lines_frame(spark, files)).collect()}
    assert rows == {"T1": 'Viv"id Helmet', "T2": 'a "b", c'}


def test_files_of_unknown_type_are_set_apart(spark):
    lines = spark.createDataFrame(
        [("a.csv", 1, "x,y"), ("a.csv", 2, "1,2"), ("b.json", 1, '{"x": "3"}'), ("c.xml", 1, "<x>4</x>"), ("README", 1, "words"), (None, 1, "lost")],
        "file_name string, line_number int, line string").selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS modified_at")
    assert {r.source_file for r in landing_records(lines).collect()} == {"a.csv", "b.json"}
    assert {(r.source_file, r.line) for r in unknown_type_lines(lines).collect()} == {("c.xml", "<x>4</x>"), ("README", "words"), (None, "lost")}
