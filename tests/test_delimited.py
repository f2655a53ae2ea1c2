"""Delimited files by column name, also when they are read in many small parts."""

import random
import warnings

import pytest

from larder.sources.delimited import read_delimited, scan_delimited


def write(folder, name, text):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_values_are_found_by_name_below_notes(spark, scratch):
    write(scratch, "a.csv", 'note with a "quote\nanother; note\nb;a;c\n1;"x;y";z\n;"say ""hi""\nthere";\n')
    write(scratch, "b.csv", '1\n2\n﻿a;b\r\n" p ";7\r\nПривет;oops\r\n')
    rows, broken = read_delimited(spark, scratch, {"a": "string", "b": "int"}, ";", 2)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([("x;y", 1), ('say "hi"\nthere', None), (" p ", 7), ("Привет", None)], key=str)
    assert broken.count() == 0
    with pytest.raises(ValueError, match="'c' stands 0 times"):
        read_delimited(spark, scratch, {"c": "string"}, ";", 2)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_delimited(spark, scratch + "/none", {"a": "string"})


def test_broken_records_are_reported_and_spoil_no_others(spark, scratch):
    # Deliberately damaged lines: too few and too many values, a stray quote, one that never ends.
    write(scratch, "a.csv", 'a,b\n1,x\n2\n3,x,y\n4,5" pipe\n5,"cut\n6,ok\n7,"fine"\n8,"never closed\n')
    rows, broken = read_delimited(spark, scratch, {"a": "int", "b": "string"})
    assert {(1, "x"), (4, '5" pipe')} <= set(map(tuple, rows.collect()))
    assert {2, 3, 4} - {r.line_number for r in broken.collect()} == {2}
    assert 9 in {r.line_number for r in broken.collect()}
    with warnings.catch_warnings(record=True) as seen:
        warnings.simplefilter("always")
        scan_delimited(spark, scratch, {"a": "int"})
    assert any("broken records skipped" in str(w.message) for w in seen)


def test_quoted_line_breaks_across_parts_of_a_file(spark, scratch):
    rng = random.Random(5)
    values = ["".join(rng.choices(['a', ' ', '"', ',', '\n', 'é'], k=rng.randint(1, 30))) for _ in range(400)]
    write(scratch, "a.csv", "skip me\nn,v\n" + "".join('%d,"%s"\n' % (i, v.replace('"', '""')) for i, v in enumerate(values)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows, broken = read_delimited(spark, scratch, {"v": "string", "n": "int"}, skip_lines=1)
        assert {r.n: r.v for r in rows.collect()} == dict(enumerate(values))
        assert broken.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
