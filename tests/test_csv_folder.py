"""Folders of CSV files with differing headers."""

import gzip
import random
import warnings

import pytest

from larder.sources.csv_folder import scan_csv_folder


def test_columns_are_aligned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('b,a\n1,"x, ""y""\nz"\n,  2 \n', encoding="utf-8")
    (tmp_path / "b.csv").write_text('a,c\n"",ж\n', encoding="utf-8")
    (tmp_path / "empty.csv").write_text("")
    with pytest.warns(UserWarning, match="empty.csv"):
        rows = scan_csv_folder(spark, str(tmp_path)).select("a", "b", "c", "source_file").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [('x, "y"\nz', "1", None, "a.csv"), ("  2 ", None, None, "a.csv"), (None, None, "ж", "b.csv")], key=str)


def test_a_file_that_breaks_midway_fails_the_read(spark, tmp_path):
    # Made up for the test: a compressed file that lacks its second half.
    rng = random.Random(6)
    whole = gzip.compress(("a,b\n" + "".join(f"{i},{rng.random()}\n" for i in range(50_000))).encode())
    (tmp_path / "whole.csv.gz").write_bytes(whole)
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        assert scan_csv_folder(spark, str(tmp_path)).count() == 50_000
    (tmp_path / "cut.csv.gz").write_bytes(whole[:len(whole) // 2])
    with pytest.raises(Exception, match="cut.csv.gz|end of input stream"):
        scan_csv_folder(spark, str(tmp_path)).collect()
