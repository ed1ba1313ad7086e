"""Delimited text, read and written."""

import pytest

from cartwheel.sources.csv import read_csv, write_csv


@pytest.mark.parametrize("sep", [",", "\t"])
def test_written_rows_are_read_again(spark, tmp_path, sep):
    rows = [(1, 'a "quoted", word', 2.5), (2, None, None), (3, "tab\there", -1.0), (4, "é ; |", 1e-9)]
    df = spark.createDataFrame(rows, "id int, name string, value double")
    write_csv(df.repartition(3), f"{tmp_path}/out", sep)
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/out", df.schema, sep).collect())) == rows


def test_tab_separated_file(spark, tmp_path):
    (tmp_path / "list.csv").write_text("ID\tIncome\tEducation\n5\t58138\tPhD, extern\n6\t\tBasic\n")
    found = read_csv(spark, str(tmp_path / "list.csv"), spark.createDataFrame([], "id int, income double, education string").schema, "\t")
    assert sorted(map(tuple, found.collect())) == [(5, 58138.0, "PhD, extern"), (6, None, "Basic")]
