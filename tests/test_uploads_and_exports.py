"""Uploaded and exported CSV files, next to results worked out by hand."""

import os

import pytest
from forecastflow.sources.untyped import load_exports, read_texts

SOLUTION = [(1, 100.0), (2, 0.0)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def solution(spark):
    return spark.createDataFrame(SOLUTION, "ID long, weight double")


# Made up for the test: each file breaks one rule, or two to show which one counts.
FILES = {
    1: ("ID,predicted_weight\n1,50\n2,0\n", "OK", 5.0),
    2: ("weight,predicted_weight,ID\n0,50,1\n0,0,2", "OK", 5.0),
    3: ('"ID","predicted_weight","note, long"\r\n"1"," 5e1 ","a ""b"", c"\r\n2,0,\r\n', "OK", 5.0),
    4: ("id,predicted_weight\n1,50\n2,0\n", "MISSING_COLUMN", None),
    5: ("ID,weight\n1,abc\n", "MISSING_COLUMN", None),
    6: ("", "MISSING_COLUMN", None),
    7: ("ID,predicted_weight\nT1,50\nT2,x\n", "NON_NUMERIC", None),
    8: ("ID,predicted_weight\nT1,50\nT1,50\n", "ID_TYPE", None),
    9: ("ID,predicted_weight\n1,50\n1,50\n,7\nNA,8\n", "DUPLICATE_ID", None),
    10: ("ID,predicted_weight\n1,50\n", "MISSING_PREDICTION", None),
    11: ("ID,predicted_weight\n", "MISSING_PREDICTION", None),
    12: ("ID,predicted_weight\n1,-1\n2,0\n", "NEGATIVE_VALUE", None),
    13: ("ID,predicted_weight\n1,inf\n2,0\n99,-1\n", "NON_FINITE", None),
    14: ("predicted_weight,ID,ID\n50,1.0,7\n0,2,7\n", "OK", 5.0),
    15: ("ID,predicted_weight\nID,predicted_weight\n1,50\n2,0\n", "NON_NUMERIC", None),
}


def test_types_come_from_all_values(spark, scratch):
    header = "whole,big,number,flag,text,day,none,mixed"
    lines = ['1,9223372036854775807,1,true,"a, b",2014-01-01,,1', ' +2 ,1,inf,FALSE,"say ""hi""\nand more",2014-01-02,NA,true',
             'NaN,,-1.5e3,,5,,"null",', '-7,9223372036854775808,"",True,"N/A",x,nan,2']
    for name, body in {"some": lines, "turned": lines[::-1], "empty": []}.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("\n".join([header, *body]) + "\n")
    report = load_exports(spark, {name: f"{scratch}/{name}.csv" for name in ("some", "turned", "empty")}, f"{scratch}/tables")
    types = ["bigint", "double", "double", "boolean", "string", "string", "double", "string"]
    missing = [1, 1, 1, 1, 1, 1, 4, 1]
    names = header.split(",")
    expected = [(table, name, kind, 4, n) for table in ("some", "turned") for name, kind, n in zip(names, types, missing)]
    assert rows(report) == sorted(expected + [("empty", name, "double", 0, 0) for name in names], key=repr)
    table = spark.read.parquet(f"{scratch}/tables/some")
    assert [kind for _, kind in table.dtypes] == types
    assert rows(table.select("whole", "number", "flag", "text", "none")) == sorted([
        (1, 1.0, True, "a, b", None), (2, float("inf"), False, 'say "hi"\nand more', None), (None, -1500.0, None, "5", None),
        (-7, None, True, None, None)], key=repr)


def test_large_exports_are_split_unless_records_span_lines(spark, scratch):
    lines = [f'{i},"a ""{i}"", b"' for i in range(2000)]
    for name, body in {"plain": lines, "spanning": [*lines, '7,"x\n8,y"'], "stray": [*lines, 'a","b\nc",d"']}.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write("\n".join(["number,text", *body]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        plain, spanning = (read_texts(spark, f"{scratch}/{name}.csv") for name in ("plain", "spanning"))
        assert plain.rdd.getNumPartitions() > 4
        assert rows(plain) == sorted([(str(i), f'a "{i}", b') for i in range(2000)], key=repr)
        assert rows(spanning) == sorted([*rows(plain), ("7", "x\n8,y")], key=repr)
        assert read_texts(spark, f"{scratch}/stray.csv").rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
