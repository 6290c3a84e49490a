"""File and database round trips."""

import math

import pytest
from pyspark.sql.types import StructType

from sluice.plans.copy_jobs import copy_dedup
from sluice.sources.files import read_csv, read_json_records, write_csv
PEOPLE = "id bigint, name string, note string, salary double"
# Awkward text made up for the test: padding, tabs, quotes, commas, a line break, empty vs null.
ROWS = [
    (1, " padded ", 'say "hi", ok', 10.5),
    (2, "\ttab", "line\nbreak", None),
    (3, "", None, float("nan")),
    (1, " padded ", 'say "hi", ok', 10.5),
    (None, None, "", 0.0),
]


def _norm(rows):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(ROWS, PEOPLE)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", PEOPLE)
    assert _norm(back.collect()) == _norm(ROWS)


def test_copy_dedup_with_inferred_types(spark, scratch):
    df = spark.createDataFrame(ROWS, PEOPLE)
    write_csv(df, f"{scratch}/src")
    spark.range(1).write.parquet(f"{scratch}/dst")  # an earlier copy to be replaced
    first = copy_dedup(spark, f"{scratch}/src", f"{scratch}/dst").collect()
    assert len(first) == 4
    second = copy_dedup(spark, f"{scratch}/src", f"{scratch}/dst").collect()
    assert _norm(second) == _norm(first)


def test_json_records(spark, scratch):
    path = f"{scratch}/staff.json"
    with open(path, "w") as fh:
        fh.write('{"employees": [{"name": "A", "age": 30, "department": "Engineering"},'
                 '{"name": "B", "age": 40, "department": "Sales"}, {"name": "C", "age": 50, "department": "HR"}]}')
    recs = read_json_records(spark, path, "employees")
    assert recs.count() == 3 and recs.where("department = 'Engineering'").count() == 1


def test_json_filter_and_text_lines(spark, scratch):
    from sluice.plans.copy_jobs import filter_json, upper_text_lines

    # Films and lines made up for the test.
    with open(f"{scratch}/films.json", "w") as fh:
        fh.write('{"movies": [{"title": "A", "year": 1999, "genre": "x"}, {"title": "B", "year": 2005, "genre": "y"},'
                 '{"title": "C", "year": 2010, "genre": "x"}, {"title": "D", "year": 1980, "genre": "z"}]}')
    kept = filter_json(spark, f"{scratch}/films.json", "movies", "year >= 2000", f"{scratch}/out")
    assert sorted(r.title for r in kept.collect()) == ["B", "C"]
    assert spark.read.json(f"{scratch}/out").count() == 2
    with open(f"{scratch}/lines.txt", "w") as fh:
        fh.write("  hello world \n\tstraße\n")
    out = upper_text_lines(spark, f"{scratch}/lines.txt", f"{scratch}/upper")
    assert sorted(r.value for r in out.collect()) == ["HELLO WORLD", "STRASSE"]


class Repeated:
    """A frame whose rows are written twice but counted once."""

    def __init__(self, df):
        self.df = df

    def withColumn(self, name, value):
        twice = self.df.union(self.df).withColumn(name, value)
        twice.count = self.df.count
        return twice
