"""Raw readers: positional binding for Parquet and CSV exports."""

from __future__ import annotations

import os
import tempfile

import pytest

from caregrid.sources.raw import bind_columns, read_raw
from caregrid.sources.store import materialize, read_table


def test_csv_columns_bind_by_position(spark, scratch_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir=scratch_dir)
    path = os.path.join(folder, "conditions.csv")
    # Made-up export whose header names differ from the declared ones.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b,c,d,e,f,g\n")
        fh.write("2020-01-02,,p1,e1,SNOMED,123,Flu (disorder)\n")
        fh.write("2020-02-03,2020-03-01,p2,,SNOMED,9000000000,Cold\n")
    df = read_raw(spark, path, "conditions")
    assert df.columns[:3] == ["onset_date", "resolved_date", "patient_id"]
    rows = sorted(df.collect(), key=lambda r: r["patient_id"])
    assert rows[0]["resolved_date"] is None and rows[0]["code"] == 123
    assert rows[1]["encounter_id"] is None and rows[1]["code"] == 9000000000


def test_parquet_binds_by_position_and_rejects_short_exports(spark):
    df = spark.createDataFrame([("2020-01-02", "x")], "first string, second string")
    with pytest.raises(ValueError):
        bind_columns(df, "conditions")
    wide = spark.createDataFrame(
        [("2020-01-02", None, "p", "e", "SNOMED", "12", "Flu (disorder)", "extra")],
        ", ".join(f"c{i} string" for i in range(8)),
    )
    bound = bind_columns(wide, "conditions")
    assert bound.columns == ["onset_date", "resolved_date", "patient_id", "encounter_id", "code_system",
                             "code", "description", "c7"]
    row = bound.first()
    assert str(row["onset_date"]) == "2020-01-02" and row["code"] == 12


def test_materialize_to_store_and_in_memory(spark, scratch_dir):
    root = tempfile.mkdtemp(prefix="run-", dir=scratch_dir)
    df = spark.range(5)
    kept = materialize(df, root, "numbers")
    assert sorted(r[0] for r in read_table(spark, root, "numbers").collect()) == [0, 1, 2, 3, 4]
    assert kept.count() == 5
    cached = materialize(df)
    assert cached.is_cached
    cached.unpersist()


def test_frequency_table_over_two_columns(spark):
    from caregrid.operators.profiling import frequency_table

    # Made-up allergy classes and severities.
    df = spark.createDataFrame(
        [("food", "Mild"), ("food", "Mild"), ("food", None), ("drug", "Severe"), (None, "Mild"), ("drug", "Severe"),
         ("drug", "Mild")],
        "agent_class string, severity string",
    )
    out = [tuple(r) for r in frequency_table(df, ["agent_class", "severity"]).collect()]
    assert out == [("drug", "Severe", 2), ("food", "Mild", 2), ("drug", "Mild", 1)]
    only_food = frequency_table(df, ["severity"], where="agent_class = 'food'").collect()
    assert [tuple(r) for r in only_food] == [("Mild", 2)]


def test_lookup_records_by_list_and_by_frame(spark):
    from caregrid.operators.profiling import lookup_records

    # Made-up visit rows.
    df = spark.createDataFrame([("p1", 1), ("p2", 2), ("p1", 3), (None, 4)], "patient_id string, code int")
    by_list = sorted(r["code"] for r in lookup_records(df, "patient_id", ["p1"]).collect())
    keys = spark.createDataFrame([("p2",), ("p1",), ("p1",)], "id string")
    by_frame = sorted(r["code"] for r in lookup_records(df, "patient_id", keys, cols=["code"]).collect())
    assert by_list == [1, 3] and by_frame == [1, 2, 3]


def test_ranked_view_numbers_the_cut(spark):
    from caregrid.operators.profiling import ranked_view

    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 5), ("d", 1)], "concept string, score int")
    top = [(r["concept"], r["rank"]) for r in ranked_view(df, "score", 3, key="concept").collect()]
    assert top == [("b", 1), ("a", 2), ("c", 3)]
    low = [(r["concept"], r["rank"]) for r in ranked_view(df, "score", 2, descending=False, key="concept").collect()]
    assert low == [("d", 1), ("a", 2)]


def test_csv_exports_load_like_parquet(spark, data_root, scratch_dir):
    from caregrid.plans import jobs

    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir=scratch_dir)
    for table, clean in jobs.CLEANERS.items():
        raw = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
        kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        raw.write.options(header=True, escape='"', **kept).csv(os.path.join(folder, f"{table}.csv"))
        expected, got = clean(spark, source, None), clean(spark, folder, None)
        assert got.dtypes == expected.dtypes
        assert got.count() == expected.count()
        assert not got.exceptAll(expected).take(3), table


def test_short_csv_export_is_an_error(spark, scratch_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir=scratch_dir), "conditions.csv")
    spark.createDataFrame([("a", "b")], "x string, y string").write.option("header", True).csv(path)
    with pytest.raises(ValueError, match="2 columns"):
        read_raw(spark, path, "conditions")
