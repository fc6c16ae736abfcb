"""Tests for file I/O, metadata parsing and feature vector preparation."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    centers_frame,
    points_frame,
    collect_sorted_tuples,
    read_latest_output,
)
from understory.operators import categoricals, features
from understory.operators.records import TsvRecords
from understory.session import create_case_sensitive_session
from understory.sources import attributes, models
from understory.sources.attributes import Attribute
from understory.sources.folders import read_table, write_table
from understory.sources.text_points import infer_width, read_points


def vectors(df):
    return [vector for (vector,) in collect_sorted_tuples(df.select("features"))]


def test_reads_points_from_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"1\t2.5\t-3e2\r\n")
    (tmp_path / "b.txt").write_text("4\t 5 \t6\t\t")
    assert infer_width(spark, str(tmp_path)) == 3
    assert vectors(read_points(spark, str(tmp_path), 3)) == [[1, 2.5, -300], [4, 5, 6]]
    assert vectors(read_points(spark, f"{tmp_path}/*.tsv", 3)) == [[1, 2.5, -300]]
    assert vectors(read_points(spark, f"{tmp_path}/b.txt", 3)) == [[4, 5, 6]]


# Synthetic examples of malformed lines.
@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("", "blank"),
        ("1,2", "wrong_width"),
        ("1\t\\N", "bad_number"),
        ("NaN\t1", "bad_number"),
    ],
)
def test_malformed_line_is_quarantined_or_fails_strict_read(
    spark, tmp_path, line, problem
):
    path = tmp_path / "points.tsv"
    quarantine = f"{tmp_path}/quarantine"
    path.write_text(f"1\t2\n{line}\n")
    assert vectors(read_points(spark, str(path), 2, quarantine=quarantine)) == [[1, 2]]
    assert collect_sorted_tuples(
        read_table(spark, quarantine).select("line", "problem")
    ) == [(line, problem)]
    with pytest.raises(Exception, match=problem):
        read_points(spark, str(path), 2).count()


def test_metadata_uses_last_valid_line_per_attribute(spark, tmp_path):
    (tmp_path / "meta.csv").write_text(
        "age,1,0\ncity,1,1\n\nage, 0, 0\ncity,yes,0\nn,1,0,extra\n"
    )
    lines = attributes.read_metadata_lines(spark, f"{tmp_path}/meta.csv")
    assert attributes.collect_flagged_attributes(lines) == [
        ("city", 1, True),
        ("n", 5, False),
    ]
    assert collect_sorted_tuples(attributes.get_malformed_lines(lines)) == [
        (2, ""),
        (4, "city,yes,0"),
    ]


def test_encodes_numeric_and_one_hot_features_in_attribute_order(spark, tmp_path):
    lines = ["new york\t30", "delhi\t31", "\\N\t32", "tokyo\tabout 40"]
    df = spark.createDataFrame(enumerate(lines), "key long, line string")
    records = TsvRecords(
        df, "key", [Attribute("city", 0, True), Attribute("age", 1, False)]
    )
    encoded = records.vectors(str(tmp_path))
    assert collect_sorted_tuples(encoded.points) == [
        (0, [0, 1, 0, 30]),
        (1, [1, 0, 0, 31]),
        (2, [0, 0, 0, 32]),
    ]
    levels = [
        level for *_, level in collect_sorted_tuples(encoded.layout.dimensions(spark))
    ]
    assert levels == ["delhi", "new york", "tokyo", ""]
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path)).select("key", "problem")
    ) == [(3, "age")]


def one_hot_encode_cities(spark, cities):
    df = spark.createDataFrame(zip(cities), "city string")
    categorical_cols = {"city": F.col("city")}
    levels = categoricals.collect_levels(
        categoricals.count_levels(df, categorical_cols)
    )
    return categoricals.with_indicator_columns(df, categorical_cols, levels)


def test_indicator_columns_are_named_after_their_values(spark):
    df = one_hot_encode_cities(spark, ["new york", "london", None])
    assert df.columns == ["city", "city_london", "city_new_york"]
    assert collect_sorted_tuples(df.drop("city")) == [(0, 0), (0, 1), (1, 0)]


@pytest.mark.parametrize("other", ["new_york", "New York"])
def test_rejects_indicator_column_name_collisions(spark, other):
    with pytest.raises(categoricals.ColumnNameCollisionError, match="city_new_york"):
        one_hot_encode_cities(spark, ["new york", other])


def test_case_sensitive_session_rejects_only_exact_name_collisions(spark):
    case_sensitive_spark = create_case_sensitive_session(spark)
    assert one_hot_encode_cities(case_sensitive_spark, ["F", "f"]).columns == [
        "city",
        "city_F",
        "city_f",
    ]
    with pytest.raises(categoricals.ColumnNameCollisionError, match="city_a_b"):
        one_hot_encode_cities(case_sensitive_spark, ["a b", "a_b"])


def test_flattened_table_has_one_column_per_case_sensitive_value(
    run_job, data, tmp_path
):
    rows = run_job("flatten_categoricals", str(tmp_path))
    wide_rows = {
        row["o_orderkey"]: row
        for row in read_latest_output(tmp_path / "flattened").to_pylist()
    }
    assert {"o_orderstatus_F", "o_orderstatus_f"} < {row["column_name"] for row in rows}
    assert all(
        wide_rows[row["o_orderkey"]][row["column_name"]] == row["indicator"]
        for row in rows
    )
    assert not len(read_latest_output(tmp_path / "clashes"))
    with pytest.raises(ValueError, match="max_levels"):
        run_job("flatten_categoricals", str(tmp_path), 3)


def test_flagged_attributes_are_stored_as_named_columns(run_job, tmp_path):
    rows = run_job("select_flagged_attributes", str(tmp_path))
    wide_rows = {
        row["profile_id"]: row
        for row in read_latest_output(tmp_path / "attributes").to_pylist()
    }
    for row in rows:
        profile = wide_rows[row["profile_id"]]
        name = row["attribute"]
        assert (
            profile[name if name in profile else f"{name}_{row['position']}"]
            == row["raw_value"]
        )


def test_integer_buckets_round_half_up_and_reject_negatives_and_nan(spark):
    points = points_frame(
        spark, [[-0.0, 0.49999999999999994, 0.5, 2.5, 3e9, np.inf], -0.1, np.nan]
    )
    assert collect_sorted_tuples(
        features.with_integer_buckets(points).select("id", "buckets", "rejected")
    ) == [
        (0, [0, 0, 1, 3, 2**31 - 1, 2**31 - 1], False),
        (1, None, True),
        (2, None, True),
    ]
    with pytest.raises(Exception, match="no_bucket"):
        features.with_integer_buckets(points, strict=True).count()


def test_strict_vector_assembly_fails_on_null(spark):
    df = spark.createDataFrame([(1, "2.5"), (None, "3")], "a int, b string")
    assert vectors(features.assemble_vectors(df.dropna(), ["b", "a"])) == [[2.5, 1]]
    with pytest.raises(Exception, match="not_finite"):
        features.assemble_vectors(df, ["b", "a"]).count()


def test_export_sorts_by_cluster_and_overwrites_previous_export(spark, tmp_path):
    for name in ("old", "new"):
        centers = centers_frame(spark, range(50)).withColumn("model_name", F.lit(name))
        models.export_models(centers, str(tmp_path), "tsv")
    text = "".join(
        part.read_text() for part in sorted(tmp_path.glob("*/model_name=new/part-*"))
    )
    assert text.splitlines() == [f"{cluster}\t{cluster}.0" for cluster in range(50)]
    loaded = models.import_models(spark, str(tmp_path), "tsv")
    assert collect_sorted_tuples(loaded) == [
        ("new", cluster, [cluster]) for cluster in range(50)
    ]


def test_rerun_overwrites_output_and_failed_write_preserves_it(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    for size in (3, 2):
        write_table(spark.range(size), str(tmp_path))
    with pytest.raises(Exception, match="midway"):
        write_table(
            spark.range(5).where("raise_error('midway') IS NULL"), str(tmp_path)
        )
    assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == [(0,), (1,)]
    assert (tmp_path / "notes.txt").exists()


def test_external_readers_see_no_duplicates_after_rerun(spark, tmp_path):
    for size in (5, 3, 2):
        write_table(spark.range(size), str(tmp_path))
    assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == [0, 1]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2
