"""Tests for the delimited file, table and photo readers and the output store."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest

from tablewright.operators.columns import lower_case
from tablewright.sources.delimited import read_csv, write_csv
from tablewright.sources.photos import read_photos
from tablewright.sources.schemas import to_ddl
from tablewright.sources.tables import read_non_empty_table, read_table
from tests.support import collect_sorted_rows, settings, write_png, write_tables


@pytest.mark.parametrize("separator", [",", "\t"])
def test_csv_round_trip_is_lossless(spark, table, tmp_path, separator):
    schema = {"id": "bigint", "text": "string", "amount": "double", "at": "timestamp"}
    texts = [
        "",
        None,
        " padded ",
        'a "quote", a\ttab',
        "two\nlines",
        "two\r\nlines",
        "back\\slash",
        "#1",
        "ёж",
    ]
    rows = [
        (n, text, n / 7, datetime(2023, 3, 6, 1, 2, 3, 456789))
        for n, text in enumerate(texts)
    ]
    original_df = table([*rows, (None, None, None, None)], to_ddl(schema))
    write_csv(original_df, str(tmp_path / "files"), separator)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "files"), schema, separator=separator)
    ) == collect_sorted_rows(original_df)


@pytest.mark.parametrize(
    ("cell", "is_split"), [('"a, ""b"""', True), ('"a\n7,b"', False)]
)
def test_csv_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, cell, is_split
):
    (tmp_path / "a.csv").write_text(
        "id,text\n" + "".join(f"{n},plain\n" for n in range(3000)) + f"3000,{cell}\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv(spark, str(tmp_path), {"id": "bigint", "text": "string"})
        assert (df.rdd.getNumPartitions() > 1) == is_split
        assert dict(df.collect()) == dict.fromkeys(range(3000), "plain") | {
            3000: cell[1:-1].replace('""', '"')
        }


def test_csv_headers_are_normalised_and_matched_by_name(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text(
        ',EventDate,Note,ClientId,Rate\n0,2023-01-02,x,5,"0,5"\n1,someday,y,6,NaN\n'
    )
    schema = {"client_id": "bigint", "event_date": "date", "rate": "double"}
    df = read_csv(
        spark, [str(tmp_path / "absent"), str(tmp_path)], schema, decimal_comma=True
    )
    assert collect_sorted_rows(df) == [(5, date(2023, 1, 2), 0.5), (6, None, None)]
    assert "note" in caplog.text


def test_read_csv_raises_on_missing_required_column_or_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Heart rate\n0.5\n")
    schema = {"heart_rate": "double", "id": "bigint"}
    with pytest.raises(ValueError, match="id"):
        read_csv(spark, str(tmp_path), schema, rename=lower_case)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent"), schema)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), schema, rename=lower_case, required=[])
    ) == [(0.5,)]


def test_table_readers_convert_nan_to_null_and_reject_empty_or_missing_tables(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        ladle_log=[{"heat_key": 1, "gas": math.nan, "amounts": [math.nan, 2.0]}],
        wells=[],
    )
    assert collect_sorted_rows(
        read_table(spark, data_dir, "ladle_log").select("gas", "amounts")
    ) == [(None, [None, 2.0])]
    with pytest.raises(ValueError, match="no rows"):
        read_non_empty_table(spark, data_dir, "wells")
    with pytest.raises(FileNotFoundError):
        read_non_empty_table(spark, data_dir, "films")


def test_rerun_replaces_output_only_on_success(spark, store):
    store.write_table("numbers", spark.range(3))
    store.write_table("numbers", spark.range(5))
    with pytest.raises(ZeroDivisionError), store.publish("numbers") as output_dir:
        spark.range(9).write.parquet(output_dir)
        raise ZeroDivisionError
    assert store.read_table("numbers").count() == 5


def test_stored_table_is_reused_only_when_input_is_unchanged(spark, store):
    def collect_doubled(source_df):
        return collect_sorted_rows(
            store.reuse_or_build(
                "doubled", source_df, lambda df: df.selectExpr("2 * id AS twice")
            )
        )

    assert (
        collect_doubled(spark.range(2))
        == collect_doubled(spark.range(2).repartition(2))
        == [(0,), (2,)]
    )
    assert store.path("doubled").endswith("v000001")
    assert collect_doubled(spark.range(3)) == [(0,), (2,), (4,)]
    assert collect_doubled(spark.range(1, 4)) == [(2,), (4,), (6,)]


def test_reports_and_exports(spark, store, table):
    store.report("figures", {"run": 1})
    store.report("figures", table([(2,)], "run int"))
    assert store.read_report("figures") == [{"run": 2}]
    assert collect_sorted_rows(store.report_history("figures")) == [(1,), (2,)]
    records_df = table([(1, None)], "id bigint, note string")
    assert collect_sorted_rows(
        spark.read.text(store.write_json("records", records_df))
    ) == [('{"id":1,"note":null}',)]


def test_photos_are_resized_by_averaging_pixels(spark, tmp_path):
    half_red = np.zeros((4, 6, 3))
    half_red[:, :3, 0] = 255
    write_png(tmp_path / "red things" / "half.png", half_red)
    write_png(tmp_path / "white" / "dot.png", np.full((1, 1, 3), 255))
    (tmp_path / "white" / "notes.txt").write_text("not a photo")
    assert collect_sorted_rows(read_photos(spark, str(tmp_path), side=2)) == [
        ("red things", "half.png", [0, 0, 1, 0, 0, 0] * 2),
        ("white", "dot.png", [1] * 12),
    ]
