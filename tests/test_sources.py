"""Tests for file discovery and readers. Malformed files and unusual file names are synthetic."""

import gzip
import os
import time
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from lakesmelt import ConfigError
from lakesmelt.session import session_settings
from lakesmelt.sources.archive import unpack_files
from lakesmelt.sources.config_files import read_config_csv
from lakesmelt.sources.discovery import discover
from lakesmelt.sources.headers import read_first_records
from lakesmelt.sources.listing import list_files, create_source_folders_df
from lakesmelt.sources.readers import read_files
from tests.support import assert_rows_equal, frame, write_files

TODAY = date(2025, 1, 2)
DATE_DIRS = ["2024/12/30", "2024/12/31", "2025/01/02", "2026/01/01"]


def discover_files(lake, **properties):
    return discover(
        lake.spark, lake.landing, {"source_path": "in", **properties}, TODAY
    )


def read(lake, **properties):
    return read_files(
        discover_files(lake, **properties), {"format": "csv", **properties}
    )


@pytest.mark.parametrize(
    ("rule", "folders"),
    [
        ({}, [""]),
        ({"type": "recursive"}, ["", *DATE_DIRS, "2025/1/2", "2025/01/02/old"]),
        ({"type": "date_hierarchy"}, DATE_DIRS[2:]),
        ({"type": "date_hierarchy", "last_n_days": 3}, DATE_DIRS[1:]),
        ({"type": "date_hierarchy", "end_date": "2024-12-31"}, DATE_DIRS[:2]),
        ({"type": "date_hierarchy", "begin_date": "2027-01-01"}, [""]),
        ({"type": "date_hierarchy", "begin_date": "2027-01-01", "fallback": False}, []),
    ],
)
def test_listing_and_scan_select_same_files(lake, landing, rule, folders):
    for folder in ["", *DATE_DIRS, "2025/1/2", "2025/01/02/old", "_temporary"]:
        write_files(
            landing / "in" / folder, dict.fromkeys(["a.csv", "b.CSV", ".c.csv"], "x")
        )
    files = discover_files(lake, extension=".csv", discover=rule)
    expected = [(os.path.join("in", folder, "a.csv"),) for folder in folders]
    assert_rows_equal(files.listing.select("file_path"), expected)
    assert_rows_equal(files.scan("text").select("file_path"), expected)


def test_missing_directory_yields_no_files(lake):
    assert discover_files(lake).count == 0


def test_scan_skips_files_added_after_listing(lake, landing):
    write_files(landing, {"in/a.csv": "x"})
    files = discover_files(lake)
    write_files(landing, {"in/b.csv": "y"})
    os.utime(landing / "in/b.csv", (time.time() + 2,) * 2)
    assert_rows_equal(files.scan("text"), [("x", "in/a.csv")])


def test_reads_paths_with_glob_and_url_characters(lake, landing):
    write_files(landing, {"a [1]+{x}/100% é.csv": "x"})
    assert_rows_equal(
        read(lake, source_path="a [1]+{x}"), [("x", "a [1]+{x}/100% é.csv")]
    )


@pytest.mark.parametrize("last_part", ["a1.csv", "a?.*"])
def test_absolute_path_accepts_file_name_or_glob(lake, tmp_path, last_part):
    write_files(tmp_path, {"else/a1.csv": "x", "else/a12.csv": "y"})
    df = read(lake, source_path=f"{tmp_path}/else/{last_part}")
    assert_rows_equal(df, [("x", f"{tmp_path}/else/a1.csv".lstrip("/"))])


@pytest.mark.parametrize(
    ("mode", "first_name", "values"),
    [
        ("auto", "id", ["1", "2", "3"]),
        ("sometimes", "id", ["1", "2", "3"]),
        ("all_header", "id", ["1", "3"]),
        ("one_header", "id", ["1", "2", "id", "3"]),
        ("no_header", "c0", ["id", "1", "2", "id", "3"]),
    ],
)
def test_header_modes(lake, landing, caplog, mode, first_name, values):
    splits = {
        "in/f_1.csv": "id,v\n1,a",
        "in/f_2.csv": "\n2,b",
        "in/f_11.csv": '"id",v\n3',
    }
    write_files(landing, splits | {"in/f_3.csv": ""})
    df = read(lake, multi_split={"header": mode})
    assert_rows_equal(df.select(first_name), zip(values))
    assert ("Unknown header mode" in caplog.text) == (mode == "sometimes")


def test_all_splits_are_headerless_when_first_has_no_valid_header(lake, landing):
    write_files(landing, {"in/f_1.csv": "a b,c", "in/f_2.csv": "id,v"})
    assert_rows_equal(read(lake).select("c0", "c1"), [("a b", "c"), ("id", "v")])


def test_missing_header_names_fall_back_to_configured_columns(lake, landing):
    write_files(landing, {"in/f_1.csv": "id\n1,a", "in/f_2.csv": "2,b"})
    assert_rows_equal(
        read(lake, columns=["k", "v"]).select("id", "v"), [("1", "a"), ("2", "b")]
    )


def test_one_header_mode_requires_first_split(lake, landing):
    write_files(landing, {"in/f_2.csv": "1", "in/f_11.csv": "2"})
    with pytest.raises(ConfigError, match="one_header"):
        read(lake, multi_split={"header": "one_header"})


def test_multi_partition_read_drops_only_header_row(spark, lake, landing):
    lines = "".join(f"{n},x\n" for n in range(400))
    write_files(landing, {"in/f_1.csv": "id,v\n" + lines, "in/f_2.csv": lines})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows_equal(read(lake).select("id"), [(str(n),) for n in range(400)] * 2)


@pytest.mark.parametrize("multiline", [False, True])
def test_encoding_compression_and_quoting_are_honoured(lake, landing, multiline):
    data = "'nom\\'é'\tn\n'l\\'é\t'\t1\n".encode("latin-1")
    write_files(landing, {"in/a.csv.gz": gzip.compress(data)})
    csv_options = {
        "delimiter": "\\t",
        "quote": "'",
        "escape": "\\",
        "multiLine": multiline,
    }
    df = read(lake, options={"header": True, "encoding": "ISO-8859-1", **csv_options})
    assert df.columns == ["nom'é", "n", "file_path"]
    assert_rows_equal(df, [("l'é\t", "1", "in/a.csv.gz")])


def test_files_with_different_headers_are_unioned_by_name(lake, landing):
    files = {
        "a.csv": "file_path,v\np,1",
        "b.csv": "file_path,v\nq,2",
        "c.csv": "w,V\nx,3",
    }
    write_files(landing / "in", files | {"d.csv": "7,a\n8,b", "e.csv": "9,c"})
    df = read(lake, multi_split=False, options={"header": "true"}).drop("file_path")
    assert df.columns == ["source_file_path", "v", "w", "c0", "c1"]
    assert_rows_equal(
        df,
        [
            ("p", "1", None, None, None),
            ("q", "2", None, None, None),
            (None, "3", "x", None, None),
            (None, None, None, "8", "b"),
        ],
    )


def test_numeric_header_is_accepted_when_shared_by_all_files(lake, landing):
    write_files(
        landing / "in", {"a.csv": "region,2024\nn,1", "b.csv": "region,2024\ns,2"}
    )
    df = read(lake, multi_split=False, options={"header": "true"})
    assert df.columns == ["region", "2024", "file_path"]


@pytest.mark.parametrize("file_format", ["text", "csv"])
def test_flat_load_ignores_partition_style_subdirectory(lake, landing, file_format):
    write_files(landing, {"in/a.txt": "new", "in/dt=1/old.txt": "old"})
    assert_rows_equal(read(lake, format=file_format), [("new", "in/a.txt")])


@pytest.mark.parametrize("named_files", [0, 100])
def test_split_with_leading_comment_keeps_all_records(lake, landing, named_files):
    splits = {"in/f_1.csv": "# part 1\nk,v\n1,2", "in/f_2.csv": "# part 2\n3,4\n5,6"}
    write_files(landing, splits)
    with patch("lakesmelt.sources.delimited.MAX_BROADCAST_ENTRIES", named_files):
        df = read(lake, options={"comment": "#"})
    assert_rows_equal(df.select("k", "v"), [("1", "2"), ("3", "4"), ("5", "6")])


def test_directory_listing_error_is_propagated(lake, landing):
    (landing / "in").symlink_to("in")
    with pytest.raises((OSError, PySparkException), match="symbolic links"):
        list_files(lake.landing, create_source_folders_df(lake.spark, ["in"])).collect()


def test_json_with_trailing_content_is_treated_as_corrupt(lake, landing):
    malformed = ['{"k":1},"v":"x"', '{"k":4},"body":{"k":5}', '{"k":6},"end":true}']
    write_files(landing, {"in/a.json": "\n".join([*malformed, '{"k":7}'])})
    write_files(landing, {"whole/a.json": '[{"k":1}],"x":1'})
    df = read(lake, format="json", schema="k int").drop("file_path")
    assert_rows_equal(df, [*((None, line) for line in malformed), (7, None)])
    df = read(
        lake,
        source_path="whole",
        format="json",
        schema="k int",
        options={"multiLine": 1},
    )
    assert_rows_equal(df.drop("file_path"), [(None, '[{"k":1}],"x":1')])


def test_any_format_enables_other_spark_data_sources(lake, landing):
    write_files(landing, {"in/a.svm": "1 1:0.5"})
    df = read(lake, format="libsvm", any_format=True, options={"numFeatures": 1})
    assert_rows_equal(df.select("label", "file_path"), [(1.0, "in/a.svm")])
    for properties in (
        {"format": "libsvm"},
        {"format": "nonesuch", "any_format": True},
    ):
        with pytest.raises(ConfigError):
            read(lake, **properties)


@pytest.mark.parametrize("file_format", ["orc", "xml"])
def test_nested_data_round_trips_through_orc_and_xml(spark, lake, landing, file_format):
    schema = "k int, s struct<a: string>, tags array<string>"
    options = {"rowTag": "r"}
    source_df = frame(
        spark, schema, (1, {"a": "<é&>"}, ["b", "a", "b"]), (2, None, None)
    )
    source_df.write.save(str(landing / "in"), file_format, **options)
    loaded_df = read(lake, format=file_format, schema=schema, options=options)
    assert_rows_equal(loaded_df.drop("file_path"), source_df)


def test_unpack_preserves_modification_times_on_remote_storage(spark, lake, landing):
    schema = "file_path string, modified_ts timestamp_ntz, text string"
    archive_df = frame(spark, schema, ("in/a b.csv", datetime(2024, 1, 1), "x"))
    remote = replace(
        lake.landing, scheme="viewfs", host="store", key="drop", fs_root=str(landing)
    )
    mount_conf = {"fs.viewfs.mounttable.store.link./drop": (landing / "drop").as_uri()}
    with session_settings(spark, mount_conf):
        unpack_files(archive_df, "text", remote)
    listing_df = discover_files(lake, source_path="drop/in").listing
    assert_rows_equal(listing_df.select("modified_ts"), [(datetime(2024, 1, 1),)])


def test_first_record_is_null_for_unreadable_file(spark, lake):
    files_df = frame(spark, "file_path string", "gone.csv")
    assert_rows_equal(read_first_records(lake.landing, files_df), [("gone.csv", None)])


def test_fixed_length_records_are_read_once_across_slices(lake, landing):
    write_files(
        landing, {"in/a.dat": b"".join(n.to_bytes(3) for n in range(1000)) + b"\0"}
    )
    fields = [{"name": "n", "start": 1, "length": 3, "kind": "binary"}]
    df = read(lake, format="ebcdic", record_length=3, fields=fields, slice_bytes=100)
    assert_rows_equal(df.select("n"), zip(range(1000)))
    with pytest.raises(ConfigError, match="within the record"):
        read(lake, format="ebcdic", record_length=2, fields=fields)


def test_json_schema_inference_and_wholetext_option(lake, landing):
    write_files(landing, {"in/a.json": '{"a": 1}\n{"b": "x"}'})
    assert_rows_equal(
        read(lake, format="json").drop("file_path"), [(1, None), (None, "x")]
    )
    assert read(lake, format="txt", options={"wholetext": True}).count() == 1


def test_config_column_lookup_ignores_case_whitespace_and_bom(spark, tmp_path):
    write_files(
        tmp_path,
        {"c.csv": '\N{BOM} sourcepath ,Note\r\na,"two\r\nlines"\r\n ,\r\nb,\r\n'},
    )
    df = read_config_csv(spark, f"{tmp_path}/c.csv", ["SourcePath"])
    assert_rows_equal(df.filter("SourcePath <> 'a'"), [(3, " "), (4, "b")])
    for file_name, column in (("c.csv", "Other"), ("absent.csv", "SourcePath")):
        with pytest.raises(ConfigError):
            read_config_csv(spark, f"{tmp_path}/{file_name}", [column])


def test_unpack_rejects_path_traversal(spark, lake, tmp_path):
    schema = "file_path string, modified_ts timestamp_ntz, text string"
    archive_df = frame(spark, schema, ("../x", datetime(2024, 1, 1), ""))
    with pytest.raises(PySparkException, match="leads out"):
        unpack_files(archive_df, "text", lake.landing)
    assert not (tmp_path / "x").exists()
