"""Tests for published tables, CSV files and shared storage."""

import uuid

import pytest
from pyspark.sql import functions as F
from marketloom.schemas import INT, TEXT, columns
from marketloom.session import new_work_folder
from marketloom.sources.csv_files import (
    PanelFiles,
    read_csv,
    read_panel_files,
    save_csv,
)
from marketloom.sources.files import SharedFiles
from marketloom.sources.folder import save_table
from marketloom.sources.published import Draft, Release, publishing
from tests.builders import assert_rows, day, numbered

PRICES_SCHEMA = "asset_id bigint, price_date date, close_price decimal(15,4)"


def test_release_readers_have_snapshot_isolation(spark, tmp_path):
    with publishing(spark, str(tmp_path)) as draft:
        draft.replace("numbers", spark.range(2))
    first_release = Release(spark, str(tmp_path))
    with publishing(spark, str(tmp_path)) as draft:
        draft.replace("numbers", draft.read("numbers").selectExpr("id + 10 AS id"))
        assert_rows(Release(spark, str(tmp_path)).read("numbers"), [(0,), (1,)])
    assert_rows(first_release.read("numbers"), [(0,), (1,)])
    assert_rows(Release(spark, str(tmp_path)).read("numbers"), [(10,), (11,)])


def test_stale_draft_fails_to_publish_after_concurrent_commit(spark, tmp_path):
    stale_draft = Draft(spark, str(tmp_path))
    stale_draft.create("lost", columns(id=INT))
    with publishing(spark, str(tmp_path)) as concurrent_draft:
        concurrent_draft.create("won", columns(id=INT))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    with pytest.raises(LookupError, match="no table 'lost'"):
        Release(spark, str(tmp_path)).read("lost")


def test_last_number_returns_highest_file_number(spark, tmp_path):
    for number in range(20):
        assert SharedFiles(spark, str(tmp_path)).last_number("{}.txt") == number
        (tmp_path / f"{number + 1}.txt").touch()


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), columns(a=TEXT, b=TEXT)).collect()


def test_panel_columns_are_resolved_from_each_file_header(spark, tmp_path):
    contents_by_path = {
        "desk_id=-1/a.csv": "Date,Gold_Price,ppi,notes\n2024-01-01,0.30000000000000004,,x\n\n2024-01-02,1e-5,7\n",
        "deeper/desk_id=2/b.csv": '\ufeffPPI,"GOLD_PRICE",DATE\r\n3,"4",2024-01-01',
        "desk_id=3/c.csv": "Date\n",
        "lone.csv": "date\n2024-01-05\n",
    }
    for path, content in contents_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())
    assert_rows(
        read_panel_files(spark, str(tmp_path)).select(
            "desk_id", "panel_date", "gold_price", "ppi"
        ),
        [
            (-1, day(1), 0.1 + 0.2, None),
            (-1, day(2), 1e-5, 7),
            (2, day(1), 4, 3),
            (0, day(5), None, None),
        ],
    )


def test_panel_reader_handles_quoted_commas_and_reports_malformed_values(
    spark, tmp_path
):
    lines = [
        "Date,notes,gold_price,silver_price",
        '2024-01-02,"a ""b"", c","1,520.5",17.9',
        "soon,,n/a,",
    ]
    (tmp_path / "panel.csv").write_text("\n".join(lines))
    files = PanelFiles(spark, str(tmp_path))
    assert_rows(
        files.rows().select("panel_date", "gold_price", "silver_price"),
        [(day(2), None, 17.9), [None] * 3],
    )
    expected = [
        ("gold_price", "1,520.5"),
        ("gold_price", "n/a"),
        ("panel_date", "soon"),
    ]
    assert_rows(files.bad_cells().drop("file_path"), expected)


def test_large_panel_file_is_split_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    dates = [day(i) for i in range(2000)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    (tmp_path / "panel.csv").write_text(
        "\n".join(["notes,Date", *(f"date,{panel_date}" for panel_date in dates)])
    )
    panel_df = read_panel_files(session, str(tmp_path))
    assert_rows(panel_df.select("panel_date"), zip(dates))
    assert panel_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("content", ["gold_price\n1\n", "2024-01-01,1\n"])
def test_panel_file_without_date_column_raises(spark, tmp_path, content):
    (tmp_path / "panel.csv").write_text(content)
    with pytest.raises(Exception, match="no date column in .*panel.csv"):
        read_panel_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("save", [save_csv, save_table])
def test_save_only_overwrites_output_of_previous_run(spark, tmp_path, save):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        save(spark.range(1), str(tmp_path), "theirs")
    save(spark.range(5), str(tmp_path), "ours")
    assert_rows(save(spark.range(1), str(tmp_path), "ours"), [(0,)])


def test_work_folder_is_under_session_checkpoint_dir(spark):
    assert new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )
