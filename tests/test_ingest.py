"""Tests for date range ingestion and backfills."""

import math
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from moundline.cli import main
from moundline.plans import ingest
from moundline.plans.ingest import DateRange
from moundline.sources import raw
from moundline.sources.schemas import create_small_dataframe
from tests.support import assert_same_rows, data_files, pitches, collect_sorted_rows

APRIL = DateRange.parse("2024-04-01", "2024-04-30")
MAY = DateRange.parse("2024-05-01", "2024-05-31")


@pytest.fixture
def source(spark):
    days = ["2021-06-01", "2024-03-31", "2024-04-01", "2024-04-30", "2024-05-01"]
    overrides = [
        {"game_date": date.fromisoformat(day), "pfx_x": math.nan} for day in days
    ]
    return pitches(spark, *overrides).union(pitches(spark, *overrides))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "new" / "raw")


def stored_counts(spark, folder):
    return {name: df.count() for name, df in raw.read_folder(spark, folder).items()}


def test_ingest_preserves_rows_within_inclusive_date_range(source, folder):
    stored_df = ingest.ingest_date_range(source, APRIL, folder)
    assert stored_df.dtypes == source.dtypes
    assert_same_rows(stored_df, source.filter("month(game_date) = 4"))


def test_rerun_overwrites_only_its_own_dataset(spark, source, folder):
    assert ingest.store_ranges(source, [APRIL, MAY], folder) == {APRIL: 4, MAY: 2}
    may_files = data_files(MAY.path(folder))
    ingest.store_ranges(source.distinct(), [APRIL], folder)
    assert stored_counts(spark, folder) == {
        f"dates={APRIL.label}": 2,
        f"dates={MAY.label}": 2,
    }
    assert data_files(MAY.path(folder)) == may_files


def test_empty_range_creates_folder_without_dataset(spark, source, folder):
    offseason = DateRange.parse("2023-12-01", "2024-01-31")
    assert ingest.ingest_date_range(source, offseason, folder).isEmpty()
    assert raw.discover_datasets(spark, folder) == []


def test_reingesting_empty_range_removes_stale_dataset(spark, source, folder):
    ingest.backfill_seasons(source, folder, [APRIL, MAY])
    may_files = data_files(MAY.path(folder))
    assert ingest.ingest_date_range(
        source.filter("month(game_date) = 5"), APRIL, folder
    ).isEmpty()
    assert stored_counts(spark, folder) == {f"dates={MAY.label}": 2}
    assert data_files(MAY.path(folder)) == may_files
    summary = ingest.backfill_seasons(source.limit(0), folder, [APRIL, MAY])
    assert (
        collect_sorted_rows(summary, "row_count") == [(0,), (0,)]
        and stored_counts(spark, folder) == {}
    )
    assert ingest.store_ranges(source, [APRIL], folder) == {APRIL: 4}
    assert stored_counts(spark, folder) == {f"dates={APRIL.label}": 4}


def test_backfill_cli_accepts_windows_and_warns_of_excluded_rows(
    spark, source, tmp_path, caplog
):
    source.write.parquet(f"{tmp_path}/source")
    command = ["backfill", f"{tmp_path}/source", f"{tmp_path}/raw", "--windows"]
    main([*command, MAY.label])
    assert stored_counts(spark, f"{tmp_path}/raw") == {f"dates={MAY.label}": 2}
    assert "8 rows of the source lie in no window" in caplog.text
    with pytest.raises(ValueError, match="not a range"):
        main([*command, "2024-05-01"])


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateRange.parse("2024-05-02", "2024-05-01")


def test_failed_window_is_reported_and_isolated_without_partial_output(
    spark, source, folder
):
    failing_col = F.when(F.year("game_date") == 2021, F.raise_error("bad block")).cast(
        "string"
    )
    with pytest.raises(ingest.IngestError, match="2021-04-01_2021-11-02"):
        ingest.backfill_seasons(
            source.repartition(2).withColumn("des", failing_col), folder
        )
    assert stored_counts(spark, folder) == {"dates=2024-04-01_2024-10-30": 6}

    summary = collect_sorted_rows(ingest.backfill_seasons(source, folder))
    assert [row[2] for row in summary] == [0, 2, 0, 0, 6]
    assert summary[0][3:] == (0, None, None)


def test_requested_ranges_are_validated_independently(
    spark, source, folder, monkeypatch
):
    monkeypatch.setattr(ingest, "RANGES_PER_PASS", 2)
    cases = [
        ("2024-04-01", "2024-04-30", "saved", 4),
        ("2024-04-01", "2024-04-30", "saved", 4),
        ("0001-01-01", "9999-12-31", "saved", 10),
        ("2019-01-01", "2019-01-01", "empty", 0),
        ("2024-04-30", "2024-04-01", "invalid", 0),
        ("2024-04-01 ", "2024-04-30", "invalid", 0),
        ("2024-4-1", "2024-04-30", "invalid", 0),
        ("2023-02-29", "2024-04-30", "invalid", 0),
        ("2024-04-01", None, "invalid", 0),
    ]
    expected = [(range_id, *case) for range_id, case in enumerate(cases)]
    requests_df = create_small_dataframe(
        spark, expected, {"range_id": "int", "start_dt": "string", "end_dt": "string"}
    )
    assert (
        collect_sorted_rows(ingest.ingest_requested_ranges(source, requests_df, folder))
        == expected
    )
    assert len(raw.discover_datasets(spark, folder)) == 2


def test_store_ranges_uses_concurrent_writers_without_changing_session_config(
    spark, source, folder, monkeypatch, settings
):
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    tz_key = "spark.sql.session.timeZone"
    original_write = DataFrameWriter.parquet
    calls = []

    def spy_write(writer, *args, **kwargs):
        conf = writer._spark.conf
        calls.append(
            (
                int(conf.get(writers_key)) >= 2,
                conf.get(tz_key),
                spark.conf.get(writers_key),
            )
        )
        original_write(writer, *args, **kwargs)

    settings({tz_key: "Asia/Tokyo"})
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert ingest.store_ranges(source, [APRIL, MAY], folder) == {APRIL: 4, MAY: 2}
    assert calls == [(True, "Asia/Tokyo", "0")]
