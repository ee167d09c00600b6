"""Tests for discovering and reading raw datasets."""

from datetime import date

import pandas as pd
import pytest

from moundline.operators.quality import summarize_datasets
from moundline.sources import raw
from tests.support import pitches, collect_sorted_rows

MAY_DAY = date(2024, 5, 1)


def test_discovers_all_parquet_layouts_and_ignores_other_files(spark, tmp_path):
    df = pitches(spark, {}, {})
    df.write.parquet(str(tmp_path / "flat.parquet"))
    df.write.parquet(str(tmp_path / "nested" / "may"))
    df.write.parquet(str(tmp_path / "by day"), partitionBy="game_date")
    nanosecond_pdf = pd.DataFrame(
        {"game_date": pd.to_datetime([MAY_DAY]).as_unit("ns")}
    )
    nanosecond_pdf.to_parquet(tmp_path / "single.parquet")
    (tmp_path / "no_data").mkdir()
    for ignored_path in ("notes.txt", "no_data/notes.csv", "flat.parquet/notes.txt"):
        (tmp_path / ignored_path).write_text("not Parquet")

    assert collect_sorted_rows(
        summarize_datasets(spark, raw.read_folder(spark, str(tmp_path)))
    ) == [
        ("by day", 2, 42, MAY_DAY, MAY_DAY),
        ("flat", 2, 42, MAY_DAY, MAY_DAY),
        ("nested", 2, 42, MAY_DAY, MAY_DAY),
        ("single", 1, 1, MAY_DAY, MAY_DAY),
    ]


def test_corrupt_file_error_includes_dataset_name(spark, tmp_path):
    pitches(spark, {}).write.parquet(str(tmp_path / "june"))
    # Simulate a truncated Parquet file.
    (tmp_path / "june" / "zz-cut-off.parquet").write_bytes(b"PAR1 and then nothing")
    with pytest.raises(raw.UnreadableDatasetError, match="dataset june"):
        raw.read_folder(spark, str(tmp_path))


def test_rejects_duplicate_dataset_names():
    with pytest.raises(ValueError, match="named june"):
        raw.index_paths_by_name(["a/june.parquet", "b/june"])
