"""Tests for reading source folders and rejecting invalid input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexibind.sources.folders import read_source_folders


def test_missing_root_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_source_folders(spark, f"{tmp_path}/nowhere")
