"""End-to-end tests for run options, source isolation and failure recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lexibind.jobs import runs
from lexibind.sources.tables import SchemaError
from tests.support import NOW

TOMORROW = NOW + timedelta(days=1)


def test_input_missing_coded_on_is_rejected_before_any_write(spark, tables, store_dir):
    data_dir = tables(source_parameters=[{"id": 1}])
    (file,) = Path(data_dir, "topics.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("coded_on"), file)
    with pytest.raises(SchemaError, match="coded_on"):
        runs.run_all_sources(spark, data_dir, store_dir)
    assert not Path(store_dir).exists()
