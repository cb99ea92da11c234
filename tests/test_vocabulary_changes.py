"""Tests for applying vocabulary releases in a stream and rolling back their corrections. All names are synthetic."""

import shutil
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from lexibind.jobs.review import apply_approved_aliases
from lexibind.jobs.runs import run_all_sources
from lexibind.jobs.undo_sql import REDONE_ROWS
from lexibind.streaming.feed import AVAILABLE_NOW, Feed
from lexibind.streaming.following import StreamingCoder
from lexibind.streaming.following_sql import ROWS_AFTER_ROLL_OUT
from tests.support import NOW

TOMORROW = NOW + timedelta(days=1)


def make_people_records(*names: str) -> list[dict]:
    return [{"source_table": "study_people", "org_name": name} for name in names]


def test_stream_cannot_watch_its_own_store(spark, tables, store_dir):
    with pytest.raises(ValueError, match="another store"):
        StreamingCoder(Feed(spark, tables(), store_dir, AVAILABLE_NOW)).watch_imports()
