"""The export stream loads each numbered line once and every line without a number."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import pytest

from baristat import session

# Made-up register line.
FIELDS = ("90", "2023-01-09", "7:00:00", "3", "1", "North", "11", "2.00", "Coffee", "Drip", "Drip Sm", "f1")


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    rows = SimpleNamespace(sparkSession=SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None)))
    with pytest.raises(RuntimeError, match="shared by all executors"):
        session.checkpointed(rows)
