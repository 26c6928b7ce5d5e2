"""Jobs compared with their DuckDB reference SQL on the landed tables."""

import os

import pytest

from sensorflow.plans import batch, publishing
from sensorflow.plans.reference_sql import REFERENCE_SQL
from support import compare_rows

FOLDERS = ("sf0.01", "odd")


def _job(name):
    return getattr(batch, name, None) or getattr(publishing, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    compare_rows(_job(name)(spark, data_dir), REFERENCE_SQL[name], data_dir)
