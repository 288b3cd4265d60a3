"""What the JDBC source does without a database: failed connections, and bounds of tables with and without rows."""

from __future__ import annotations

import pytest

from vigilog.sources import jdbc


def test_preview_reports_a_failed_connection(spark):
    rows, status = jdbc.jdbc_preview(spark, "jdbc:nothing://nowhere/db", "t")
    assert rows is None and status.startswith("connection failed: ")


@pytest.mark.parametrize("columns", ["lo BIGINT, hi BIGINT", "LO BIGINT, HI BIGINT"])
@pytest.mark.parametrize("found, bounds", [((3, 9), (3, 9)), ((None, None), (0, 0))])
def test_bounds(spark, monkeypatch, columns, found, bounds):
    class Reader:
        def option(self, *_):
            return self

        def load(self):
            return spark.createDataFrame([found], columns)

    monkeypatch.setattr(jdbc, "_reader", lambda *_: Reader())
    assert jdbc.id_bounds(spark, "", "t") == bounds
