"""Catalog listing and first-available reads over a small catalog the test builds."""

from __future__ import annotations

import pytest

from vigilog.sources import catalog


@pytest.fixture(scope="module")
def small_catalog(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("catalog")
    spark.sql("CREATE DATABASE IF NOT EXISTS cat_a")
    spark.sql("CREATE DATABASE IF NOT EXISTS cat_b")
    spark.sql("CREATE DATABASE IF NOT EXISTS cat_empty")
    spark.sql(f"CREATE TABLE IF NOT EXISTS cat_a.zeta (id INT) USING parquet LOCATION '{base}/zeta' "
              f"TBLPROPERTIES ('{catalog.TYPE_PROPERTY}'='ICEBERG', '{catalog.LOCATION_PROPERTY}'='s3://b/zeta/')")
    spark.sql(f"CREATE TABLE IF NOT EXISTS cat_a.alpha (id INT) USING parquet LOCATION '{base}/alpha'")
    spark.sql("INSERT INTO cat_a.alpha VALUES (1), (2), (3)")
    spark.sql("CREATE VIEW IF NOT EXISTS cat_a.beta AS SELECT 1 AS id")
    spark.sql(f"CREATE TABLE IF NOT EXISTS cat_b.alerts (id INT) USING parquet LOCATION '{base}/alerts'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS cat_b.hidden (id INT) USING parquet LOCATION '{base}/hidden' "
              f"TBLPROPERTIES ('{catalog.LOCATION_PROPERTY}'='')")
    spark.sql("INSERT INTO cat_b.alerts VALUES (7)")
    spark.range(3).createOrReplaceTempView("temp_not_listed")
    return ["cat_a", "cat_b", "cat_empty"]


def test_inventory(spark, small_catalog):
    rows = [tuple(r) for r in catalog.catalog_inventory(spark, small_catalog).orderBy("database_name", "ordinal").collect()]
    assert [(r[0], r[1], r[2], r[3]) for r in rows] == [
        ("cat_a", 1, "alpha", "EXTERNAL_TABLE"), ("cat_a", 2, "beta", "VIEW"), ("cat_a", 3, "zeta", "ICEBERG"),
        ("cat_b", 1, "alerts", "EXTERNAL_TABLE"), ("cat_b", 2, "hidden", "EXTERNAL_TABLE")]
    by_name = {r[2]: r for r in rows}
    assert by_name["alerts"][5] == 1 and by_name["hidden"][4] == "N/A"
    assert by_name["alpha"][5] == 3 and by_name["beta"][5] == 1 and by_name["zeta"][5] == 0
    assert by_name["beta"][4] == "N/A" and by_name["zeta"][4] == "s3://b/zeta/"
    assert by_name["alpha"][4].endswith("/alpha")


def test_first_available_database(spark, small_catalog):
    df = catalog.read_first_available(spark, "alerts", ["missing_db", "cat_a", "cat_b"])
    assert [tuple(r) for r in df.collect()] == [(7, "cat_b")]
    with pytest.raises(Exception):
        catalog.read_first_available(spark, "nowhere", ["missing_db", "cat_a"])


def test_unreadable_tables_are_passed_over(spark, small_catalog, tmp_path):
    # A file made up for the test that is no Parquet file.
    (tmp_path / "alerts").mkdir()
    (tmp_path / "alerts" / "part-0.parquet").write_text("broken")
    spark.sql("CREATE DATABASE IF NOT EXISTS cat_broken")
    spark.sql(f"CREATE TABLE cat_broken.alerts (id INT) USING parquet LOCATION '{tmp_path}/alerts'")
    rows = catalog.catalog_inventory(spark, ["cat_broken", "cat_b"]).collect()
    assert {(r.database_name, r.table_name): r.row_count for r in rows} == {
        ("cat_broken", "alerts"): None, ("cat_b", "alerts"): 1, ("cat_b", "hidden"): 0}
    assert catalog.read_first_available(spark, "alerts", ["cat_broken", "cat_b"]).first().source_database == "cat_b"
