"""Published tables point at the files, see rewrites, and refuse a conflicting definition."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from curated_lake.plans import catalog, lake
from curated_lake.plans.films import BRIDGE_SCHEMA, read_bridge, write_bridge


def test_publish_sees_rewrites_and_rejects_conflicts(spark):
    folder = tempfile.mkdtemp()
    path = f"{folder}/generos"
    write_bridge(spark.createDataFrame([("tt1", "Drama"), ("tt1", "\\N")], BRIDGE_SCHEMA), path)
    name = catalog.publish_table(spark, "catalog_check", "generos", BRIDGE_SCHEMA, path, options=lake.GENRES_TABLE_OPTIONS)
    assert sorted((tuple(r) for r in spark.table(name).collect()), key=str) == sorted([("tt1", "Drama"), ("tt1", None)], key=str)
    write_bridge(spark.createDataFrame([("tt2", "Comedy")], BRIDGE_SCHEMA), path)
    catalog.publish_table(spark, "catalog_check", "generos", BRIDGE_SCHEMA, path, options=lake.GENRES_TABLE_OPTIONS)
    assert [tuple(r) for r in spark.table(name).collect()] == [("tt2", "Comedy")]
    with pytest.raises(catalog.CatalogMismatch):
        catalog.publish_table(spark, "catalog_check", "generos", BRIDGE_SCHEMA, f"{folder}/elsewhere")
    other = T.StructType([T.StructField("tconst", T.StringType())])
    with pytest.raises(catalog.CatalogMismatch):
        catalog.publish_table(spark, "catalog_check", "generos", other, path)
    assert [tuple(r) for r in read_bridge(spark, path).collect()] == [("tt2", "Comedy")]


def test_year_partitions(spark, small_dir):
    from curated_lake.plans.films import curated_movies, merged_from_sources

    curated = curated_movies(merged_from_sources(spark, small_dir))
    location = tempfile.mkdtemp() + "/by_year"
    table = lake.publish_by_year(spark, curated, location, "year_check")
    year = curated.select("startyear").first()[0]
    assert spark.table(table).where(f"startyear = {year}").count() == curated.where(f"startyear = {year}").count()
    one_year = curated.where(f"startyear = {year}")
    lake.publish_by_year(spark, one_year, location, "year_check")
    assert [r[0] for r in spark.table(table).select("startyear").distinct().collect()] == [year]
