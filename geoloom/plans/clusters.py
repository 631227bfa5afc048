"""Clustering and central-point jobs: density clusters of records and places, geometric medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.operators.cluster import dbscan
from geoloom.operators.median import geometric_median


def occurrence_distance_clusters(spark: SparkSession, folder: str, eps: float = 1.0) -> DataFrame:
    """All records clustered by a one-degree reach with one point per cluster minimum."""
    from geoloom.plans.occurrences import valid_records
    r = valid_records(spark, folder).select("gbifid", "lon", "lat")
    return dbscan(r, "gbifid", "lon", "lat", eps, 1).select("gbifid", "cluster_id")


def place_density_clusters(spark: SparkSession, folder: str, eps: float = 2.0, min_points: int = 2) -> DataFrame:
    """Places of each feature type clustered by density; isolated places are noise."""
    from geoloom.plans.gazetteer import place_layer
    from geoloom.sources.tables import read_table
    p = place_layer(read_table(spark, folder, "gazetteer"), read_table(spark, folder, "feature_codes"))
    c = dbscan(p.select("geonameid", "fcode_name", "x", "y"), "geonameid", "x", "y", eps, min_points, ["fcode_name"])
    return c.select("geonameid", "fcode_name", "is_core", "cluster_id")


def featurecode_geometric_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature code, the point minimising the total distance to its places, with the count."""
    from geoloom.plans.gazetteer import places
    p = places(spark, folder).select("featurecode", "lon", "lat")
    return geometric_median(p, ["featurecode"], "lon", "lat").select(
        "featurecode", "n", F.col("mx"), F.col("my"))
