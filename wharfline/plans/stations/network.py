"""Graph analysis with stations as nodes and rides as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from wharfline.operators.graphs import connected_components
from wharfline.operators.joins import lookup_join
from wharfline.operators.pagerank import pagerank
from wharfline.operators.sketches import find_frequent_keys
from wharfline.sources.tables import read_table

ROUTE_COLUMNS = ("start_station_id", "end_station_id")


def station_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stations into connected components, each identified by its smallest station ID.

    Rides are treated as undirected edges. An isolated station forms its own component.
    """
    # A ride with only one station becomes a self-loop, which keeps that station in the graph.
    edges = read_table(spark, data_dir, "rides").select(
        coalesce(*ROUTE_COLUMNS).alias("source"),
        coalesce(*reversed(ROUTE_COLUMNS)).alias("target"),
    )
    stations = connected_components(edges.dropna().distinct())
    components = stations.groupBy("component").agg(
        F.min("node").alias("network_id"), count("*").alias("network_stations")
    )
    joined = lookup_join(stations, components, ["component"])
    return joined.drop("component").withColumnRenamed("node", "station_id")


def station_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score stations by PageRank weighted by ride count, modeling the long-run bike distribution.

    Unlike ``arrivals``, the ``score`` gives more weight to rides from stations that are themselves
    frequent destinations. The scores sum to 1.
    """
    edges = (
        _read_routes(spark, data_dir)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(edges, damping).toDF(
        "station_id", "departures", "arrivals", "score"
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the routes that account for at least `share` of all rides, with approximate counts.

    A route is an ordered pair of non-null start and end stations. See `find_frequent_keys` for the
    error bounds.
    """
    frequent_routes = find_frequent_keys(
        _read_routes(spark, data_dir), ROUTE_COLUMNS, share
    )
    return frequent_routes.toDF(*ROUTE_COLUMNS, "approx_rides", "total_rides")


def _read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides").select(*ROUTE_COLUMNS).dropna()
