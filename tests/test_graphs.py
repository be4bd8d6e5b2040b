"""Tests for graphs the generated data lacks: long chains, hubs and cross-partition components."""

import random

import pytest
from pyspark.sql.functions import collect_set, count, substring

from tests.brute_force import stations as brute_force
from tests.support import assert_same_rows, write_tables
from wharfline.operators.graphs import connected_components, find_nearest_roots
from wharfline.plans.stations import station_flow_rank
from wharfline.session import settings


def test_nearest_roots_traverses_long_chain_and_breaks_ties_by_smallest_root(spark):
    edges = [(f"n{i}", f"n{j}") for i in range(18) for j in (i + 1, i, 0)]
    edges += [("m", "n1"), ("apart", "n5")]
    reachable_df = find_nearest_roots(
        spark.createDataFrame([("n0",), ("m",)], "node string"),
        spark.createDataFrame(edges, "source string, target string"),
    )
    chain = [(f"n{i}", i, "m") for i in range(1, 19)]
    assert_same_rows(reachable_df, [("n0", 0, "n0"), ("m", 0, "m"), *chain])


def test_connected_components_merges_chains_and_hubs_across_partitions(spark):
    edges = [(f"{chain}{i}", f"{chain}{i + 1}") for chain in "ab" for i in range(60)]
    edges += [("h", f"h{i}") for i in range(60)] + [("l", "l")]
    random.Random(1).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "source string, target string").repartition(
        4
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 3}
    ):
        by_component = connected_components(edges_df).groupBy("component")
        actual = by_component.agg(
            collect_set(substring("node", 1, 1)), count("*")
        ).collect()
    expected = [(["a"], 61), (["b"], 61), (["h"], 61), (["l"], 1)]
    assert_same_rows((row[1:] for row in actual), expected)


def test_flow_rank_converges_with_dangling_nodes_and_disconnected_components(
    spark, tmp_path
):
    rng = random.Random(2)
    routes = [(f"s{rng.randrange(10)}", f"s{rng.randrange(12)}") for _ in range(150)]
    rides = [
        {"start_station_id": a, "end_station_id": b} for a, b in [*routes, ("x", "y")]
    ]
    data_dir = write_tables(tmp_path, rides=rides)
    scores = {
        row.station_id: row.score
        for row in station_flow_rank(spark, data_dir).collect()
    }
    expected = {row[0]: row[3] for row in brute_force.station_flow_rank(data_dir)}
    assert scores == pytest.approx(expected, abs=1e-9)
