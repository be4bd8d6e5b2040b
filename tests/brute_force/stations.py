"""Reference implementations of the station graph jobs."""

from collections import Counter

import numpy as np

from tests.support import read_table_rows


def read_station_pairs(data_dir):
    return [
        (r["start_station_id"], r["end_station_id"])
        for r in read_table_rows(data_dir, "rides")
    ]


def count_routes(data_dir):
    return Counter(pair for pair in read_station_pairs(data_dir) if None not in pair)


def station_network_components(data_dir):
    components = {
        station: {station}
        for pair in read_station_pairs(data_dir)
        for station in pair
        if station is not None
    }
    for start, end in count_routes(data_dir):
        if components[start] is not components[end]:
            smaller, larger = sorted([components[start], components[end]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (station, min(component), len(component))
        for station, component in components.items()
    ]


def station_flow_rank(data_dir):
    """Compute each station's weighted PageRank by solving the linear system directly."""
    route_counts = count_routes(data_dir)
    index = {
        station: i
        for i, station in enumerate({node for pair in route_counts for node in pair})
    }
    n_stations = len(index)
    if not n_stations:
        return []
    adjacency = np.zeros((n_stations, n_stations))
    for (start, end), count in route_counts.items():
        adjacency[index[start], index[end]] = count
    departures = adjacency.sum(axis=1)
    arrivals = adjacency.sum(axis=0)
    adjacency[departures == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n_stations) - 0.85 * transition_matrix.T,
        np.full(n_stations, 0.15 / n_stations),
    )
    return [
        (s, int(departures[i]), int(arrivals[i]), float(scores[i]))
        for s, i in index.items()
    ]
