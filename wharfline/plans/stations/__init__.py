"""Bike station demand and network analysis."""

from wharfline.plans.stations.demand import (
    station_demand_forecast,
    station_rides_vs_last_week,
)
from wharfline.plans.stations.network import (
    approx_frequent_routes,
    station_flow_rank,
    station_network_components,
)

__all__ = [
    "approx_frequent_routes",
    "station_demand_forecast",
    "station_flow_rank",
    "station_network_components",
    "station_rides_vs_last_week",
]
