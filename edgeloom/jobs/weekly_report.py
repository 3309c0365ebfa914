"""Weekly metrics for a bike-share network, all computed from a single cached graph."""

from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, explode_endpoints
from edgeloom.operators.components import connected_components
from edgeloom.operators.ordering import top_n_per_group
from edgeloom.runtime.snapshots import materialize, scoped
from edgeloom.sources.dataset import station_graph

WEEK_COLUMN = "week_start"


@scoped
def weekly_report(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Return all :class:`WeeklyNetwork` metrics, one row per week with trips. Leaves nothing cached."""
    with WeeklyNetwork(stations, trips) as network:
        metric_dfs = (
            network.traffic(),
            network.new_routes(),
            network.groups(),
            network.busiest_destination(),
        )
        report_df = reduce(
            lambda left, right: left.join(right, WEEK_COLUMN, "left"), metric_dfs
        ).fillna(0, ["new_routes"])
        return materialize(report_df).frame


class WeeklyNetwork:
    """Graph of known stations and the trips between them, bucketed into weeks that start on Monday.

    The graph is persisted on context entry and unpersisted on exit, so the sources are read only once.
    Duplicate rows and round trips are counted; trips with a null start time are excluded.
    """

    def __init__(self, stations: DataFrame, trips: DataFrame):
        graph = (
            station_graph(stations, trips)
            .ids_only()
            .filter_edges("start_time IS NOT NULL")
        )
        week_start = F.trunc(F.col("start_time").cast("date"), "week").alias(
            WEEK_COLUMN
        )
        self.graph = graph.with_edges(
            graph.valid_edges().select("src", "dst", week_start)
        )

    def __enter__(self) -> Self:
        self.graph.persist()
        self.station_count, self.trip_count = (
            self.graph.vertices.count(),
            self.graph.edges.count(),
        )
        return self

    def __exit__(self, *_) -> None:
        self.graph.unpersist()

    @property
    def is_cached(self) -> bool:
        return self.graph.is_cached

    def traffic(self) -> DataFrame:
        """Return the weekly ``trip_count`` and ``route_count`` (distinct ordered station pairs)."""
        return (
            self._routes()
            .groupBy(WEEK_COLUMN)
            .agg(F.sum("count").alias("trip_count"), F.count("*").alias("route_count"))
        )

    def new_routes(self) -> DataFrame:
        """Count the routes first seen in each week as ``new_routes``. Weeks with none are omitted."""
        first_seen_df = self.graph.edges.groupBy("src", "dst").agg(
            F.min(WEEK_COLUMN).alias(WEEK_COLUMN)
        )
        return first_seen_df.groupBy(WEEK_COLUMN).agg(F.count("*").alias("new_routes"))

    def groups(self) -> DataFrame:
        """Return weekly active and idle station counts, and connected component statistics for the active stations.

        Vertex ids are the week's date followed by the station name, so one connected components run covers all weeks.
        """
        edges_df = self._routes().select(
            *(
                F.concat_ws(" ", WEEK_COLUMN, endpoint).alias(endpoint)
                for endpoint in ("src", "dst")
            )
        )
        edges_df = materialize(edges_df).frame
        sizes_df = (
            connected_components(
                Graph(explode_endpoints(edges_df).distinct(), edges_df)
            )
            .groupBy("component")
            .count()
        )
        return sizes_df.groupBy(
            F.substring_index("component", " ", 1).cast("date").alias(WEEK_COLUMN)
        ).agg(
            F.sum("count").alias("active_stations"),
            (self.station_count - F.sum("count")).alias("idle_stations"),
            F.count("*").alias("component_count"),
            F.max("count").alias("largest_component"),
        )

    def busiest_destination(self) -> DataFrame:
        """Return each week's ``top_station`` and its ``top_arrivals``, breaking ties by ascending name."""
        arrivals_df = (
            self.graph.edges.groupBy(WEEK_COLUMN, "dst")
            .count()
            .toDF(WEEK_COLUMN, "top_station", "top_arrivals")
        )
        return top_n_per_group(
            arrivals_df, WEEK_COLUMN, 1, [F.desc("top_arrivals"), "top_station"]
        ).drop("place")

    def _routes(self) -> DataFrame:
        return self.graph.edges.groupBy(WEEK_COLUMN, "src", "dst").count()
