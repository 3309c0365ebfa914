"""Build a network report from the CSV exports of a bike-share system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.components import connected_components
from edgeloom.operators.degrees import count_edges_by_pair, in_degrees
from edgeloom.operators.sampling import hash_sample
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.snapshots import materialize, scoped
from edgeloom.sources.dataset import station_graph
from edgeloom.sources.files import read_csv, normalize_column_names


@scoped
def bike_report(
    spark: SparkSession,
    stations_path: str,
    trips_path: str,
    station: str,
    progress_dir: str | None = None,
    *,
    top: int = 5,
    fraction: float = 0.1,
    seed: int = 42,
    multiline: bool = False,
) -> DataFrame:
    """Return the report with columns ``section``, ``station``, ``other_station`` and ``n``.

    The ``stations``, ``graph_trips`` and ``source_trips`` sections hold row counts. ``route`` counts trips per
    route to or from ``station``, and ``top_arrivals`` counts trips to the ``top`` busiest destinations.
    ``component`` lists the stations from :func:`find_disconnected_stations` with their component labels.
    Each file is parsed once. Headers are normalized, so ``Start Station`` and ``start_station`` both work.
    ``multiline`` is passed to ``files.read_csv``.
    """
    stations_df = normalize_column_names(
        read_csv(spark, stations_path, multiline=multiline)
    )
    trips_df = normalize_column_names(read_csv(spark, trips_path, multiline=multiline))
    trips_df = materialize(
        trips_df.select("trip_id", "start_station", "end_station")
    ).frame
    graph = station_graph(materialize(stations_df).frame, trips_df)

    row_count = F.count("*").alias("n")
    top_arrivals_df = (
        in_degrees(graph.edges).orderBy(F.desc("in_degree"), "id").limit(top)
    )
    sections = {
        "stations": graph.vertices.agg(row_count),
        "graph_trips": graph.edges.agg(row_count),
        "source_trips": trips_df.agg(row_count),
        "route": count_edges_by_pair(graph.incident_to(station).edges).toDF(
            "station", "other_station", "n"
        ),
        "top_arrivals": top_arrivals_df.toDF("station", "n"),
        "component": find_disconnected_stations(
            graph, fraction, seed, progress_dir
        ).toDF("station", "other_station"),
    }
    section_dfs = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return union_by_name(*section_dfs).select(
        "section", "station", "other_station", "n"
    )


def find_disconnected_stations(
    graph: Graph, fraction: float, seed: int, progress_dir: str | None = None
) -> DataFrame:
    """Return ``id`` and ``component`` for stations not connected to the first station by name in a trip sample."""
    sampled_graph = graph.ids_only().with_edges(
        hash_sample(graph.edges, "trip_id", fraction, seed)
    )
    (min_id,) = graph.vertices.agg(F.min("id")).first()
    return connected_components(sampled_graph, progress_dir).where(
        F.col("component") != min_id
    )
