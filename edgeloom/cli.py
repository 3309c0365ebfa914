"""Command-line interface: run a named query on a data directory, or a job on input files."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.jobs.bike_report import bike_report
from edgeloom.jobs.csv_profile import profile_csv
from edgeloom.jobs.letter_counts import count_letter_lines
from edgeloom.jobs.trip_ingest import ingest_trips
from edgeloom.operators.hop_index import HopIndex
from edgeloom.operators.motifs import Motif, count_matches, find, parse_pattern
from edgeloom.operators.reach_index import ReachabilityIndex
from edgeloom.operators.route_index import RouteIndex
from edgeloom.operators.routes import shortest_routes
from edgeloom.operators.tables import union_by_name
from edgeloom.plans import catalog
from edgeloom.session import build_session
from edgeloom.sources.files import read_stations
from edgeloom.sources.graph_store import load_graph, publish_graph

# Maps each index type to its class and query method.
INDEX_TYPES = {
    "routes": (RouteIndex, RouteIndex.routes),
    "hops": (HopIndex, HopIndex.distances),
    "reach": (ReachabilityIndex, ReachabilityIndex.reaches),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    result_df = options.job(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master",
        help="Spark master; by default, that of spark-submit or this machine",
    )
    common_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; without it, rows are shown",
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="edgeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, job, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=catalog(), metavar="name")
    query_parser.add_argument("data_dir")

    report_parser = add_command(
        "bike-report", _run_bike_report, "stations_csv", "trips_csv", "station"
    )
    report_parser.add_argument(
        "--progress-dir", help="folder for the progress of the component search"
    )

    ingest_parser = add_command(
        "ingest-trips", _ingest_trips, "stations_csv", "trips_csv", "tables_dir"
    )
    ingest_parser.add_argument(
        "--timestamp-format", help="for example 'M/d/yyyy H:mm'; by default ISO 8601"
    )

    for csv_parser in (
        report_parser,
        ingest_parser,
        add_command("profile-csv", _profile_csv, "path"),
    ):
        csv_parser.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )

    publish_parser = add_command(
        "publish-graph", _publish_graph, "vertices", "edges", "graph_dir"
    )
    publish_parser.add_argument(
        "--buckets",
        type=int,
        help="lay the edges out by their source in so many buckets",
    )

    match_parser = add_command("match", _match_pattern, "graph_dir")
    match_parser.add_argument(
        "edges",
        nargs="+",
        help="each as the letters of its two vertices, for example: ab bc ca",
    )
    match_parser.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("NAME", "CONDITION")
    )
    match_parser.add_argument(
        "--without",
        nargs="+",
        default=[],
        metavar="EDGE",
        help="edges that must not exist",
    )
    match_parser.add_argument(
        "--ascending",
        default="",
        metavar="LETTERS",
        help="vertices whose ids must rise",
    )
    match_parser.add_argument(
        "--distinct", action="store_true", help="give every letter a vertex of its own"
    )
    match_parser.add_argument(
        "--count",
        action="store_true",
        help="count the matches per first vertex, without listing them",
    )

    routes_parser = add_command("routes", _routes, "graph_dir", "origin", "destination")
    routes_parser.add_argument(
        "--weight", help="edge column with the cost; by default every edge costs 1"
    )
    routes_parser.add_argument(
        "--undirected", action="store_true", help="use edges both ways"
    )
    routes_parser.add_argument(
        "--one", action="store_true", help="give one route instead of all that tie"
    )

    build_parser = add_command("build-index", _build_index)
    lookup_parser = add_command("look-up", _query_index)
    for index_parser, path_args in (
        (build_parser, ("graph_dir", "index_dir")),
        (lookup_parser, ("index_dir", "pairs")),
    ):
        index_parser.add_argument("kind", choices=INDEX_TYPES)
        for path_arg in path_args:
            index_parser.add_argument(path_arg)
    build_parser.add_argument(
        "--weight",
        help="for routes, the edge column with the cost; by default every edge costs 1",
    )
    build_parser.add_argument(
        "--undirected", action="store_true", help="use edges both ways"
    )

    loads_parser = add_command("edge-loads", _compute_edge_loads, "index_dir", "trips")
    loads_parser.add_argument(
        "--amount",
        help="column with what each trip carries; by default trips are counted",
    )
    nearest_parser = add_command(
        "nearest-sites", _find_nearest_sites, "index_dir", "sites"
    )
    nearest_parser.add_argument(
        "--inbound",
        action="store_true",
        help="measure the way to a site instead of from it",
    )

    add_command("letter-counts", _count_letters, "path").add_argument(
        "--letters", default="ab"
    )
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    return catalog()[options.name](spark, options.data_dir)


def _run_bike_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report on a bike network from its CSV files."""
    paths = options.stations_csv, options.trips_csv
    return bike_report(
        spark,
        *paths,
        options.station,
        options.progress_dir,
        multiline=options.multiline,
    )


def _profile_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report the null count, distinct count and most frequent value of each column in a CSV file or directory."""
    return profile_csv(spark, options.path, options.multiline)


def _ingest_trips(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest trip CSV files into edge and quarantine tables, and count the record versions by status."""
    stations_df = read_stations(spark, options.stations_csv, options.multiline)
    csv_options = {
        "timestamp_format": options.timestamp_format,
        "multiline": options.multiline,
    }
    tables = ingest_trips(
        spark, options.trips_csv, stations_df, options.tables_dir, **csv_options
    )
    return (
        tables.quarantine.select("status")
        .union(tables.edges.select(F.lit("accepted")))
        .groupBy("status")
        .count()
    )


def _publish_graph(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish Parquet vertex and edge tables as the next version of a saved graph."""
    graph = Graph(
        spark.read.parquet(options.vertices), spark.read.parquet(options.edges)
    )
    return spark.range(1).select(
        F.lit(publish_graph(graph, options.graph_dir, options.buckets)).alias("version")
    )


def _match_pattern(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find all matches of a pattern in a saved graph. Conditions on the same vertex or edge are combined with AND."""
    filters = {
        name: " AND ".join(f"({cond})" for key, cond in options.where if key == name)
        for name, _ in options.where
    }
    motif = Motif(
        parse_pattern(*options.edges),
        filters,
        parse_pattern(*options.without),
        options.ascending,
    )
    graph = load_graph(spark, options.graph_dir)
    if options.count:
        return count_matches(graph, {" ".join(options.edges): motif}, options.distinct)
    return find(graph, motif, options.distinct)


def _routes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the shortest routes between two vertices of a saved graph."""
    graph = load_graph(spark, options.graph_dir)
    id_type = str if dict(graph.vertices.dtypes)["id"] == "string" else int
    endpoints = id_type(options.origin), id_type(options.destination)
    return shortest_routes(
        graph,
        *endpoints,
        options.weight,
        directed=not options.undirected,
        all_ties=not options.one,
    )


def _build_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Index a saved graph for bulk vertex-pair queries, and report the row count of each index table."""
    if options.weight and options.kind != "routes":
        raise SystemExit("Only an index of routes takes a weight")
    graph, (index_cls, _) = (
        load_graph(spark, options.graph_dir),
        INDEX_TYPES[options.kind],
    )
    build_kwargs = {"weight": options.weight} if options.weight else {}
    index = index_cls.build(
        graph.undirected() if options.undirected else graph,
        options.index_dir,
        **build_kwargs,
    )
    return union_by_name(
        *(
            df.selectExpr(f"'{name}' AS table", "count(*) AS rows")
            for name, df in vars(index).items()
        )
    )


def _query_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query a saved index with a Parquet table of vertex pairs (columns src and dst)."""
    index_cls, query_fn = INDEX_TYPES[options.kind]
    return query_fn(
        index_cls.load(spark, options.index_dir), spark.read.parquet(options.pairs)
    )


def _compute_edge_loads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Route a Parquet table of trips (columns src and dst) and sum the traffic on each edge."""
    return RouteIndex.load(spark, options.index_dir).loads(
        spark.read.parquet(options.trips), amount=options.amount
    )


def _find_nearest_sites(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the nearest site for each vertex in a route index, given a Parquet table of sites (column id)."""
    return RouteIndex.load(spark, options.index_dir).nearest(
        spark.read.parquet(options.sites), options.inbound
    )


def _count_letters(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the lines in text files that contain each of the given letters."""
    return count_letter_lines(spark, options.path, options.letters)
