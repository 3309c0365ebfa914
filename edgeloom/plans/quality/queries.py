"""Data quality checks across all graphs in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.audit import audit_graph
from edgeloom.operators.tables import union_by_name
from edgeloom.sources import dataset


def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each graph for null and duplicate ids, invalid edges, self-loops, parallel edges and isolated vertices."""
    station_vertices = dataset.read_table(
        spark, data_dir, "stations"
    ).withColumnRenamed("name", "id")
    graphs = {
        "bike": Graph(station_vertices, dataset.bike_graph(spark, data_dir).edges),
        "social": dataset.social_graph(spark, data_dir),
        "management": dataset.management_graph(spark, data_dir),
        "team": dataset.team_graph(spark, data_dir),
        "road": dataset.road_graph(spark, data_dir),
    }
    return union_by_name(
        *(
            audit_graph(graph).select(F.lit(name).alias("graph"), "*")
            for name, graph in graphs.items()
        )
    )
