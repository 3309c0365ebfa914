"""Management graph queries. Edges point from a manager to a direct report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.centrality import betweenness, closeness
from edgeloom.operators.hierarchy import chart_levels, downstream_reach
from edgeloom.operators.reach_index import ReachabilityIndex
from edgeloom.runtime.storage import scratch_path
from edgeloom.sources.dataset import management_graph


def reversed_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reporting line reversed, pointing from the report to the manager."""
    return management_graph(spark, data_dir).reverse().edges


def management_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's direct and total report counts, the depth below them, and whether they are in a cycle."""
    reach = downstream_reach(
        management_graph(spark, data_dir).filter_edges("relationship = 'manager'")
    )
    return reach.withColumnsRenamed(
        {"children": "direct_reports", "descendants": "all_reports"}
    )


def management_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign org chart levels, collapsing reporting cycles into units and placing each unit below all its managers."""
    chart = chart_levels(
        management_graph(spark, data_dir).filter_edges("relationship = 'manager'")
    )
    return chart.withColumnRenamed("level", "chart_level")


def manager_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's closeness centrality from their weighted distances to everyone connected to them."""
    return closeness(management_graph(spark, data_dir), "weight")


def manager_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's betweenness centrality: their share of the weighted shortest paths between others."""
    return betweenness(management_graph(spark, data_dir), "weight")
