"""Team graph queries. Player ids are strings, so '10' sorts before '9'."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.rules import make_typed_udf
from edgeloom.operators.messages import (
    in_neighbour_sets,
    with_lowest_in_neighbour,
    propagate_min,
)
from edgeloom.sources.dataset import team_graph

RATING_RECORD_SCHEMA = "struct<id: string, rating: bigint>"


def teammate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's distinct in-neighbours: the players who list them as a teammate."""
    return in_neighbour_sets(team_graph(spark, data_dir)).selectExpr(
        "id",
        "bigint(size(neighbours)) AS teammate_count",
        "array_join(neighbours, ',') AS teammate_ids",
    )


def lowest_rated_teammate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player with their lowest-rated in-neighbour."""
    players = with_lowest_in_neighbour(team_graph(spark, data_dir), "rating")
    return players.selectExpr(
        "id", "rating", "lowest.id AS teammate_id", "lowest.value AS teammate_rating"
    )


def lowest_rating_spread(
    spark: SparkSession, data_dir: str, iterations: int = 4
) -> DataFrame:
    """Propagate the minimum rating for ``iterations`` hops and return each player's minimum and its source id."""
    players = propagate_min(team_graph(spark, data_dir), "rating", iterations)
    return players.selectExpr(
        "id", "rating", "lowest.value AS min_rating", "lowest.id AS min_rating_id"
    )


def lower_rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower-rated endpoint of each teammate edge, using Python UDFs over structs."""
    record_udf = make_typed_udf(_rating_record, RATING_RECORD_SCHEMA, skip_nulls=False)
    min_rating_udf = make_typed_udf(_min_rating_record, RATING_RECORD_SCHEMA)
    min_record = min_rating_udf(
        *(
            record_udf(F.col(f"{end}.id"), F.col(f"{end}.rating"))
            for end in ("src", "dst")
        )
    )
    edges = (
        team_graph(spark, data_dir)
        .triplets()
        .select("edge.src", "edge.dst", min_record.alias("lower"))
    )
    return edges.selectExpr(
        "src", "dst", "lower.id AS lower_id", "lower.rating AS lower_rating"
    )


def _rating_record(player: str, rating: int | None) -> dict:
    return {"id": player, "rating": rating}


def _min_rating_record(first: dict, second: dict) -> dict:
    """Return the lower-rated record, sorting null ratings last and breaking ties by smaller id."""
    return min(
        first,
        second,
        key=lambda record: (
            record["rating"] is None,
            record["rating"] or 0,
            record["id"],
        ),
    )
