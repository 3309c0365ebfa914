"""ML model queries. Ids divisible by 5 form a holdout set, so predictions can be evaluated against ground truth."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.learning.attributes import predict_from_neighbours
from edgeloom.learning.embeddings import embed_vertices
from edgeloom.learning.links import predict_links
from edgeloom.learning.trips import (
    MAX_TRIP_SECONDS,
    cluster_stations,
    predict_durations,
    score_customers,
)
from edgeloom.operators.ordering import get_latest_records
from edgeloom.plans.social.queries import IS_FRIEND, LAST_WEEK_START
from edgeloom.runtime.snapshots import materialize
from edgeloom.sources.dataset import read_table, social_graph


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations of holdout trips. Predictions can weight routes with few trips."""
    examples = _latest_trips(spark, data_dir).where(
        F.col("duration").between(1, MAX_TRIP_SECONDS)
    )
    is_holdout = _is_holdout("trip_id")
    stations = read_table(spark, data_dir, "stations")
    predictions = predict_durations(
        examples.where(~is_holdout), examples.where(is_holdout), stations
    )
    return predictions.select("trip_id", "duration", "predicted_duration")


def rider_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the casual-rider probability for holdout trips and trips with a missing or invalid rider type."""
    is_customer = F.expr(
        "CASE subscriber_type WHEN 'Customer' THEN true WHEN 'Subscriber' THEN false END"
    )
    training_label = F.when(~_is_holdout("trip_id"), is_customer)
    scored = score_customers(_latest_trips(spark, data_dir), training_label)
    return scored.where(training_label.isNull()).select(
        "trip_id", is_customer.alias("is_customer"), "customer_score"
    )


def station_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 3
) -> DataFrame:
    """Cluster stations with at least ten departures by their hourly departure profile."""
    return cluster_stations(read_table(spark, data_dir, "trips"), clusters)


def age_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict age from graph neighbours for people who are in the holdout set or have a null age."""
    training_age = F.when(~_is_holdout("id"), F.col("age"))
    people = predict_from_neighbours(
        social_graph(spark, data_dir), training_age, close=IS_FRIEND
    )
    return people.where(training_age.isNull()).selectExpr(
        "id", "age", "predicted AS predicted_age"
    )


def friend_link_prediction(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Predict each person's most likely new friends in the last week, using data from earlier weeks."""
    return predict_links(
        social_graph(spark, data_dir), IS_FRIEND, "created_at", LAST_WEEK_START, count
    )


def person_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Return a unit-length embedding per person. People who are close in the graph have a large dot product."""
    return embed_vertices(social_graph(spark, data_dir), dimensions).select(
        "id", "embedding"
    )


def _is_holdout(id_col: str) -> Column:
    return F.col(id_col) % 5 == 0


def _latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = (
        "trip_id",
        "logged_at",
        "duration",
        "start_time",
        "start_station",
        "end_station",
        "subscriber_type",
    )
    trips = read_table(spark, data_dir, "trips").select(*columns)
    return materialize(
        get_latest_records(trips, "trip_id", "logged_at").drop("logged_at")
    ).frame
