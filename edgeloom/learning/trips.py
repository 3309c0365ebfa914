"""Models trained on the trip log: duration regression, rider classification and station clustering."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.parsing import parse_decimal
from edgeloom.learning.linear import (
    fit_classifier,
    fit_regression,
    build_hinge_features,
)
from edgeloom.runtime.concurrency import run_in_parallel
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped

MAX_TRIP_SECONDS = 86_400
KM_PER_DEGREE = 111.2
DISTANCE_KNOTS = [math.log(km) for km in (0.03, 0.25, 1, 4, 10, 16, 64)]
DURATION_KNOTS = [math.log(seconds) for seconds in (30, 300, 900, 1800, 3600, 14_400)]
PACE_KNOTS = (-2, -0.3, 0, 0.3, 0.7, 2)


@scoped
def predict_durations(
    training: DataFrame, trips: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add ``predicted_duration`` in seconds to ``trips``, fitted on ``training`` rows with a positive ``duration``.

    A regression predicts log duration from distance, start time and rider type. Each prediction is
    then adjusted by the route's mean residual, shrunk towards zero for routes with few trips.
    """
    coordinates_df = materialize(_get_station_coordinates(stations)).frame
    is_round_trip = F.col("start_station") == F.col("end_station")
    is_customer = F.lower(F.trim("subscriber_type")) == "customer"
    features = [
        *build_hinge_features(F.log("_km"), DISTANCE_KNOTS),
        F.col("_km").isNull(),
        is_round_trip,
        is_customer,
        is_round_trip & is_customer,
        *_build_time_of_week_features(F.col("start_time"), harmonics=2),
    ]
    train_df = _with_route_features(training, coordinates_df)
    log_prediction = fit_regression(train_df, features, F.log("duration"))

    # The regression is unreliable without a distance, so use a weaker prior and give the route's own trips more weight.
    prior_weight = F.when(F.count("_km") > 0, 8).otherwise(0.5)
    correction = F.sum(F.log("duration") - log_prediction) / (
        F.count("*") + prior_weight
    )
    corrections_df = train_df.groupBy("_route").agg(correction.alias("_correction"))
    predicted_seconds = F.exp(log_prediction + F.coalesce("_correction", F.lit(0.0)))
    clipped_seconds = F.least(
        F.greatest(predicted_seconds, F.lit(1.0)), F.lit(MAX_TRIP_SECONDS)
    )
    features_df = skew_safe_join(
        _with_route_features(trips, coordinates_df), corrections_df, "_route", "left"
    )
    return features_df.select(
        *trips.columns, clipped_seconds.alias("predicted_duration")
    )


@scoped
def score_customers(trips: DataFrame, label: Column) -> DataFrame:
    """Add ``customer_score``, the probability of a casual rider, to ``trips``. Trains on rows with a non-null ``label``.

    Casual riders are slower than others on the same route, and favour weekends and round trips.
    """
    log_duration = F.log("duration")
    keyed_df = trips.withColumn("_route", _route_key())
    route_stats_df = keyed_df.groupBy("_route").agg(
        F.avg(log_duration).alias("_usual"), F.count(log_duration).alias("_trips")
    )
    features_df = materialize(skew_safe_join(keyed_df, route_stats_df, "_route")).frame
    features = [
        *build_hinge_features(log_duration, DURATION_KNOTS),
        *build_hinge_features(log_duration - F.col("_usual"), PACE_KNOTS),
        log_duration.isNull(),
        1 / (F.col("_trips") + 1),
        F.col("start_station") == F.col("end_station"),
        *_build_time_of_week_features(F.col("start_time"), harmonics=3),
    ]
    probability = fit_classifier(features_df.where(label.isNotNull()), features, label)
    return features_df.select(*trips.columns, probability.alias("customer_score"))


@scoped
def cluster_stations(
    trips: DataFrame, clusters: int = 3, min_departures: int = 10, restarts: int = 3
) -> DataFrame:
    """Cluster stations by k-means on their hourly departure distributions.

    Returns ``station``, ``departures`` and ``cluster_id`` from the seeded run with the lowest training cost.
    """
    departures_df = trips.selectExpr(
        "start_station AS station", "hour(start_time) AS hour"
    ).dropna()
    hourly_shares = F.array(
        *(F.count_if(F.col("hour") == hour) / F.count("*") for hour in range(24))
    )
    profiles = materialize(
        departures_df.groupBy("station")
        .agg(F.count("*").alias("departures"), hourly_shares.alias("shares"))
        .where(F.col("departures") >= min_departures)
    )
    if not profiles.rows:
        return profiles.frame.selectExpr("station", "departures", "0 AS cluster_id")
    features_df = profiles.frame.withColumn("features", array_to_vector("shares"))
    fit_tasks = [
        partial(KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-5).fit, features_df)
        for seed in range(restarts)
    ]
    models = run_in_parallel(trips.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).selectExpr(
        "station", "departures", "prediction AS cluster_id"
    )


def _get_station_coordinates(stations: DataFrame) -> DataFrame:
    """Return the mean latitude and longitude per station name, ignoring unparseable or invalid coordinates."""
    parsed_df = stations.select(
        "name", parse_decimal("lat").alias("lat"), parse_decimal("lon").alias("lon")
    )
    valid_df = parsed_df.where(
        "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)"
    )
    return valid_df.groupBy("name").agg(F.avg("lat"), F.avg("lon"))


def _route_key() -> Column:
    return F.xxhash64("start_station", F.lit(0), "end_station")


def _with_route_features(trips: DataFrame, coordinates_df: DataFrame) -> DataFrame:
    """Add the ``_route`` join key and the straight-line distance ``_km``.

    The distance is 0 for round trips, and otherwise null if either station has no coordinates.
    """
    for endpoint in ("start", "end"):
        trips = skew_safe_join(
            trips,
            coordinates_df.toDF(
                f"{endpoint}_station", f"_{endpoint}_lat", f"_{endpoint}_lon"
            ),
            f"{endpoint}_station",
            "left",
        )
    distance_deg = F.expr(
        "hypot(_end_lat - _start_lat, (_end_lon - _start_lon) * cos(radians(_start_lat)))"
    )
    distance_km = F.when(F.col("start_station") == F.col("end_station"), 0.0).otherwise(
        KM_PER_DEGREE * distance_deg
    )
    return trips.withColumns({"_route": _route_key(), "_km": distance_km})


def _build_time_of_week_features(timestamp: Column, harmonics: int) -> list[Column]:
    """Build Fourier features for the hour of day, a weekend indicator, and their interaction terms."""
    is_weekend = (F.weekday(timestamp) >= 5).cast("double")
    angle = F.hour(timestamp) * (2 * math.pi / 24)
    fourier_terms = [
        trig_fn(angle * harmonic)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]
    return [is_weekend, *fourier_terms, *(is_weekend * term for term in fourier_terms)]
