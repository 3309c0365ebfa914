"""Tests for model accuracy on held-out rows and for label leakage."""

import random
import shutil
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from edgeloom import Graph
from edgeloom.learning.embeddings import embed_vertices
from edgeloom.learning.links import predict_links
from edgeloom.operators import suggestions
from edgeloom.plans.models import queries
from edgeloom.runtime.concurrency import run_in_parallel
from edgeloom.sources.dataset import read_table, social_graph, table_path
from tests import brute_force
from tests.comparison import assert_same_rows, connect_duckdb
from tests.graphs import table

LATEST_TRIPS = "(FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY logged_at DESC) = 1)"


def run_duckdb_query(data_dir, sql):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


@pytest.fixture
def tampered(spark, medium_data, tmp_path):
    """Return a factory that copies the dataset, overwriting columns of one table with SQL expressions."""

    def copy_with_overrides(table_name, **column_exprs):
        for other_table in {"stations", "trips", "people", "relationships"} - {
            table_name
        }:
            shutil.copyfile(
                table_path(medium_data, other_table), table_path(tmp_path, other_table)
            )
        tampered_df = read_table(spark, medium_data, table_name).withColumns(
            {column: F.expr(sql) for column, sql in column_exprs.items()}
        )
        tampered_df.write.parquet(table_path(tmp_path, table_name))
        return str(tmp_path)

    return copy_with_overrides


def get_leakage_checked_predictions(spark, query, data_dir, tampered_dir, key):
    """Return the query result after asserting that its predictions (the last column) match on the tampered data."""

    def run_query(input_dir):
        return query(spark, input_dir).orderBy(key).toPandas()

    predictions, tampered_predictions = run_in_parallel(
        spark, lambda: run_query(data_dir), lambda: run_query(tampered_dir)
    )
    assert predictions[key].equals(tampered_predictions[key])
    assert predictions.iloc[:, -1].to_numpy() == pytest.approx(
        tampered_predictions.iloc[:, -1].to_numpy(), rel=1e-3
    )
    return predictions


def test_trip_duration_prediction(spark, medium_data, tampered):
    tampered_dir = tampered(
        "trips",
        duration="IF(trip_id % 5 = 0 AND duration BETWEEN 1 AND 86400, 1, duration)",
    )
    predictions = get_leakage_checked_predictions(
        spark, queries.trip_duration_model, medium_data, tampered_dir, "trip_id"
    )
    examples_sql = f"FROM {LATEST_TRIPS} WHERE duration BETWEEN 1 AND 86400"
    [(median,)] = run_duckdb_query(
        medium_data, f"SELECT median(duration) {examples_sql} AND trip_id % 5 <> 0"
    )
    held_out = run_duckdb_query(
        medium_data, f"SELECT trip_id, duration {examples_sql} AND trip_id % 5 = 0"
    )
    assert sorted(zip(predictions.trip_id, predictions.duration)) == sorted(held_out)
    assert predictions.predicted_duration.between(1, 86400).all()
    assert (
        predictions.predicted_duration - predictions.duration
    ).abs().mean() < 0.6 * (median - predictions.duration).abs().mean()


def test_rider_type_prediction(spark, medium_data, tampered):
    tampered_dir = tampered(
        "trips", subscriber_type="IF(trip_id % 5 = 0, 'Customer', subscriber_type)"
    )
    predictions = get_leakage_checked_predictions(
        spark, queries.rider_type_model, medium_data, tampered_dir, "trip_id"
    )
    is_training_row = "coalesce(subscriber_type IN ('Customer', 'Subscriber') AND trip_id % 5 <> 0, false)"
    expected_ids = run_duckdb_query(
        medium_data, f"SELECT trip_id FROM {LATEST_TRIPS} WHERE NOT {is_training_row}"
    )
    assert sorted(zip(predictions.trip_id)) == sorted(expected_ids)
    assert predictions.customer_score.between(0, 1).all()
    customer_scores, subscriber_scores = (
        predictions.customer_score[predictions.is_customer == label].to_numpy()
        for label in (True, False)
    )
    assert (customer_scores[:, None] > subscriber_scores).mean() > 0.8


def test_age_prediction(spark, medium_data, tampered):
    tampered_dir = tampered("people", age="IF(id % 5 = 0, 99, age)")
    predictions = get_leakage_checked_predictions(
        spark, queries.age_from_neighbours, medium_data, tampered_dir, "id"
    )
    [(median,)] = run_duckdb_query(
        medium_data, "SELECT median(age) FROM people WHERE id % 5 <> 0"
    )
    assert sorted(zip(predictions.id)) == sorted(
        run_duckdb_query(
            medium_data, "SELECT id FROM people WHERE id % 5 = 0 OR age IS NULL"
        )
    )
    assert np.isfinite(predictions.predicted_age).all()
    assert (predictions.predicted_age - predictions.age).abs().mean() < 0.7 * (
        median - predictions.age
    ).abs().mean()


def test_station_clusters(spark, medium_data):
    assignments = (
        queries.station_usage_clusters(spark, medium_data)
        .toPandas()
        .set_index("station")
        .sort_index()
    )
    departures = pd.DataFrame(
        run_duckdb_query(
            medium_data, "SELECT start_station, hour(start_time) FROM trips"
        )
    ).dropna()
    counts = pd.crosstab(departures[0], departures[1])
    counts = counts[counts.sum(axis=1) >= 10]
    assert assignments.departures.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    centroids = np.array(
        [
            profiles[assignments.cluster_id == cluster].mean(axis=0)
            for cluster in range(3)
        ]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments.cluster_id).mean() >= 0.95
    assert (
        squared_distances[range(len(assignments)), assignments.cluster_id].sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_link_prediction(spark, medium_data, tampered):
    friend_edges = (
        social_graph(spark, medium_data)
        .filter_edges("relationship = 'friend'")
        .valid_edges()
    )
    prior_friends = brute_force.neighbours(
        friend_edges.where("created_at IS NULL OR created_at < '2024-03-25'").collect()
    )
    all_friends = brute_force.neighbours(friend_edges.collect())
    tampered_dir = tampered(
        "relationships", dst="IF(created_at >= '2024-03-25', NULL, dst)"
    )
    predictions = get_leakage_checked_predictions(
        spark,
        queries.friend_link_prediction,
        medium_data,
        tampered_dir,
        ["id", "candidate_id"],
    )
    ranked = defaultdict(list)
    for row in predictions.sort_values(
        ["score", "candidate_id"], ascending=[False, True]
    ).itertuples():
        assert row.candidate_id not in {row.id, *prior_friends[row.id], *ranked[row.id]}
        ranked[row.id].append(row.candidate_id)
        assert row.place == len(ranked[row.id]) <= 10
    assert set(ranked) == {person for person in prior_friends if prior_friends[person]}
    assert (
        np.mean(
            [
                friend in ranked[person]
                for person in prior_friends
                for friend in all_friends[person] - prior_friends[person]
            ]
        )
        > 0.3
    )


def test_link_predictions_are_independent_of_hub_thresholds(spark, monkeypatch):
    rng, people = random.Random(33), range(400)
    pairs = [
        (hub, neighbour)
        for hub, degree in enumerate((300, 280, 40))
        for neighbour in rng.sample(people, degree)
    ]
    pairs += [
        (person, (person + rng.randint(1, 9)) % 400)
        for person in rng.choices(people, k=500)
    ]
    rows = [
        (*pair, rng.random() < 0.95, datetime(2024, 3, rng.choice([1] * 19 + [20])))
        for pair in pairs
    ]
    edges = table(spark, rows, "src long, dst long, tie boolean, at timestamp_ntz")
    graph = Graph(table(spark, people, "id long"), edges)

    def predict_with_limits(hub_degree, max_hubs):
        monkeypatch.setattr(suggestions, "HUB_DEGREE", hub_degree)
        monkeypatch.setattr(suggestions, "MAX_HUBS", max_hubs)
        return predict_links(graph, "tie", "at", datetime(2024, 3, 25))

    without_hubs = predict_with_limits(10**9, 1024).collect()
    for limits in ((4, 1024), (256, 1024), (4, 1)):
        assert_same_rows(predict_with_limits(*limits), without_hubs)


def test_person_embeddings_score_linked_pairs_above_random_pairs(spark, small_data):
    embeddings = queries.person_embeddings(spark, small_data)
    vectors = {
        row.id: np.array(row.embedding) for row in embeddings.orderBy("id").collect()
    }
    linked_scores = np.array(
        [
            vectors[src] @ vectors[dst]
            for src, dst in social_graph(spark, small_data).links().collect()
        ]
    )
    random_scores = [
        vectors[a] @ vectors[b]
        for a, b in np.random.default_rng(0).choice(list(vectors), (2000, 2))
    ]
    assert (linked_scores[:, None] > random_scores).mean() > 0.8


def test_embeddings_score_held_out_links_above_random_pairs(spark, medium_data):
    graph = social_graph(spark, medium_data)
    is_held_out = F.expr("pmod(xxhash64(src, dst), 10) = 0")
    embeddings = embed_vertices(graph.with_edges(graph.links().where(~is_held_out)))
    vectors = {
        row.id: np.array(row.embedding) for row in embeddings.orderBy("id").collect()
    }
    assert len(vectors) == graph.vertices.count()
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    linked_scores = np.array(
        [
            vectors[src] @ vectors[dst]
            for src, dst in graph.links().where(is_held_out).collect()
        ]
    )
    random_scores = [
        vectors[a] @ vectors[b]
        for a, b in np.random.default_rng(0).choice(list(vectors), (2000, 2))
    ]
    assert (linked_scores[:, None] > random_scores).mean() > 0.8
