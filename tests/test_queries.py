"""Test every named query against its reference SQL on sample data, edge-case data and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from edgeloom.plans import catalog, get_reference_sql
from edgeloom.sources.dataset import SCHEMAS, table_path
from tests.awkward_data import write_edge_case_data
from tests.comparison import assert_matches_sql, physical_plan

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
PYTHON_WORKER_QUERIES = {
    "array_squares",
    "lower_rating_records",
    "manager_betweenness",
    "manager_closeness",
    "user_function_squares",
}


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(small_data, name)).empty_table(),
            table_path(data_dir, name),
        )
    return data_dir


@pytest.fixture(scope="module")
def awkward_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_data(data_dir)
    return data_dir


def check(spark, query, data_dir):
    """Compare a query with its reference SQL, if any, and return its row count and physical plan."""
    result = query(spark, data_dir)
    sql = get_reference_sql(query)
    return (
        assert_matches_sql(result, sql, data_dir) if sql else len(result.collect())
    ), physical_plan(result)


def start_selected_query_checks(request, spark, data_dir):
    """Submit checks for the selected queries to a thread pool and return the futures by query name.

    Running them concurrently saves time and verifies that the queries can share a SparkSession.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {name: pool.submit(check, spark, QUERIES[name], data_dir) for name in names}


@pytest.fixture(scope="module")
def sample_results(request, spark, small_data):
    return start_selected_query_checks(request, spark, small_data)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_data):
    return start_selected_query_checks(request, spark, empty_data)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_data):
    return start_selected_query_checks(request, spark, awkward_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_and_plan(name, sample_results):
    row_count, plan = sample_results[name].result()
    assert row_count > 0
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
    assert ("Arrow" in plan) == (name in PYTHON_WORKER_QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_tables(name, awkward_results):
    row_count, _ = awkward_results[name].result()
    assert name in QUERIES_WITH_SQL or row_count > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(name, empty_results):
    row_count, _ = empty_results[name].result()
    assert name in QUERIES_WITH_SQL or row_count == 0


@pytest.mark.parametrize(
    "name, fragment",
    [
        ("top_in_degree", "ReadSchema: struct<end_station:string>"),
        ("eye_color_sql_view", "StringStartsWith(eye_color,b)"),
        ("friend_subgraph", "EqualTo(relationship,friend)"),
        ("neighbour_age_sums", "ReadSchema: struct<id:bigint,age:bigint>"),
        ("two_hop_chains", "ReadSchema: struct<id:bigint>"),
        ("mutual_links", "GreaterThan(age,30)"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, small_data, stored_plans, name, fragment
):
    assert fragment in "\n".join(stored_plans(QUERIES[name](spark, small_data)))


@pytest.mark.parametrize("name", ["tied_shortest_routes", "management_levels"])
def test_iterative_plans_use_only_equi_joins(spark, small_data, stored_plans, name):
    plans = "\n".join(stored_plans(QUERIES[name](spark, small_data)))
    assert not any(
        node in plans
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "Python", "Arrow")
    )
