import os
from contextlib import suppress
from pathlib import Path

import pytest

from edgeloom.operators import ordering, suggestions
from edgeloom.runtime import adjacency, skew, snapshots
from edgeloom.runtime.storage import list_child_names, get_shared_folder
from edgeloom.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Reduce per-job overhead, which dominates the runtime of these tests.
        "spark.buffer.pageSize": "1m",
        # Use Spark's default so that the skew tests also hold for externally configured sessions.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        # A DST transition within the trip dates exposes accidental conversions via the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def stored(monkeypatch):
    """Record the physical plan and observation of every snapshot written during the test."""
    recorded = []
    original_observe = snapshots._observe

    def observe_and_record(df, metrics):
        observed, observation = original_observe(df, metrics)
        recorded.append(
            (df._jdf.queryExecution().executedPlan().toString(), observation)
        )
        return observed, observation

    monkeypatch.setattr(snapshots, "_observe", observe_and_record)
    return recorded


@pytest.fixture
def stored_plans(stored):
    """Return a function listing the physical plans of all snapshots so far (including in loops) and of a result."""
    return lambda result: [
        *(plan for plan, _ in stored),
        result._jdf.queryExecution().executedPlan().toString(),
    ]


@pytest.fixture
def stored_rows(stored):
    """Return a function listing the row counts of all snapshots so far."""
    return lambda: [observation.get["rows"] for _, observation in stored]


@pytest.fixture
def new_snapshots(spark):
    """Return a function listing the paths created in the shared folder since the test started."""
    folder = get_shared_folder(spark)
    existing_names = set(list_child_names(spark, folder))
    return lambda: {
        f"{folder}/{name}"
        for name in list_child_names(spark, folder)
        if name not in existing_names
    }


@pytest.fixture
def new_shuffle_bytes(spark):
    """Return a function summing the sizes of shuffle files written during the test that are still on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    return lambda: sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the size thresholds so that a few dozen rows exercise the hub, tiling and multi-task code paths."""
    monkeypatch.setattr(snapshots, "MIN_ROWS_PER_TASK", 40)
    monkeypatch.setattr(snapshots, "MAX_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(adjacency, "MIN_HUB_EDGES", 3)
    monkeypatch.setattr(adjacency, "LIGHT_TASK_ROWS", 40)
    monkeypatch.setattr(skew, "PAIRS_PER_TILE", 16)
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 3)
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 5)
    monkeypatch.setattr(suggestions, "HUB_DEGREE", 4)
    monkeypatch.setattr(suggestions, "MAX_HUBS", 5)


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def override(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override
    for name, value in original_values.items():
        spark.conf.set(name, value)
