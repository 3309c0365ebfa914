from edgeloom.operators.forest import find_roots
from tests.graphs import table
from tests.traffic import measure_io


def test_pointer_jumping_skips_vertices_with_resolved_roots(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    pointers = [(n, n - 1) for n in range(1, 60)] + [
        (leaf, 0) for leaf in range(100, 3000)
    ]
    io_metrics = measure_io(
        spark,
        lambda: find_roots(
            table(spark, pointers, "id long, parent long")
        ).frame.collect(),
    )
    assert sorted(row[:2] for row in io_metrics.result) == [
        (id, 0) for id, _ in pointers
    ]
    assert io_metrics.rows < 12 * len(pointers)
