from edgeloom.learning.embeddings import embed_vertices
from edgeloom.runtime import adjacency
from edgeloom.runtime.snapshots import pin
from tests.graphs import random_sample_graph


def test_shuffle_files_do_not_accumulate_across_iterations(
    spark, monkeypatch, new_shuffle_bytes
):
    def measuring_pin(*args):
        shuffle_bytes.append(new_shuffle_bytes())
        return pin(*args)

    shuffle_bytes = []
    embedding_table_bytes = 4000 * 32 * 8
    monkeypatch.setattr(adjacency, "pin", measuring_pin)
    monkeypatch.setattr(adjacency, "LIGHT_TASK_ROWS", 1000)
    assert (
        embed_vertices(
            random_sample_graph(56, 4000, 8000).graph(spark), iterations=7
        ).count()
        == 4000
    )
    assert (
        len(shuffle_bytes) == 7
        and min(shuffle_bytes[-2:]) - shuffle_bytes[0] < 4 * embedding_table_bytes
    )
