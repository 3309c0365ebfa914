import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgeloom.llm import batches, records
from edgeloom.llm.records import (
    CorruptRecordError,
    frame,
    read_records,
    unframe,
    write_records,
)
from edgeloom.llm.token_counts import count_field_tokens, count_tokens
from edgeloom.llm.tokenizer import Encoder, TokenizerConfig
from tests.comparison import assert_same_rows
from tests.graphs import table
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    random_prose,
    rank,
    tokenizer_path,
    random_chinese_text,
    with_edge_case_rows,
)

FRAGMENTS = [*"ab1.,'sé漢🙂 \n\t\r\x1c\x85\xa0 　﻿", " ", "  ", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return with_edge_case_rows(
        [
            random_prose(rng, size).replace("k ", "\n")
            for size in (30, 5, 200, 1, 20_000, *range(40, 60))
        ]
    )


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with spaces"
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        write_records(documents(spark, rows), str(path))
    finally:
        spark.conf.unset(conf_key)
    return path


@pytest.mark.parametrize(
    "name, specials_as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_ids_and_spans_match_reference_tokenizer(name, specials_as_text, monkeypatch):
    monkeypatch.setattr(batches, "REMEMBERED_BYTES", 1500)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    encoder = Encoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8"), 2, specials_as_text
    )

    @settings(deadline=None, max_examples=400)
    @given(TEXTS)
    def check(texts):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        ids, offsets = encoder.documents(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            [*enc.ids, 2] for enc in expected
        ]
        starts, ends, _ = encoder.spans(pa.array(texts))
        shifts = accumulate(map(len, texts), initial=0)
        assert [*zip(starts, ends)] == [
            (a + shift, b + shift)
            for enc, shift in zip(expected, shifts)
            for a, b in enc.offsets
        ]

    check()


@pytest.mark.parametrize("line_length", [12, 300])
def test_cache_stays_within_memory_limit_for_text_without_spaces(
    monkeypatch, line_length
):
    monkeypatch.setattr(batches, "REMEMBERED_BYTES", 20_000)
    encoder = Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"), 2, False)
    rng = random.Random(20)
    for _ in range(4):
        texts = [
            "\n".join(
                random_chinese_text(rng, line_length)
                for _ in range(3000 // line_length)
            )
            for _ in range(3)
        ]
        ids, offsets = encoder.documents(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts)
        assert encoder._chunk_ids.held_bytes <= (20_000 if line_length == 12 else 0)


def test_missing_tokenizer_dir_raises_helpful_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        TokenizerConfig().on_workers(spark)


def test_records_round_trip_in_doc_id_order(spark, rows, folder):
    result = read_records(spark, str(folder)).collect()
    assert [row.doc_id for row in result] == sorted(
        (doc_id for doc_id, _ in rows), key=rank
    )
    assert [row.start for row in result] == [
        *accumulate((row.n_tokens for row in result[:-1]), initial=0)
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    expected = zip(
        (doc_id for doc_id, _ in rows), reference_token_ids([text for _, text in rows])
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_shards_are_readable_without_index(rows, folder):
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", (crc // 2**15 + crc * 2**17 + 0xA282EAD8) % 2**32)

    shards = sorted(folder.glob("shard-*.rec"))
    doc_ids = []
    for shard in shards:
        with shard.open("rb") as file:
            while length := file.read(8):
                assert file.read(4) == masked_crc(length)
                payload = file.read(*struct.unpack("<Q", length))
                assert file.read(4) == masked_crc(payload)
                doc_ids.append(
                    None if payload[8] else struct.unpack_from("<q", payload)[0]
                )
    assert len(shards) > 1
    assert doc_ids == sorted((doc_id for doc_id, _ in rows), key=rank)


def test_seeded_shuffle_is_deterministic(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, str(folder), seed).collect() for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and shuffled != other_seed and shuffled != unshuffled
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_record_corruption_is_detected():
    record = frame(7, np.array([1, 70_000, 2]))
    assert unframe(record)[1].tolist() == [1, 70_000, 2]
    # Simulate corruption by truncating at every offset and flipping a bit in each byte.
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe(corrupted)


def test_task_retry_leaves_no_partial_output_and_truncated_shard_fails_read(
    spark, tmp_path, monkeypatch
):
    def fail_first_attempt(doc_id, ids):
        if not TaskContext.get().attemptNumber():
            raise OSError("A failure made up for the test")
        return frame(doc_id, ids)

    monkeypatch.setattr(records, "frame", fail_first_attempt)
    path = f"{tmp_path}/records"
    df = documents(spark, [(2, "b"), (1, "a c")])
    write_records(df, path)
    assert_same_rows(read_records(spark, path).drop("ids"), [(1, 0, 3), (2, 3, 2)])
    with pytest.raises(FileExistsError):
        write_records(df, path)
    shard = min(Path(path).glob("shard-*"))
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_records(spark, path).collect()


def test_line_spans_cover_documents_without_gaps_or_overlap(spark, rows):
    expected = []
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        midpoints = (
            np.array(
                [
                    a + b
                    for a, b in tokenizer.encode(
                        text or "", add_special_tokens=False
                    ).offsets
                ]
            )
            / 2
        )
        line_ends = [
            min(end, len(text or ""))
            for end in accumulate(len(line) + 1 for line in (text or "").split("\n"))
        ]
        for line_idx, (start, end) in enumerate(zip([0, *line_ends], line_ends)):
            n_tokens = int(((start < midpoints) & (midpoints <= end)).sum())
            expected.append(
                (
                    doc_id,
                    line_idx,
                    "paragraph" if line_idx else "title",
                    start,
                    end,
                    n_tokens,
                    len(midpoints),
                )
            )
    assert_same_rows(
        count_tokens(documents(spark, rows)).drop("token_share", "n_crossing"), expected
    )


@pytest.mark.parametrize("rule", ["first_character", "midpoint", "last_character"])
def test_tokens_crossing_section_boundaries_are_assigned_by_rule(spark, rule):
    text = "Unbelievable 漢字🙂 headings\n\n follow"
    token_spans = (
        Tokenizer.from_file(tokenizer_path())
        .encode(text, add_special_tokens=False)
        .offsets
    )
    get_position = {
        "first_character": lambda a, b: a + 1,
        "midpoint": lambda a, b: (a + b) / 2,
        "last_character": max,
    }[rule]
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end + 1)]
    expected = [
        (
            start,
            end,
            sum(start < get_position(a, b) <= end for a, b in token_spans),
            float(
                sum(
                    max(0, min(b, end) - max(a, start)) / (b - a)
                    for a, b in token_spans
                )
            ),
            sum(a < start < b or a < end < b for a, b in token_spans),
        )
        for start, end in spans
    ]
    schema = (
        "doc_id long, text string, parts array<struct<title: string, a: int, b: int>>"
    )
    df = table(
        spark,
        [(0, "first", []), (1, text, [("part", *span) for span in spans])],
        schema,
    ).coalesce(1)
    counts_df = count_tokens(df, F.col("parts"), rule).where("doc_id = 1")
    assert_same_rows(
        counts_df.select("start", "end", "n_tokens", "token_share", "n_crossing"),
        expected,
    )


def test_token_counts_handle_malformed_sections_and_null_fields(spark):
    schema = "doc_id long, text string, parts array<struct<name: string, start: long, end: long>>"
    malformed = [("wide", -5, 99), ("reversed", 2, 1), ("open", 1, None), None]
    counts_df = count_tokens(
        table(spark, [(1, "a b", malformed), (2, "a b", None), (3, None, [])], schema),
        F.col("parts"),
    )
    assert_same_rows(
        counts_df.select("doc_id", "name", "start", "end", "n_tokens"),
        [
            (1, "wide", 0, 3, 2),
            (1, "reversed", 2, 2, 0),
            (1, "open", 1, 3, 1),
            (1, None, 0, 3, 2),
        ]
        + [(2, None, 0, 3, 2), (3, None, 0, 0, 0)],
    )
    fields_df = table(
        spark,
        [(1, "the cat", "sat down"), (2, None, "on")],
        "doc_id long, head string, body string",
    )
    counts_df = count_field_tokens(
        fields_df, ["head", "body"], separator=" ", rule="last_character"
    )
    assert_same_rows(
        counts_df.select("doc_id", "name", "n_tokens"),
        [(1, "head", 2), (1, "body", 2), (2, "head", 0), (2, "body", 1)],
    )


def test_sentence_spans_cover_text_and_empty_input_yields_no_field_counts(spark):
    texts = ["é. ü! x? \n\ny.", " next", "", None, "a.  b \n"]
    result = count_tokens(
        documents(spark, [*enumerate(texts)]).coalesce(1), "sentences"
    ).collect()
    sentences = [(texts[row.doc_id] or "")[row.start : row.end] for row in result]
    assert sentences == [
        "é. ",
        "ü! ",
        "x? ",
        "\n",
        "\n",
        "y.",
        " next",
        "",
        "",
        "a. ",
        " b \n",
    ]
    assert count_field_tokens(documents(spark, []), ["text"]).collect() == []
