"""Check queries that have no reference SQL against naive implementations, using their own settings and the sample data."""

import hashlib
import re
import zlib
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
import xxhash
from tokenizers import Tokenizer

from edgeloom.llm import queries
from tests import brute_force
from tests.comparison import assert_same_rows, physical_plan
from tests.graphs import table
from tests.llm.corpora import reference_token_ids, lower_ascii, tokenizer_path, words
from tests.llm.test_licenses import (
    expected_license_findings,
    brute_force_template_matches,
)


@pytest.fixture(scope="module")
def texts(spark, small_data):
    return dict(
        sorted(queries.read_table(spark, small_data).select("doc_id", "text").collect())
    )


def checksum(ids):
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


def ngrams(tokens, size):
    return [
        tuple(tokens[start : start + size])
        for start in range(max(1, len(tokens) - size + 1))
    ]


def test_token_records(spark, small_data, texts):
    encoded = reference_token_ids([*texts.values()])
    expected = zip(
        texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(checksum, encoded),
    )
    assert_same_rows(queries.token_records(spark, small_data), expected)


def test_packed_pieces(spark, small_data, texts):
    expected, sequence_lengths = [], defaultdict(int)
    for doc_id, ids in zip(texts, reference_token_ids([*texts.values()])):
        ends = range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)
        expected += [
            (doc_id, n, a, b - a, checksum(ids[a:b]))
            for n, (a, b) in enumerate(zip([0, *ends], ends))
        ]
    packed_df = queries.packed_pieces(spark, small_data)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    for piece in packed_df.orderBy("offset").collect():
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 1024 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert len(sequence_lengths) <= 1.03 * sum(sequence_lengths.values()) / 1024


def test_benchmark_contamination(spark, small_data, texts):
    def extract_windows(text):
        return ngrams(
            re.findall(
                r"[^\W\d_]+|\d+",
                re.sub(r"\b(she|him|her|hers|his)\b", "he", text.casefold()),
            ),
            13,
        )

    item_windows = {
        row.item_id: {*extract_windows(row.text)}
        for row in queries.read_table(spark, small_data, "benchmark").collect()
    }
    benchmark_windows = set().union(*item_windows.values())
    expected = []
    for doc_id, doc_windows in zip(texts, map(extract_windows, texts.values())):
        matched_ids = sorted(
            item_id
            for item_id in item_windows
            if item_windows[item_id].intersection(doc_windows)
        )
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                sum(window in benchmark_windows for window in doc_windows),
                matched_ids,
            )
        )
    assert any(row[1] for row in expected)
    result_df = queries.benchmark_contamination(spark, small_data)
    assert_same_rows(
        result_df.select("doc_id", "contaminated", "n_verbatim", "item_ids"), expected
    )


def test_line_dedup(spark, small_data, texts):
    distinct_lines = dict.fromkeys(
        line for text in texts.values() for line in text.split("\n") if words(line)
    )
    lines_df = table(spark, enumerate(distinct_lines), "place int, line string")
    pairs_df = lines_df.join(lines_df.toDF("earlier", "other")).where("earlier < place")
    near_pairs_df = pairs_df.where(
        "levenshtein(line, other, 2) BETWEEN 0 AND least(length(line), length(other)) div 10"
    )
    near_duplicates = {row.line for row in near_pairs_df.collect()}
    seen = set()
    expected = []
    for doc_id, text in texts.items():
        kinds = []
        for line in text.split("\n"):
            kinds.append(
                "blank"
                if not words(line)
                else "exact" if line in seen else line in near_duplicates
            )
            seen.add(line)
        deduplicated_text = "\n".join(
            line
            for line, kind in zip(text.split("\n"), kinds)
            if kind in ("blank", False)
        )
        expected.append(
            (
                doc_id,
                len(kinds) - kinds.count("blank"),
                kinds.count("exact"),
                kinds.count(True),
                deduplicated_text,
            )
        )
    assert_same_rows(queries.line_dedup(spark, small_data), expected)


def test_simhash_groups(spark, small_data, texts):
    def compute_simhash(text):
        shingles = (
            " ".join(ngram) for ngram in ngrams(words(lower_ascii(text)), 3) if ngram
        )
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
        )

    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (src, dst, 1)
        for src in fingerprints
        for dst in fingerprints
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in brute_force.components(fingerprints, edges).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, small_data), expected)


def test_license_findings(spark, small_data, texts):
    template_matches = brute_force_template_matches([*texts.values()])
    expected = [
        (doc_id, *expected_license_findings(text), *match)
        for (doc_id, text), match in zip(texts.items(), template_matches)
    ]
    assert_same_rows(queries.license_findings(spark, small_data), expected)


def test_chat_round_trip(spark, small_data):
    turns = (
        queries.read_table(spark, small_data, "conversations")
        .orderBy("conv_id", "turn")
        .collect()
    )
    expected = []
    for conv_id, (*conv_turns,) in groupby(turns, lambda turn: turn.conv_id):
        transcript = "".join(f"{turn.role}\n{turn.text}\n" for turn in conv_turns)
        loss_text = "".join(
            turn.text for turn in conv_turns if turn.role == "assistant"
        )
        merged_turns = [
            (role, [turn.text for turn in group])
            for role, group in groupby(conv_turns, lambda turn: turn.role)
        ]
        formatted = "".join(
            f"<s>[INST]{role}[/INST]{'<sep>'.join(messages)}</s>"
            for role, messages in merged_turns
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(formatted),
            )
        )
    result_df = queries.chat_round_trip(spark, small_data)
    assert_same_rows(result_df, expected)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))


def test_section_token_counts(spark, small_data, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in texts.items():
        spans = tokenizer.encode(text, add_special_tokens=False).offsets
        for section_index, sentence in enumerate(
            re.finditer(r"(?s).*?(?:\n|[.?!] )|.+", text)
        ):
            start, end = sentence.span()
            n_section_tokens = sum(
                2 * start < token_start + token_end <= 2 * end
                for token_start, token_end in spans
            )
            n_boundary_tokens = sum(
                token_start < start < token_end or token_start < end < token_end
                for token_start, token_end in spans
            )
            expected.append(
                (
                    doc_id,
                    section_index,
                    start,
                    end,
                    n_section_tokens,
                    n_boundary_tokens,
                    len(spans),
                )
            )
    assert sum(row[5] for row in expected) > len(expected)
    assert_same_rows(
        queries.section_token_counts(spark, small_data).drop("name", "token_share"),
        expected,
    )
