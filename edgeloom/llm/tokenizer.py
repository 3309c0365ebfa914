"""Batch text encoding with a Hugging Face ``tokenizers`` tokenizer file."""

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from edgeloom.llm.batches import (
    WorkerSingleton,
    WordCache,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# In a DataFrame, a token id sequence is stored as one binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class TokenizerConfig:
    """Settings for encoding texts as token ids.

    ``path`` is a tokenizer file on the submitting machine, by default ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``; its contents are shipped to the workers. ``end_id`` is the end-of-document token id.
    With ``specials_as_text``, special tokens that appear in a text are encoded as plain text.
    """

    path: str | None = None
    end_id: int = 2
    specials_as_text: bool = False

    def on_workers(self, spark: SparkSession) -> WorkerSingleton:
        """Return a singleton that provides one :class:`Encoder` per Python worker."""
        tokenizer_json = resolve_tokenizer_path(
            self.path, DEFAULT_TOKENIZER_FILE
        ).read_text(encoding="utf-8")
        return WorkerSingleton(
            spark, Encoder, tokenizer_json, self.end_id, self.specials_as_text
        )


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {default_name}"
        )
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


class Encoder:
    """Batch encoder that produces exactly the ids that ``tokenizers`` returns for whole texts.

    A plain byte-level tokenizer never merges a word with the whitespace, comma or period that follows
    it. Texts are split into chunks at those positions and each distinct chunk is encoded only once, which
    is several times faster. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int, specials_as_text: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._end_id = end_id
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._chunk_ids = WordCache(self._encode_chunks)

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and each text's offsets into them."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], self._end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        ), offsets + np.arange(len(offsets))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated texts, and each text's token offsets."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            counts = np.array([len(encoding) for encoding in encodings])
            spans = np.array(
                [span for encoding in encodings for span in encoding.offsets], np.int64
            ).reshape(-1, 2)
            starts, ends = spans.T + np.repeat(
                lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], counts
            )
            return starts, ends, lengths_to_offsets(counts)
        ids, token_offsets = self.encode(texts)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        cumulative_chars = np.cumsum(
            flatten_bytes(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            token_offsets,
        )

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each token id of a byte-level tokenizer."""
        # A byte-level vocabulary maps printable bytes to themselves and the rest, in order, to code points from U+0100.
        printable = {ord(character) for character in ByteLevel.alphabet()}
        unicode_to_byte = dict(
            enumerate((byte for byte in range(256) if byte not in printable), 256)
        )
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [
                token.translate(unicode_to_byte).encode("latin-1", "replace")
                for token in tokens
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        if self._token_bytes is None:
            return self._library_ids(texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        boundaries = _find_chunk_boundaries(data, text_offsets)
        packed_ids, chunk_offsets = self._chunk_ids(
            to_binary_array(data, boundaries).view(pa.string())
        )
        return (
            packed_ids.view(np.uint32),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Return the packed token ids of each chunk.

        The overhead of a tokenizer call is about the cost of encoding a word, so chunks whose tokens
        cannot merge are concatenated into a single call.
        """
        texts = []
        for chunk in chunks:
            if (
                texts
                and chunk[0] == " "
                and not texts[-1][-1].isspace()
                and len(texts[-1]) < 1000
            ):
                texts[-1] += chunk
            else:
                texts.append(chunk)
        ids, _ = self._library_ids(texts)
        _, chunk_offsets = flatten_bytes(pa.array(chunks))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), chunk_offsets
        )
        return to_binary_array(ids, token_offsets)

    def _library_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), lengths_to_offsets(np.array([*map(len, ids_per_text)]))


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of positions that are guaranteed to start a new token.

    These positions are a comma or period after a-z, and a space or line feed after a known non-whitespace
    character: printable ASCII, or one whose UTF-8 lead byte is not shared with any whitespace character.
    """
    positions = np.flatnonzero(data[3:] <= ord(".")) + 3
    current, prev1, prev2, prev3 = (data[positions - lag] for lag in range(4))
    follows_non_whitespace = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 >= 0xC3) & (prev2 <= 0xDF)
        | (prev3 >= 0xE4) & (prev3 <= 0xEF)
    )
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(",")) | (current == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_space & follows_non_whitespace | is_punctuation & (
        prev1 >= ord("a")
    ) & (prev1 <= ord("z"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokenizer_spec: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless the tokenizer is a plain, lossless byte-level BPE."""
    pre_tokenizer = tokenizer_spec.get("pre_tokenizer") or {}
    model = tokenizer_spec["model"]
    added_tokens = tokenizer_spec["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not tokenizer_spec.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
    )
    if not is_plain_byte_level:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)],
        np.int32,
    )
