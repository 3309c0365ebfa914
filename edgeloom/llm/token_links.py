"""Alignment of two tokenizations of the same texts by their tokens' byte spans.

A *link* pairs a token of A with a token of B that overlaps it by at least one byte. A *group* is the span
between two consecutive token boundaries shared by both tokenizers.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from edgeloom.llm.batches import WorkerSingleton, to_binary_array, flatten_bytes
from edgeloom.llm.pieces import SentencePieceEncoder
from edgeloom.llm.tokenizer import (
    DEFAULT_TOKENIZER_FILE,
    Encoder,
    resolve_tokenizer_path,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Delimiters that follow an id in the serialized groups: within a side, after side A, and after side B.
SEPARATORS = ",|;"


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to a byte-level tokenizer file (A) and a SentencePiece model (B), defaulting to files in ``TOKENIZER_DIR``."""

    a_path: str | None = None
    b_path: str | None = None

    def on_workers(self, spark: SparkSession) -> WorkerSingleton:
        """Return a singleton that provides one :class:`Aligner` per Python worker."""
        tokenizer_json = resolve_tokenizer_path(
            self.a_path, DEFAULT_TOKENIZER_FILE
        ).read_text(encoding="utf-8")
        return WorkerSingleton(
            spark,
            Aligner,
            tokenizer_json,
            resolve_tokenizer_path(self.b_path, DEFAULT_MODEL).read_bytes(),
        )


class Alignment(NamedTuple):
    """Per-text columns (``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``) and both token ids of every link."""

    columns: dict[str, np.ndarray | pa.Array]
    a_ids: np.ndarray
    b_ids: np.ndarray


class _TokenizedTexts(NamedTuple):
    """One tokenizer's ids, each text's offsets into them, and each token's byte offset in the concatenated texts."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


class Aligner:
    """Encodes each text, prefixed with a space, with both tokenizers. Special tokens are treated as plain text."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self._encoders = Encoder(
            tokenizer_json, end_id=0, specials_as_text=True
        ), SentencePieceEncoder(model)
        self._spellings = [encoder.spellings() for encoder in self._encoders]
        ids = range(max(map(len, self._spellings)))
        self._written = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in SEPARATORS]
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align both tokenizations. Texts that are empty or fail to round-trip through either tokenizer have no tokens."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""),
            "",
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), ""),
        )
        a, b = self._faithful_tokens(prefixed_texts)
        # Per-byte flags: 1 where a token of A starts, 2 where a token of B starts. Each flagged byte starts a new link.
        start_flags = np.zeros(prefixed_texts.nbytes, np.uint8)
        start_flags[a.starts] = 1
        start_flags[b.starts] |= 2
        link_flags = start_flags[start_flags > 0]
        a_group_starts, b_group_starts = (
            np.flatnonzero(start_flags[side.starts] == 3) for side in (a, b)
        )

        n_a = np.diff(a.bounds)
        n_b = np.diff(b.bounds)
        n_groups = np.diff(np.searchsorted(a_group_starts, a.bounds))
        columns = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": n_a + n_b - n_groups,
        }
        columns["groups"] = self._write_groups(a, b, a_group_starts, b_group_starts)
        a_ids, b_ids = (
            side.ids[np.cumsum(link_flags & bit > 0, dtype=np.int32) - 1]
            for side, bit in ((a, 1), (b, 2))
        )
        return Alignment(columns, a_ids, b_ids)

    def _faithful_tokens(self, prefixed_texts: pa.Array) -> list[_TokenizedTexts]:
        tokenizations = []
        for encoder, token_bytes in zip(self._encoders, self._spellings):
            ids, token_offsets = encoder.encode(prefixed_texts)
            decoded, byte_offsets = flatten_bytes(token_bytes.take(ids))
            is_lossless = pc.equal(
                to_binary_array(decoded, byte_offsets[token_offsets]),
                prefixed_texts.cast(pa.binary()),
            )
            if is_lossless.false_count:
                return self._faithful_tokens(
                    pc.if_else(is_lossless, prefixed_texts, "")
                )
            tokenizations.append(_TokenizedTexts(ids, token_offsets, byte_offsets[:-1]))
        return tokenizations

    def _write_groups(
        self,
        a: _TokenizedTexts,
        b: _TokenizedTexts,
        a_group_starts: np.ndarray,
        b_group_starts: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, given each group's first token index on both sides."""
        group_sizes = np.column_stack(
            [
                np.diff(a_group_starts, append=len(a.ids)),
                np.diff(b_group_starts, append=len(b.ids)),
            ]
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        codes = np.empty(len(is_a), np.uint32)
        for side, group_starts, mask, terminator in (
            (a, a_group_starts, is_a, "|"),
            (b, b_group_starts, ~is_a, ";"),
        ):
            side_codes = side.ids * np.uint32(len(SEPARATORS))
            side_codes[group_starts - 1] += SEPARATORS.index(terminator)
            codes[mask] = side_codes
        serialized, byte_offsets = flatten_bytes(self._written.take(codes))
        return pc.ascii_rtrim(
            to_binary_array(serialized, byte_offsets[a.bounds + b.bounds]).view(
                pa.string()
            ),
            ";",
        )
