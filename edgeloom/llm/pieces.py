"""Encode batches of text with a SentencePiece model."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from edgeloom.llm.batches import (
    WordCache,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

SPACE_MARKER = "▁"


class SentencePieceEncoder:
    """Batch encoder that produces the same token IDs as encoding each full text with SentencePiece.

    Each input text must include the leading space that the model would prepend.

    Most models have no piece that spans a word and the following space. For those models, texts are
    split at these boundaries and cached by chunk, so each distinct chunk is encoded only once.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pieces = [
            self._processor.id_to_piece(token_id)
            for token_id in range(self._processor.get_piece_size())
        ]
        self._keeps_words_apart = not any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
            for piece in self._pieces
        )
        self._chunk_ids = WordCache(self._encode_chunks)

    def spellings(self) -> pa.Array:
        """Return the bytes for each token ID, decoding space markers to spaces and ``<0xHH>`` pieces to a single byte."""
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if self._processor.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(self._pieces)
        ]
        return pa.array(token_bytes, pa.binary())

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
            # The model does not prepend a space to empty text, so keep a trailing space with the preceding word.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        packed_ids, chunk_offsets = self._chunk_ids(
            to_binary_array(data, boundaries).view(pa.string())
        )
        return (
            packed_ids.view(np.uint32),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        ids_per_chunk = self._processor.encode(
            [chunk[1:] for chunk in chunks], num_threads=1
        )
        token_ids = np.fromiter(chain.from_iterable(ids_per_chunk), np.uint32)
        return to_binary_array(
            token_ids, lengths_to_offsets(np.array([*map(len, ids_per_chunk)]))
        )
