"""Three hashed-token views of a text, used to compare token windows.

The first view is verbatim. The second is the template from :mod:`slots`, with one slot per token. The
third merges consecutive slots of the same type, so that a value can span several words.
Both template views are needed because two consecutive names may refer to one person or two.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from edgeloom.llm.batches import (
    HASH_BASE,
    WordCache,
    flatten_bytes,
    split_words,
    compute_rolling_hashes,
)

# A word ending in one of these characters terminates a multi-word slot value.
CLOSING_PUNCTUATION = b".,:;!?)]"


@dataclass(frozen=True)
class TokenView:
    """Hashed token ``forms`` and ``values`` for a batch of texts, with each text's token offsets in ``bounds``.

    If slot runs were merged, ``places`` holds each token's offsets in the unmerged sequence.
    """

    forms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    is_template: bool
    places: np.ndarray | None = None

    def keys(self, window_size: int) -> np.ndarray:
        """Return the join key of the window at each token. Template keys are inverted so they don't match verbatim keys."""
        keys = compute_rolling_hashes(self.forms, window_size)
        return ~keys if self.is_template else keys

    def slots(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return one byte per window token: the 1-based position where a slot's value first occurs, or 0 for a literal.

        Two windows with the same template have equal bytes if and only if their values map one-to-one.
        """
        slots = np.zeros((len(starts), window_size), np.uint8)
        if self.is_template:
            slot_values = [
                self.forms[starts + offset] ^ self.values[starts + offset]
                for offset in range(window_size)
            ]
            for position, slot_value in enumerate(slot_values):
                first_occurrence = np.argmax(
                    [slot_value == earlier for earlier in slot_values[: position + 1]],
                    axis=0,
                )
                slots[:, position] = np.where(slot_value != 0, first_occurrence + 1, 0)
        return slots

    def evidence(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Score each window as 1 per literal token plus 1/3 per run of same-type slots, or 0 if it has no literals."""
        token_indices = starts[:, None] + np.arange(window_size)
        is_literal = self.forms[token_indices] == self.values[token_indices]
        is_run_start = (token_indices == starts[:, None]) | (
            self.forms[token_indices] != self.forms[token_indices - 1]
        )
        return is_literal.any(axis=1) * (
            is_literal.sum(axis=1) + (is_run_start & ~is_literal).sum(axis=1) / 3
        )

    def place(self, token_indices: np.ndarray) -> np.ndarray:
        """Map token indices to their start offsets in the unmerged sequence."""
        return token_indices if self.places is None else self.places[token_indices]

    def is_new(self, starts: np.ndarray, window_size: int) -> np.ndarray | bool:
        """Return whether each window is not already covered by an earlier view."""
        return (
            self.places is None
            or self.places[starts + window_size] - self.places[starts] > window_size
        )


def build_token_views(
    texts: pa.Array, token_cache: WordCache
) -> tuple[TokenView, TokenView, TokenView]:
    """Build the verbatim, template and merged views of ``texts``, given a cache of :func:`slots.hashed_tokens`."""
    words, word_offsets = split_words(texts)
    packed_hashes, byte_offsets = token_cache(words)
    forms, values = np.ascontiguousarray(packed_hashes.view(np.uint64).reshape(-1, 2).T)
    token_offsets = byte_offsets // (forms.itemsize + values.itemsize)
    text_offsets = token_offsets[word_offsets]

    word_bytes, word_byte_offsets = flatten_bytes(words)
    punctuation_breaks = token_offsets[1:][
        np.isin(
            word_bytes[word_byte_offsets[1:] - 1],
            np.frombuffer(CLOSING_PUNCTUATION, np.uint8),
        )
    ]
    template = TokenView(forms, values, text_offsets, is_template=True)
    return (
        TokenView(values, values, text_offsets, is_template=False),
        template,
        _merge_slot_runs(template, punctuation_breaks),
    )


def _merge_slot_runs(template: TokenView, breaks: np.ndarray) -> TokenView:
    """Merge each run of same-type slots into one slot with a combined hash. Each index in ``breaks`` starts a new run."""
    forms, values = template.forms, template.values
    is_run_start = np.ones(len(forms) + 1, bool)
    is_run_start[1:-1] = (forms[1:] != forms[:-1]) | (forms[1:] == values[1:])
    is_run_start[template.bounds] = is_run_start[breaks] = True
    run_offsets = np.flatnonzero(is_run_start)
    continuations = np.flatnonzero(~is_run_start)
    run_ids = np.searchsorted(run_offsets, continuations) - 1
    merged_values = values[run_offsets[:-1]]
    np.add.at(
        merged_values,
        run_ids,
        values[continuations]
        * HASH_BASE ** (continuations - run_offsets[run_ids]).astype(np.uint64),
    )
    return TokenView(
        forms[run_offsets[:-1]],
        merged_values,
        np.searchsorted(run_offsets, template.bounds),
        True,
        run_offsets,
    )
