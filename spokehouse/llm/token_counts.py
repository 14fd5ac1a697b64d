"""Count tokens without materializing them, by running a compiled transducer over all text chunks in parallel.

A chunk's entry state is unknown until the previous chunk has been processed, so each chunk is run from every candidate
entry state. This gives a map from entry state to exit state and token count. These maps compose associatively, so a
parallel prefix scan gives the cumulative count at every chunk (Hillis and Steele, "Data Parallel Algorithms", 1986).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokehouse.llm.batches import with_kernel_columns
from spokehouse.llm.bpe_transducer import END_OF_TEXT, START_STATE, CountingTransducer
from spokehouse.llm.columns import to_valid_text
from spokehouse.llm.pieces import PieceModel
from spokehouse.llm.words import lengths_to_offsets

CHUNK_CHARACTERS = 128


def count_tokens(
    docs: DataFrame, model_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, the text's UTF-8 size, and ``n_tokens``, its token count under a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and special token names are treated as plain text. Null and empty texts have
    zero bytes and tokens. Texts are never truncated. All rows, including duplicates, and all other columns are
    preserved; existing columns with the output names are replaced. The model file is read only on the driver.
    """
    model = PieceModel.load(model_path)
    if not model.is_ranked:
        raise ValueError(f"{model_path} is no byte-pair model")
    return with_kernel_columns(
        docs,
        to_valid_text(text_column),
        TokenCounter(model),
        "n_bytes long, n_tokens long",
    )


@dataclass(frozen=True)
class TokenCounter:
    """Batch kernel for :func:`count_tokens`."""

    model: PieceModel

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self.model)

    def __call__(self, texts: pa.Array) -> dict:
        transducer = self._transducer
        transducer.trim()
        # Pad each text to a whole number of chunks, with room for its leading space and at least one end symbol.
        offsets = lengths_to_offsets(
            (pc.utf8_length(texts).to_numpy() + 1) // CHUNK_CHARACTERS + 1
        )
        symbols = np.full(offsets[-1] * CHUNK_CHARACTERS, END_OF_TEXT, np.uint16)
        for start, text in zip(
            (offsets * CHUNK_CHARACTERS).tolist(), texts.to_pylist()
        ):
            if text:
                symbols[start : start + len(text) + 1] = transducer.symbols(f" {text}")
        cumulative_counts = prefix_scan(
            *compute_state_maps(transducer, symbols.reshape(-1, CHUNK_CHARACTERS))
        )
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": np.diff(np.append(0, cumulative_counts)[offsets]),
        }


def compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk and entry state, return the index of the next chunk's entry state and the token count.

    Every chunk's first entry state is the start state. Any exit state that is new to the next chunk is added to that
    chunk's entry states and run in turn. The transducer synchronizes within about one word, so the maps usually
    converge in two passes.
    """
    entries, exits, counts = (
        np.zeros((len(chunks) + 1, 1), np.int64) for _ in range(3)
    )
    entries[-1] = START_STATE
    pending = np.arange(len(chunks))
    states = np.full(len(chunks), START_STATE, np.int32)
    while len(pending):
        slots = np.count_nonzero(entries[pending], axis=1)
        if slots.max() == entries.shape[1]:
            entries, exits, counts = (
                np.pad(table, ((0, 0), (0, 1))) for table in (entries, exits, counts)
            )
        entries[pending, slots] = states
        states, counts[pending, slots] = transducer.run(states, chunks[pending])
        exits[pending, slots] = states
        unseen = (entries[pending + 1] != states[:, None]).all(axis=1)
        pending = pending[unseen] + 1
        states = states[unseen]
    return (exits[:-1, :, None] == entries[1:, None, :]).argmax(axis=2), counts[:-1]


def prefix_scan(targets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the cumulative token count after each chunk in O(log n) steps, beginning from the start state."""
    targets = targets.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(targets):
        prev_targets = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prev_targets, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], prev_targets, axis=1)
        stride *= 2
    return counts[:, 0]
