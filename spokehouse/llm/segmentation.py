"""Encode texts as their N best sequences of SentencePiece ids, and decode such sequences.

A forward Viterbi pass computes the minimum cost of reaching each node of the piece lattice. A backward A* search uses
that as an exact heuristic, so complete paths are dequeued in order of cost (Soong and Huang, 1991; Nagata, 1994).

A text is split into *words* between any two characters that no piece spans, which also works for scripts without
spaces. Its lattice is a chain of word lattices, and the forward pass runs only once per distinct word. The N best paths
differ from the best path only in the N - 1 words with the cheapest alternatives, so the search visits just those words,
regardless of text length.

A language model only sees its tokenizer's canonical path, which for byte-pair encoding (BPE) is rarely the most likely
one. Of the pieces that end at a node, exactly one may follow the merged text before it. Any other *deviates* from the
merges and incurs a penalty larger than the total piece cost of a text. The best path is therefore the canonical one,
followed by the paths with the fewest deviations.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from spokehouse.functions.names import quoted
from spokehouse.llm.batches import with_kernel_columns
from spokehouse.llm.bpe_transducer import TokenAdjacencyTable
from spokehouse.llm.columns import to_valid_text
from spokehouse.llm.pieces import PieceModel
from spokehouse.llm.words import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    ranges,
)

# Costs are negative log-probabilities quantized to this unit. Integers keep ties exact regardless of summation order.
COST_UNIT = 1e-6
# Extra cost of a byte-fallback piece over the rarest piece, in nats.
BYTE_PENALTY = 10.0

_DEVIATION_COST = 1 << 56
_INFINITE_COST = 1 << 60
# This byte never occurs in UTF-8, so it can delimit the words of a lattice.
_BOUNDARY_BYTE = 0xFF
_SPACE = ord(" ")
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_ENCODING_SCHEMA = (
    "piece_ids array<int>, log_probability double, round_trip boolean,"
    "alternatives array<struct<piece_ids: array<int>, log_probability: double>>"
)


def encode(
    docs: DataFrame,
    model_path: str,
    n_best: int = 1,
    *,
    follow_merges: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add the top ``n_best`` segmentations of each text.

    - ``piece_ids`` and ``log_probability`` describe the best segmentation.
    - ``alternatives`` holds the same two fields for up to ``n_best - 1`` next-best segmentations, in rank order.
    - ``round_trip`` is true if decoding the best segmentation reproduces the text.

    With a BPE model, paths are ranked by fewest deviations from its merges and then by likelihood, so the best path
    matches the SentencePiece library's ids. With other models, or without ``follow_merges``, only likelihood is used.

    Out-of-vocabulary characters fall back to bytes. So does a literal U+2581, which the library would turn into a
    space. Tie-breaking depends only on the text. A null or empty text has a single, empty segmentation. Texts are never
    truncated. All rows, including duplicates, and all other columns are preserved; existing columns with the output
    names are replaced.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encoder = Encoder(PieceModel.load(model_path), n_best, follow_merges)
    return with_kernel_columns(
        docs, to_valid_text(text_column), encoder, _ENCODING_SCHEMA
    )


def decode(
    df: DataFrame, model_path: str, *, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into ``decoded_text``, replacing that column if it exists.

    A null list decodes to an empty string. Null, special and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    ids = coalesce(array_compact(col(quoted(ids_column)).cast("array<long>")), array())
    return with_kernel_columns(
        df, ids, Decoder(PieceModel.load(model_path)), "decoded_text string"
    )


@dataclass(frozen=True)
class Decoder:
    """Batch kernel for :func:`decode`."""

    model: PieceModel

    @cached_property
    def _spellings(self) -> pa.Array:
        bytes_by_id = {
            piece_id: piece.encode() for piece, piece_id in self.model.ids.items()
        }
        bytes_by_id.update(
            {
                piece_id: bytes([byte])
                for byte, piece_id in enumerate(self.model.byte_ids)
            }
        )
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(len(self.model.scores) + 1)],
            pa.large_binary(),
        )

    def __call__(self, sequences: pa.Array) -> dict:
        ids = sequences.flatten().to_numpy()
        oov_id = len(self.model.scores)
        content, offsets = to_byte_buffer(
            self._spellings.take(np.where((ids < 0) | (ids > oov_id), oov_id, ids))
        )
        raw_texts = to_binary_array(
            content,
            offsets[lengths_to_offsets(pc.list_value_length(sequences).to_numpy())],
        )
        return {
            "decoded_text": [
                text.removeprefix(b" ").decode(errors="replace")
                for text in raw_texts.to_pylist()
            ]
        }


class PieceTrie:
    """A byte-level trie of the pieces, with their lengths and costs. ``none`` is the sentinel id for no piece."""

    def __init__(self, model: PieceModel):
        self.none = len(model.scores)
        self.byte_ids = np.array(model.byte_ids)
        self.costs = np.append(
            np.round(np.array(model.log_probabilities()) / -COST_UNIT).astype(np.int64),
            _INFINITE_COST,
        )
        self.costs[self.byte_ids] = self.costs[list(model.ids.values())].max() + round(
            BYTE_PENALTY / COST_UNIT
        )
        self.lengths = np.ones(self.none + 1, np.int64)
        self.lengths[list(model.ids.values())] = [
            len(piece.encode()) for piece in model.ids
        ]

        # When a piece matches, each of its in-vocabulary suffixes also matches at the same end position.
        suffixes = [[piece_id] for piece_id in range(self.none)] + [[]]
        for piece, piece_id in model.ids.items():
            suffixes[piece_id] = [
                model.ids[piece[start:]]
                for start in range(len(piece))
                if piece[start:] in model.ids
            ]
        self.ending_counts = np.array(list(map(len, suffixes)))
        width = self.ending_counts.max() + 1
        self.endings = np.array(
            [ids + [self.none] * (width - len(ids)) for ids in suffixes], np.int32
        ).T.copy()
        edges = list(zip(range(self.none), self.lengths.tolist(), self.costs.tolist()))
        self.edges = [[edges[piece_id] for piece_id in ids] for ids in suffixes]

        # Node 0 is the dead state and node 1 is the root. Leaves are numbered last and have no row in ``children``.
        vocab = {piece.encode(): piece_id for piece, piece_id in model.ids.items()}
        proper_prefixes = sorted(
            {piece[:length] for piece in vocab for length in range(len(piece))}
        )
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                dict.fromkeys([*proper_prefixes, *vocab]), start=1
            )
        }
        self.children = np.zeros(
            (len(proper_prefixes) + 1, 256), np.min_scalar_type(len(nodes))
        )
        for prefix, node in itertools.islice(nodes.items(), 1, None):
            self.children[nodes[prefix[:-1]], prefix[-1]] = node
        self.piece_at = np.array(
            [self.none, *(vocab.get(prefix, self.none) for prefix in nodes)], np.int32
        )

        self._holds_together = np.zeros((256, 256), bool)
        self._holds_together[:, _CONTINUATION_BYTES] = True
        self._holds_together[
            tuple(zip(*{pair for piece in vocab for pair in itertools.pairwise(piece)}))
        ] = True

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all texts and each text's offset into them. Non-empty texts get a leading space."""
        content, offsets = to_byte_buffer(texts)
        non_empty = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][non_empty], _SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
        is_word_start = ~self._holds_together.take(
            np.roll(content, 1).astype(np.uint16) << 8 | content
        )
        is_word_start[offsets[:-1][non_empty]] = True
        starts = np.append(np.flatnonzero(is_word_start), len(content))
        return to_binary_array(content, starts).dictionary_encode(), np.searchsorted(
            starts, offsets
        )

    def longest_pieces(self, content: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte. Out-of-vocabulary characters fall back to byte pieces."""
        longest = np.full(len(content), self.none, np.int32)
        starts = np.flatnonzero(content & 0xC0 != 0x80)
        positions = starts
        nodes = np.ones(len(starts), np.int64)
        while len(positions):
            nodes = self.children.take(nodes * 256 + content[positions]).astype(
                np.int64
            )
            pieces = self.piece_at[nodes]
            matched = np.flatnonzero(pieces != self.none)
            longest[positions[matched]] = pieces[matched]
            active = np.flatnonzero((nodes > 0) & (nodes < len(self.children)))
            positions = positions[active] + 1
            nodes = nodes[active]
        widths = np.diff(starts, append=len(content))
        is_oov = (longest[starts + widths - 1] == self.none) & (
            content[starts] != _BOUNDARY_BYTE
        )
        fallback = ranges(starts[is_oov], widths[is_oov])
        longest[fallback] = self.byte_ids[content[fallback]]
        return longest


class Lattice:
    """Lattices for a batch of words. A node is indexed by its preceding byte; each word starts at a boundary byte."""

    def __init__(
        self, trie: PieceTrie, words: pa.Array, merges: TokenAdjacencyTable | None
    ):
        content, offsets = to_byte_buffer(words)
        self._index, self._merges = trie, merges
        self._borders = offsets + np.arange(len(offsets))
        self._longest = trie.longest_pieces(np.insert(content, offsets, _BOUNDARY_BYTE))
        self._reach, alt_cost, last_piece = self._forward()
        self._last_piece, ends = last_piece, self._borders[1:] - 1
        on_path = np.zeros(len(self._reach), bool)
        nodes = ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - trie.lengths[last_piece[nodes]]
            nodes = nodes[last_piece[nodes] != trie.none]
        path = np.flatnonzero(on_path)
        path_offsets = np.searchsorted(path, self._borders)
        self.best_paths = to_list_array(last_piece[path], path_offsets)
        self.best_costs = self._reach[ends]
        self.detour_costs = np.minimum.reduceat(
            alt_cost[path] - self._reach[path], path_offsets[:-1]
        )

    def _forward(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward Viterbi pass, vectorized across words.

        Return each node's minimum cost, its minimum cost with a different last piece, and its best last piece.
        """
        trie, size = self._index, len(self._longest)
        min_cost = np.zeros(size, np.int64)
        alt_cost = np.zeros(size, np.int64)
        last_piece = np.zeros(size, np.int32)
        last_piece[self._borders] = trie.none
        nodes = self._borders[:-1] + 1
        limits = self._borders[1:]
        while len(nodes):
            longest = self._longest[nodes]
            pieces = trie.endings[: max(trie.ending_counts[longest].max(), 2)].take(
                longest, axis=1
            )
            predecessors = nodes - trie.lengths.take(pieces)
            totals = min_cost.take(predecessors) + trie.costs.take(pieces)
            if self._merges:
                totals += _DEVIATION_COST * ~self._merges.allows(
                    last_piece.take(predecessors), pieces
                )
            best = totals.argmin(axis=0), np.arange(len(nodes))
            min_cost[nodes], last_piece[nodes] = (
                np.minimum(totals[best], _INFINITE_COST),
                pieces[best],
            )
            totals[best] = _INFINITE_COST
            alt_cost[nodes] = totals.min(axis=0)
            active = nodes + 1 < limits
            nodes, limits = nodes[active] + 1, limits[active]
        return min_cost, alt_cost, last_piece

    def search(
        self, words: list[int], n_paths: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the cheapest paths through a chain of words as (extra cost, pieces per word), using backward A*.

        A hypothesis is ranked by its cost so far plus the forward cost of its node, minus the best total. This is the
        exact extra cost of its best completion, so the queue can be pruned to the number of paths still needed.
        """
        forward_cost = self._reach.item
        edges = self._index.edges
        starts = [*(self._borders.item(word) for word in words), 0]
        queue: list[tuple] = [(0, len(words), 0, None)]
        while queue:
            extra_cost, word_idx, node, tail = queue.pop(0)
            if node == starts[word_idx] and word_idx == 0:
                pieces: list[list[int]] = [[] for _ in words]
                while tail:
                    word_idx, piece, tail = tail
                    pieces[word_idx].append(piece)
                n_paths -= 1
                yield extra_cost, pieces
                continue
            if node == starts[word_idx]:
                word_idx -= 1
                node = self._borders.item(words[word_idx] + 1) - 1
            base_cost = extra_cost - forward_cost(node)
            best_piece = self._last_piece.item(node)
            for piece, length, cost in edges[self._longest.item(node)]:
                if self._merges and piece != best_piece:
                    cost += _DEVIATION_COST
                queue.append(
                    (
                        base_cost + cost + forward_cost(node - length),
                        word_idx,
                        node - length,
                        (word_idx, piece, tail),
                    )
                )
            queue = sorted(queue, key=itemgetter(0, 1, 2))[:n_paths]


@dataclass(frozen=True)
class Encoder:
    """Batch kernel for :func:`encode`."""

    model: PieceModel
    n_best: int
    follow_merges: bool = True

    @cached_property
    def _index(self) -> PieceTrie:
        return PieceTrie(self.model)

    @cached_property
    def _merges(self) -> TokenAdjacencyTable | None:
        return (
            TokenAdjacencyTable(self.model)
            if self.follow_merges and self.model.is_ranked
            else None
        )

    @cached_property
    def _decoder(self) -> Decoder:
        return Decoder(self.model)

    def __call__(self, texts: pa.Array) -> dict:
        words, offsets = self._index.words(texts)
        lattice = Lattice(self._index, words.dictionary, self._merges)
        codes = words.indices.to_numpy()
        word_paths = lattice.best_paths.take(codes)
        ids = word_paths.flatten().to_numpy()
        bounds = word_paths.offsets.to_numpy()
        ranked = [
            list(
                self._best_paths(
                    lattice, codes[start:end], ids, bounds[start : end + 1]
                )
            )
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        best = _as_structs([paths[0] for paths in ranked])
        alternatives = [paths[1:] for paths in ranked]
        decoded = pa.array(
            self._decoder(best.field("piece_ids"))["decoded_text"], texts.type
        )
        return {
            "piece_ids": best.field("piece_ids"),
            "log_probability": best.field("log_probability"),
            "round_trip": pc.equal(decoded, texts),
            "alternatives": to_list_array(
                _as_structs([*itertools.chain(*alternatives)]),
                lengths_to_offsets([*map(len, alternatives)]),
            ),
        }

    def _best_paths(
        self, lattice: Lattice, words: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield a text's N best paths and their costs, excluding deviation penalties.

        The best segmentation of word ``i`` is ``ids[bounds[i]:bounds[i + 1]]``.
        """
        candidates = sorted(
            np.argsort(lattice.detour_costs[words], kind="stable")[
                : self.n_best - 1
            ].tolist()
        )
        min_cost = int(lattice.best_costs[words].sum())
        split_points = [
            bounds[0],
            *(bounds[word_idx + side] for word_idx in candidates for side in (0, 1)),
            bounds[-1],
        ]
        fixed_spans = [
            ids[start:end] for start, end in zip(split_points[::2], split_points[1::2])
        ]
        for extra_cost, pieces in lattice.search(
            words[candidates].tolist(), self.n_best
        ):
            path = np.concatenate(
                [*itertools.chain(*zip(fixed_spans, pieces)), fixed_spans[-1]],
                dtype=np.int32,
            )
            yield path, (min_cost + extra_cost) % _DEVIATION_COST


def _as_structs(paths: list[tuple[np.ndarray, int]]) -> pa.StructArray:
    ids = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in paths)])
    sequences = to_list_array(ids, lengths_to_offsets([len(ids) for ids, _ in paths]))
    scores = pa.array([-cost * COST_UNIT for _, cost in paths], pa.float64())
    return pa.StructArray.from_arrays(
        [sequences, scores], ["piece_ids", "log_probability"]
    )
