"""Compile a byte-pair encoding (BPE) vocabulary into a deterministic transducer from characters to token counts.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its own text
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Valid encodings therefore form a
regular language, and subset construction gives a transducer with no lookahead or backtracking. Each state lists the
partially matched candidate tokens, and each transition emits the number of tokens confirmed by its character.

Any corpus uses only a small fraction of the full transducer, so transitions are compiled lazily.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from spokehouse.llm.pieces import SPACE_MARK, PieceModel

START_STATE = 1
# Symbols below LETTERS represent unmergeable characters, with the value giving their token count; 0 marks end of text.
END_OF_TEXT, LETTERS = 0, 5
# Each state takes about 1.5 KB. Above this limit, the next trim() clears the compiled states.
MAX_STATES = 100_000

_COUNT_BITS = 8
_UTF8_LIMITS = (0x80, 0x800, 0x10000, 0x110000)


class _Candidate(NamedTuple):
    """Partial token match: its prefix, a bitmask of valid completions, and the pending count of preceding tokens."""

    prefix: str
    allowed: int
    owed: int


class _BoundaryPiece(NamedTuple):
    """A token's first or last piece, created at merge rank ``born`` and consumed at merge rank ``dies``."""

    piece: str
    born: float
    dies: float


class MergeRules:
    """BPE token adjacency rules. ``tokens`` is sorted, so ``spans`` maps each prefix to a contiguous index range."""

    def __init__(self, model: PieceModel):
        self._ranks = {
            piece: -model.scores[piece_id] for piece, piece_id in model.ids.items()
        }
        mergeable_chars = {
            char for piece in model.ids if len(piece) > 1 for char in piece
        }
        self.tokens: list[str] = []
        self.spans: dict[str, tuple[int, int]] = {}
        leading_pieces = defaultdict(list)
        for piece in sorted(
            piece for piece in model.ids if piece[0] in mergeable_chars
        ):
            if boundaries := self._edges(piece, end=0):
                index = len(self.tokens)
                self.tokens.append(piece)
                for boundary in boundaries:
                    leading_pieces[boundary.piece].append(
                        (index, boundary.born, boundary.dies)
                    )
                for length in range(len(piece) + 1):
                    self.spans[piece[:length]] = (
                        self.spans.get(piece[:length], (index,))[0],
                        index + 1,
                    )
        self._openings = {
            piece: np.array(occurrences)
            for piece, occurrences in leading_pieces.items()
        }
        self._bridges: dict[str, np.ndarray] = {}
        self._followers: dict[str, int] = {}

    def followers(self, token: str) -> int:
        """Return :meth:`may_follow` as a cached integer bitmask."""
        if token not in self._followers:
            packed = np.packbits(self.may_follow(token), bitorder="little")
            self._followers[token] = int.from_bytes(packed.tobytes(), "little")
        return self._followers[token]

    def may_follow(self, token: str) -> np.ndarray:
        """Return a boolean mask of the tokens that can follow ``token`` in a valid encoding.

        A pair is invalid if two pieces on either side of the token boundary coexist and merge before either is
        consumed within its own token. When merge ranks tie, the leftmost merge is applied first.
        """
        allowed = np.ones(len(self.tokens), bool)
        for boundary in self._edges(token, end=-1):
            successor, start_rank, end_rank, rank = self._bridges_from(boundary.piece)
            overlaps = (boundary.born <= end_rank) & (start_rank < boundary.dies)
            allowed[
                successor[
                    overlaps & (rank < boundary.dies) & (rank <= end_rank)
                ].astype(int)
            ] = False
        return allowed

    def _bridges_from(self, piece: str) -> np.ndarray:
        """Return the possible merges of ``piece`` with the leading piece of a following token.

        The four rows hold the token index, the leading piece's start and end ranks, and the merge rank.
        """
        if piece not in self._bridges:
            parts = [np.empty((0, 4))]
            for merged in self.tokens[slice(*self.spans[piece])]:
                if (
                    occurrences := self._openings.get(merged[len(piece) :])
                ) is not None:
                    parts.append(
                        np.column_stack(
                            [
                                occurrences,
                                np.full(len(occurrences), self._ranks[merged]),
                            ]
                        )
                    )
            self._bridges[piece] = np.concatenate(parts).T.astype(np.float32, order="C")
        return self._bridges[piece]

    def _edges(self, piece: str, end: int) -> list[_BoundaryPiece]:
        """Replay the merges for ``piece`` and return its boundary pieces at ``end``, or ``[]`` if it is unreachable."""
        parts = list(piece)
        boundaries = [_BoundaryPiece(piece[end], -math.inf, math.inf)]
        last_rank = -math.inf
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            rank = min(ranks)
            if rank == math.inf:
                return []
            if rank < last_rank:
                raise ValueError(
                    f"the piece {piece!r} outranks one that it is made of, so this is no byte-pair model"
                )
            index, last_rank = ranks.index(rank), rank
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if parts[end] != boundaries[-1].piece:
                boundaries[-1:] = [
                    _BoundaryPiece(boundaries[-1].piece, boundaries[-1].born, rank),
                    _BoundaryPiece(parts[end], rank, math.inf),
                ]
        return boundaries


class TokenAdjacencyTable:
    """Vectorised :class:`MergeRules` lookup by id. Each piece's bitmask of valid successor ids is built lazily.

    The id one past the model's last id marks the start of a text.
    """

    def __init__(self, model: PieceModel):
        self._rules = MergeRules(model)
        self._tokens = {model.ids[token]: token for token in self._rules.tokens}
        self._token_ids = np.array(list(self._tokens))
        self._occurs = np.ones(len(model.scores) + 1, bool)
        self._occurs[
            [piece_id for piece, piece_id in model.ids.items() if len(piece) > 1]
        ] = False
        self._occurs[self._token_ids] = True
        # All unmergeable pieces share row 0; -1 marks a row that has not been computed yet.
        self._rows = np.zeros(len(self._occurs), np.int64)
        self._rows[self._token_ids] = -1
        self._bits = np.zeros(
            (len(self._tokens) + 1, math.ceil(len(self._occurs) / 8)), np.uint8
        )
        self._bits[0], self._filled = np.packbits(self._occurs, bitorder="little"), 1

    def allows(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return whether each (``before``, ``after``) pair is the BPE encoding of its concatenated text."""
        rows = self._rows.take(before)
        if rows.min() < 0:
            for piece_id in np.unique(before[rows < 0]).tolist():
                self._fill(piece_id)
            rows = self._rows.take(before)
        return (
            self._bits.take(rows * self._bits.shape[1] + (after >> 3)) >> (after & 7)
            & 1
            == 1
        )

    def _fill(self, piece_id: int) -> None:
        allowed = self._occurs.copy()
        allowed[self._token_ids] = self._rules.may_follow(self._tokens[piece_id])
        self._bits[self._filled], self._rows[piece_id] = (
            np.packbits(allowed, bitorder="little"),
            self._filled,
        )
        self._filled += 1


class CountingTransducer:
    """Token-counting transducer. Each table entry packs the next state and emitted count, or is 0 until compiled."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._rules = MergeRules(model)
        self._letters = [token for token in self._rules.tokens if len(token) == 1]
        self._start = (_Candidate("", (1 << len(self._rules.tokens)) - 1, 0),)
        self._forget()

    def symbols(self, text: str) -> np.ndarray:
        """Map each character of ``text`` to its input symbol."""
        return self._alphabet.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run row ``i`` of ``symbols`` from ``states[i]``, vectorised over rows. Return the final states and counts."""
        counts = np.zeros(len(states), np.int64)
        width = self._table.shape[1]
        for column in np.ascontiguousarray(symbols.T):
            flat_indices = states * width + column
            arcs = self._table.take(flat_indices)
            if not arcs.all():
                for flat_index in np.unique(flat_indices[arcs == 0]).tolist():
                    self._compile(*divmod(flat_index, width))
                arcs = self._table.take(flat_indices)
            counts += arcs & ((1 << _COUNT_BITS) - 1)
            states = arcs >> _COUNT_BITS
        return states, counts

    def trim(self) -> None:
        """Clear the state cache if it exceeds ``MAX_STATES``. State ids from before this call must not be reused."""
        if len(self._states) > MAX_STATES:
            self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[_Candidate, ...]] = [(), self._start]
        self._numbers = {self._start: START_STATE}
        self._table = np.zeros((1024, LETTERS + len(self._letters)), np.int32)

    @cached_property
    def _alphabet(self) -> np.ndarray:
        alphabet = np.repeat(
            np.arange(1, LETTERS, dtype=np.uint16), np.diff([0, *_UTF8_LIMITS])
        )
        alphabet[[ord(piece) for piece in self._model.ids if len(piece) == 1]] = 1
        alphabet[list(map(ord, self._letters))] = LETTERS + np.arange(
            len(self._letters)
        )
        alphabet[ord(SPACE_MARK)] = alphabet[ord(" ")]
        return alphabet

    def _compile(self, state_id: int, symbol: int) -> None:
        state = self._states[state_id]
        if symbol < LETTERS:
            next_state = self._start
            emitted = state[-1].owed + symbol
        else:
            next_state, emitted = self._step(state, self._letters[symbol - LETTERS])
        next_state_id = self._numbers.setdefault(next_state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(next_state)
            if next_state_id == len(self._table):
                self._table.resize(
                    (next_state_id + next_state_id // 4, self._table.shape[1]),
                    refcheck=False,
                )
        self._table[state_id, symbol] = next_state_id << _COUNT_BITS | emitted

    def _step(
        self, state: tuple[_Candidate, ...], char: str
    ) -> tuple[tuple[_Candidate, ...], int]:
        """Consume ``char`` and return the next state and the emitted token count.

        Every text has a unique encoding, so exactly one candidate ends at ``char``. A new candidate starts after it.
        """
        rules = self._rules
        extended_candidates = []
        new_candidates = []
        for prefix, allowed, pending in state:
            next_prefix = prefix + char
            if next_prefix not in rules.spans:
                continue
            start, stop = rules.spans[next_prefix]
            allowed = (
                allowed >> start - rules.spans[prefix][0] & (1 << stop - start) - 1
            )
            if allowed & 1 and rules.tokens[start] == next_prefix:
                new_candidates.append(("", rules.followers(next_prefix), pending + 1))
                allowed -= 1
            if allowed:
                extended_candidates.append((next_prefix, allowed, pending))
        candidates = extended_candidates + new_candidates
        emitted = min(pending for _, _, pending in candidates)
        return (
            tuple(
                _Candidate(prefix, allowed, pending - emitted)
                for prefix, allowed, pending in candidates
            ),
            emitted,
        )
