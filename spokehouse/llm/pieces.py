"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import sentencepiece

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Detects any non-identity normaliser: has repeated, leading and trailing spaces, a ligature and a full-width letter.
_NORMALISER_PROBE = "  ﬁ Ａ  A\t "


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {file_name}"
        )
    return os.path.join(folder, file_name)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    ``ids`` maps normal pieces, written with plain spaces, to their ids. ``byte_ids`` holds the byte-fallback piece ids.
    """

    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    scores: tuple[float, ...]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a lossless model: one with byte fallback and no normalisation other than adding a leading space."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        if (
            model.normalize(_NORMALISER_PROBE).replace(SPACE_MARK, " ")
            != f" {_NORMALISER_PROBE}"
        ):
            raise ValueError(f"{path} normalises text, which is not supported")
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no pieces for bytes")
        if not ids.keys() >= set("".join(ids)):
            raise ValueError(
                f"{path} has pieces with characters that are no pieces themselves"
            )
        return cls(ids, byte_ids, tuple(map(model.get_score, piece_ids)))

    @property
    def is_ranked(self) -> bool:
        """Whether the scores are merge ranks, as in a BPE model, rather than log-probabilities."""
        return all(score.is_integer() for score in self.scores)

    def log_probabilities(self) -> list[float]:
        """Return each id's log-probability. BPE pieces are ordered by frequency, so Zipf's law estimates theirs."""
        if not self.is_ranked:
            return list(self.scores)
        total_weight = sum(1 / (piece_id + 1) for piece_id in self.ids.values())
        return [
            -math.log((piece_id + 1) * total_weight)
            for piece_id in range(len(self.scores))
        ]
