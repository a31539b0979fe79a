"""Array-backed SentencePiece vocabulary for batch matching and decoding."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyvane.llm.merges import Merges

# The symbol that represents a space in the model file.
_SPACE_MARK = "▁"

# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest piece score.
_UNKNOWN_PENALTY = 10.0

# Penalty for a piece inconsistent with the BPE merges; far outweighs any gain from likelier pieces.
_DETOUR_PENALTY = 4096.0

# A normaliser that leaves this string unchanged is assumed to be a no-op.
_NORMALIZATION_PROBE = "A  ﬁ  é\t１\n."


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as UTF-8 with literal spaces. Byte pieces are raw bytes; control pieces are empty."""

    surfaces: pa.Array
    scores: np.ndarray
    # Normal pieces indexed by their bytes, as a dict and as a trie. A transition is encoded as
    # node * 256 + byte, and its target node id is the transition's index plus 1.
    ids: dict[bytes, int]
    longest: int
    trie_steps: pd.Index
    trie_pieces: np.ndarray
    # Lookup table of byte pairs that can be adjacent within a piece or a character.
    joinable: np.ndarray
    # Out-of-vocabulary characters use byte fallback if available, otherwise the unknown id.
    byte_ids: np.ndarray | None
    unknown_id: int
    # The dummy prefix (a space) that the model prepends, and its normaliser (None if a no-op).
    prefix: bytes
    normaliser: SentencePieceProcessor | None
    # BPE merges and the penalty for deviating from them. None and 0 for unigram models.
    merges: Merges | None
    detour_penalty: float

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load a unigram or BPE model. Only the calling process needs access to the file.

        Unigram scores are log probabilities and are used unchanged. BPE scores are integer merge
        ranks, and summing them would favour over-segmenting words into early merges. BPE pieces are
        therefore assigned :func:`zipf_scores` in file order, and the ranks determine the
        :meth:`penalties`.
        """
        model = SentencePieceProcessor(model_file=model_file)
        surfaces, ids, byte_ids = [], {}, {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surface = bytes([int(piece[1:-1], 16)])
                byte_ids[surface[0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surface = model.decode([piece_id]).encode()
            else:
                surface = piece.replace(_SPACE_MARK, " ").encode()
                ids |= {} if model.is_unused(piece_id) else {surface: piece_id}
            surfaces.append(surface)

        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        normal_ids, merges = list(ids.values()), None
        if np.all(scores == scores.round()):
            merges = Merges.build(ids, -scores)
            scores[normal_ids] = zipf_scores(len(normal_ids))
        scores[model.unk_id()] = unknown_score = (
            scores[normal_ids].min() - _UNKNOWN_PENALTY
        )
        for byte, piece_id in byte_ids.items():
            scores[piece_id] = 0.0 if byte >> 6 == 0b10 else unknown_score
        prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
        needs_normaliser = (
            model.normalize(_NORMALIZATION_PROBE).replace(_SPACE_MARK, " ")
            != prefix + _NORMALIZATION_PROBE
        )
        return cls(
            pa.array(surfaces, pa.binary()),
            scores,
            ids,
            max(map(len, ids)),
            *_build_trie(ids),
            _joinable_pairs(ids),
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None,
            model.unk_id(),
            prefix.encode(),
            model if needs_normaliser else None,
            merges,
            _DETOUR_PENALTY if merges else 0.0,
        )

    def penalties(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return each piece's penalty given its predecessor; zero if the merges allow the pair."""
        if self.merges is None:
            return np.zeros(len(piece_ids))
        return self.detour_penalty * ~self.merges.can_follow(previous_ids, piece_ids)

    def prepare(self, text: bytes) -> bytes:
        """Apply the model's normalisation and prefix, returning the bytes to tokenise."""
        if self.normaliser is not None:
            return (
                self.normaliser.normalize(text.decode())
                .replace(_SPACE_MARK, " ")
                .encode()
            )
        return self.prefix + text if text else text

    def decode(self, token_ids: pa.Array) -> list[bytes]:
        """Decode each id list to UTF-8. Null lists decode to empty bytes; null ids are skipped."""
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        pieces = self.surfaces.take(token_ids.flatten()).fill_null(b"")
        piece_lists = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]), pieces
        )
        return [
            text.removeprefix(self.prefix)
            for text in pc.binary_join(piece_lists, b"").to_pylist()
        ]


def zipf_scores(count: int) -> np.ndarray:
    """Return Zipf (1 / rank) log probabilities, rounded so that floating-point sums are exact."""
    weights = 1 / np.arange(1, count + 1)
    return np.round(np.log(weights / weights.sum()) * 2**20) / 2**20


def _build_trie(ids: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    transitions, terminals = {}, {}
    for surface, piece_id in ids.items():
        node = 0
        for byte in surface:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        terminals[node] = piece_id
    node_piece_ids = np.full(len(transitions) + 1, -1)
    node_piece_ids[list(terminals)] = list(terminals.values())
    return pd.Index(list(transitions)), node_piece_ids


def _joinable_pairs(ids: dict[bytes, int]) -> np.ndarray:
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    left_bytes = b"".join(piece[:-1] for piece in ids)
    right_bytes = b"".join(piece[1:] for piece in ids)
    joinable[
        np.frombuffer(left_bytes, np.uint8), np.frombuffer(right_bytes, np.uint8)
    ] = True
    return joinable
