"""Determine which pieces can be adjacent in the output of a BPE model.

BPE starts from characters and repeatedly merges the adjacent pair that forms the lowest-ranked
piece, leftmost first. The two sides of a boundary merge independently until a merge crosses it. So
a piece sequence is the BPE encoding of its text if and only if that holds for every adjacent pair.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from typing import Self

import numpy as np
import pandas as pd

_ID_BITS = 32
_NO_PIECE = -1


@dataclass(frozen=True)
class Merges:
    """A BPE merge table, with the merge stages that build each piece from its characters."""

    # Bit-packed id pairs and their merge ranks. The last rank is a sentinel for unmergeable pairs.
    pairs: pd.Index
    pair_ranks: np.ndarray
    # Per id: the offset of its first stage, and whether its final stage is the piece itself.
    first_stages: np.ndarray
    reachable: np.ndarray
    # Per stage: the first and last symbol, and the rank of the merge that leads to the next stage.
    heads: np.ndarray
    tails: np.ndarray
    next_ranks: np.ndarray

    @classmethod
    def build(cls, ids: Mapping[bytes, int], ranks: np.ndarray) -> Self:
        """Replay the merges of each regular piece. Ids that are not in ``ids`` never merge."""
        text_to_id = {surface.decode(): piece_id for surface, piece_id in ids.items()}
        id_to_text = {piece_id: text for text, piece_id in text_to_id.items()}
        text_to_rank = {
            text: ranks.item(piece_id) for text, piece_id in text_to_id.items()
        }
        pairs = {
            text_to_id[text[:split]] << _ID_BITS | text_to_id[text[split:]]: rank
            for text, rank in text_to_rank.items()
            for split in range(1, len(text))
            if text[:split] in text_to_id and text[split:] in text_to_id
        }
        first_stages = []
        reachable = []
        heads = []
        tails = []
        next_ranks = []
        for piece_id in range(len(ranks)):
            first_stages.append(len(heads))
            for symbols, rank in _iter_merge_stages(
                id_to_text.get(piece_id, ""), text_to_rank
            ):
                heads.append(text_to_id.get(symbols[0], _NO_PIECE))
                tails.append(text_to_id.get(symbols[-1], _NO_PIECE))
                next_ranks.append(rank)
            reachable.append(len(symbols) == 1)
        columns = (
            [*pairs.values(), inf],
            first_stages,
            reachable,
            heads,
            tails,
            next_ranks,
        )
        return cls(pd.Index(list(pairs), np.int64), *map(np.array, columns))

    def can_follow(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces."""
        pair_indices, pairs = pd.factorize(
            previous.astype(np.int64) << _ID_BITS | pieces
        )
        previous, pieces = np.divmod(pairs, 1 << _ID_BITS)
        allowed = self.reachable[pieces]
        pending = np.arange(len(pairs))
        left = self.first_stages[previous]
        right = self.first_stages[pieces]
        while len(pending):
            boundary_pairs = self.tails[left] << _ID_BITS | self.heads[right]
            boundary_ranks = self.pair_ranks[self.pairs.get_indexer(boundary_pairs)]
            left_ranks = self.next_ranks[left]
            right_ranks = self.next_ranks[right]
            crosses_boundary = (boundary_ranks < left_ranks) & (
                boundary_ranks <= right_ranks
            )
            allowed[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (np.minimum(left_ranks, right_ranks) < inf)
            left = left + (left_ranks <= right_ranks)
            right = right + (left_ranks > right_ranks)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return allowed[pair_indices]


def _iter_merge_stages(
    text: str, text_to_rank: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield (symbols, next merge rank) for each stage. The final stage has an infinite rank."""
    symbols = list(text) or [""]
    while True:
        ranks = [
            text_to_rank.get(left + right, inf) for left, right in pairwise(symbols)
        ]
        min_rank = min(ranks, default=inf)
        yield symbols, min_rank
        if min_rank == inf:
            return
        i = ranks.index(min_rank)
        symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
