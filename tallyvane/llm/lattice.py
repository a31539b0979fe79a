"""N-best subword segmentation using a forward Viterbi pass and a backward A* search.

The lattice of a text has a node at each byte offset and an edge for each piece that matches there.
The forward pass computes the best prefix score at every node. That score is an exact heuristic for
the backward search, so A* yields paths in score order without expanding unnecessary nodes (Nagata,
"A Stochastic Japanese Morphological Analyzer Using a Forward-DP Backward-A* N-Best Search", 1994).

No edge spans a byte pair that occurs in no piece, so a lattice splits into short *segments*, mostly
words. The forward pass runs once per distinct segment in a batch. The n-best paths differ from the
best path only in the n - 1 segments with the smallest gap to their second best; A* skips the rest.

With a BPE model, an edge is penalized unless BPE could emit its piece after the last piece of the
best path to its source. One edge into each node is unpenalized, so the best path matches BPE.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyvane.llm.vocabulary import Vocabulary

# UTF-8 character length, indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])

# Vectorization costs more than it saves with this few segments left (e.g. one long letter run).
_FEW_SEGMENTS = 8


class Edit(NamedTuple):
    """Replace ``length`` tokens of the best path with ``token_ids``, beginning at ``start``."""

    start: int
    length: int
    token_ids: list[int]


class Alternative(NamedTuple):
    score: float
    edits: list[Edit]


def best_segmentations(
    vocabulary: Vocabulary, texts: Sequence[bytes], n_best: int
) -> tuple[pa.ListArray, list[float], list[list[Alternative]]]:
    """Return each preprocessed text's best ids, score and up to ``n_best - 1`` alternatives."""
    segments, text_offsets = _split_segments(vocabulary, texts)
    lattice = _Lattice(vocabulary, segments.dictionary)
    indices = segments.indices.to_numpy()
    paths = lattice.best_paths.take(segments.indices)
    token_offsets = paths.offsets.to_numpy()
    scores = lattice.forward[lattice.ends][indices]
    regrets = lattice.regret[lattice.ends][indices]

    totals, alternatives = [], []
    for start, stop in zip(text_offsets, text_offsets[1:]):
        total = float(scores[start:stop].sum())
        selected = start + _smallest_k_indices(regrets[start:stop], n_best - 1)
        token_starts = (token_offsets[selected] - token_offsets[start]).tolist()
        candidates = lattice.detours(indices[selected].tolist(), token_starts)
        totals.append(total)
        alternatives.append(
            [
                Alternative(total - loss, edits)
                for loss, edits in islice(candidates, n_best - 1)
            ]
        )
    return (
        pa.ListArray.from_arrays(token_offsets[text_offsets], paths.values),
        totals,
        alternatives,
    )


class _Lattice:
    """Viterbi lattice over concatenated distinct segments, with n + 1 nodes per n-byte segment.

    At each node, ``forward`` is the best score from the segment's start, ``regret`` is the gap to
    the second best, and ``last_piece`` and ``last_node`` are the backpointers of the best path.
    """

    def __init__(self, vocabulary: Vocabulary, segments: pa.Array) -> None:
        self.vocabulary = vocabulary
        offsets = np.frombuffer(segments.buffers()[1], np.int64, len(segments) + 1)
        self.starts = offsets[:-1] + np.arange(len(segments))
        self.ends = offsets[1:] + np.arange(len(segments))
        segment_bytes = np.frombuffer(segments.buffers()[2], np.uint8, offsets[-1])
        self.data = np.insert(segment_bytes, offsets[1:], 0)
        self.forward = np.full(len(self.data), -np.inf)
        self.forward[self.starts] = 0.0
        self.regret = np.full(len(self.data), np.inf)
        self.last_piece = np.full(len(self.data), vocabulary.unknown_id, np.int32)
        self.last_node = np.zeros(len(self.data), np.int64)
        # The fallback edge into each node, used for out-of-vocabulary characters.
        self.spare_piece, self.spare_bytes = self._spare_edges()
        self._known_penalties: dict[tuple[int, int], float] = {}
        self._run_viterbi()
        self.best_paths = self._trace_back()
        self._tokens = self.best_paths.values.to_numpy()
        self._token_borders = self.best_paths.offsets.to_numpy()

    def detours(
        self, segments: Sequence[int], token_starts: Sequence[int]
    ) -> Iterator[tuple[float, list[Edit]]]:
        """Yield (loss, edits) for each non-best path through the segments, lowest loss first."""
        offsets = self._token_borders
        best_paths = [
            self._tokens[offsets[i] : offsets[i + 1]].tolist() for i in segments
        ]
        for loss, paths in self._search_backwards(segments):
            changes = zip(token_starts, best_paths, paths)
            edits = [
                Edit(start, len(old), new) for start, old, new in changes if new != old
            ]
            if edits:
                yield loss, edits

    def _search_backwards(
        self, segments: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Run A* from the last segment's end, ranking partial paths by their best completion."""
        if not segments:
            return
        starts = self.starts[segments].tolist()
        ends = self.ends[segments].tolist()
        edge_cache = {}
        # Break ties in LIFO order, so paths with equal loss are explored depth-first.
        counter = count(0, -1)
        queue = [(0.0, next(counter), len(segments) - 1, ends[-1], None)]
        while queue:
            loss, _, index, node, tail = heapq.heappop(queue)
            if node == starts[index] and index > 0:
                index, node = index - 1, ends[index - 1]
            if node == starts[index]:
                paths = [[] for _ in segments]
                while tail:
                    index, piece, tail = tail
                    paths[index].append(piece)
                yield loss, paths
                continue
            if node not in edge_cache:
                edge_cache[node] = self._edges_into(starts[index], node)
            for score, source, piece in edge_cache[node]:
                penalty = self.vocabulary.detour_penalty * (
                    source != self.last_node.item(node)
                )
                total = loss + (self.forward.item(node) - score) + penalty
                heapq.heappush(
                    queue, (total, next(counter), index, source, (index, piece, tail))
                )

    def _edges_into(self, start: int, node: int) -> list[tuple[float, int, int]]:
        """Return (best path score before edge penalty, source, piece) for each incoming edge."""
        first = max(start, node - max(self.vocabulary.longest, 4))
        text = self.data[first:node].tobytes()
        forward = self.forward[first:node].tolist()
        candidates = [(i, self.vocabulary.ids.get(text[i:])) for i in range(len(text))]
        if length := self.spare_bytes.item(node):
            candidates.append((len(text) - length, self.spare_piece.item(node)))
        return [
            (
                forward[offset] + self.vocabulary.scores.item(piece),
                first + offset,
                piece,
            )
            for offset, piece in candidates
            if piece is not None
        ]

    def _step(self, states: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Advance each trie state by the byte at its node; 0 means there is no transition."""
        return (
            self.vocabulary.trie_steps.get_indexer(states * 256 + self.data[nodes]) + 1
        )

    def _spare_edges(self) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = self.vocabulary
        is_piece = np.array([bytes([byte]) in vocabulary.ids for byte in range(256)])
        maybe_unknown = ((_CHARACTER_BYTES > 0) & ~is_piece)[self.data]
        maybe_unknown[self.ends] = False
        starts = np.flatnonzero(maybe_unknown)
        widths, states = _CHARACTER_BYTES[self.data[starts]], np.zeros(
            len(starts), np.int64
        )
        for offset in range(4):
            active = (widths > offset) & ((states > 0) | (offset == 0))
            states[active] = self._step(states[active], starts[active] + offset)
        is_unknown = vocabulary.trie_pieces[states] < 0
        starts, widths = starts[is_unknown], widths[is_unknown]

        pieces = np.zeros(len(self.data), np.int32)
        lengths = np.zeros(len(self.data), np.uint8)
        if vocabulary.byte_ids is None:
            pieces[starts + widths], lengths[starts + widths] = (
                vocabulary.unknown_id,
                widths,
            )
        else:
            nodes = np.concatenate(
                [starts[widths > offset] + offset for offset in range(4)]
            )
            pieces[nodes + 1], lengths[nodes + 1] = (
                vocabulary.byte_ids[self.data[nodes]],
                1,
            )
        return pieces, lengths

    def _run_viterbi(self) -> None:
        """Advance all segments in lockstep, one byte at a time, tracking active trie matches."""
        frontier = self.starts
        ends = self.ends
        is_end = np.zeros(len(self.data), bool)
        is_end[ends] = True
        sources = nodes = states = np.zeros(0, np.int64)
        while len(frontier) > _FEW_SEGMENTS:
            sources = np.concatenate([frontier, sources])
            nodes = np.concatenate([frontier, nodes])
            states = self._step(
                np.concatenate([np.zeros_like(frontier), states]), nodes
            )
            frontier, nodes = frontier + 1, nodes + 1
            pieces = self.vocabulary.trie_pieces[states]
            matched = np.flatnonzero(pieces >= 0)
            fallback = frontier[self.spare_bytes[frontier] > 0]
            self._relax(
                np.concatenate(
                    [fallback - self.spare_bytes[fallback], sources[matched]]
                ),
                np.concatenate([fallback, nodes[matched]]),
                np.concatenate([self.spare_piece[fallback], pieces[matched]]),
            )
            active = np.flatnonzero((states > 0) & ~is_end[nodes])
            sources = sources[active]
            nodes = nodes[active]
            states = states[active]
            frontier = frontier[~is_end[frontier]]
        for frontier_node, segment in zip(
            frontier.tolist(), np.searchsorted(ends, frontier)
        ):
            for node in range(frontier_node + 1, ends[segment] + 1):
                self._settle(self.starts.item(segment), node)

    def _settle(self, start: int, node: int) -> None:
        """Scalar version of :meth:`_relax`. No edge ends inside an in-vocabulary character."""
        edges = [
            (score - self._penalty(self.last_piece.item(source), piece), source, piece)
            for score, source, piece in self._edges_into(start, node)
        ]
        if not edges:
            return
        edges.sort(key=lambda edge: (-edge[0], edge[1]))
        score, source, piece = edges[0]
        self.forward[node], self.last_node[node], self.last_piece[node] = (
            score,
            source,
            piece,
        )
        self.regret[node] = min(
            [self.regret[source], *(score - edge[0] for edge in edges[1:2])]
        )

    def _penalty(self, previous: int, piece: int) -> float:
        if (previous, piece) not in self._known_penalties:
            penalties = self.vocabulary.penalties(
                np.array([previous]), np.array([piece])
            )
            self._known_penalties[previous, piece] = penalties.item()
        return self._known_penalties[previous, piece]

    def _relax(
        self, sources: np.ndarray, nodes: np.ndarray, pieces: np.ndarray
    ) -> None:
        """Relax all edges into the given nodes. Longer edges come later, so they win ties."""
        scores = self.forward[sources] + self.vocabulary.scores[pieces]
        scores -= self.vocabulary.penalties(self.last_piece[sources], pieces)
        np.maximum.at(self.forward, nodes, scores)
        losses = self.forward[nodes] - scores
        tied = np.flatnonzero(losses == 0)
        self.last_node[nodes[tied]] = sources[tied]
        best = tied[self.last_node[nodes[tied]] == sources[tied]]
        self.last_piece[nodes[best]] = pieces[best]
        losses[best] = self.regret[sources[best]]
        np.minimum.at(self.regret, nodes, losses)

    def _trace_back(self) -> pa.ListArray:
        on_path = np.zeros(len(self.data), bool)
        nodes = self.ends
        starts = self.starts
        while len(nodes):
            on_path[nodes] = True
            nodes = self.last_node[nodes]
            active = nodes > starts
            nodes, starts = nodes[active], starts[active]
        path = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(path, self.starts), len(path))
        return pa.ListArray.from_arrays(offsets, self.last_piece[path])


def _split_segments(
    vocabulary: Vocabulary, texts: Sequence[bytes]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded segments in order, and each text's offset into them."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return segments.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest finite values; lower indices win ties."""
    if not k or len(values) <= k:
        return np.flatnonzero(np.isfinite(values[:k]))
    threshold = np.partition(values, k - 1)[k - 1]
    candidates = np.flatnonzero(
        values <= threshold if threshold < np.inf else values < threshold
    )
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
