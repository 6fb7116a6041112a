"""The vocabulary of a SentencePiece model, with the cost each piece adds to a path through a word's lattice.

In a unigram model, a piece's cost is its negated score, and a path's cost is the sum of its pieces' costs.

In a BPE model, scores only determine merge order, so the best total score does not identify the segmentation. BPE
always applies the best remaining merge, leftmost first. A piece's cost is therefore the list of merges that build it,
each encoded as rank and position, and a path's cost is the sorted list of all its merges. The path with the
lexicographically smallest list is the BPE segmentation.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
# A merge is encoded as (rank * MAX_WORD_BYTES + position) * MAX_IDS, so longer words fall back to ``ids_of``.
MAX_WORD_BYTES, MAX_IDS = 512, 1 << 20


@dataclass(frozen=True)
class PieceTable:
    """A vocabulary where ``costs`` maps pieces (with plain spaces) to ``(id, cost)`` and ``texts`` maps ids to bytes.

    An out-of-vocabulary character costs ``unknown_cost``. It is encoded with byte fallback, using the 256 ids starting
    at ``first_byte_id``, or otherwise as ``unknown_id``. For BPE models, ``ranks`` holds each piece's merge rank.
    """

    costs: Mapping[str, tuple[int, list[float]]]
    texts: list[bytes]
    by_merges: bool
    unknown_cost: float
    unknown_id: int
    first_byte_id: int | None
    ranks: Mapping[str, int] | None = None

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Load a SentencePiece model. It must add one leading space and apply no other normalization."""
        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize("A  ﬁ\t ").replace(SPACE_MARK, " ") != " A  ﬁ\t ":
            raise ValueError("Models that normalise their input are not supported")
        ids = range(model.vocab_size())
        first_byte_id = next(
            (piece_id for piece_id in ids if model.is_byte(piece_id)), None
        )
        texts, scores = [], {}
        for piece_id in ids:
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                texts.append(bytes([piece_id - first_byte_id]))
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                texts.append(
                    UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                texts.append(piece.encode())
                scores[piece] = piece_id, model.get_score(piece_id)
        return cls.of(scores, texts, _is_bpe(model), model.unk_id(), first_byte_id)

    @classmethod
    def of(
        cls,
        scores: Mapping[str, tuple[int, float]],
        texts: list[bytes],
        by_merges: bool,
        unknown_id: int = 0,
        first_byte_id: int | None = None,
    ) -> PieceTable:
        """Build a table from a mapping of pieces to their ids and scores."""
        if not by_merges:
            costs = {
                piece: (piece_id, [-score])
                for piece, (piece_id, score) in scores.items()
            }
            return cls(
                costs,
                texts,
                False,
                10 - min(score for _, score in scores.values()),
                unknown_id,
                first_byte_id,
            )
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted({s for _, s in scores.values()}, reverse=True)
            )
        }
        ranks = {piece: rank_by_score[score] for piece, (_, score) in scores.items()}
        costs = {
            piece: (piece_id, _get_merge_ranks(piece, ranks))
            for piece, (piece_id, _) in scores.items()
        }
        reachable = {
            piece: (piece_id, merges)
            for piece, (piece_id, merges) in costs.items()
            if len(merges) == len(piece) - 1
        }
        return cls(
            reachable,
            texts,
            True,
            0.0,
            unknown_id,
            first_byte_id,
            {piece: ranks[piece] for piece in reachable},
        )

    def inseparable(self) -> np.ndarray:
        """Return a mask of the byte pairs that can occur within a piece or character, indexed by their 16-bit value."""
        pairs = np.zeros((256, 256), bool)
        pairs[:, 0x80:0xC0] = True
        for data in map(str.encode, self.costs):
            pairs[list(data[:-1]), list(data[1:])] = True
        return pairs.ravel()

    def ids_of(self, word: str) -> list[int]:
        """Return the token ids on the lowest-cost path through a word of any length, using linear memory."""
        ids = []
        for piece in self._merged(word) if self.by_merges else self._best_sum(word):
            if piece in self.costs:
                ids.append(self.costs[piece][0])
            elif self.first_byte_id is None:
                ids.append(self.unknown_id)
            else:
                ids += [self.first_byte_id + byte for byte in piece.encode()]
        return ids

    def _merged(self, word: str) -> Iterator[str]:
        """Apply BPE merges by rank, leftmost first. Pieces are linked by start offset; a merged-away one has end 0."""
        size, merge_heap = len(word), []
        ends = array("i", range(1, size + 1))
        prev_starts = array("i", range(-1, size))

        def get_merge_key(start: int) -> int | None:
            if start < 0 or not 0 < ends[start] < size:
                return None
            rank = self.ranks.get(word[start : ends[ends[start]]])
            return None if rank is None else rank * size + start

        def push_merge(start: int) -> None:
            if (merge_key := get_merge_key(start)) is not None:
                heapq.heappush(merge_heap, merge_key)

        for start in range(size):
            push_merge(start)
        while merge_heap:
            merge_key = heapq.heappop(merge_heap)
            if merge_key == get_merge_key(start := merge_key % size):
                middle = ends[start]
                ends[start], ends[middle] = ends[middle], 0
                prev_starts[ends[start]] = start
                push_merge(prev_starts[start])
                push_merge(start)
        return (word[start:end] for start, end in enumerate(ends) if end)

    def _best_sum(self, word: str) -> Iterator[str]:
        """Segment a word with Viterbi, storing only the best cost and a backpointer for each position."""
        max_piece_length = max(map(len, self.costs))
        best_costs = array("d", [0.0])
        backpointers = array("i", [0])

        def get_cost(piece: str) -> float:
            if piece in self.costs:
                return self.costs[piece][1][0]
            return self.unknown_cost if len(piece) == 1 else math.inf

        for end in range(1, len(word) + 1):
            cost, start = min(
                (best_costs[i] + get_cost(word[i:end]), i)
                for i in range(max(end - max_piece_length, 0), end)
            )
            best_costs.append(cost)
            backpointers.append(start)
        pieces, end = [], len(word)
        while end:
            pieces.append(word[backpointers[end] : end])
            end = backpointers[end]
        return reversed(pieces)


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Return whether the model is BPE by trying n-best encoding, which only unigram models support."""
    try:
        return not model.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return True


def _get_merge_ranks(piece: str, ranks: Mapping[str, int]) -> list[float]:
    """Return the encoded BPE merges within a piece. A merge never ranks ahead of the merges it depends on."""
    boundaries = list(range(len(piece) + 1))
    effective_ranks = [0] * len(piece)
    merges = []
    while pairs := [
        (ranks[merged], i)
        for i in range(len(boundaries) - 2)
        if (merged := piece[boundaries[i] : boundaries[i + 2]]) in ranks
    ]:
        rank, i = min(pairs)
        effective_ranks[i : i + 2] = [max(rank, *effective_ranks[i : i + 2])]
        merges.append(
            float((effective_ranks[i] * MAX_WORD_BYTES + boundaries[i]) * MAX_IDS)
        )
        del boundaries[i + 1]
    return merges
