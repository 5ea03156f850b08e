"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

    input  o  normaliser  o  lexicon  o  merge filter

The normaliser is deterministic, so it maps the input to a single string. The lexicon is a looped trie that reads
characters and emits piece ids, with a byte fallback arc for out-of-vocabulary characters. In a unigram model, an arc's
weight is the negative log probability of its piece.

A BPE model uses merge ranks instead, which cannot be expressed as a sum of per-piece weights. However, a sequence is
the BPE encoding if and only if no merge applies across any two adjacent pieces (Berglund and van der Merwe, 2023). The
merge filter tracks the previous piece and uses this rule to give the next a weight of 0 or infinity, so the shortest
path is the BPE encoding.

User-defined pieces, such as chat markers, are the lowest-cost arcs in a unigram model. In a BPE model they are
mandatory on every path, using leftmost-longest matching.
"""

import math
import re
from heapq import heappop, heappush
from itertools import pairwise, product

import numpy as np

from flyby.llm.batches import START_MARKER
from flyby.llm.piece_model import BPE, BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel

START, IN_WORD, IN_GAP = range(3)
UNKNOWN_PENALTY = 10.0
# Score bonus for each byte after the first in a user-defined unigram piece. All paths consume the same bytes, so it is
# applied as a per-byte penalty on the other arcs instead, which keeps all weights non-negative.
USER_DEFINED_BONUS = 0.1

# Key under which a lexicon state stores its arc back to the root, as (piece, ids, weight).
_ARC_KEY = ""

type Arc = tuple[str, tuple[int, ...], float]
type Stage = tuple[str, str, float]


class Transducer:
    """The compiled transducer cascade, composed lazily with the input as the search visits each state."""

    def __init__(self, model: PieceModel):
        self._ids = ids = model.ids_of(NORMAL, USER_DEFINED)
        costs = {
            piece: -model.pieces[piece_id].score
            for piece, piece_id in model.ids_of(NORMAL).items()
        }
        self._normaliser = _compile_normaliser(model)
        self._filter = MergeFilter(costs) if model.kind == BPE else None
        user_defined_pattern = model.user_defined_pattern()
        self._forced = (
            re.compile(user_defined_pattern)
            if user_defined_pattern and self._filter
            else None
        )
        self._toll = (
            USER_DEFINED_BONUS if user_defined_pattern and not self._filter else 0.0
        )
        if self._filter:
            weights = dict.fromkeys(self._filter.stages, 0.0)
        else:
            weights = {
                piece: cost + self._toll * len(piece.encode())
                for piece, cost in costs.items()
            }
            weights |= dict.fromkeys(model.ids_of(USER_DEFINED), self._toll)
        self._lexicon = _compile_lexicon(
            [(piece, (ids[piece],), weight) for piece, weight in weights.items()]
        )
        self._fallback_weight = (
            0.0 if self._filter else max(costs.values(), default=0.0) + UNKNOWN_PENALTY
        )
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in model.ids_of(BYTE).items()
        }
        self._joined = _find_unsplittable_byte_pairs(list(ids), model.space)
        (self.unknown_id,) = model.ids_of(UNKNOWN).values()

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which all paths converge on one state, so the search can restart there."""
        starts = np.ones(len(data), bool)
        starts[1:] = ~self._joined[data[:-1], data[1:]]
        return starts

    def encode(self, word: bytes) -> list[int]:
        """Return the piece ids on a word's shortest path. A text's first word is prefixed with ``START_MARKER``."""
        state = START if word.startswith(START_MARKER) else IN_WORD
        normalised = []
        for character in word.removeprefix(START_MARKER).decode(errors="replace"):
            output, copy_input, state = self._normaliser[state][character == " "]
            normalised.append(output + character if copy_input else output)
        if not self._forced:
            return self._shortest_path("".join(normalised))
        parts = enumerate(self._forced.split("".join(normalised)))
        return [
            piece_id
            for i, part in parts
            for piece_id in ([self._ids[part]] if i % 2 else self._shortest_path(part))
        ]

    def _shortest_path(self, text: str) -> list[int]:
        """Run Dijkstra's algorithm, breaking distance ties in favour of the furthest text position.

        One path per position is enough even with the merge filter, which accepts only one path for any prefix.
        """
        length, merge_filter = len(text), self._filter
        backpointers = {}
        frontier = [(0.0, 0, 0, ("", (), 0.0))]
        while True:
            distance, neg_pos, start, (piece, ids, _) = heappop(frontier)
            pos = -neg_pos
            if pos in backpointers or (
                merge_filter
                and start
                and not merge_filter.admits(backpointers[start][1], piece)
            ):
                continue
            backpointers[pos] = start, piece, ids
            if pos == length:
                break
            state, end = self._lexicon.get(text[pos]), pos + 1
            if not state or _ARC_KEY not in state:
                heappush(
                    frontier,
                    (
                        distance + self._fallback_weight,
                        -end,
                        pos,
                        self._fallback(text[pos]),
                    ),
                )
            while state:
                if arc := state.get(_ARC_KEY):
                    heappush(frontier, (distance + arc[2], -end, pos, arc))
                state = end < length and state.get(text[end])
                end = end + 1

        reversed_ids = []
        while pos:
            pos, _, ids = backpointers[pos]
            reversed_ids += ids[::-1]
        return reversed_ids[::-1]

    def _fallback(self, character: str) -> Arc:
        encoded = character.encode()
        ids = (
            tuple(self._byte_ids[byte] for byte in encoded)
            if self._byte_ids
            else (self.unknown_id,)
        )
        return character, ids, self._fallback_weight + self._toll * len(encoded)


class MergeFilter:
    """Checks which pieces can be adjacent in a BPE encoding.

    ``stages`` maps each piece that merging can produce to the steps that build it from its characters. Each step holds
    the current first and last symbols and the cost of the next merge.
    """

    def __init__(self, costs: dict[str, float]):
        self._costs = costs
        stages_by_piece = {piece: self._stages_of(piece) for piece in costs}
        self.stages = {
            piece: stages
            for piece, stages in stages_by_piece.items()
            if stages[-1][0] == piece
        }

    def admits(self, left: str, right: str) -> bool:
        """Replay both pieces' merges by cost, leftmost first on ties. Return True if no merge crosses the boundary."""
        left_stages = iter(self.stages.get(left) or self._stages_of(left))
        right_stages = iter(self.stages.get(right) or self._stages_of(right))
        (_, last, left_cost), (first, _, right_cost) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_cost = self._costs.get(last + first)
            if (
                boundary_cost is not None
                and boundary_cost < left_cost
                and boundary_cost <= right_cost
            ):
                return False
            if right_cost < left_cost:
                first, _, right_cost = next(right_stages)
            elif left_cost < math.inf:
                _, last, left_cost = next(left_stages)
            else:
                return True

    def _stages_of(self, piece: str) -> list[Stage]:
        symbols, stages = list(piece), []
        while True:
            merges = (
                (self._costs.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
            )
            cost, pos = min(merges, default=(math.inf, 0))
            stages.append((symbols[0], symbols[-1], cost))
            if cost == math.inf:
                return stages
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _compile_normaliser(model: PieceModel) -> dict[int, list[tuple[str, bool, int]]]:
    """Build each state's transitions for non-space and space characters, as ``(output, copy_input, next_state)``."""
    prefix = model.space if model.adds_prefix else ""
    on_non_space = {START: prefix, IN_WORD: "", IN_GAP: model.space}
    if model.squeezes_spaces:
        on_space = {
            START: ("", False, START),
            IN_WORD: ("", False, IN_GAP),
            IN_GAP: ("", False, IN_GAP),
        }
    else:
        on_space = {
            state: (output + model.space, False, IN_WORD)
            for state, output in on_non_space.items()
        }
    return {
        state: [(output, True, IN_WORD), on_space[state]]
        for state, output in on_non_space.items()
    }


def _compile_lexicon(arcs: list[Arc]) -> dict:
    root = {}
    for arc in arcs:
        state = root
        for character in arc[0]:
            state = state.setdefault(character, {})
        state[_ARC_KEY] = arc
    return root


def _find_unsplittable_byte_pairs(pieces: list[str], space: str) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that a character, a piece or the normaliser's state may span."""
    unsplittable = np.zeros((256, 256), bool)
    unsplittable[:, 0x80:0xC0] = unsplittable[ord(" ")] = unsplittable[
        START_MARKER[0]
    ] = True
    for bigram in {pair for piece in pieces for pair in pairwise(piece)}:
        variants = (
            {character, " "} if character == space else {character}
            for character in bigram
        )
        for left, right in product(*variants):
            unsplittable[left.encode()[-1], right.encode()[0]] = True
    return unsplittable
