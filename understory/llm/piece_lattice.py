"""SentencePiece segmentation as a best-path search that can be split at any character.

The state at a boundary is the piece covering the next character. Each span of text has a transfer
matrix holding the best path weight for every pair of entry and exit states.

- In a unigram model, the weight is the sum of the piece scores.
- A BPE model has no additive score, but its segmentation is the only one in which every pair of
  adjacent pieces is unchanged when re-encoded in isolation (Berglund and van der Merwe, 2023).
  A path has weight zero if it has this property and negative infinity otherwise, so the best path
  is exactly the model's segmentation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from understory.llm.max_plus import max_plus_product

# Appending these bytes to a serialized model disables normalization: no character map, no leading
# space, no whitespace removal.
NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Unknown characters score this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

State = tuple[int, int]


class PieceLattice(NamedTuple):
    """A model's lattice over normalized text. A state is the (start, end) offsets of a piece."""

    model: SentencePieceProcessor
    verbatim: SentencePieceProcessor
    piece_ids: dict[str, int]
    longest: int
    scores: np.ndarray | None

    @classmethod
    def load(cls, path: str) -> PieceLattice:
        """Load a unigram or BPE model from a file."""
        model = SentencePieceProcessor(model_file=path)
        unnormalized_proto = model.serialized_model_proto() + NO_NORMALIZATION
        verbatim = SentencePieceProcessor(model_proto=unnormalized_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        piece_ids = {model.id_to_piece(i): i for i in normal_ids}
        return cls(
            model,
            verbatim,
            piece_ids,
            max(map(len, piece_ids)),
            _get_piece_scores(model, normal_ids),
        )

    def states(self, text: str, boundary: int) -> list[State]:
        """Return the candidate pieces covering the character at ``boundary``.

        At either end of the text, the only state is an empty piece.
        """
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(max(boundary - self.longest + 1, 0), boundary + 1)
            for end in range(boundary + 1, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self.piece_ids
        ]

    def transfer(self, text: str, start: int, end: int, cache: dict) -> np.ndarray:
        """Compute the transfer matrix between two boundaries, up to an additive constant.

        Every path passes through a forced boundary, one that no piece spans. If there are any,
        only the text before the first and after the last can distinguish states. Otherwise the
        span is bisected recursively. ``cache`` memoizes results for repeated text.
        """
        entries = self.states(text, start)
        exits = self.states(text, end)
        interior = range(
            max(state[1] for state in entries), min(state[0] for state in exits) + 1
        )
        context_start = max(start - self.longest, 0)
        key = (
            text[context_start : end + self.longest],
            start - context_start,
            end - context_start,
        )
        if key in cache:
            return cache[key]
        window = 4 * self.longest
        first = next(
            (pos for pos in interior[:window] if self._is_forced(text, pos)), None
        )
        last = next(
            (pos for pos in interior[::-1][:window] if self._is_forced(text, pos)), None
        )
        if first is not None and last is not None:
            entry_weights = self._weights(text, entries, [(first, first)])
            return max_plus_product(
                entry_weights, self._weights(text, [(last, last)], exits)
            )
        if end - start < window:
            cache[key] = self._weights(text, entries, exits)
        else:
            middle = (start + end) // 2
            left = self.transfer(text, start, middle, cache)
            cache[key] = max_plus_product(left, self.transfer(text, middle, end, cache))
        return cache[key]

    def backtrace(self, text: str, entry: State, exit: State) -> list[int]:
        """Return the token ids on the best path from ``entry`` up to, but excluding, ``exit``."""
        return self._ids(text, entry) + self.verbatim.encode(text[entry[1] : exit[0]])

    def _is_forced(self, text: str, boundary: int) -> bool:
        return all(start == boundary for start, _ in self.states(text, boundary))

    def _weights(
        self, text: str, entries: list[State], exits: list[State]
    ) -> np.ndarray:
        return np.array(
            [[self._weight(text, entry, exit) for exit in exits] for entry in entries]
        )

    def _weight(self, text: str, entry: State, exit: State) -> float:
        if self.scores is not None:
            return self.scores[self.backtrace(text, entry, exit)].sum()
        merged = self.verbatim.encode(text[entry[0] : exit[1]])
        head = self._ids(text, entry)
        tail = self._ids(text, exit)
        is_stable = (
            merged[: len(head)] == head and merged[len(merged) - len(tail) :] == tail
        )
        return 0.0 if is_stable else -np.inf

    def _ids(self, text: str, state: State) -> list[int]:
        piece = text[state[0] : state[1]]
        return (
            [self.piece_ids[piece]]
            if piece in self.piece_ids
            else self.verbatim.encode(piece)
        )


def _get_piece_scores(
    model: SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray | None:
    """Return each token id's score, or None if the model does not rank segmentations (BPE)."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except (RuntimeError, NotImplementedError):
        return None
    scores = np.array([model.get_score(i) for i in range(len(model))])
    # Penalize only UTF-8 lead bytes, so an unknown character counts once whatever its byte length.
    lead_bytes = [f"<0x{byte:02X}>" for byte in range(256) if byte >> 6 != 2]
    unknown_ids = [model.unk_id(), *model.piece_to_id(lead_bytes)]
    scores[unknown_ids] = scores[normal_ids].min() - UNKNOWN_PENALTY
    return scores
