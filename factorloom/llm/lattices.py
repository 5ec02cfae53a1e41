"""Batched segmentation lattices over a SentencePiece vocabulary.

A lattice represents every segmentation of a word into pieces. The words are concatenated, and an
Aho-Corasick automaton finds all piece matches in a single scan. A *node* is a position between two
characters. Dynamic programming then processes all words together, one character per step.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from factorloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
)

SPACE_MARK = "▁"


class LatticeStep(NamedTuple):
    """The incoming edges of ``nodes``, grouped by target node.

    ``runs`` holds the start offset of each node's edges, and ``owners`` maps each edge to its index in ``nodes``.
    """

    nodes: np.ndarray
    runs: np.ndarray
    owners: np.ndarray
    origins: np.ndarray
    pieces: np.ndarray


class Lattice(NamedTuple):
    """Edges from ``origins`` to ``targets`` labeled with ``pieces``, plus each word's first and last node."""

    origins: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray
    node_count: int

    def reversed(self) -> "Lattice":
        """Return the lattice with every edge reversed, so paths run from the end of each word to its start."""
        return self._replace(
            origins=self.targets,
            targets=self.origins,
            first_nodes=self.last_nodes,
            last_nodes=self.first_nodes,
        )

    def steps(self) -> Iterator[LatticeStep]:
        """Yield edges grouped by depth, the distance from the word's first node to the edge's target."""
        depths = np.abs(self.targets - self.first_nodes[self.words])
        order = np.lexsort((self.words, depths))
        origins = self.origins[order]
        targets = self.targets[order]
        pieces = self.pieces[order]
        for start, end in pairwise(
            [*find_run_starts(depths[order]).tolist(), len(order)]
        ):
            run_starts = find_run_starts(targets[start:end])
            node_idx = offsets_to_parent_indices(np.append(run_starts, end - start))
            yield LatticeStep(
                targets[start + run_starts],
                run_starts,
                node_idx,
                origins[start:end],
                pieces[start:end],
            )


class PieceVocabulary:
    """The non-special pieces of a serialized SentencePiece model, with the space marker replaced by a space.

    Piece ids are indices into ``spellings``. The next id, ``unknown``, represents any out-of-vocabulary
    character, so every word has at least one path.
    """

    def __init__(self, model_proto: bytes):
        self.processor = sp = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        ids = [
            sp_id
            for sp_id in range(sp.get_piece_size())
            if not any(check(sp_id) for check in special_checks)
        ]
        self.spellings = [
            sp.id_to_piece(sp_id).replace(SPACE_MARK, " ") for sp_id in ids
        ]
        self.scores = np.array([sp.get_score(sp_id) for sp_id in ids])
        self.unknown, self.count = len(ids), len(ids) + 1
        self._lengths = np.array([len(piece) for piece in self.spellings])
        self.longest = int(self._lengths.max(initial=1))
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(self.spellings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (last character index, piece id) for each match, ordered by that index and then longest first."""
        return self._automaton.iter(text)

    def lattice(self, words: pa.Array) -> Lattice:
        # Append a separator to each word so that its last node is distinct from the next word's first node.
        text = "".join(word + "\0" for word in words.to_pylist())
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        node_to_word = offsets_to_parent_indices(offsets)
        last_nodes = offsets[1:] - 1

        match_ends, pieces = (
            np.fromiter(chain.from_iterable(self.matches(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        origins = match_ends + 1 - self._lengths[pieces]
        in_word = match_ends < last_nodes[node_to_word[origins]]

        is_known = np.zeros(len(text), bool)
        is_known[match_ends[origins == match_ends]] = is_known[last_nodes] = True
        unknown_idx = np.flatnonzero(~is_known)

        origins = np.append(origins[in_word], unknown_idx)
        targets = np.append(match_ends[in_word], unknown_idx) + 1
        pieces = np.append(pieces[in_word], np.full(len(unknown_idx), self.unknown))
        return Lattice(
            origins,
            targets,
            pieces,
            node_to_word[origins],
            offsets[:-1],
            last_nodes,
            len(text),
        )
