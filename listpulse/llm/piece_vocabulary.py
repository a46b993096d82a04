"""Vectorised lookup tables for a SentencePiece BPE model."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from listpulse.llm.arrays import lengths_to_bounds
from listpulse.llm.batches import pack_binary, unpack_binary

SPACE_MARKER = "▁"

_PROBE_TEXT = "  Ａ ﬁne\tday\n"


class PieceVocabulary:
    """The vocabulary of a model with byte fallback and no normalisation, both required for lossless encoding.

    Attributes:
        none: the sentinel id for "no piece", one more than the highest piece id.
        prefix: the dummy space that the model prepends to every text, or an empty string.
        byte_ids: the fallback piece id of each byte.
        ranks: the merge rank of each piece. Equal scores share a rank, and ``none`` ranks last.
    """

    def __init__(self, model_path: str):
        processor = SentencePieceProcessor(model_file=model_path)
        self.none = processor.vocab_size()
        self.prefix = " " * processor.normalize("a").count(SPACE_MARKER)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        preserves_text = processor.normalize(_PROBE_TEXT) == (
            self.prefix + _PROBE_TEXT
        ).replace(" ", SPACE_MARKER)
        if not preserves_text or not all(
            map(processor.is_byte, self.byte_ids.tolist())
        ):
            raise ValueError(
                "Lossless encoding needs a model with byte fallback and without normalisation"
            )

        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(self.none)
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in regular_ids
        }
        scores = [processor.get_score(piece_id) for piece_id in range(self.none)]
        self.ranks = np.unique(
            np.append(np.negative(scores), np.inf), return_inverse=True
        )[1]

        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._letters = np.full(max(code_point_to_id) + 2, self.none, np.int32)
        self._letters[list(code_point_to_id)] = list(code_point_to_id.values())

        merges = {
            piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._merges = merges
        self._pairs = pd.Index(list(merges))
        self._merged = np.array([*merges.values(), self.none], np.int32)

        self._letter_numbers = np.full(self.none + 1, len(code_point_to_id), np.int32)
        self._letter_numbers[list(code_point_to_id.values())] = np.arange(
            len(code_point_to_id)
        )
        self._neighbours = np.zeros((len(code_point_to_id) + 1,) * 2, bool)
        bigrams = [
            (piece_to_id[a], piece_to_id[b])
            for piece in piece_to_id
            for a, b in pairwise(piece)
            if a in piece_to_id and b in piece_to_id
        ]
        self._neighbours[tuple(self._letter_numbers[np.array(bigrams).T])] = True

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes.update(
            (piece_id, bytes([byte]))
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        )
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.none + 1)]
        )

    def letters(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id of each character, or ``none``.

        A space maps to the space marker's piece. A literal space marker in the text maps to ``none``, so
        that it falls back to bytes and is not decoded as a space.
        """
        return self._letters.take(code_points, mode="clip")

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of piece ids, or ``none`` if there is no such merge."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def merged_one(self, left: int, right: int) -> int:
        """Scalar version of :meth:`merged`."""
        return self._merges.get(left << 32 | right, self.none)

    def may_join(self, char_ids: np.ndarray) -> np.ndarray:
        """Return whether each adjacent pair of single-character pieces occurs as a bigram in any piece."""
        char_indices = self._letter_numbers.take(char_ids)
        return self._neighbours.take(
            char_indices[:-1] * len(self._neighbours) + char_indices[1:]
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Control, null and unknown ids are skipped."""
        ids = sequences.flatten().fill_null(self.none).to_numpy()
        data, offsets = unpack_binary(
            self._spellings.take(
                np.where((ids < 0) | (ids > self.none), self.none, ids)
            )
        )
        byte_strings = pack_binary(
            data,
            offsets[
                lengths_to_bounds(
                    pc.list_value_length(sequences).fill_null(0).to_numpy()
                )
            ],
        ).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self.prefix)
                for text in byte_strings
            ],
            pa.string(),
        )
