"""SentencePiece encoding and decoding in NumPy, producing the same ids and text as the SentencePiece library.

A batch of texts is flattened into one symbol array and split into words wherever no piece spans two adjacent symbols.
BPE merges (``merges``) are applied once per distinct word, and the resulting pieces are copied to each occurrence.
"""

import codecs
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import (
    deduplicate_sequences,
    lengths_to_offsets,
    concat_ranges,
)
from marketloom.llm.batches import (
    Columns,
    add_text_kernel_columns,
    annotate_from,
    to_list_array,
    slice_by_size,
)
from marketloom.llm.merges import MergeTable
from marketloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceModel,
    read_piece_model,
)

SPACE_MARKER = "▁"
N_CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
ENCODING_SLICE_BYTES = 1 << 20
PAIR_SLOT_BITS = 22

codecs.register_error("replace_each_byte", lambda error: ("\ufffd", error.start + 1))


class PieceTokenizer:
    """A tokenizer for one SentencePiece model. Texts are never truncated, and rows are processed independently."""

    def __init__(self, model: PieceModel) -> None:
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self._merges = MergeTable.of(
            ids, {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
        )
        self._characters = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }
        adjacent_pairs = {(ids[a], ids[b]) for text in ids for a, b in pairwise(text)}
        self._spanned_slots = _hash_pairs(
            *np.array(list(adjacent_pairs), dtype=np.int32).reshape(-1, 2).T
        )
        byte_ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], dtype=np.int32
        )

        self._prefix = SPACE_MARKER if model.adds_prefix else ""
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        # The surface forms of all pieces, followed by their start-of-text forms with the dummy prefix removed.
        surfaces = [
            _decode_piece(piece, model, prefix)
            for prefix in ("", self._prefix)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, type=pa.binary())

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "PieceTokenizer":
        """Load a model from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need access to the file."""
        return cls(
            read_piece_model(
                os.path.join(
                    os.environ["TOKENIZER_DIR"] if folder is None else folder, file_name
                )
            )
        )

    def encode(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``ids``, without BOS or EOS tokens. Null or empty text yields an empty array."""
        return add_text_kernel_columns(
            documents,
            text_col,
            lambda texts: [self.encode_texts(texts)],
            "ids array<int>",
            ENCODING_SLICE_BYTES,
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add or replace ``decoded``. Null ids are skipped, null arrays count as empty, and out-of-range ids raise."""

        def kernel(id_lists: pa.Array) -> Iterator[Columns]:
            for chunk in slice_by_size(pc.list_value_length(id_lists).to_numpy()):
                yield [self.decode_ids(id_lists[chunk])]

        ids = F.coalesce(
            F.array_compact(F.col(ids_col).cast("array<int>")),
            F.array().cast("array<int>"),
        )
        return annotate_from(df, ids, kernel, "decoded string")

    def round_trip(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""

        def kernel(texts: list[str]) -> Columns:
            ids = self.encode_texts(texts)
            return ids, self.decode_ids(ids)

        return add_text_kernel_columns(
            documents,
            text_col,
            kernel,
            "ids array<int>, decoded string",
            ENCODING_SLICE_BYTES,
        )

    def encode_texts(self, texts: list[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        symbols, text_offsets = self._symbols(
            [self._prefix + text if text else "" for text in texts]
        )
        is_boundary = np.ones(len(symbols) + 1, dtype=bool)
        is_boundary[1:-1] = self._is_never_spanned.take(
            _hash_pairs(symbols[:-1], symbols[1:])
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        symbols, lengths, word_ids = deduplicate_sequences(symbols, word_offsets)
        pieces, n_pieces = self._merges.merge_words(symbols, lengths)
        counts = n_pieces[word_ids]
        ids = pieces.astype(np.int32)[
            concat_ranges(lengths_to_offsets(n_pieces)[word_ids], counts)
        ]
        return to_list_array(
            ids,
            np.diff(
                lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
            ),
        )

    def decode_ids(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text. Each invalid UTF-8 byte is replaced with U+FFFD."""
        ids = id_lists.flatten().to_numpy().copy()
        lengths = pc.list_value_length(id_lists).to_numpy()
        n_pieces = len(self._is_control)
        offsets = lengths_to_offsets(lengths)
        if len(ids) and not 0 <= ids.min() <= ids.max() < n_pieces:
            raise ValueError(f"The model's ids run from 0 to {n_pieces - 1}.")
        is_control = self._is_control[ids]
        visible_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += n_pieces
        # Control pieces decode to nothing, but the bytes on either side must not combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control))
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(ids), np.diff(boundaries)), b""
        )
        parts = [
            part.decode("utf-8", "replace_each_byte") for part in joined.to_pylist()
        ]
        return [
            "".join(parts[start:end])
            for start, end in pairwise(np.searchsorted(boundaries, offsets))
        ]

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return one symbol per character, with byte fallback for out-of-vocabulary ones, and the text offsets."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
        symbols = self._symbol_table.take(code_points)
        offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        oov_positions = np.flatnonzero(symbols < 0)
        extra_bytes = np.searchsorted(
            UTF8_LENGTH_BOUNDARIES, code_points[oov_positions], side="right"
        )
        symbols = np.insert(symbols, np.repeat(oov_positions, extra_bytes), -1)
        fallback_bytes = (
            code_points[oov_positions].tobytes().decode("utf-32-le").encode()
        )
        symbols[symbols < 0] = self._byte_ids[
            np.frombuffer(fallback_bytes, dtype=np.uint8)
        ]
        return (
            symbols,
            offsets
            + lengths_to_offsets(extra_bytes)[np.searchsorted(oov_positions, offsets)],
        )

    @cached_property
    def _symbol_table(self) -> np.ndarray:
        table = np.full(N_CODE_POINTS, -1, dtype=np.int32)
        table[list(self._characters)] = list(self._characters.values())
        table[ord(" ")] = table[ord(SPACE_MARKER)]
        return table

    @cached_property
    def _is_never_spanned(self) -> np.ndarray:
        """Mask of the hash slots whose symbol pairs occur in no piece. Collisions only result in longer words."""
        table = np.ones(1 << PAIR_SLOT_BITS, dtype=bool)
        table[self._spanned_slots] = False
        return table


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.int32(4099) + right) & np.int32((1 << PAIR_SLOT_BITS) - 1)


def _decode_piece(piece: Piece, model: PieceModel, prefix_to_strip: str) -> bytes:
    if piece.kind == NORMAL:
        return (
            piece.text.removeprefix(prefix_to_strip).replace(SPACE_MARKER, " ").encode()
        )
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return model.unknown_surface if piece.kind == UNKNOWN else b""
