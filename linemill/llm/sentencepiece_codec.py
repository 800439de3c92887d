"""Encoding text to SentencePiece ids and back, over a vocabulary of merges.

In such a vocabulary a piece's score says when it is merged, so the highest sum of scores means
nothing.  What makes a segmentation the model's own is that every two neighbours are what the merges
leave of these two.  An Aho-Corasick automaton over the pieces reads a text once.  At each position
its output links give every piece that ends there, and the one that fits the piece before it is the
best, and only, way to end there.  Going back from the end gives the segmentation.  Characters that
no piece covers are written as bytes, so decoding gives back every text exactly.

Pieces hold the space mark only in front, so the segmentation never depends on what lies across a
space: each distinct word is segmented once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.worker_memory import memo, small_slices

SPACE = "▁"
MAX_WORDS = 200_000
#: Pairs of pieces whose fit is remembered.
MAX_PAIRS = 200_000

_UNITS = re.compile(r" *[^ ]+| +")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class PieceCodec(dict):
    """Ids of words with the spaces before them, segmented on first sight."""

    def __init__(self, pieces: Iterable[tuple[int, str, float]], byte_ids: Sequence[int]) -> None:
        import ahocorasick

        super().__init__()
        self.byte_ids = list(byte_ids)
        self.automaton = ahocorasick.Automaton()
        self.written: dict[int, bytes] = {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.scores: dict[str, float] = {}
        self.numbers: dict[str, int] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        for number, piece, score in pieces:
            self.automaton.add_word(piece, piece)
            self.written[number] = piece.replace(SPACE, " ").encode()
            self.scores[piece], self.numbers[piece] = score, number
        self.automaton.make_automaton()

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces, byte_ids = [], [0] * 256
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                byte_ids[int(_BYTE.fullmatch(model.id_to_piece(i))[1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces.append((i, model.id_to_piece(i), model.get_score(i)))
        return cls(pieces, byte_ids)

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = np.array(self.segment(" " + word), np.int32).tobytes()
        return ids

    def merged(self, text: str) -> list[str]:
        """What the merges make of a short text: the best piece first, on a tie the leftmost."""
        parts = list(text)
        while True:
            known = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not known:
                return parts
            at = min(known)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Find out whether the merges leave two neighbouring pieces as they are, and remember it."""
        if len(self.fitting) > MAX_PAIRS:
            self.fitting.clear()
        fit = self.fitting[before, piece] = self.merged(before + piece) == [before, piece]
        return fit

    def segment(self, unit: str) -> list[int]:
        """Ids of the model's own segmentation, found in one pass."""
        # A literal space mark is hidden from the pieces, so that it's written as bytes.
        text = unit.replace(SPACE, "\0").replace(" ", SPACE)
        # The piece that ends at each position; where none fits, the character stands alone.
        last: list[str] = [""] * (len(text) + 1)
        known = self.fitting.get
        for at, piece in self.automaton.iter(text):
            if last[at + 1]:
                continue
            if start := at + 1 - len(piece):
                before = last[start] or text[start - 1]
                if (fit := known((before, piece))) is None:
                    fit = self.fits(before, piece)
                if not fit:
                    continue
            last[at + 1] = piece
        ids: list[int] = []
        end = len(text)
        while end:
            piece = last[end] or text[end - 1]
            number = self.numbers.get(piece)
            if number is not None:
                ids.append(number)
            else:
                ids.extend(self.byte_ids[b] for b in reversed(unit[end - 1].encode()))
            end -= len(piece)
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; a space is put in front, as for the words within."""
        if len(self) > MAX_WORDS:
            self.clear()
        if not text:
            return np.zeros(0, np.int32)
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [unit[1:] for unit in _UNITS.findall(" " + text)]
        else:
            words = text.split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids, without the space in front; bytes that aren't UTF-8 are marked."""
        spelt = pa.array([self.written.get(i, b"") for i in range(max(self.written) + 1)], pa.binary())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        lists = pa.ListArray.from_arrays(offsets, spelt.take(ids.flatten()))
        whole = pc.binary_replace_slice(pc.binary_join(lists, b""), 0, 1, b"")
        try:
            return whole.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in whole.to_pylist()], pa.string())


def _codec(model_file: str) -> PieceCodec:
    return memo(model_file, lambda: PieceCodec.from_file(model_file))


def _decoded(codec: PieceCodec, ids: pa.ListArray, rows: int = 1_000) -> pa.Array:
    """Texts of a batch, some rows at a time, as spelt pieces take many times the room of ids."""
    parts = [codec.decode(ids.slice(at, rows)) for at in range(0, len(ids), rows)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids``, the ids that the model's own encoder gives.

    Only the space mark as a character of a text differs: it is written as bytes, since it would be
    read back as a space.  Null and empty texts have no ids.  Repeated rows are each encoded, and an
    empty table stays empty.  Other columns pass through; a column of that name is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        codec = _codec(model_file)
        found = [codec.encode(text) for texts in small_slices(column) for text in texts]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.zeros(0, np.int32)]))

    return docs.withColumn("piece_ids", encode.asNondeterministic()(F.col(text_col).cast("string")))


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of the ids; empty for null and no ids.

    Repeated rows are each decoded, and an empty table stays empty.  Other columns pass through; a
    column of that name is replaced.
    """

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        if column.null_count:
            column = pa.array([ids or [] for ids in column.to_pylist()], column.type)
        return _decoded(_codec(model_file), column)

    return docs.withColumn("decoded", decode.asNondeterministic()(F.col(ids_col)))
