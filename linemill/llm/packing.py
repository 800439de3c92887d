"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie, and only their pieces' sizes travel.  Pieces are dealt
out at random and packed in groups of bounded size by first-fit decreasing: largest piece
first, each into the first sequence with room.  A tournament tree over the sequences' free room
finds that sequence in logarithmic time.  Groups are independent, so work is spread evenly and
no task sees more than one group at a time.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.worker_memory import memo, small_batches

MAX_WORDS = 500_000

_LAST_PLAIN_LETTER = "\u024f"
_TRAILING_MARKS = ",.;:!?%&$*#|"


def _byte_letters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write the 256 bytes: printable Latin-1
    characters stand for themselves, the others for the code points from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit numbers, found on first sight.

    Most words are plain letters with marks behind.  Those two parts are tokenised apart anyway,
    and the letters can go straight to the vocabulary's merges, which takes half the time of the
    way through the tokenizer's normaliser.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        letters = word.lower().rstrip(_TRAILING_MARKS)
        if not letters.isalpha() or max(letters) > _LAST_PLAIN_LETTER:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif letters == word:
            spelt = letters if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = _packed([token.id for token in self.merges.tokenize(spelt)])
        else:
            marks = word[len(word.rstrip(_TRAILING_MARKS)) :]
            ids = self[letters] + (self[marks] if marks else b"")
        self[word] = ids
        return ids


def token_ids(texts: Sequence[str], tokenizer_file: str) -> Iterator[bytes]:
    """Token ids of each whole text, as little-endian unsigned 32-bit numbers.

    For byte-level tokenizers that lower the case, drop white space and part letters from marks:
    each distinct word is then encoded once, and a text's ids are those of its words in a row.
    """
    known = memo(tokenizer_file, lambda: WordTokens(tokenizer_file))
    for text in texts:
        if len(known) > MAX_WORDS:
            known.clear()
        yield b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 4096,
    end_id: int | None = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise documents and cut those longer than a sequence.

    A row per piece: the id, ``start`` and ``length`` in the document's tokens, ``ids_crc32`` of
    the piece's ids as little-endian unsigned 32-bit numbers, ``doc_tokens``, and with
    ``keep_ids`` the ``ids`` themselves.  ``end_id`` closes every document.  A null or empty text
    is just that id (no row without one).
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            texts = [t or "" for t in batch["_text"].to_pylist()]
            row, start, length, crc, total, ids = [], [], [], [], [], []
            for i, coded in enumerate(token_ids(texts, tokenizer_file)):
                coded += end
                for at in range(0, len(coded), 4 * max_tokens):
                    piece = coded[at : at + 4 * max_tokens]
                    row.append(i)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(coded) // 4)
                    if keep_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = [batch["_id"].take(pa.array(row, pa.int64()))]
            columns += [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            names = ["_id", "start", "length", "ids_crc32", "doc_tokens"]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        cut, schema + ", ids array<int>" * keep_ids
    )


class RoomTree:
    """Tournament tree over bins: every inner node holds the most room among its leaves."""

    def __init__(self, bins: int, room: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the first bin with room; the bin and the room it had before."""
        most, at = self.most, 1
        while at < self.leaves:
            at *= 2
            if most[at] < size:
                at += 1
        before = most[at]
        most[at] = before - size
        bin_number = at - self.leaves
        at //= 2
        while at:
            left, right = most[2 * at], most[2 * at + 1]
            most[at] = left if left > right else right
            at //= 2
        return bin_number, before


def first_fit_decreasing(lengths: Sequence[int], room: int) -> tuple[list[int], list[int]]:
    """Bin of each piece and its offset there; bins are numbered from 0 without gaps."""
    tree = RoomTree(len(lengths), room)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bins[i], before = tree.place(lengths[i])
        offsets[i] = room - before
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 4096,
    end_id: int | None = 2,
    group_pieces: int = 16_384,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` tokens.

    Returns the rows of ``tokenized_pieces`` with ``sequence_id`` and ``offset``, the piece's
    first position there.  Every token lies in exactly one piece.  Documents are cut only where
    they are longer than a sequence.  Null and empty texts are one closing token each; repeated
    rows and null ids are packed like any other row; an empty table gives no rows; other columns
    play no part, whatever their names.
    """
    pieces = tokenized_pieces(
        docs, tokenizer_file, id_col, text_col, max_tokens, end_id, keep_ids
    ).withColumn("_deal", F.xxhash64("_id", "start", "ids_crc32"))
    dealt = pieces.repartition("_deal").sortWithinPartitions("_deal", "_id", "start")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []

        def close(first: int) -> tuple[pa.RecordBatch, int]:
            table = pa.Table.from_batches(held).drop_columns("_deal").combine_chunks()
            bins, offsets = first_fit_decreasing(table["length"].to_pylist(), max_tokens)
            table = table.append_column("sequence_id", pa.array(np.array(bins, np.int64) + first))
            table = table.append_column("offset", pa.array(offsets, pa.int64()))
            return table.to_batches()[0], first + max(bins) + 1

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, group_pieces - sum(b.num_rows for b in held))
                batch = batch.slice(part.num_rows)
                held.append(part)
                if sum(b.num_rows for b in held) == group_pieces:
                    out, first = close(first)
                    held.clear()
                    yield out
        if held:
            yield close(first)[0]

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "_deal"]
    packed = dealt.mapInArrow(pack, ", ".join([*fields, "sequence_id long", "offset long"]))
    return packed.withColumnRenamed("_id", id_col)
