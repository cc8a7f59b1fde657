"""Packs tokenised documents into training sequences of one length, with no padding.

Each partition streams its documents past a fixed number of open windows.  A document
goes into the window that it fills best; where none has room, the fullest window is
filled up with the document's first tokens and leaves.  So memory stays the same however
long the partition is, and a document is cut only where padding would arise otherwise.
The windows still open at the end of all partitions are packed again in ever fewer tasks.
The last task cuts what remains into sequences whose lengths are powers of two, which
need no padding either.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparktally.llm.wordarrays import slices
from sparktally.session import scratch_path

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 64
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2  # closes every document
ID_TYPE, TOKEN_BYTES = np.dtype("<u4"), 4
# Texts are encoded together up to this size; known words are forgotten beyond this number.
ENCODED_BYTES = 1 << 22
KNOWN_WORDS = 1 << 20
OUTPUT_PIECES = 1000
# Open windows are packed again by one task for so many tokens.
TASK_TOKENS = 1 << 23
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Piece(NamedTuple):
    doc_id: int | None
    start: int       # tokens of the document before this piece
    ids: bytes       # little-endian unsigned 32-bit token ids
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_BYTES

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        """The first ``tokens`` tokens, and the rest."""
        at = tokens * TOKEN_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + tokens, ids=self.ids[at:])


Sequence = list[Piece]


class Packer:
    """Open windows of one task. ``add`` returns the sequences that a piece completes."""

    def __init__(self, tokens: int, windows: int):
        self.tokens, self.windows = tokens, windows
        self.rooms: list[tuple[int, int]] = []  # free tokens and number of each open window, fullest first
        self.open: dict[int, Sequence] = {}
        self.opened = 0

    def add(self, piece: Piece) -> list[Sequence]:
        done = []
        while piece.length >= self.tokens:
            whole, piece = piece.cut(self.tokens)
            done.append([whole])
        while piece.length:
            at = bisect_left(self.rooms, (piece.length, 0))
            if at < len(self.rooms):
                room, window = self.rooms.pop(at)
            elif len(self.open) < self.windows:
                self.opened += 1
                room, window = self.tokens, self.opened
                self.open[window] = []
            else:
                room, window = self.rooms.pop(0)
            placed, piece = piece.cut(room)
            self.open[window].append(placed)
            if placed.length == room:
                done.append(self.open.pop(window))
            else:
                insort(self.rooms, (room - placed.length, window))
        return done

    def rest(self) -> list[Piece]:
        """Pieces of the windows that are still open, fullest first."""
        return [piece for _, window in self.rooms for piece in self.open[window]]


def cut_up(pieces: Iterable[Piece], tokens: int) -> Iterator[Sequence]:
    """Lay the pieces end to end; cut full sequences, then ever smaller powers of two."""
    pieces = list(pieces)
    left = sum(piece.length for piece in pieces)
    room, sequence = 0, []
    for piece in pieces:
        while piece.length:
            if not room:
                room = tokens if left >= tokens else 1 << left.bit_length() - 1
                left -= room
            placed, piece = piece.cut(room)
            sequence.append(placed)
            room -= placed.length
            if not room:
                yield sequence
                sequence = []


@lru_cache(maxsize=1)
def token_encoder(tokenizer_json: str) -> Callable[[list[bytes]], list[bytes]]:
    """From UTF-8 texts to their token ids.

    Tokenizers that drop white space treat each word alone, so the ids of known words
    are looked up, and the new words of all texts are encoded at once, with a special
    token between them.  Others get the whole texts.  A Python worker keeps the encoder,
    and so the words it knows, for its next tasks.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(texts: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        return [np.array(each.ids, ID_TYPE).tobytes() for each in found]

    special = next(((i, token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items()
                    if token.special), None)
    if special is None or encode([b" a\tb \n"]) != [b"".join(encode([b"a", b"b"]))]:
        return encode
    between, mark = special
    known: dict[bytes, bytes] = {}

    def encode_words(words: list[bytes]) -> list[bytes]:
        ids = np.frombuffer(encode([mark.join(words)])[0], ID_TYPE)
        ends = np.append(np.flatnonzero(ids == between), len(ids))
        if len(ends) != len(words):  # one of the words holds the mark itself
            return encode(words)
        whole, ends = ids.tobytes(), (ends * TOKEN_BYTES).tolist()
        return [whole[start:end] for start, end in zip([0, *(end + TOKEN_BYTES for end in ends)], ends)]

    def look_up(texts: list[bytes]) -> list[bytes]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        split = [text.split() for text in texts]
        found = [list(map(known.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(row) if ids is None] for row in found]
        new = list({words[i] for words, gap in zip(split, gaps) for i in gap})
        if new:
            known.update(zip(new, encode_words(new)))
        for words, row, gap in zip(split, found, gaps):
            for i in gap:
                row[i] = known[words[i]]
        return list(map(b"".join, found))

    return look_up


def _document_pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[Piece]:
    encode, end = token_encoder(tokenizer_json), np.array([end_id], ID_TYPE).tobytes()
    for batch in batches:
        for part in slices(batch.column(1), ENCODED_BYTES):
            texts = [part.data[a:b].tobytes() for a, b in zip(part.offsets, part.offsets[1:])]
            for doc_id, ids in zip(batch.column(0)[part.first:], encode(texts)):
                yield Piece(doc_id.as_py(), 0, ids + end, len(ids) // TOKEN_BYTES + 1)


def _open_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        yield from map(Piece._make, zip(*(column.to_pylist() for column in batch.columns)))


def _pack_batches(batches: Iterator[pa.RecordBatch], read: Callable[[Iterator[pa.RecordBatch]], Iterator[Piece]],
                  tokens: int, windows: int, turn: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Pieces in their sequences; those of windows left open have no ``sequence_id``."""
    packer = Packer(tokens, windows)
    first_id = (turn << 58) + (TaskContext.get().partitionId() << 33)

    def sequences() -> Iterator[tuple[int | None, Sequence]]:
        number = first_id
        for piece in read(batches):
            for sequence in packer.add(piece):
                yield number, sequence
                number += 1
        if not last:
            yield None, packer.rest()
            return
        for number, sequence in enumerate(cut_up(packer.rest(), tokens), number):
            yield number, sequence

    rows = []
    names = [column.split()[0] for column in PIECES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    for number, sequence in sequences():
        offset = 0
        for piece in sequence:
            rows.append((piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, number, offset))
            offset += piece.length
        if len(rows) >= OUTPUT_PIECES:
            yield batch_of(rows)
            rows = []
    if rows:
        yield batch_of(rows)


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, tokens: int = SEQUENCE_TOKENS,
                   windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`` of every piece of every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  A document is
    its token ids and ``end_id``, so a null or empty text is that id alone; equal rows are
    packed each.  ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's.  Every sequence has ``tokens`` (a power of two) tokens, but for at most one
    of each smaller power of two.  ``tokenizer_path`` is a file of the tokenizers library
    on the driver; by default one in the folder that TOKENIZER_DIR names.  Every round is
    written to the checkpoint folder, so a lost executor costs only the tasks it ran.
    """
    if tokens & tokens - 1:
        raise ValueError(f"the sequence length must be a power of two, not {tokens}")
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "packing")
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        read = partial(_document_pieces, tokenizer_json=file.read(), end_id=end_id)
    rows, turn, last = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), 0, False
    while True:
        pack = partial(_pack_batches, read=read, tokens=tokens, windows=windows, turn=turn, last=last)
        rows.mapInArrow(pack, PIECES).write.option("compression", "zstd").parquet(f"{folder}/turn={turn}")
        if last:
            break
        left = spark.read.schema(PIECES).parquet(f"{folder}/turn={turn}").where("sequence_id IS NULL")
        tasks = -(-(left.agg(F.sum("length")).first()[0] or 0) // TASK_TOKENS)
        rows, read, last = left.select("doc_id", "start", "ids", "doc_tokens").repartition(max(tasks, 1)), _open_pieces, tasks <= 1
        turn += 1
    return spark.read.schema(PIECES).parquet(*[f"{folder}/turn={n}" for n in range(turn + 1)]).where("sequence_id IS NOT NULL")


def packing_report(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of :func:`pack_documents`, with a checksum in place of the token ids."""
    return (pack_documents(documents, tokenizer_path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
