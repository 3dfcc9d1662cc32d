"""Packing of documents into training windows by the sum-of-squares rule.

Documents arrive one after another in each task.  One that is longer than a
window is cut into full windows and a rest.  The rest goes where the sum over
all fill levels of the squared number of partially filled windows grows least:
into an open window of some level, or into a new one.  That keeps windows of
many different levels open, so that one fits whatever comes next.

A window that is almost full is topped up with the head of the next document.
At the end of a task, and whenever many windows are open, their pieces are laid
end to end and cut into full windows and windows of a power of two, which need
no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.tokens import task_tokens, vocabulary_file

WINDOW = 4096
ALMOST_FULL = 32
MOST_OPEN = 1024
REMEMBERED = 200_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@dataclass
class _Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[_Piece, _Piece]:
        return (_Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                _Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens))


@dataclass
class SumOfSquaresPacker:
    """Places documents into windows; ``rows`` holds the pieces of finished ones."""

    first_id: int = 0
    window: int = WINDOW
    rows: list[tuple] = field(default_factory=list)

    def __post_init__(self):
        self.levels = np.zeros(self.window + 1, np.int64)  # open windows by fill level
        self.open: dict[int, list[list[_Piece]]] = {}
        self.next_id, self.count = self.first_id, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        piece = _Piece(doc_id, 0, ids, len(ids))
        while len(piece.ids) >= self.window:
            head, piece = piece.cut(self.window)
            self._finish([head])
        nearly = np.flatnonzero(self.levels[self.window - ALMOST_FULL : self.window]) + self.window - ALMOST_FULL
        for level in nearly[::-1].tolist():
            if len(piece.ids) >= self.window - level:
                head, piece = piece.cut(self.window - level)
                self._finish([*self._take(level), head])
        if len(piece.ids):
            self._place(piece)
        if self.count > MOST_OPEN:
            self.flush()

    def _place(self, piece: _Piece) -> None:
        piece.ids = piece.ids.copy()  # a window may stay open long after the texts read with it are gone
        size = len(piece.ids)
        now, then = self.levels[: self.window - size + 1], self.levels[size:].copy()
        then[-1] = -1  # a full window is no longer counted: 2 * -1 + 1 = -1, below any other arrival
        growth = 2 * then + 1 - np.where(now > 0, 2 * now - 1, 0)
        growth[1:][now[1:] == 0] = np.iinfo(np.int64).max
        level = int(len(growth) - 1 - np.argmin(growth[::-1]))  # of equal choices the fullest
        pieces = [*(self._take(level) if level else []), piece]
        if level + size == self.window:
            self._finish(pieces)
        else:
            self.levels[level + size] += 1
            self.count += 1
            self.open.setdefault(level + size, []).append(pieces)

    def _take(self, level: int) -> list[_Piece]:
        self.levels[level] -= 1
        self.count -= 1
        return self.open[level].pop()

    def _finish(self, pieces: list[_Piece]) -> None:
        offset = 0
        for p in pieces:
            self.rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(np.ascontiguousarray(p.ids, "<u4").data),
                              p.doc_tokens, self.next_id, offset))
            offset += len(p.ids)
        self.next_id += 1

    def flush(self) -> None:
        """Finish all open windows without padding."""
        rest = [p for level in sorted(self.open) for pieces in self.open[level] for p in pieces][::-1]
        left = sum(len(p.ids) for p in rest)
        while left:
            room = min(self.window, 1 << (left.bit_length() - 1))
            left -= room
            pieces = []
            while room:
                piece = rest.pop()
                if len(piece.ids) > room:
                    piece, later = piece.cut(room)
                    rest.append(later)
                pieces.append(piece)
                room -= len(piece.ids)
            self._finish(pieces)
        self.levels[:] = 0
        self.open, self.count = {}, 0


def pack(documents: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row for each piece of a document and its place in a window.

    Every document is its token ids and the end-of-text id; NULL and empty texts
    are that id alone.  ``start`` and ``length`` say which of the document's ids
    the piece holds, ``offset`` where it begins in window ``sequence_id``.
    Rows that repeat a ``doc_id`` are packed one by one.  Other columns are not read.
    """
    path = vocabulary_file(vocabulary)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(TaskContext.get().partitionId() << 36, window)
        schema = pa.schema([(column.split()[0], pa.int64()) for column in PIECES.split(", ")])

        def done() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] or [[] for _ in schema], schema=schema)

        with task_tokens(path, REMEMBERED) as tokens:  # open windows need room too
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokens.documents(batch["text"])):
                    packer.add(doc_id, ids)
                yield done()
        packer.flush()
        yield done()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(place, PIECES)
