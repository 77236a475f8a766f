"""Packing tokenized documents into training sequences by the online sum-of-squares rule.

Each task packs its own documents as they come. A document of a window or more
is cut into full windows and a rest; each rest goes to the fill level for which
the sum of squared counts of partly filled windows ends up smallest. An array
counts the windows at every level. Windows still open at the end are emptied
into new ones, cut where a window ends, so almost nothing is padded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.words import text_slices
from logtally.plans.folder import read_table

#: Splits text before byte-pair merges: contractions, letters, digits, symbols and white space.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_ID = 1
MOST_OPEN = 4096
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[object, int, np.ndarray, int]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=SPECIAL_TOKENS)


class SquaresPacker:
    """Places pieces into windows of `size` ids. Full windows come out of add(), the others out of finish()."""

    def __init__(self, size: int, most_open: int = MOST_OPEN):
        self.size, self.most_open = size, most_open
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}

    def place(self, length: int) -> int:
        """The fill level (0: a new window) whose use adds least to the sum of squared counts; of equal ones the fullest."""
        counts = self.levels[: self.size - length + 1]
        change = self.levels[length:] - counts + 1.0
        # an empty window leaves no level behind, and a full one enters none
        change[0] = self.levels[length] + 0.5 if length < self.size else 0
        if length < self.size:
            change[-1] = 0.5 - counts[-1]
        change[1:][counts[1:] == 0] = np.inf
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        full = len(ids) - len(ids) % self.size
        for at in range(0, full, self.size):
            yield [(doc_id, at, ids[at : at + self.size], len(ids))]
        length = len(ids) - full
        if not length:
            return
        level = self.place(length)
        window = self.windows[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append((doc_id, full, ids[full:], len(ids)))
        if level + length == self.size:
            yield window
            return
        self.levels[level + length] += 1
        self.windows.setdefault(level + length, []).append(window)
        if self.levels.sum() > self.most_open:
            yield from self.finish()

    def finish(self) -> Iterator[list[Piece]]:
        """Empty the open windows, fullest first, into full ones. The last ids are cut into powers of two, which need no padding."""
        rest = [piece for level in sorted(self.windows, reverse=True) for window in self.windows[level] for piece in window]
        left = sum(len(x[2]) for x in rest)
        self.levels[:] = 0
        self.windows = {}
        if not left:
            return
        window: list[Piece] = []
        room = size = self.size if left >= self.size else 1 << (left.bit_length() - 1)
        for doc_id, start, ids, total in rest:
            while len(ids):
                window.append((doc_id, start, ids[:room], total))
                taken = len(window[-1][2])
                start, ids, room, left = start + taken, ids[taken:], room - taken, left - taken
                if not room:
                    yield window
                    window = []
                    room = size = self.size if left >= self.size else 1 << max(0, left.bit_length() - 1)


def pack_documents(docs: DataFrame, ranks: bytes, size: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ids: the piece's token ids as little-endian unsigned 32-bit numbers. Every
    document ends with END_ID; a null text counts as empty. Text that spells a
    special token becomes that token's id. Nothing is shuffled: memory in a task
    is bounded by its open windows and its longest text.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = _encoding(ranks), SquaresPacker(size)
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def out(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for doc_id, start, ids, total in window:
                    rows.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1

        def batch() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            made = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=[x.split()[0] for x in PIECES.split(", ")])
            rows.clear()
            return made

        for b in batches:
            at = 0
            for part in text_slices(b.column(1)):
                for doc_id, value in zip(b.column(0).slice(at, len(part)).to_pylist(), part.to_pylist(), strict=True):
                    ids = np.array([*encoding.encode(value or "", allowed_special="all"), END_ID], dtype="<u4")
                    out(packer.add(doc_id, ids))
                at += len(part)
                if rows:
                    yield batch()
        out(packer.finish())
        if rows:
            yield batch()

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, PIECES)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The byte-pair vocabulary `byte_bpe_50k` of a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), read_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
