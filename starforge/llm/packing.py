"""Pack tokenized documents into training sequences of one size with little padding.

Each task packs the documents of its own partition, so nothing is shuffled and no
source or document can make one task larger than its partition. Documents longer
than a sequence fill whole sequences first; the rest is balanced over windows by
Karmarkar-Karp differencing.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import itemgetter

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.llm.tokens import tokenizer_definition, word_encoder

CAPACITY = 2048
END_ID = 1
WINDOWS = 128
#: Rests are cut into pieces of at most this share of a sequence, and windows are planned this share short of full.
PIECE_SHARE, SPARE_SHARE = 4, 256
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_WIDTH = 4


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` groups of near-equal sums; returns each group's item numbers.

    A partial partition is a list of (sum, items), greatest first, without its
    empty groups. The two partitions with the largest imbalance are merged time
    and again, the greatest sums of one meeting the least of the other.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        _, number, a = heappop(heap)
        _, _, b = heappop(heap)
        alone_a, alone_b = max(windows - len(b), 0), max(windows - len(a), 0)
        met = [(x + y, p + q) for (x, p), (y, q) in zip(a[alone_a:], reversed(b[alone_b:]))]
        merged = sorted(a[:alone_a] + met + b[:alone_b], key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heappush(heap, (least - merged[0][0], number, merged))
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal groups of items, as few as hold them all; one more window whenever a sum exceeds the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = difference(sizes, windows)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return groups
        windows += 1


class _Packer:
    """Gathers the pieces of a partition and gives out packed rows, a bounded number of windows at a time."""

    def __init__(self, capacity: int, partition: int):
        self.capacity, self.next_id = capacity, partition << 33
        self.piece = max(1, capacity // PIECE_SHARE)
        self.limit = WINDOWS * max(1, capacity - capacity // SPARE_SHARE)
        self.loose: list[tuple] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, data: bytes) -> None:
        total, at = len(data) // _WIDTH, 0

        def cut(length: int) -> tuple:
            return doc_id, at, length, data[at * _WIDTH:(at + length) * _WIDTH], total

        while total - at >= self.capacity:
            self._emit([cut(self.capacity)])
            at += self.capacity
        while at < total:
            length = min(self.piece, total - at, self.limit - self.tokens)
            self.loose.append(cut(length))
            self.tokens += length
            at += length
            if self.tokens == self.limit:
                self.close()

    def close(self) -> None:
        """Pack the pieces gathered so far."""
        for group in fill_windows([p[2] for p in self.loose], self.capacity):
            self._emit([self.loose[i] for i in sorted(group)])
        self.loose, self.tokens = [], 0

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += bool(pieces)

    def take(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
        return frame.astype({"doc_id": "Int64"})


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut the documents' token ids into pieces and place them in sequences of at most ``capacity`` ids.

    One row per piece: ``ids`` (little-endian unsigned 32-bit) are ``length`` ids of
    the document from ``start`` on, of ``doc_tokens`` in all; they stand in sequence
    ``sequence_id`` from ``offset`` on, without gaps. ``end_id`` ends every document,
    so NULL and empty texts are one id long. Repeated rows are packed as often as
    they occur, rows without a doc_id too; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(shared.value)
        packer = _Packer(capacity, TaskContext.get().partitionId())
        end = end_id.to_bytes(_WIDTH, "little")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packer.add(None if pd.isna(doc_id) else int(doc_id), encoder.encode(text or "") + end)
                if len(packer.rows) >= 8 * WINDOWS:
                    yield packer.take()
        packer.close()
        yield packer.take()

    return docs.select("doc_id", "text").mapInPandas(pack_partition, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document stands in sequences of 2,048, with a checksum per piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_definition("word_bpe_49k.json")) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
