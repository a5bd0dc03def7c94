"""Pack documents into training sequences with the Harmonic bin packing algorithm (Lee and Lee, 1985)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tierline.llm.batches import CHUNK_BYTES, chunks, sanitize_text
from tierline.llm.tokens import TOKEN_BYTES, Encoder, pack_token_ids
from tierline.tasks import Batches

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCE_BITS = 32


class _Piece(NamedTuple):
    ids: bytes
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        ids, byte_offset = self.ids, length * TOKEN_BYTES
        remainder = self._replace(
            ids=ids[byte_offset:],
            start=self.start + length,
            length=self.length - length,
        )
        return self._replace(ids=ids[:byte_offset], length=length), remainder


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs document pieces into fixed-capacity bins by size class.

    Class k holds pieces longer than ``capacity / (k + 1)`` and at most ``capacity / k``, packed k to a bin.
    Pieces too short for the first ``classes`` classes go into one mixed bin at a time and are split when it fills.
    Any other piece that would waste more than ``slack`` tokens of its slot is split to the exact size of the next
    class, and the remainder is packed in turn. Each task independently keeps one open bin per class, so no
    shuffle is needed. When a task finishes, its open bins are flushed into mixed bins.
    """

    capacity: int = 4096
    classes: int = 32
    slack: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.classes < self.capacity or self.slack < 0:
            raise ValueError(
                "Packing needs a class, fewer classes than the capacity, and a slack of 0 or more"
            )

    def pack(self, documents: DataFrame, encode: Encoder, eos_id: int) -> DataFrame:
        """Tokenize and pack documents, returning one row per piece.

        Output columns are ``ids``, ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id`` and ``offset``.
        Each text is tokenized in full and followed by ``eos_id``; a null or empty text yields only ``eos_id``.
        Every token belongs to exactly one piece, and the pieces of a sequence are contiguous from offset 0.
        Only ``doc_id`` and ``text`` are read. Duplicate rows are each packed, null IDs pass through, and empty
        input produces empty output. Rows are sorted within partitions so that task retries are deterministic.
        """

        def iter_pieces(batches: Batches) -> Iterator[_Piece]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in chunks(batch["text"])
            ):
                for doc_id, ids in zip(
                    chunk["doc_id"].to_pylist(), encode(chunk["text"]).to_pylist()
                ):
                    yield from self._cut(doc_id, ids + pack_token_ids(eos_id))

        def pack_partition(batches: Batches) -> Batches:
            schema = pa.schema(
                [
                    ("ids", pa.binary()),
                    *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
                ]
            )
            bins = enumerate(self._bins(iter_pieces(batches)))
            while bin_batch := list(
                islice(bins, CHUNK_BYTES // (self.capacity * TOKEN_BYTES) + 1)
            ):
                rows = [
                    row
                    for sequence_id, pieces in bin_batch
                    for row in _assign_offsets(pieces, sequence_id)
                ]
                yield pa.record_batch(list(zip(*rows)), schema=schema)

        texts_df = documents.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        output_schema = ", ".join(
            ["ids binary", *(f"{name} long" for name in _NUMERIC_COLUMNS)]
        )
        pieces_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            pack_partition, output_schema
        )
        partition_prefix = shiftleft(spark_partition_id().cast("long"), _SEQUENCE_BITS)
        return pieces_df.withColumn(
            "sequence_id", partition_prefix + col("sequence_id")
        )

    def sequences(self, pieces_df: DataFrame, padding_id: int = 0) -> DataFrame:
        """Return the padded ``ids``, unpadded ``n_tokens`` and piece ``offsets`` for each ``sequence_id``.

        A sequence is padded to the capacity unless its length is a power of two.
        """
        sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
        sequences_df = pieces_df.groupBy("sequence_id").agg(
            sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
        )
        concatenated_ids = aggregate(
            "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
        )
        padded_ids = rpad(
            concatenated_ids,
            self.capacity * TOKEN_BYTES,
            lit(pack_token_ids(padding_id)),
        )
        ids = when(bit_count("n_tokens") == 1, concatenated_ids).otherwise(padded_ids)
        return sequences_df.select(
            "sequence_id",
            ids.alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )

    def _cut(self, doc_id: int | None, ids: bytes) -> Iterator[_Piece]:
        num_tokens = len(ids) // TOKEN_BYTES
        for start in range(0, num_tokens, self.capacity):
            chunk_ids = ids[start * TOKEN_BYTES : (start + self.capacity) * TOKEN_BYTES]
            remainder = _Piece(
                chunk_ids, doc_id, start, len(chunk_ids) // TOKEN_BYTES, num_tokens
            )
            while (
                k := self.capacity // remainder.length
            ) < self.classes and self.capacity // k - remainder.length > self.slack:
                piece, remainder = remainder.cut(self.capacity // (k + 1))
                yield piece
            yield remainder

    def _bins(self, pieces: Iterable[_Piece]) -> Iterator[list[_Piece]]:
        open_bins: dict[int, list[_Piece]] = {}
        mixed_bin = _MixedBin(self.capacity)
        for piece in pieces:
            k = self.capacity // piece.length
            if k > self.classes:
                yield from mixed_bin.add(piece)
                continue
            open_bins.setdefault(k, []).append(piece)
            if len(open_bins[k]) == k:
                yield open_bins.pop(k)
        for piece in (piece for k in sorted(open_bins) for piece in open_bins[k]):
            yield from mixed_bin.add(piece)
        if mixed_bin.pieces:
            yield mixed_bin.pieces


class _MixedBin:
    """A bin for pieces of any size class."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.free = capacity
        self.pieces = []

    def add(self, piece: _Piece) -> Iterator[list[_Piece]]:
        """Add a piece. If the bin fills, yield its contents and carry any overflow into the next bin."""
        if piece.length >= self.free:
            last_piece, piece = piece.cut(self.free)
            yield [*self.pieces, last_piece]
            self.free, self.pieces = self.capacity, []
        if piece.length:
            self.pieces.append(piece)
            self.free -= piece.length


def _assign_offsets(pieces: list[_Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield *piece, sequence_id, offset
        offset += piece.length
