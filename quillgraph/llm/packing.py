"""Pack documents into training sequences without splitting those that fit (Ding et al., 2024).

Executors tokenize the documents, split them into pieces and count the pieces by length. From this
histogram of at most ``capacity`` counts, ``packing_plan`` builds one plan for the whole corpus, so no
space is wasted at partition boundaries. The pieces then get global row numbers in length order, and
each is assigned to the plan's slot with the same number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, ranges
from quillgraph.llm.batches import Columns, map_batches, iter_text_batches
from quillgraph.llm.packing_plan import PackingPattern, plan_packing
from quillgraph.llm.tokens import ENCODING_BATCH_BYTES, Encoder
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import number_rows
from quillgraph.plans.workspace import stash

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PIECE_KEY = ("doc_id", "piece", "length", "ids_crc32")


class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens.

    Each document's full text is tokenized with ``vocabulary`` (see ``Encoder``) and terminated with
    ``end_id``, so null or empty text is one token. Only documents longer than ``capacity`` are split, into
    full-capacity pieces and a remainder. Duplicate rows are packed separately, as multi-epoch mixes
    require, and null document ids are preserved. Pieces of equal length are assigned in ``doc_id`` order.
    Empty input gives no rows, and other columns are ignored. See ``plan_packing`` for ``groups`` and
    ``small_share``.
    """

    def __init__(
        self,
        vocabulary: str | os.PathLike,
        capacity: int = 4096,
        end_id: int = 1,
        groups: int = 128,
        small_share: float = 1 / 3,
    ):
        if capacity < 1 or groups < 1 or not 0 < small_share <= 1:
            raise ValueError(
                "capacity and groups must be positive, and small_share a share above 0."
            )
        self.vocabulary = vocabulary
        self.capacity = capacity
        self.end_id = end_id
        self.groups = groups
        self.small_share = small_share

    def layout(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece with its ``sequence_id`` and ``offset`` in that sequence, contiguous from 0.

        The other columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
        ``length`` and ``ids_crc32`` (checksum of the token ids as little-endian 32-bit integers).
        """
        pieces = stash(self._pieces(docs, with_ids=False))
        histogram = np.zeros(self.capacity + 1, np.int64)
        for length, count in pieces.groupBy("length").count().collect():
            histogram[length] = count
        slots = _Slots(plan_packing(histogram, self.groups, self.small_share))

        def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield [
                    *batch.drop_columns("number").columns,
                    *slots.find(batch["number"].to_numpy()),
                ]

        numbered = number_rows(
            pieces, ["length", "doc_id", "piece", "ids_crc32"], "number"
        )
        return map_batches(
            numbered, assign_slots, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
        )

    def sequences(self, docs: DataFrame, layout: DataFrame) -> DataFrame:
        """Build one row per sequence in a ``layout`` of ``docs``: ``sequence_id``, token ``ids`` and piece ``offsets``.

        The documents are tokenized again, which is cheaper than keeping their token ids during planning.
        Pieces are deduplicated before the join, so duplicate rows look up a single copy of their token ids.
        """
        distinct_pieces = (
            self._pieces(docs, with_ids=True)
            .select(*PIECE_KEY, "ids")
            .dropDuplicates(list(PIECE_KEY))
        )
        pieces = lookup(layout, distinct_pieces, PIECE_KEY, "inner")
        sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
        return pieces.groupBy("sequence_id").agg(
            F.flatten(sorted_pieces["ids"]).alias("ids"),
            sorted_pieces["offset"].alias("offsets"),
        )

    def _pieces(self, docs: DataFrame, with_ids: bool) -> DataFrame:
        encoder = Encoder(docs.sparkSession, self.vocabulary)
        capacity = self.capacity
        end_id = self.end_id

        def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch, texts in iter_text_batches(batches, ENCODING_BATCH_BYTES):
                ids, doc_offsets = encoder.ids(texts)
                ids, doc_offsets = np.insert(ids, doc_offsets[1:], end_id).astype(
                    "<u4"
                ), doc_offsets + np.arange(len(doc_offsets))
                piece_counts = -(-np.diff(doc_offsets) // capacity)
                doc_indices = sizes_to_segment_ids(piece_counts)
                piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
                piece_offsets = np.append(
                    doc_offsets[doc_indices] + piece_indices * capacity, len(ids)
                )
                checksums = [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(piece_offsets[:-1], piece_offsets[1:])
                ]
                columns = [
                    batch["doc_id"].take(doc_indices),
                    piece_indices,
                    piece_indices * capacity,
                    np.diff(piece_offsets),
                    checksums,
                ]
                yield (
                    [
                        *columns,
                        pa.ListArray.from_arrays(piece_offsets.astype(np.int32), ids),
                    ]
                    if with_ids
                    else columns
                )

        schema = f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA
        return map_batches(docs.select("doc_id", "text"), tokenize_and_split, schema)


class _Slots:
    """Lookup table for the slots in a packing plan, numbered in ascending order of length."""

    def __init__(self, patterns: list[PackingPattern]):
        entries = []
        for pattern, first_sequence in zip(
            patterns, sizes_to_offsets([pattern.repeats for pattern in patterns])
        ):
            offset = 0
            for length, copies in pattern.content:
                entries.append(
                    (length, first_sequence, offset, pattern.repeats, copies)
                )
                offset += length * copies
        table = np.array(sorted(entries), np.int64).reshape(-1, 5)
        self._lengths, self._first_sequences, self._offsets, self._repeats, copies = (
            table.T
        )
        self._first_numbers = sizes_to_offsets(self._repeats * copies)

    def find(self, slot_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset for each slot number."""
        entry = np.searchsorted(self._first_numbers, slot_numbers, "right") - 1
        copy_index, sequence_index = np.divmod(
            slot_numbers - self._first_numbers[entry], self._repeats[entry]
        )
        return (
            self._first_sequences[entry] + sequence_index,
            self._offsets[entry] + copy_index * self._lengths[entry],
        )
