"""Sparse document vectors, packed into one block per row for vectorized numpy processing within a task.

A block stores a bounded number of tokens as a compressed sparse row (CSR) matrix over a block-local vocabulary.
Each term appears once per block regardless of its frequency, which keeps joins and aggregations by term small
and free of hot keys. Tasks unpack a block in chunks, so their working memory does not grow with the block size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from minespark import limits
from minespark.functions.arrays import batch_slices
from minespark.operators.documents import Idf
from minespark.sources.scratch import materialize

# Target number of tokens or matrix entries per numpy call. Approximate, because documents are never split.
PIECE_ENTRIES = 100_000
# Cap the Arrow batch size: Spark's default would pass a task many blocks, or tens of megabytes of text, at once.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

_PACKED = "ids binary, offsets binary, slots binary, counts binary, terms array<string>"


def pack_documents(documents: DataFrame, idf: Idf | None) -> DataFrame:
    """Pack materialized ``documents`` into a materialized table of blocks, with term weights if ``idf`` is given.

    Sets ``BATCH_SETTING`` on the session if it is not already configured.
    """
    block_tokens = limits.BLOCK_TOKENS.of(documents)
    if documents.sparkSession.conf.get(BATCH_SETTING, None) is None:
        documents.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for batch in batches:
            lengths = pc.count_substring(batch["text"], " ").to_numpy() + 1
            for doc_slice in batch_slices(lengths, min(block_tokens, PIECE_ENTRIES)):
                buffer.append(_count_terms(batch[doc_slice]))
                buffered_tokens += lengths[doc_slice].sum()
                if buffered_tokens >= block_tokens:
                    yield _pack_block(buffer)
                    buffer, buffered_tokens = [], 0
        if buffer:
            yield _pack_block(buffer)
        pa.default_memory_pool().release_unused()

    blocks = documents.select("review_id", "text").mapInArrow(pack_partition, _PACKED)
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )
    if idf is None:
        return blocks
    weighted = with_term_rows(blocks, block_terms(blocks), idf.weights, "idf")
    return materialize(
        weighted.withColumn("idf_of_unseen", idf.of_unseen), "weighted-blocks"
    )


def block_terms(blocks: DataFrame) -> DataFrame:
    """Return (block, slot, term), where ``slot`` is the term's index in the block's vocabulary."""
    return blocks.select("block", posexplode("terms").alias("slot", "term"))


def with_term_rows(
    blocks: DataFrame, terms: DataFrame, lookup: DataFrame, name: str
) -> DataFrame:
    """Add an array column ``name`` holding the ``lookup`` rows for each block's terms, each with its ``slot``."""
    entry = struct("slot", *(column for column in lookup.columns if column != "term"))
    block_entries = (
        terms.join(lookup, "term").groupBy("block").agg(collect_list(entry).alias(name))
    )
    return blocks.join(block_entries.hint("merge"), "block", "left").withColumn(
        name, coalesce(name, array())
    )


class Piece(NamedTuple):
    """A chunk of a block's ``documents`` with ``lengths`` entries each. Term ``slots[i]`` has count ``counts[i]``."""

    documents: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    counts: np.ndarray
    values: np.ndarray

    def per_document(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by document. Assumes that no document is empty."""
        return np.add.reduceat(entry_values, np.cumsum(self.lengths) - self.lengths)


class Block:
    """A view of one packed block within a task."""

    def __init__(self, record: pa.RecordBatch, unit_length: bool):
        self._record = record
        self._unit_length = unit_length
        self.terms = record["terms"][0].values
        self.ids = self._numbers("ids", np.int64)
        self._weights = np.ones(len(self.terms))
        if "idf" in record.schema.names:
            idf_entries = self.delivered("idf")
            self._weights[:] = self.field("idf_of_unseen")
            self._weights[idf_entries["slot"]] = idf_entries["idf"]

    def pieces(self, doc_indices: np.ndarray) -> Iterator[Piece]:
        """Yield the entries of the documents at ``doc_indices`` in chunks."""
        offsets = self._numbers("offsets", np.int64)
        all_slots = self._numbers("slots", np.int32)
        all_counts = self._numbers("counts", np.int32)
        doc_lengths = offsets[doc_indices + 1] - offsets[doc_indices]
        for doc_slice in batch_slices(doc_lengths, PIECE_ENTRIES):
            rows = doc_indices[doc_slice]
            lengths = doc_lengths[doc_slice]
            entry_indices = np.arange(lengths.sum()) + np.repeat(
                offsets[rows + 1] - np.cumsum(lengths), lengths
            )
            slots = all_slots[entry_indices].astype(np.intp)
            counts = all_counts[entry_indices]
            chunk = Piece(rows, lengths, slots, counts, counts * self._weights[slots])
            if self._unit_length:
                norms = np.sqrt(chunk.per_document(chunk.values**2))
                chunk = chunk._replace(
                    values=chunk.values
                    / np.repeat(np.where(norms > 0, norms, 1.0), lengths)
                )
            yield chunk

    def field(self, name: str):
        return self._record[name][0].as_py()

    def delivered(self, name: str) -> dict[str, np.ndarray]:
        """Return the column ``name`` added by ``with_term_rows`` as one numpy array per struct field."""
        entries = self._record[name][0].values
        return {
            field.name: column.to_numpy()
            for field, column in zip(entries.type, entries.flatten(), strict=True)
        }

    def _numbers(self, name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(self._record[name][0].as_buffer(), dtype=dtype)


def _count_terms(batch: pa.RecordBatch) -> tuple:
    """Count terms per document. Return (ids, entries per document, slots, counts, vocabulary indexed by slot)."""
    tokens = pc.split_pattern(batch["text"], " ")
    encoded = tokens.flatten().dictionary_encode()
    vocab_size = len(encoded.dictionary)
    flat_indices = (
        pc.list_parent_indices(tokens).to_numpy() * vocab_size
        + encoded.indices.to_numpy()
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    ids = batch["review_id"].to_numpy().copy()
    slots = (flat_indices % vocab_size).astype(np.int32)
    return (
        ids,
        np.bincount(flat_indices // vocab_size),
        slots,
        counts.astype(np.int32),
        encoded.dictionary,
    )


def _pack_block(chunks: list[tuple]) -> pa.RecordBatch:
    ids, lengths, slots, counts, vocabs = zip(*chunks, strict=True)
    merged = pa.concat_arrays(vocabs).dictionary_encode()
    slot_maps = np.split(
        merged.indices.to_numpy(), np.cumsum([len(vocab) for vocab in vocabs])[:-1]
    )
    arrays = {
        "ids": ids,
        "offsets": [np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int64)],
        "slots": [
            slot_map[chunk_slots]
            for slot_map, chunk_slots in zip(slot_maps, slots, strict=True)
        ],
        "counts": counts,
    }
    terms = pa.ListArray.from_arrays([0, len(merged.dictionary)], merged.dictionary)
    return pa.record_batch(
        {name: [b"".join(parts)] for name, parts in arrays.items()} | {"terms": terms}
    )
