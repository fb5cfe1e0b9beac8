"""Tokenize documents and split them into chunks that fit in a training sequence."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from minespark.llm import wordwise
from minespark.llm.batches import WorkerCache, annotate, named, sanitise_text

_PIECES = "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per chunk: document id, ``piece`` index, ``start`` token offset, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only documents longer than
    ``capacity`` are split, with the remainder in the first chunk. ``ids`` holds little-endian 32-bit integers.
    Duplicate rows are each chunked. ``tokenizer_file`` is a driver-local path to a byte-level BPE definition for
    the ``tokenizers`` library. Special token strings in the input are encoded as ordinary text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level(json.loads(definition))
    cache = WorkerCache(docs.sparkSession, _load_tokenizer, definition)

    def chunk_batch(texts: pa.Array) -> list:
        encoded_docs = (
            np.append(ids.values, end_id).astype("<u4")
            for ids in cache.get().encode(texts)
        )
        return [[_chunk_token_ids(ids, capacity) for ids in encoded_docs]]

    chunked_df = annotate(
        docs, sanitise_text(text), _PIECES, chunk_batch, [id], wordwise.SLICE_BYTES
    )
    return chunked_df.select(named(id), inline("pieces"))


def _chunk_token_ids(ids: np.ndarray, capacity: int) -> list[tuple]:
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    spans = ((max(0, end - capacity), end) for end in ends)
    return [
        (index, start, end - start, ids[start:end].tobytes())
        for index, (start, end) in enumerate(spans)
    ]


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_custom_tokens = any(
        not token["special"] for token in definition.get("added_tokens", [])
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or definition.get("normalizer")
        or has_custom_tokens
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE: no normalizer, prefix space or added words"
        )


def _load_tokenizer(definition: str) -> wordwise.CachedWordTokenizer:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    # Byte-level tokens use one character per byte, so string length equals byte length.
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def tokenize(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    return wordwise.CachedWordTokenizer(tokenize, token_lengths)
