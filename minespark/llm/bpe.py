"""Byte-level BPE over a corpus. Texts are encoded and decoded within each partition, without a shuffle."""

import base64
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from minespark.llm import wordwise
from minespark.llm.batches import (
    WorkerCache,
    annotate,
    named,
    lengths_to_offsets,
    sanitise_text,
)
from minespark.llm.transducer import MergeTransducer, Utf8Stream

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_CHUNK = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file on the driver. Each line holds a base64 token and its rank, which is also its id."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


class BytePairCodec:
    """Encode and decode text using a vocabulary of ranked tokens, without special tokens.

    Each method returns one row per input row. It drops the input column and adds its output columns, replacing
    any of the same name. A null text or id list is treated as empty.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes((byte,)) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._worker = WorkerCache(spark, _Coder, ranks, pattern)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode text into an ``ids`` column. Each match of the split pattern is encoded independently."""
        return self._apply(
            docs,
            text_col,
            sanitise_text(text_col),
            "ids array<int>",
            lambda coder, texts: [coder.encode(texts)],
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode token ids into a ``decoded`` column. Null ids, unknown ids and invalid UTF-8 become U+FFFD."""
        token_ids = coalesce(named(ids_col), array())
        return self._apply(
            df,
            ids_col,
            token_ids,
            "decoded string",
            lambda coder, id_lists: [coder.decode(id_lists)],
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``ids`` and ``decoded`` in one pass, to verify that a corpus encodes losslessly."""

        def encode_decode(coder: _Coder, texts: pa.Array) -> list:
            ids = coder.encode(texts)
            return [ids, coder.decode(ids)]

        return self._apply(
            docs,
            text_col,
            sanitise_text(text_col),
            "ids array<int>, decoded string",
            encode_decode,
        )

    def _apply(
        self, df: DataFrame, input_col: str, value: Column, schema: str, func: Callable
    ) -> DataFrame:
        cache = self._worker
        keep_cols = [name for name in df.columns if name != input_col]
        return annotate(
            df,
            value,
            schema,
            lambda values: func(cache.get(), values),
            keep_cols,
            wordwise.SLICE_BYTES,
        )


class _Coder:
    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._split = Split(Regex(pattern), "removed", invert=True)
        self._transducer = MergeTransducer(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(ranks.values()) + 1
        self._tokens = pa.array(
            [
                id_to_token.get(rank, "\ufffd".encode())
                for rank in range(self._unknown + 1)
            ]
        )
        word_tokenizer = wordwise.CachedWordTokenizer(
            self._ids, pc.binary_length(self._tokens).to_numpy()
        )
        self.encode = (
            word_tokenizer.encode if pattern == SPLIT_PATTERN else self._encode_each
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, text: str) -> np.ndarray:
        pieces = self._split.pre_tokenize_str(text)
        return np.frombuffer(
            b"".join([self._transducer.run(piece.encode()) for piece, _ in pieces]),
            "<i4",
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        data = memoryview(tokens.buffers()[2])
        byte_offsets = lengths_to_offsets(pc.binary_length(tokens).to_numpy())
        row_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
        stream = Utf8Stream()
        texts = []
        for start, end in zip(row_offsets, row_offsets[1:]):
            bounds = byte_offsets[[*range(start, end, _TOKENS_PER_CHUNK), end]]
            texts.append(
                "".join(
                    [stream.feed(data[lo:hi]) for lo, hi in zip(bounds, bounds[1:])]
                )
                + stream.close()
            )
        return texts
