"""Test chunking against the tokenizers library, and sequence packing against sequential best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from minespark.llm import corpus, jobs
from minespark.llm.packing import assemble_sequences, pack
from minespark.llm.pieces import chunk_documents
from minespark.sources.tables import create_small_dataframe
from tests.llm import samples
from tests.support import assert_same_rows

RNG = random.Random(0)
LENGTHS = {
    "even": [RNG.randint(1, 256) for _ in range(2000)],
    "a third of one length": [1] * 700 + [RNG.randint(1, 256) for _ in range(1400)],
    "just over a third of a sequence": [86] * 301,
    "wide gaps and few short pieces": [130] * 500 + [1, 1, 2],
    "all short": [RNG.randint(1, 12) for _ in range(2000)],
    "one sequence": list(range(1, 23)),
}


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows: list, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.01 * best_fit_decreasing(
        [row.length for row in rows], capacity
    )


@pytest.mark.parametrize("name", LENGTHS)
def test_packs_all_chunks_within_one_percent_of_best_fit_decreasing(spark, name):
    chunks_df = samples.with_conflicting_columns(
        create_small_dataframe(spark, zip(LENGTHS[name]), "length int"),
        "id kind size offset",
    )
    rows = pack(chunks_df, 256).collect()
    assert sorted((row.length, row.id, row.kind) for row in rows) == [
        (n, "own", "own") for n in sorted(LENGTHS[name])
    ]
    assert_well_packed(rows, 256)


@pytest.mark.parametrize("length", [None, 0, 257])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack(create_small_dataframe(spark, [(5,), (length,)], "length int"), 256)


def test_chunks_match_reference_tokenization(spark, data_dir, tmp_path):
    boundary_texts = [" a" * count for count in (1022, 1023, 1024, 2047, 2048)]
    whitespace_text = "".join(
        RNG.choices(
            [" ", " ", "\n", " ", " ", "　", "\x1f", "a", "'s", "1", "€"], k=5000
        )
    )
    rows = samples.with_edge_case_rows(
        [*boundary_texts, whitespace_text, samples.prose(1, 100_000)]
    )
    rows += samples.read_rows(data_dir, "documents", "doc_id", "text")
    tokenizer = Tokenizer.from_file(corpus.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]), strict=True)
        ):
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    packed_rows = jobs.packed_pieces(
        spark, samples.write(tmp_path, "documents", rows)
    ).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert_well_packed(packed_rows, 1024)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = samples.documents(
        spark, [(n, samples.prose(n, 3 * n)) for n in range(20)]
    )
    packed_df = pack(
        chunk_documents(
            docs_df, corpus.tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=64
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert (
            chunk.offset in sequence.offsets
            and len(sequence.ids) == 4 * sequence.length
        )


def test_chunking_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        chunk_documents(
            samples.documents(spark, []),
            corpus.tokenizer_file("word_bpe_49k.json"),
            2,
            64,
        )
