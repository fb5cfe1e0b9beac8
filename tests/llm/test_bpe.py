"""Test the BPE transducer against tiktoken, and streaming decoding against Python's UTF-8 decoder."""

import hashlib
import random
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from minespark.llm import corpus, jobs
from minespark.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks
from minespark.llm.transducer import MergeTransducer, Utf8Stream
from minespark.sources.tables import create_small_dataframe
from tests.llm import samples
from tests.support import assert_same_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(corpus.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def build_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_matches_tiktoken_and_round_trips(spark, data_dir, tmp_path, ranks):
    long_pieces = [
        "a" * 100_001,
        " " * 5000 + "x",
        samples.prose(3, 5000).replace(" ", "").replace(".", ""),
    ]
    unicode_text = " ".join(
        f"{chr(code)}a {chr(code)}1{chr(code)} " for code in range(1, 0x3100)
    )
    rows = samples.with_edge_case_rows(
        [*long_pieces, unicode_text, "😀é" * 5000, samples.prose(2, 300_000)]
    )
    rows += samples.read_rows(data_dir, "documents", "doc_id", "text")
    encode = build_tiktoken_encoder(ranks)
    encoded = ((doc_id, encode(text or ""), text or "") for doc_id, text in rows)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(
        jobs.token_round_trip(spark, samples.write(tmp_path, "documents", rows)),
        expected,
    )


@pytest.mark.parametrize("max_transitions", [5, 100_000])
def test_transducer_matches_tiktoken_for_random_merge_ranks(max_transitions):
    rng = random.Random(0)
    tokens = [
        "".join(letters).encode()
        for length in range(2, 6)
        for letters in product("ab", repeat=length)
    ]
    for _ in range(40):
        ranks = BYTE_RANKS | {
            token: rank for rank, token in enumerate(rng.sample(tokens, 25), 256)
        }
        transducer = MergeTransducer(ranks, max_transitions)
        encode = build_tiktoken_encoder(ranks, ".+")
        for length in range(1, 40):
            text = "".join(rng.choices("ab", k=length))
            assert memoryview(transducer.run(text.encode())).cast(
                "i"
            ).tolist() == encode(text)


def test_lookahead_is_bounded_for_long_inputs(ranks):
    transducer = MergeTransducer(ranks)
    for piece in (
        b"a" * 50_000,
        b"." * 50_000,
        samples.prose(4, 10_000).replace(" ", "").encode(),
    ):
        transducer.run(piece)
    assert transducer.lookahead <= 3 * max(map(len, ranks))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
            ),
            max_size=5,
        )
    )
)
def test_incremental_decoding_matches_builtin_decode(chunks):
    stream = Utf8Stream()
    text = "".join(stream.feed(bytes(chunk)) for chunk in chunks) + stream.close()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_character_is_emitted_on_its_final_byte():
    stream = Utf8Stream()
    assert [stream.feed(bytes([byte])) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_encode_and_decode_preserve_other_columns(spark, ranks):
    codec = BytePairCodec(spark, ranks)
    rows = list(enumerate(samples.EDGE_CASE_TEXTS))
    decoded_df = codec.decode(
        codec.encode(
            samples.with_conflicting_columns(
                samples.documents(spark, rows), "IDS decoded"
            )
        )
    )
    assert_same_rows(
        decoded_df, [(doc_id, "own", "own", "own", text or "") for doc_id, text in rows]
    )


def test_encode_uses_custom_split_pattern(spark, ranks):
    pattern = r"\S+ ?"
    texts = [text or "" for text in samples.EDGE_CASE_TEXTS] + [samples.prose(0, 50)]
    encoded_df = BytePairCodec(spark, ranks, pattern).encode(
        samples.documents(spark, enumerate(texts))
    )
    assert_same_rows(
        encoded_df, enumerate(map(build_tiktoken_encoder(ranks, pattern), texts))
    )


def test_invalid_ids_decode_to_replacement_characters(spark):
    ids_df = create_small_dataframe(
        spark,
        [(0, [97, None, -1, 999, 98]), (1, None), (2, [0xC3])],
        "n int, ids array<int>",
    )
    assert_same_rows(
        BytePairCodec(spark, BYTE_RANKS).decode(ids_df),
        [(0, "a���b"), (1, ""), (2, "�")],
    )
