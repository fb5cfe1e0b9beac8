"""Content addressing, so that text duplicated across many rows is processed only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from minespark.limits import Limit
from minespark.llm.batches import named, sanitise_text, unique_column_name
from minespark.sources.scratch import materialize

# Maximum 64-bit words in a broadcast Bloom filter. False positives stay rare up to about eight blobs per word.
BLOOM_FILTER_WORDS = Limit("spark.minespark.sieveWords", 1 << 20)


def content_hash(text_col: str) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    # Make the result non-nullable. Otherwise Spark hashes each text twice, once to filter nulls before a join.
    return coalesce(unhex(sha2(sanitise_text(text_col), 256)), lit(b""))


def row_key(id_cols: Sequence[str]) -> Column:
    """Hash ``id_cols`` into a key that distinguishes rows sharing the same blob."""
    return xxhash64(*map(named, id_cols))


def with_text(
    keys_df: DataFrame, df: DataFrame, id_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Join ``text`` from ``df`` onto ``keys_df`` by ``blob`` (content hash) and ``holder`` (source row key).

    Including ``holder`` in the join key spreads the duplicates of a hot blob across all tasks. A holder that is
    duplicated in ``df`` produces one output row per occurrence.
    """
    texts_df = df.select(
        content_hash(text_col).alias("blob"),
        row_key(id_cols).alias("holder"),
        sanitise_text(text_col).alias("text"),
    )
    candidates_df, _ = split_by_bloom_filter(texts_df, "blob", keys_df.select("blob"))
    return candidates_df.join(keys_df, ["blob", "holder"])


def split_by_bloom_filter(
    df: DataFrame, blob_col: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``blob_col`` in the single-column ``keys_df``.

    Nulls are non-matches. Prefiltering with a bounded-size Bloom filter avoids shuffling texts that a join would
    not match. Too many blobs only saturate the filter, until every row is a possible match.
    """
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")

    def hash_to_word_and_mask(name: str) -> tuple[Column, Column]:
        bit1, bit2, bit3 = (
            expr(f"shiftleft(1L, hash({name}, {probe}))") for probe in range(3)
        )
        return pmod(xxhash64(name), lit(BLOOM_FILTER_WORDS.of(df))), bit1.bitwiseOR(
            bit2
        ).bitwiseOR(bit3)

    word_index, mask = hash_to_word_and_mask(keys_df.columns[0])
    bloom_df = materialize(
        keys_df.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col)),
        "sieve",
    )
    word_index, mask = hash_to_word_and_mask(blob_col)
    probed_df = df.withColumn(word_col, word_index).join(
        broadcast(bloom_df), word_col, "left"
    )
    may_match = isnotnull(blob_col) & col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(may_match).drop(word_col, bits_col), probed_df.filter(
        ~may_match
    ).drop(word_col, bits_col)
