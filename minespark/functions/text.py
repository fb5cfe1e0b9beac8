"""Tokenization and term weighting."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, array_remove, lit, log, split, trim, when


def tokenize(text: Column) -> Column:
    """Split on spaces and drop empty tokens. Case, punctuation and other whitespace are preserved."""
    return array_remove(split(text, " "), "")


def normalise_spaces(text: Column) -> Column:
    """Trim and collapse repeated spaces, so that texts differing only in spacing compare equal."""
    return when(text.contains("  "), array_join(tokenize(text), " ")).otherwise(
        trim(text)
    )


def has_token(text: Column) -> Column:
    """Check whether the text contains at least one token. False for null."""
    return text.isNotNull() & (trim(text) != "")


def inverse_document_frequency(doc_freq: Column, num_docs: int) -> Column:
    """Return the smoothed IDF of a term found in ``doc_freq`` of ``num_docs`` documents; 0 if found in all."""
    return log(lit(num_docs + 1.0) / (doc_freq + 1))
