"""License detection by diagonal voting, using only built-in Spark functions.

Each k-word n-gram in a document is hashed and joined to an index of template n-grams. Each match votes for a
diagonal: its document position minus its template position. A verbatim copy puts all its votes on one diagonal.
An inserted or deleted word shifts later matches to an adjacent diagonal, so nearby diagonals are merged.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from minespark.llm.batches import named, sanitise_text
from minespark.sources.tables import create_small_dataframe

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# List characters individually so Java uses a lookup table. Ranges are tested sequentially, several times slower.
_WORD = "[^" + "".join(f"\\x{ord(separator):02x}" for separator in _SEPARATORS) + "]+"
# Limits the size of the broadcast template index. The full texts of all common licenses fit well within this.
MAX_TEMPLATE_CHARACTERS = 8 << 20


@dataclass(frozen=True)
class Template:
    """A license text to search for. A matching span must cover at least ``min_coverage`` of its words.

    Diagonals up to ``drift`` apart are merged. The defaults require an exact phrase match.
    """

    label: str
    text: str
    min_coverage: float = 1.0
    drift: int = 0


def notice_template(label: str, text: str) -> Template:
    """Create a template for a longer license notice, with fuzzy matching to tolerate minor edits."""
    return Template(label, text, min_coverage=0.75, drift=6)


BASE_PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
# Additional license names and the opening sentences of well-known license notices.
DEFAULT_TEMPLATES = (
    *BASE_PHRASES,
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("all-rights-reserved", "all rights reserved"),
    notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    notice_template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def extract_words(text: Column) -> Column:
    """Split text into words made of digits, ASCII letters and non-ASCII characters, lowercasing only A-Z."""
    normalised = translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return array_remove(split(normalised, " "), "")


def scan(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    k: int = 3,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan ``docs`` for licenses, returning each row's id, ``n_words`` and verified ``spans`` sorted by position.

    Each span has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index, its ``label``, and
    ``coverage``, the fraction of template words matched. A template shorter than ``k`` words is a single n-gram.
    Null texts have no words. Ids may be null or duplicated; each row gets the results for its own text. Only
    matches are shuffled, never document text.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may hold {MAX_TEMPLATE_CHARACTERS} characters; scan for more in several runs"
        )
    doc_key = struct(
        named(id).alias("id"), xxhash64(sanitise_text(text)).alias("content")
    )
    keyed_docs = docs.select(doc_key.alias("doc"), sanitise_text(text).alias("text"))
    spans = _verified_spans(
        _diagonals(keyed_docs, _build_template_index(docs, templates, k))
    )
    span = struct("first_word", "last_word", "template", "label", "coverage")
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    word_counts = keyed_docs.select(
        "doc", regexp_count("text", lit(_WORD)).cast("bigint").alias("n_words")
    )
    return word_counts.join(spans_by_doc, "doc", "left").select(
        col("doc.id").alias(id), "n_words", coalesce("spans", array()).alias("spans")
    )


def _build_template_index(
    docs: DataFrame, templates: Sequence[Template], k: int
) -> DataFrame:
    """Build an index with one row per word n-gram of each template."""
    rows = (
        (template_id, *astuple(template))
        for template_id, template in enumerate(templates)
    )
    templates_df = create_small_dataframe(
        docs.sparkSession,
        rows,
        "template int, label string, text string, needed double, drift int",
    )
    tokenized = templates_df.withColumn("words", extract_words(col("text"))).withColumn(
        "length", size("words")
    )
    ngrams = tokenized.filter("length > 0").withColumn("width", least("length", lit(k)))
    ngrams = ngrams.withColumn(
        "offset", explode(sequence(lit(0), col("length") - col("width")))
    )
    return ngrams.withColumn(
        "run", F.slice("words", col("offset") + 1, col("width"))
    ).drop("text", "words")


def _diagonals(keyed_docs: DataFrame, index: DataFrame) -> DataFrame:
    """Collect the matched template word positions for each document, template and diagonal."""
    widths = sorted(
        row.width for row in index.select("width").distinct().collect()
    ) or [1]

    def hash_ngram(words_col: str, start: Column, width: int) -> Column:
        return xxhash64(lit(width), *(get(words_col, start + i) for i in range(width)))

    template_hash = coalesce(
        *(
            when(col("width") == width, hash_ngram("run", lit(0), width))
            for width in widths
        )
    )
    # Use posexplode_outer so Spark does not infer a filter that would tokenize every text twice.
    tokens = keyed_docs.select("doc", extract_words(col("text")).alias("words"))
    tokens = tokens.select(
        "doc", "words", posexplode_outer("words").alias("place", "word")
    )
    ngrams = tokens.withColumn(
        "hash", explode(array(*(hash_ngram("words", col("place"), w) for w in widths)))
    )
    candidates = ngrams.join(broadcast(index.withColumn("hash", template_hash)), "hash")
    matches = candidates.filter(
        F.slice("words", col("place") + 1, col("width")) == col("run")
    )
    matches = matches.withColumn(
        "covered", explode(sequence("offset", col("offset") + col("width") - 1))
    )
    diagonal = (col("place") - col("offset")).cast("bigint").alias("diagonal")
    return matches.groupBy(
        "doc", "template", "label", "needed", "drift", "length", diagonal
    ).agg(collect_set("covered").alias("covered"))


def _verified_spans(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and keep those that meet their template's minimum coverage."""
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("drift")
    banded = diagonals.repartition("doc").withColumn("stands_apart", is_new_band)
    banded = banded.withColumn("band", count_if("stands_apart").over(window))
    bands = banded.groupBy("doc", "template", "label", "needed", "length", "band").agg(
        F.min(col("diagonal") + array_min("covered")).alias("first_word"),
        F.max(col("diagonal") + array_max("covered")).alias("last_word"),
        (size(array_distinct(flatten(collect_set("covered")))) / col("length")).alias(
            "coverage"
        ),
    )
    return bands.filter(col("coverage") >= col("needed"))
