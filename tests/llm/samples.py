"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minespark.llm.corpus import TABLES
from minespark.sources.tables import create_small_dataframe
from tests.support import add_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\x00b\x0bc\x1cd e f\u0085g",
    "İstanbul K ſ ß ǅ é é 日本語 😀😀 \U0010ffff",
    "line\r\nline\r\n\nline\n \n \nline",
    "it's  they'll   \n  x <|endoftext|> 12 345  ",
]


def prose(seed: int, words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po ve du an er is ul".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, words, 11)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    tokens = prose(seed, words).split()
    return [" | ".join(tokens), "!! ".join(tokens).upper(), "$$$ ".join(tokens)][
        seed % 3
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (id, text) rows followed by edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a taken id"),
        (None, texts[0]),
        (None, None),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns set to ``own`` whose names collide with an operator's internal columns or require quoting."""
    return df.withColumns(
        {name: lit("own") for name in [*column_names.split(), "_0", "_value", "a.b"]}
    )


def write(data_dir, table: str, rows) -> str:
    """Append the rows to a table as a new file, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table]))
    add_file(
        data_dir,
        table,
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
    )
    return str(data_dir)


def read_rows(data_dir, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_connected_components(ids: list, is_linked) -> list[tuple]:
    """Compare all pairs and return (ID, minimum ID in the connected component, degree) for each row."""
    nodes, component_ids = range(len(ids)), {}
    adjacency = [
        [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    ]
    for node in nodes:
        if node not in component_ids:
            visited, frontier = {node}, {node}
            while (
                frontier := {
                    other for member in frontier for other in adjacency[member]
                }
                - visited
            ):
                visited |= frontier
            component_ids |= dict.fromkeys(
                visited,
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
    return [
        (ids[node], component_ids[node], len(adjacency[node]))
        for node in range(len(ids))
    ]
