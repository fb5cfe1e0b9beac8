"""Test Jaccard and embedding near-duplicate detection against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from minespark.llm import jobs
from minespark.llm.blobs import BLOOM_FILTER_WORDS
from minespark.llm.components import connected_components
from minespark.llm.embedding_dedup import near_duplicates
from minespark.llm.jaccard_join import JaccardJoin
from minespark.llm.links import verify_candidate_pairs
from minespark.sources.tables import create_small_dataframe
from tests.llm import samples
from tests.support import assert_same_rows


def expected_text_components(rows: list[tuple]) -> list[tuple]:
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]

    def is_linked(a: int, b: int) -> bool:
        overlap = len(shingles[a] & shingles[b])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    return samples.find_connected_components([doc_id for doc_id, _ in rows], is_linked)


def expected_vector_components(rows: list[tuple]) -> list[tuple]:
    def normalize(vector):
        values = np.array(vector or [0], float)
        if not (np.isfinite(values).all() and values.any()):
            return None
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)

    unit_vectors = [
        None if label is None else normalize(vector) for _, vector, label in rows
    ]
    group_keys = [
        None if vector is None else (row[2], len(vector))
        for row, vector in zip(rows, unit_vectors)
    ]

    def is_linked(a: int, b: int) -> bool:
        return (
            group_keys[a] is not None
            and group_keys[a] == group_keys[b]
            and unit_vectors[a] @ unit_vectors[b] >= 0.93
        )

    components = samples.find_connected_components([row[0] for row in rows], is_linked)
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, component_id, degree in components
    ]


def vectors(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


@pytest.fixture(scope="module")
def tangled_texts() -> list[tuple]:
    original = samples.prose(1, 300)
    long_text = samples.prose(2, 100_000)
    shared_passage = samples.prose(3, 80)
    variants = [
        samples.apply_random_edits(original, seed, seed % 9) for seed in range(90)
    ]
    edit_chain = [samples.prose(4, 200)]
    for seed in range(25):
        edit_chain.append(samples.apply_random_edits(edit_chain[-1], seed, 3))
    boundary_texts = [
        " ".join(f"w{n}" for n in range(num_words)) for num_words in (104, 84, 83)
    ]
    overlapping_texts = [
        f"{samples.prose(seed, 25)} {shared_passage}" for seed in range(100, 140)
    ]
    texts = [
        *variants,
        *edit_chain,
        *boundary_texts,
        *overlapping_texts,
        "ONE",
        original.upper(),
    ]
    texts += [
        long_text,
        samples.apply_random_edits(long_text, 0, 500),
        long_text[:20_000],
    ]
    random.Random(0).shuffle(texts)
    return samples.with_edge_case_rows(texts)


@pytest.mark.parametrize("block_nodes", [7, 1000])
def test_jaccard_join_counts_each_link_once(spark, tangled_texts, block_nodes):
    actual_df = JaccardJoin(block_nodes=block_nodes).classes(
        samples.documents(spark, tangled_texts)
    )
    assert_same_rows(actual_df, expected_text_components(tangled_texts))


def test_jaccard_join_matches_brute_force_on_sample_corpus(spark, data_dir):
    expected = expected_text_components(
        samples.read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(jobs.similarity_classes(spark, data_dir), expected)


def test_jaccard_join_finds_pairs_at_threshold(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    texts = [
        " ".join(f"{pair}x{n}" for n in range(num_words))
        for pair in range(1000)
        for num_words in (54, 44)
    ]
    actual_df = JaccardJoin().classes(samples.documents(spark, enumerate(texts)))
    assert_same_rows(actual_df, [(n, n - n % 2, 1) for n in range(2000)])


@pytest.mark.parametrize("sieve_words", [1, BLOOM_FILTER_WORDS.default])
def test_deduplicate_keeps_one_row_per_component(
    spark, configure, as_large_data, sieve_words
):
    configure(BLOOM_FILTER_WORDS, sieve_words)
    first = samples.prose(1, 200)
    second = samples.prose(2, 200)
    rows = [
        (5, first),
        (3, samples.apply_random_edits(first, 0, 1)),
        (3, samples.apply_random_edits(first, 1, 1)),
        (None, first),
    ]
    rows += [(7, second)] * 30 + [(8, second), (9, None), (10, None), (None, "alone")]
    rows += [(n, f"twin {n // 2}") for n in range(100, 400)] + [
        (n, f"single {n}") for n in range(400, 420)
    ]
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, rows), "key verdict id holder signature node class_id"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [3, 7, 9, 10, None, *range(100, 400, 2), *range(400, 420)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "own") for doc_id in expected_ids],
    )


def test_jaccard_join_rejects_unachievable_recall(spark):
    with pytest.raises(ValueError, match="recall"):
        JaccardJoin(threshold=0.1, trees=4).classes(samples.documents(spark, []))


@pytest.mark.parametrize("block_nodes", [9, 1000])
def test_embeddings_match_only_within_same_label(spark, block_nodes):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=32)
    cluster = [
        (centre + rng.normal(size=32) * scale).tolist()
        for scale in np.linspace(0.01, 0.2, 80)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [None, 1.0],
    ]
    edge_cases += [[1e200, 2e200], [1e-200, 2e-200]]
    labelled = [
        (vector, 1)
        for vector in cluster + edge_cases * 2 + rng.normal(size=(200, 32)).tolist()
    ]
    labelled += [
        (cluster[0], 2),
        (cluster[1], 2),
        (cluster[0], None),
        (cluster[0], None),
        (cluster[0] + [0.0], 1),
    ]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    rows += [rows[0], (None, cluster[5], 1), (None, None, None)]
    embeddings_df = samples.with_conflicting_columns(
        vectors(spark, rows), "id key payload node kept"
    )
    assert_same_rows(
        near_duplicates(embeddings_df, block_nodes=block_nodes),
        expected_vector_components(rows),
    )


def test_embedding_dedup_meets_recall_at_threshold_without_false_positives(
    spark, tmp_path
):
    rng, rows = np.random.default_rng(1), []
    for pair in range(1000):
        (first, orthogonal), cosine = np.linalg.qr(rng.normal(size=(64, 2)))[0].T, (
            0.9301 if pair < 500 else 0.9299
        )
        second = cosine * first + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair, first.tolist(), 0),
            (2 * pair + 1, (3 * second).tolist(), 0),
        ]
    actual_df = jobs.embedding_components(
        spark, samples.write(tmp_path, "embeddings", rows)
    )
    duplicates = actual_df.filter("NOT kept").collect()
    assert all(
        row.vec_id < 1000 and (row.component_id, row.n_links) == (row.vec_id - 1, 1)
        for row in duplicates
    )
    assert len(duplicates) >= 0.97 * 500


def test_dense_cluster_links_are_counted_without_all_pairs_comparison(spark):
    def is_within_radius(
        points, left: slice, right: slice, radius: float
    ) -> np.ndarray:
        distances = np.abs(
            np.subtract.outer(points.to_numpy()[left], points.to_numpy()[right])
        )
        assert min(distances.shape) <= 2
        return distances <= radius

    def with_payload(nodes_df):
        return nodes_df.selectExpr(
            "*",
            "if(node = 0, -5D, node / 1000) AS payload",
            "8 AS bytes",
            "2L AS weight",
        )

    # Node 1 is the dense cluster's representative, but is itself assigned to the distant node 0.
    buckets_df = create_small_dataframe(
        spark,
        [(0, 7), (1, 7), *((node, 8) for node in range(1, 301))],
        "node bigint, bucket bigint",
    )
    links_df = verify_candidate_pairs(
        buckets_df, with_payload, is_within_radius, radius=1.0, block_nodes=20
    )
    assert_same_rows(
        links_df.groupBy("node").sum("links"),
        [(node, 2 * 299) for node in range(1, 301)],
    )


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(range(63), range(1, 64)),
        *zip(shuffled, shuffled[1:]),
        *((999, n) for n in range(900, 950)),
        (7, 7),
    ]
    expected = [(n, 0) for n in range(1, 64)] + [(n, 100) for n in range(101, 200)]
    expected += [(n, 900) for n in (*range(901, 950), 999)]
    assert_same_rows(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )
