import json
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from minespark import limits
from minespark.operators.centroids import Centroids
from minespark.operators.document_kmeans import DocumentVectors
from minespark.operators.documents import deduplicate_documents
from minespark.plans import text, text_sql
from minespark.sources import filesystem
from minespark.sources.store import TableStore
from minespark.sources.tables import read_table
from tests.brute_force import Corpus
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    select,
    write_edge_case_texts,
    write_rows,
    read_output_text,
)

JOBS = [
    (text.review_documents, text_sql.TOKENISED_DOCUMENTS),
    (text.term_idf, text_sql.VOCABULARY),
    (text.doc_tfidf, text_sql.TERM_WEIGHTS),
    (text.business_top_terms, text_sql.BUSINESS_TERMS),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)
REPORTS = {"tf": text.text_kmeans_tf, "tfidf": text.text_kmeans_tfidf}


def load_corpus(data_dir, feature: str = "tf") -> Corpus:
    return Corpus(select(data_dir, "SELECT review_id, text FROM review_texts"), feature)


def expected_assignments(corpus: Corpus, clustering) -> list[tuple]:
    return list(
        zip(
            corpus.ids,
            clustering.labels.tolist(),
            clustering.distances.tolist(),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def corpus(data_dir) -> Corpus:
    return load_corpus(data_dir)


@pytest.fixture(scope="module")
def clustering(corpus):
    return corpus.cluster(5)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_texts(tmp_path_factory.mktemp("texts"))


@pytest.fixture(params=["broadcast centroids", "joined centroids"])
def either_delivery(request, configure):
    configure(limits.BLOCK_TOKENS, 50)
    if request.param == "joined centroids":
        configure(limits.BROADCAST_COORDINATES, 0)


@parametrize_jobs
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_with_large_data_config(
    spark, odd_dir, as_large_data, job, sql
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_hashed_tf_preserves_term_counts_except_for_collisions(spark, data_dir, corpus):
    tokens_by_id = dict(zip(corpus.ids, corpus.documents, strict=True))
    rows = text.doc_hashed_tf(spark, data_dir).collect()
    assert sorted(row.review_id for row in rows) == sorted(tokens_by_id)
    vectors_by_tokens = {}
    for review_id, indices, counts, token_count in rows:
        assert (
            indices == sorted(set(indices)) and 0 <= indices[0] <= indices[-1] < 2**20
        )
        assert min(counts) > 0 and sum(counts) == token_count == len(
            tokens_by_id[review_id]
        )
        assert vectors_by_tokens.setdefault(
            tuple(sorted(tokens_by_id[review_id])), (indices, counts)
        ) == (indices, counts)
    assert (
        0.99
        <= sum(len(row.slots) for row in rows)
        / sum(len(set(tokens)) for tokens in tokens_by_id.values())
        <= 1
    )


@pytest.mark.parametrize("feature", REPORTS)
def test_clusters_match_brute_force(spark, data_dir, feature):
    corpus = load_corpus(data_dir, feature)
    assert_same_rows(
        REPORTS[feature](spark, data_dir), corpus.report(corpus.cluster(5))
    )


@pytest.mark.parametrize("feature", REPORTS)
def test_clusters_match_brute_force_on_edge_cases(
    spark, odd_dir, either_delivery, feature
):
    corpus = load_corpus(odd_dir, feature)
    assert_same_rows(REPORTS[feature](spark, odd_dir), corpus.report(corpus.cluster(5)))


@pytest.mark.parametrize("feature", REPORTS)
def test_kmeans_handles_duplicate_initial_centroids_and_fewer_documents_than_k(
    spark, tmp_path, either_delivery, feature
):
    write_rows(
        tmp_path,
        "review_texts",
        [(1, None, "a b"), (2, None, "b a"), (3, None, "a b c c")],
    )
    corpus = load_corpus(tmp_path, feature)
    expected = corpus.report(corpus.cluster(5))
    assert sorted(row[1] for row in expected) == [0, 1, 2]
    assert_same_rows(REPORTS[feature](spark, str(tmp_path)), expected)


def test_run_text_kmeans_reads_lines_and_writes_valid_json(spark, tmp_path):
    lines = ['tea "green" tea', "tea pot", "", "tea  pot", "car wash car", "car"]
    (tmp_path / "lines").write_text("\n".join(lines))
    text.run_text_kmeans(
        spark, f"{tmp_path}/lines", "tfidf", 2, 3, f"{tmp_path}/report"
    )
    corpus = Corpus(enumerate(lines), "tfidf")
    expected = corpus.report(corpus.cluster(2, iterations=3))
    report = json.loads(read_output_text(tmp_path / "report"))
    assert (report["algorithm"], report["WSSE"]) == (
        "K-Means",
        pytest.approx(expected[0][-1]),
    )
    assert [list(cluster) for cluster in report["clusters"]] == [
        ["id", "size", "error", "terms"]
    ] * 2
    assert_same_rows(
        [cluster.values() for cluster in report["clusters"]],
        [row[:-1] for row in expected],
    )


def test_assignments_match_brute_force(spark, data_dir):
    corpus = load_corpus(data_dir, "tfidf")
    assert_same_rows(
        text.text_kmeans_assignments(spark, data_dir),
        expected_assignments(corpus, corpus.cluster(5)),
    )


def test_saved_centroids_match_cluster_means_and_reproduce_assignments(
    spark, data_dir, tmp_path, corpus, clustering
):
    expected_coordinates = [
        (
            int(cluster),
            corpus.terms[term_index],
            float(clustering.centroids[cluster, term_index]),
        )
        for cluster, term_index in np.argwhere(clustering.centroids)
    ]
    assert_same_rows(
        text.text_kmeans_centroids(spark, data_dir, str(tmp_path)), expected_coordinates
    )
    vectors = DocumentVectors(
        deduplicate_documents(read_table(spark, data_dir, "review_texts"))
    )
    assert_same_rows(
        vectors.assign(Centroids.load(TableStore(spark, tmp_path))),
        expected_assignments(corpus, clustering),
    )


def test_interrupted_run_resumes_after_last_completed_iteration(
    spark, data_dir, tmp_path, monkeypatch, clustering
):
    original_publish = filesystem.publish_text
    publish_calls = []

    def fail_on_third_iteration(*args):
        publish_calls.append(args)
        if len(publish_calls) == 4:
            raise InterruptedError
        original_publish(*args)

    monkeypatch.setattr(filesystem, "publish_text", fail_on_third_iteration)
    with pytest.raises(InterruptedError):
        text.text_kmeans_resume(spark, data_dir, str(tmp_path))
    assert len(TableStore(spark, tmp_path).properties["trace"]) == 2
    assert_same_rows(
        text.text_kmeans_resume(spark, data_dir, str(tmp_path)), clustering.trace
    )
    # One initial commit, 20 iterations and one interrupted attempt: no completed iteration was rerun.
    assert len(publish_calls) == 22


def test_small_saved_initial_centroids_do_not_load_large_vocabulary_into_memory(
    spark, odd_dir, tmp_path, configure
):
    vectors = DocumentVectors(
        deduplicate_documents(read_table(spark, odd_dir, "review_texts"))
    )
    store = TableStore(spark, tmp_path)
    vectors.start([5]).save(store)
    configure(limits.BROADCAST_COORDINATES, store.read("centroids").count())
    initial_centroids = Centroids.load(store)
    with vectors.iterations(initial_centroids) as steps:
        assert initial_centroids.is_small and not next(steps).centroids.is_small

    for iterations in (1, 3):
        trace_df = text.text_kmeans_resume(
            spark, odd_dir, f"{tmp_path}/run", iterations
        )
        assert_same_rows(trace_df, load_corpus(odd_dir).cluster(5, iterations).trace)


def test_k_sweep_matches_separate_runs(spark, data_dir, corpus):
    runs = {k: corpus.cluster(k) for k in (2, 5, 8)}
    expected = [
        (k, np.bincount(run.labels, minlength=k).tolist(), run.distances.sum())
        for k, run in runs.items()
    ]
    assert_same_rows(text.text_kmeans_k_sweep(spark, data_dir), expected)


def test_topics_converge_and_are_numbered_by_size(spark, data_dir, tmp_path):
    corpus = load_corpus(data_dir, "unit")
    topic_by_review = dict(
        text.text_topics(spark, data_dir, f"{tmp_path}/topics").collect()
    )
    labels = np.array([topic_by_review[review_id] for review_id in corpus.ids])
    sizes = np.bincount(labels).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    assert [
        row.size for row in sorted(spark.read.parquet(f"{tmp_path}/topics").collect())
    ] == sizes

    centroids = [corpus.mean(np.flatnonzero(labels == topic)) for topic in range(5)]
    distances = corpus.distances(
        np.array([*centroids, corpus.mean(range(len(labels)))])
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances[:, :5].min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.985 * distances[:, 5].sum()


def test_exemplars_are_documents_nearest_to_topic_centroid(spark, odd_dir):
    corpus = load_corpus(odd_dir, "unit")
    topic_by_review = dict(text.text_topics(spark, odd_dir).collect())
    expected = []
    for topic in range(5):
        member_indices = [
            index
            for index, review_id in enumerate(corpus.ids)
            if topic_by_review[review_id] == topic
        ]
        distances = (
            corpus.distances(corpus.mean(member_indices)[None])[:, 0].round(9).tolist()
        )
        nearest = sorted(
            (distances[index], corpus.ids[index], corpus.documents[index])
            for index in member_indices
        )
        for rank, (distance, review_id, tokens) in enumerate(nearest[:3], 1):
            expected.append((topic, rank, review_id, distance, " ".join(tokens)))
    assert_same_rows(
        text.text_cluster_exemplars(spark, odd_dir), expected, tolerance=1e-8
    )


def test_top_word_pairs_per_cluster_match_brute_force(
    spark, data_dir, corpus, clustering
):
    expected = []
    for cluster in range(5):
        documents = [
            sorted(set(corpus.documents[index]))
            for index in np.flatnonzero(clustering.labels == cluster)
        ]
        counts = Counter(pair for words in documents for pair in combinations(words, 2))
        top_pairs = sorted(
            (-count, pair) for pair, count in counts.items() if count >= 2
        )[:10]
        expected += [
            (cluster, rank, *pair, -n, -n / len(documents))
            for rank, (n, pair) in enumerate(top_pairs, 1)
        ]
    assert_same_rows(text.text_cluster_word_pairs(spark, data_dir), expected)


@pytest.mark.parametrize("slots", [None, 1 << 20])
def test_saved_model_applies_training_idf_to_new_texts(spark, tmp_path, slots):
    (tmp_path / "old").write_text("the tea tea\nthe car\n")
    (tmp_path / "new").write_text("tea the\ncar unseen\n \n")
    model_path = f"{tmp_path}/model"
    report_df = text.run_text_kmeans(
        spark,
        f"{tmp_path}/old",
        "tfidf",
        2,
        3,
        f"{tmp_path}/a",
        slots=slots,
        model=model_path,
    )
    cluster_by_term = {row.terms[0]: row.cluster for row in report_df.collect()}
    assignments_df = text.run_text_assignment(
        spark, f"{tmp_path}/new", model_path, f"{tmp_path}/b"
    )
    # With two training documents, the IDF is ln(3 / 2) for a term in one, 0 if in both, and ln(3) if in neither.
    expected = [
        (0, cluster_by_term["tea"], np.log(1.5) ** 2),
        (1, cluster_by_term["car"], np.log(3) ** 2),
        (2, None, None),
    ]
    assert_same_rows(assignments_df, expected)


def test_feature_hashing_preserves_clusters_except_for_collisions(
    spark, odd_dir, tmp_path
):
    corpus = load_corpus(odd_dir, "tfidf")
    assert_same_rows(
        text.text_kmeans_hashed(spark, odd_dir), corpus.report(corpus.cluster(5))
    )
    write_rows(tmp_path, "review_texts", [(1, None, "great"), (2, None, "poor")])
    assert [524014] in [
        row.slots for row in text.doc_hashed_tf(spark, str(tmp_path)).collect()
    ]
    collision_df = text.run_text_kmeans(
        spark,
        f"{tmp_path}/review_texts.parquet",
        "tf",
        1,
        1,
        f"{tmp_path}/a",
        "parquet",
        1,
    )
    assert_same_rows(collision_df, [(0, 2, 0.0, ["great", "poor"], 0.0)])


def test_new_review_assignments_match_brute_force(spark, tmp_path, either_route):
    reviews = {
        1: ["tea", "tea", "pot", "the"],
        2: ["car", "tea pot", "new", "new"],
        3: ["the"],
        4: ["long"] * 150,
    }
    rows = [(review_id, word) for review_id, words in reviews.items() for word in words]
    write_rows(tmp_path, "review_words", [*rows, (None, "tea"), (5, ""), (1, None)])
    corpus = load_corpus(write_edge_case_texts(tmp_path), "tfidf")
    centroids = [
        dict(zip(corpus.terms, weights, strict=True))
        for weights in corpus.cluster(5).centroids
    ]
    doc_freq = Counter(term for tokens in corpus.documents for term in set(tokens))
    expected = []
    for review_id, words in reviews.items():
        vector = {
            term: words.count(term)
            * np.log((len(corpus.ids) + 1) / (doc_freq[term] + 1))
            for term in words
        }
        terms = {*words, *corpus.terms}
        distances = [
            sum((vector.get(term, 0) - centroid.get(term, 0)) ** 2 for term in terms)
            for centroid in centroids
        ]
        oov_count = sum(word not in doc_freq for word in words)
        expected.append(
            (
                review_id,
                len(words),
                oov_count,
                int(np.argmin(distances)),
                min(distances),
            )
        )
    assert_same_rows(text.text_tfidf_assign_new(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(("feature", "slots"), [("tf", None), ("unit", 8)])
def test_text_and_word_row_inputs_produce_same_assignments(
    spark, odd_dir, tmp_path, feature, slots
):
    texts_path = f"{odd_dir}/review_texts.parquet"
    model_path = f"{tmp_path}/model"
    word_rows = select(
        odd_dir, "SELECT review_id, unnest(split(text, ' ')) FROM review_texts"
    )
    write_rows(tmp_path, "review_words", word_rows)
    text.run_text_kmeans(
        spark,
        texts_path,
        feature,
        3,
        2,
        f"{tmp_path}/report",
        "parquet",
        slots,
        model_path,
    )
    text_assignments_df = text.run_text_assignment(
        spark, texts_path, model_path, f"{tmp_path}/a", "parquet"
    ).dropna()
    word_assignments_df = text.run_word_assignment(
        spark, f"{tmp_path}/review_words.parquet", model_path, f"{tmp_path}/b"
    )
    assert_same_rows(
        word_assignments_df.select(text_assignments_df.columns), text_assignments_df
    )
