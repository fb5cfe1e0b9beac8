"""Test streaming jobs with shuffled input in multiple batches, injecting failures before and after a commit."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from minespark import limits
from minespark.plans.ratings_sql import EVENTS, MERGED_RATINGS
from minespark.plans.text import text_kmeans_centroids
from minespark.sources import filesystem
from minespark.sources.store import TableStore
from minespark.sources.tables import read_table, stream_table
from minespark.streaming import (
    baskets,
    clusters,
    factors,
    predictions,
    ratings,
    results_sql,
    survey,
)
from tests.brute_force import Corpus, assert_best_fit, tokenise, index_factor_vectors
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at_hour,
    select,
    write_edge_case_ratings,
    write_edge_case_texts,
    write_rows,
)

STREAMS = [
    (survey.stream_salary_stats, "survey_responses", results_sql.SALARY_STATS),
    (baskets.stream_frequent_pairs, "review_words", results_sql.FREQUENT_PAIRS),
    (ratings.stream_latest_ratings, "rating_feed", results_sql.LATEST_RATINGS),
    (ratings.stream_business_means, "rating_feed", results_sql.REVISED_BUSINESS_MEANS),
    (ratings.stream_daily_ratings, "rating_feed", results_sql.DAILY_RATINGS),
    (
        predictions.stream_prediction_errors,
        "rating_feed",
        results_sql.DAILY_PREDICTION_ERRORS,
    ),
]
FEED_STREAMS = STREAMS[2:]


@pytest.fixture
def rough_ride(spark, tmp_path, monkeypatch):
    """Return a runner that streams a table in three batches, failing once after a commit and once before one."""
    original_publish = filesystem.publish_text

    def fail_before_commit(*_):
        raise InterruptedError("stopped on purpose")

    def fail_after_commit(*args):
        original_publish(*args)
        fail_before_commit()

    def run_with_failures(job, data_dir: str, table: str, **options):
        input_dir = tmp_path / "arrivals"
        output_dir = str(tmp_path / "store")
        if table == "rating_feed":
            add_file(
                input_dir,
                "ratings_train",
                pq.read_table(Path(data_dir, "ratings_train.parquet")),
            )
        source_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
        batches = np.array_split(
            np.random.default_rng(0).permutation(source_table.num_rows), 3
        )
        for row_indices, failure_hook in zip(
            batches, (None, fail_after_commit, fail_before_commit), strict=True
        ):
            add_file(input_dir, table, source_table.take(row_indices))
            monkeypatch.setattr(
                filesystem, "publish_text", failure_hook or original_publish
            )
            with (
                pytest.raises(StreamingQueryException, match="on purpose")
                if failure_hook
                else suppress()
            ):
                job(spark, str(input_dir), output_dir, **options)
        monkeypatch.setattr(filesystem, "publish_text", original_publish)
        return job(spark, str(input_dir), output_dir, **options)

    return run_with_failures


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_result_is_independent_of_row_order_batching_and_restarts(
    data_dir, rough_ride, job, table, sql
):
    assert_matches_sql(rough_ride(job, data_dir, table), data_dir, sql)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    FEED_STREAMS,
    ids=[job.__name__ for job, *_ in FEED_STREAMS],
)
def test_stream_matches_sql_on_edge_cases_in_single_batch(
    spark, tmp_path, job, table, sql
):
    assert_matches_sql(job(spark, write_edge_case_ratings(tmp_path)), tmp_path, sql)


def test_running_stream_processes_one_file_per_micro_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("minespark.sources.store.MAX_PARTS", 2)
    data_dir = write_edge_case_ratings(tmp_path / "data")
    store = TableStore(spark, tmp_path / "store")
    events = pq.read_table(Path(data_dir, "rating_feed.parquet"))
    for offset in range(0, events.num_rows, 25):
        add_file(tmp_path, "rating_feed", events.slice(offset, 25))
    feed_df = stream_table(spark, tmp_path, "rating_feed", files_per_batch=1)
    query = ratings.maintain_daily_ratings(feed_df, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.version == 5
    assert_matches_sql(store.read("days"), data_dir, results_sql.DAILY_RATINGS)


@pytest.mark.parametrize(
    ("job", "table"),
    [(job, table) for job, table, _ in STREAMS]
    + [
        (clusters.stream_user_kmeans, "user_profiles"),
        (clusters.stream_review_clusters, "review_texts"),
    ],
)
def test_empty_source_returns_empty_result_with_same_schema(
    spark, data_dir, tmp_path, job, table
):
    write_rows(tmp_path, "ratings_train", [])
    (tmp_path / f"{table}.parquet").mkdir()
    empty_df = job(spark, str(tmp_path))
    assert empty_df.isEmpty()
    add_file(
        tmp_path, table, pq.read_table(Path(data_dir, f"{table}.parquet")).slice(0, 20)
    )
    assert empty_df.dtypes == job(spark, str(tmp_path)).dtypes


def test_stream_uses_rocksdb_state_store(spark, tmp_path):
    ratings.stream_daily_ratings(
        spark, write_edge_case_ratings(tmp_path), f"{tmp_path}/store"
    )
    suffixes = {
        file.suffix for file in Path(tmp_path, "store/_progress/state").rglob("*")
    }
    assert ".zip" in suffixes and ".delta" not in suffixes


@pytest.mark.parametrize(
    "job",
    [
        baskets.stream_frequent_pairs,
        predictions.stream_prediction_errors,
        ratings.stream_business_means,
        factors.stream_als_refresh,
    ],
)
def test_small_batch_avoids_full_scans_of_stored_tables(
    spark, tmp_path, configure, monkeypatch, job
):
    def write_batch(start: int) -> None:
        write_rows(
            tmp_path, "review_words", [(7, f"w{n}") for n in range(start, start + 5)]
        )
        write_rows(
            tmp_path,
            "rating_feed",
            [
                (n, "u7", "b3", 4.0, timestamp_at_hour(n))
                for n in range(start, start + 5)
            ],
        )

    configure(limits.BUCKET_BYTES, 8000)
    write_rows(
        tmp_path, "review_words", [(n // 4, f"w{n % 17}") for n in range(60_000)]
    )
    write_rows(
        tmp_path,
        "ratings_train",
        [(n, f"u{n // 4}", f"b{n % 19_997}", 1.0 + n % 5) for n in range(60_000)],
    )
    write_batch(0)
    job(spark, str(tmp_path), f"{tmp_path}/store")
    write_batch(5)
    original_read = TableStore.read
    version = TableStore(spark, tmp_path / "store").version
    read_stats = []

    def read_with_stats(store: TableStore, *args, **kwargs):
        df = original_read(store, *args, **kwargs)
        if store.version == version:
            scanned_files = [
                urlparse(file).path for file in df.inputFiles() if "/store/" in file
            ]
            read_stats.append(
                (
                    sum(pq.read_metadata(file).num_rows for file in scanned_files),
                    df.count(),
                )
            )
        return df

    monkeypatch.setattr(TableStore, "read", read_with_stats)
    job(spark, str(tmp_path), f"{tmp_path}/store")
    assert read_stats and all(
        rows_scanned <= 10_000 and rows_returned <= 200
        for rows_scanned, rows_returned in read_stats
    )


def test_initially_infrequent_pair_gets_full_support_count(spark, tmp_path):
    first_batch = [
        (0, "late"),
        (0, "comer"),
        (1, "late"),
        *((n, "usual") for n in range(500)),
    ]
    for rows in (
        first_batch,
        [(1, "comer")],
        [(n, word) for n in range(2, 6) for word in ("late", "comer")],
        [(9, "late")],
    ):
        write_rows(tmp_path, "review_words", rows)
        pairs_df = baskets.stream_frequent_pairs(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
    assert_same_rows(
        pairs_df, [("comer", "late", 6), ("comer", "usual", 6), ("late", "usual", 7)]
    )


def test_stream_fails_when_store_is_ahead_of_checkpoint(spark, data_dir, tmp_path):
    TableStore(spark, tmp_path).commit(batch_id=3)
    with pytest.raises(StreamingQueryException, match="ahead of its stream"):
        survey.stream_salary_stats(spark, data_dir, str(tmp_path))


def test_invalid_events_are_quarantined_once(spark, tmp_path, rough_ride):
    data_dir = write_edge_case_ratings(tmp_path / "data")
    rough_ride(ratings.stream_latest_ratings, data_dir, "rating_feed")
    invalid_ids = select(
        data_dir,
        f"WITH {EVENTS} SELECT event_id FROM rating_feed ANTI JOIN counted USING (event_id)",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/store/quarantine").select("event_id"),
        invalid_ids,
    )


def test_each_event_is_predicted_once(spark, tmp_path, rough_ride):
    data_dir = write_edge_case_ratings(tmp_path / "data")
    rough_ride(predictions.stream_prediction_errors, data_dir, "rating_feed")
    stored_df = TableStore(spark, tmp_path / "store").read("predictions")
    assert_same_rows(
        stored_df.select("event_id"),
        select(data_dir, f"WITH {EVENTS} SELECT event_id FROM counted"),
    )


def test_each_review_is_assigned_once_to_nearest_saved_centroid(
    spark, tmp_path, rough_ride
):
    data_dir = write_edge_case_texts(tmp_path / "data")
    model_path = f"{tmp_path}/model"
    text_kmeans_centroids(spark, data_dir, model_path)
    corpus = Corpus(select(data_dir, "SELECT review_id, text FROM review_texts"))
    centroids = [
        dict(zip(corpus.terms, weights, strict=True))
        for weights in corpus.cluster(5).centroids
    ]
    write_rows(
        data_dir,
        "review_texts",
        [(-1, None, "unseen unseen"), (-2, None, "tea unseen")],
    )

    def find_nearest_centroid(tokens: tuple[str, ...]) -> tuple:
        terms = {*tokens, *corpus.terms}
        distances = [
            sum((tokens.count(term) - centroid.get(term, 0)) ** 2 for term in terms)
            for centroid in centroids
        ]
        return (
            (int(np.argmin(np.round(distances, 9))), min(distances))
            if tokens
            else (None, None)
        )

    reviews = select(data_dir, "SELECT review_id, text FROM review_texts")
    expected = [
        (review_id, *find_nearest_centroid(tokenise(text)))
        for review_id, text in reviews
    ]
    assert_same_rows(
        rough_ride(
            clusters.stream_review_clusters, data_dir, "review_texts", model=model_path
        ),
        expected,
    )


def assert_valid_centres(clusters_df, counts: np.ndarray) -> None:
    cluster_ids, centroids, sizes, totals = map(
        np.array, zip(*sorted(clusters_df.collect()), strict=True)
    )
    assert cluster_ids.tolist() == [0, 1, 2] and (np.diff(centroids) > 0).all()
    assert sizes.sum() == len(counts) and (totals == len(counts)).all()
    assert centroids @ sizes == pytest.approx(counts.sum())
    assert ((counts[:, None] - centroids) ** 2).min(axis=1).mean() <= counts.var() / 2


def test_online_kmeans_counts_each_user_once(data_dir, rough_ride):
    counts = np.array(
        select(
            data_dir,
            "SELECT review_count FROM user_profiles WHERE review_count IS NOT NULL",
        )
    )
    assert_valid_centres(
        rough_ride(clusters.stream_user_kmeans, data_dir, "user_profiles"), counts[:, 0]
    )


def test_online_kmeans_recovers_from_poor_initial_centroids(spark, tmp_path):
    for review_counts in ([None], [1, 2, 3], [100] * 50 + [1000] * 50):
        write_rows(
            tmp_path,
            "user_profiles",
            [{"user_id": "u", "review_count": count} for count in review_counts],
        )
        clusters_df = clusters.stream_user_kmeans(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
    assert_same_rows(
        clusters_df, [(0, 2.0, 3, 103), (1, 100.0, 50, 103), (2, 1000.0, 50, 103)]
    )


def test_als_refresh_updates_factors_with_one_version_per_batch(
    spark, data_dir, tmp_path, rough_ride
):
    rows = rough_ride(factors.stream_als_refresh, data_dir, "rating_feed").collect()
    counts_sql = """SELECT 'user', user_id, count(*) FROM merged GROUP BY ALL
                 UNION ALL SELECT 'business', business_id, count(*) FROM merged GROUP BY ALL"""
    assert_same_rows(
        [row[:3] for row in rows],
        select(data_dir, f"WITH {MERGED_RATINGS} {counts_sql}"),
    )
    assert {row.version for row in rows} == {1, 2, 3, 4}

    updated_business_factors = index_factor_vectors(
        row for row in rows if row.version > 1
    )["business"]
    merged_ratings = select(
        data_dir,
        f"WITH {MERGED_RATINGS} SELECT business_id, user_id, stars FROM merged",
    )
    assert_best_fit(
        updated_business_factors, index_factor_vectors(rows)["user"], merged_ratings
    )

    holdout_df = read_table(spark, data_dir, "ratings_test").filter(
        "stars BETWEEN 1 AND 5"
    )
    errors = []
    for version in (1, 4):
        model = factors.load_published_model(
            TableStore(spark, tmp_path / "store", version)
        )
        errors.append(
            [
                row.stars - row.prediction
                for row in model.predict(holdout_df).dropna().collect()
            ]
        )
    assert len(errors[1]) >= len(errors[0])
    assert np.mean(np.square(errors[1])) <= 1.1 * np.mean(np.square(errors[0]))
