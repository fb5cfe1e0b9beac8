import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from minespark.operators import cluster_quality
from minespark.operators.kmeans import Points, fit_kmeans
from minespark.operators.mixture import Mixture, fit_mixture
from minespark.plans import users, users_sql
from minespark.plans.ratings_sql import RATINGS
from minespark.sources.tables import read_table, create_small_dataframe
from tests.brute_force import (
    gaussian_log_density,
    optimal_sse_by_k,
    measure_convergence,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    select,
    write_rows,
    read_output_text,
)


@pytest.fixture(scope="module")
def counts(data_dir) -> np.ndarray:
    return np.array(
        select(
            data_dir,
            "SELECT review_count FROM user_profiles WHERE review_count IS NOT NULL",
        )
    )[:, 0]


@pytest.fixture(scope="module")
def user_file(spark, data_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("users") / "json")
    read_table(spark, data_dir, "user_profiles").withColumn(
        "ignored", lit([1, 2])
    ).write.json(path)
    return path


@pytest.fixture(scope="module")
def reports(spark, user_file, tmp_path_factory) -> dict[str, list]:
    """Run the three clustering jobs end to end and return each job's rows, sorted by cluster."""
    jobs = {
        "kmeans": users.run_user_kmeans,
        "gmm": users.run_user_mixture,
        "bisecting": users.run_user_bisecting,
    }
    output_dir = tmp_path_factory.mktemp("reports")
    return {
        name: sorted(job(spark, user_file, f"{output_dir}/{name}").collect())
        for name, job in jobs.items()
    }


def build_1d_points(spark, values) -> Points:
    return Points.of(
        create_small_dataframe(spark, [[float(value)] for value in values], "x double"),
        array("x"),
    )


def assert_cluster_stats(cluster, counts: np.ndarray) -> np.ndarray:
    """Check a cluster's statistics against the review counts in its range, and return those counts."""
    members = counts[(cluster.min_reviews <= counts) & (counts <= cluster.max_reviews)]
    assert (cluster.users, cluster.min_reviews, cluster.max_reviews) == (
        len(members),
        members.min(),
        members.max(),
    )
    assert cluster.sse == pytest.approx(((members - cluster.centre) ** 2).sum())
    return members


def assert_valid_mixture(components, vectors: np.ndarray) -> np.ndarray:
    """Validate (component, weight, mean, covariance, users, total, log-likelihood) rows.

    Return the weighted log density of each vector under each component.
    """
    weights, means = (np.array([row[field] for row in components]) for field in (1, 2))
    log_probs = np.array(
        [
            np.log(row.weight) + gaussian_log_density(vectors, row[2], row[3])
            for row in components
        ]
    )
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)
    assert sorted(means.tolist()) == means.tolist()
    assert np.ravel(weights @ means) == pytest.approx(vectors.mean(axis=0), rel=0.01)
    assert [row.users for row in components] == np.bincount(
        log_probs.argmax(axis=0), minlength=3
    ).tolist()
    log_likelihood = np.logaddexp.reduce(log_probs).mean()
    assert all(
        row[-2:] == (len(vectors), pytest.approx(log_likelihood)) for row in components
    )
    baseline_log_likelihood = gaussian_log_density(
        vectors, vectors.mean(axis=0), np.cov(vectors.T, bias=True)
    ).mean()
    assert log_likelihood >= baseline_log_likelihood + 1
    return log_probs


@pytest.mark.parametrize(("method", "k"), [("kmeans", 3), ("bisecting", 4)])
def test_clusters_are_disjoint_ranges_with_wssse_below_two_cluster_optimum(
    reports, counts, method, k
):
    clusters = reports[method]
    cluster_members = [assert_cluster_stats(cluster, counts) for cluster in clusters]
    assert [cluster.cluster for cluster in clusters] == list(range(k))
    assert np.array_equal(
        np.concatenate([np.sort(members) for members in cluster_members]),
        np.sort(counts),
    )
    wssse = sum(cluster.sse for cluster in clusters)
    assert all(
        cluster[-2:] == (pytest.approx(wssse), len(counts)) for cluster in clusters
    )
    assert (
        sum(members.var() * len(members) for members in cluster_members) >= 0.95 * wssse
    )
    assert wssse < optimal_sse_by_k(counts, 2)[2]


def test_kmeans_finds_well_separated_centres_and_caps_k_at_distinct_count(spark):
    assert fit_kmeans(build_1d_points(spark, [0, 1, 10, 11]), 2).vectors.tolist() == [
        [0.5],
        [10.5],
    ]
    assert fit_kmeans(build_1d_points(spark, [7, 7, 2]), 3).vectors.tolist() == [
        [2.0],
        [7.0],
    ]
    assert (
        len(
            fit_kmeans(
                build_1d_points(spark, [0, 1, 1e3, 1e6, 1e9, 1e12, 1e15]), 6
            ).vectors
        )
        == 6
    )


def test_elbow_wssse_is_within_twice_the_optimum(spark, data_dir, counts):
    optimal_sse = optimal_sse_by_k(counts, 8)
    rows = users.user_kmeans_elbow(spark, data_dir).collect()
    assert [row.k for row in rows] == list(optimal_sse) and rows[0].centres == [
        pytest.approx(counts.mean())
    ]
    for k, centres, wssse, total in rows:
        assert (centres, total) == (sorted(set(centres)), len(counts)) and len(
            centres
        ) == k
        assert wssse == pytest.approx(
            ((counts[:, None] - centres) ** 2).min(axis=1).sum()
        )
        assert wssse <= 2 * optimal_sse[k]


def test_bisecting_tree_splits_are_optimal(spark, data_dir, counts):
    nodes = {
        row.node: row for row in users.user_bisecting_tree(spark, data_dir).collect()
    }
    assert (len(nodes), nodes[1].users) == (15, len(counts))
    for node_id, node in nodes.items():
        members = assert_cluster_stats(node, counts)
        assert node.centre == pytest.approx(members.mean()) and node.is_leaf == (
            2 * node_id not in nodes
        )
        if not node.is_leaf:
            left = nodes[2 * node_id]
            right = nodes[2 * node_id + 1]
            assert (
                left.max_reviews < right.min_reviews
                and left.users + right.users == node.users
            )
            assert left.sse + right.sse == pytest.approx(
                optimal_sse_by_k(members, 2)[2], abs=1e-6
            )


def test_bisecting_tree_stops_when_no_cluster_can_be_split(spark, tmp_path):
    write_rows(
        tmp_path,
        "user_profiles",
        [(f"u{n}", value, 0, 1.0) for n, value in enumerate([4, 4, -2, None])],
    )
    expected = [
        (1, False, 3, -2, 4, 2.0, 24.0),
        (2, True, 1, -2, -2, -2.0, 0.0),
        (3, True, 2, 4, 4, 4.0, 0.0),
    ]
    assert_same_rows(users.user_bisecting_tree(spark, str(tmp_path)), expected)


def test_gmm_fits_and_scores_every_user(spark, data_dir, reports, counts):
    log_probs = assert_valid_mixture(reports["gmm"], counts[:, None])
    log_density = np.logaddexp.reduce(log_probs)
    scores = zip(
        log_probs.argmax(axis=0).tolist(),
        np.exp(log_probs.max(axis=0) - log_density),
        log_density,
        strict=True,
    )
    scores_by_count = dict(zip(counts.tolist(), scores, strict=True)) | {
        None: (None, None, None)
    }
    profiles = select(data_dir, "SELECT user_id, review_count FROM user_profiles")
    assert_same_rows(
        users.user_gmm_assign(spark, data_dir),
        [(*row, *scores_by_count[row[1]]) for row in profiles],
    )


def test_three_feature_gmm_has_positive_definite_covariances(spark, data_dir):
    components = sorted(users.user_gmm_three_features(spark, data_dir).collect())
    assert_valid_mixture(
        components,
        np.array([row[1] for row in select(data_dir, users_sql.FEATURE_VECTORS)]),
    )
    for covariance in (np.reshape(row.covariance, (3, 3)) for row in components):
        assert (
            np.array_equal(covariance, covariance.T)
            and np.linalg.eigvalsh(covariance).min() > 0
        )


def test_bic_selects_true_number_of_components(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.normal(100, 10, 3000), rng.normal(400, 30, 1000)]
    ).astype(int)
    write_rows(
        tmp_path,
        "user_profiles",
        [{"user_id": "u", "review_count": value} for value in values],
    )
    trials = users.user_gmm_selection(spark, str(tmp_path)).collect()
    assert [(trial.components, trial.is_best) for trial in trials] == [
        (k, k == 2) for k in range(1, 7)
    ]
    baseline_log_likelihood = gaussian_log_density(
        values[:, None], values.mean(), values.var()
    ).mean()
    assert trials[0][1:3] == pytest.approx(
        (baseline_log_likelihood, 2 * np.log(4000) - 8000 * baseline_log_likelihood)
    )


def test_gmm_selection_is_unchanged_by_higher_patience(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    (default_best,) = (
        users.user_gmm_selection(spark, large_data_dir).filter("is_best").collect()
    )
    (extended_best,) = (
        users.user_gmm_selection(spark, large_data_dir, patience=20)
        .filter("is_best")
        .collect()
    )
    assert default_best.components == extended_best.components


@pytest.mark.parametrize("job", [users.run_user_kmeans, users.run_user_bisecting])
def test_separates_clusters_that_differ_only_in_second_feature(spark, tmp_path, job):
    records = [
        {"review_count": n % 2, "useful": base + n}
        for base in (0, 100, 1000)
        for n in range(4)
    ]
    (tmp_path / "users.json").write_text(
        "\n".join([*map(json.dumps, records), '{"review_count":1}', '{"use'])
    )
    result_df = job(
        spark,
        f"{tmp_path}/users.json",
        f"{tmp_path}/out",
        k=3,
        cols=["review_count", "useful"],
    )
    assert_same_rows(
        result_df,
        [
            (n, [0.5, base + 1.5], 4, 6.0, 18.0, 12)
            for n, base in enumerate((0, 100, 1000))
        ],
    )
    assert {
        json.loads(line)["left_out"]
        for line in read_output_text(tmp_path / "out").splitlines()
    } == {2}


def test_every_user_is_assigned_to_one_component(spark, tmp_path):
    counts = {f"u{n}": n % 5 + 1000 * (n % 2) for n in range(40)} | {"uncounted": None}
    records = (
        json.dumps({"user_id": user, "review_count": count})
        for user, count in counts.items()
    )
    (tmp_path / "users.json").write_text("\n".join(records))
    users.run_user_mixture(spark, f"{tmp_path}/users.json", f"{tmp_path}/out", k=2)
    assignments_df = spark.read.parquet(f"{tmp_path}/out/assignments").select(
        "user_id", "component"
    )
    assert_same_rows(
        assignments_df,
        [(user, count and count // 1000) for user, count in counts.items()],
    )


def test_gmm_handles_skew_and_extreme_outlier(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [np.full(1000, 1), rng.poisson(30, 1500), rng.poisson(400, 499), [10**7]]
    )
    points = build_1d_points(spark, values)
    model = fit_mixture(points, 3)
    assert_valid_mixture(sorted(model.report(points).collect()), values[:, None])
    model.save(spark, f"{tmp_path}/model")
    loaded_model = Mixture.load(spark, f"{tmp_path}/model")
    assert all(
        np.array_equal(vars(loaded_model)[name], values)
        for name, values in vars(model).items()
    )


def test_gmm_log_likelihood_is_finite_for_constant_input(spark):
    points = build_1d_points(spark, [5, 5])
    components = fit_mixture(points, 3).report(points).collect()
    assert sum(row.users for row in components) == 2 and np.isfinite(
        components[0].log_likelihood
    )


def test_silhouette_matches_brute_force(spark):
    rows = [
        (0.0, 3, 0),
        (2.0, 1, 0),
        (5.0, 1, 2),
        (6.0, 2, 2),
        (1.0, 1, 2),
        (40.0, 1, 3),
    ]
    values, labels = (
        np.repeat([row[field] for row in rows], [row[1] for row in rows])
        for field in (0, 2)
    )
    scores = []
    for value, label in zip(values, labels, strict=True):
        distances = {
            cluster: (values[labels == cluster] - value) ** 2 for cluster in set(labels)
        }
        intra_dists = distances.pop(label)
        a = intra_dists.sum() / max(len(intra_dists) - 1, 1)
        b = min(dists.mean() for dists in distances.values())
        scores.append((b - a) / max(a, b) if len(intra_dists) > 1 else 0.0)
    df = create_small_dataframe(spark, rows, "value double, weight long, cluster int")
    assert cluster_quality.evaluate_clusters(df) == cluster_quality.ClusterMetrics(
        [4, 4, 1], 20.0, pytest.approx(np.mean(scores))
    )
    assert (
        cluster_quality.evaluate_clusters(df.filter("cluster = 0")).silhouette is None
    )


def test_clustering_comparison_matches_job_reports(spark, data_dir, reports, counts):
    metrics_by_method = {
        row.method: row
        for row in users.user_clustering_comparison(spark, data_dir).collect()
    }
    for method, clusters in reports.items():
        assert metrics_by_method[method][1:3] == (
            len(counts),
            [row.users for row in clusters if row.users],
        )
        assert 0 < metrics_by_method[method].silhouette < 1
    assert metrics_by_method["bisecting"].wssse == pytest.approx(
        reports["bisecting"][0].wssse
    )


def test_ratings_are_aggregated_by_activity_cluster(spark, data_dir, reports):
    def build_expected_row(cluster) -> tuple:
        sql = f"""WITH {RATINGS} SELECT count(DISTINCT user_id), count(*), avg(stars)
                  FROM ratings JOIN user_profiles USING (user_id)
                  WHERE review_count BETWEEN {cluster.min_reviews} AND {cluster.max_reviews}"""
        return (
            cluster.cluster,
            cluster.users,
            cluster.min_reviews,
            cluster.max_reviews,
            *select(data_dir, sql)[0],
        )

    assert_same_rows(
        users.user_segment_ratings(spark, data_dir),
        map(build_expected_row, reports["kmeans"]),
    )


def test_feature_vectors_match_sql(spark, data_dir):
    assert_matches_sql(
        users.user_feature_vectors(spark, data_dir), data_dir, users_sql.FEATURE_VECTORS
    )


def test_incomplete_users_are_dropped_and_counted_and_constant_feature_scales_to_zero(
    spark, tmp_path
):
    complete = [("a", 1, -1, 0.1), ("b", 1, -1, 0.1), ("c", 4, 5, 0.1)]
    incomplete = [
        ("d", None, 1, 1.0),
        ("e", 1, 1, float("nan")),
        ("f", 1, 1, float("-inf")),
    ]
    write_rows(tmp_path, "user_profiles", complete + incomplete)
    scaled_df = users.user_feature_vectors(
        spark, str(tmp_path), f"{tmp_path}/report"
    ).drop("features")
    low, high = -(0.5**0.5), 2**0.5
    assert_same_rows(
        scaled_df,
        [("a", [low, low, 0.0]), ("b", [low, low, 0.0]), ("c", [high, high, 0.0])],
    )
    assert json.loads(read_output_text(tmp_path / "report")) == {
        "users": 3,
        "left_out": 3,
    }


def test_segments_converge_and_are_ordered_by_activity(spark, data_dir):
    segment_by_user = dict(users.user_segments(spark, data_dir).collect())
    ids, features, scaled = zip(
        *select(data_dir, users_sql.FEATURE_VECTORS), strict=True
    )
    labels = np.array([segment_by_user.pop(user) for user in ids])
    assert set(segment_by_user.values()) <= {None}
    low_mean, mid_mean, high_mean = (
        np.array(features)[labels == segment, 0].mean() for segment in range(3)
    )
    assert low_mean < mid_mean < high_mean
    stable_fraction, sse_ratio = measure_convergence(scaled, labels)
    assert stable_fraction >= 0.95 and sse_ratio <= 0.6


def test_embedding_clusters_converge_and_match_report(spark, data_dir, tmp_path):
    cluster_by_id = dict(
        users.embedding_kmeans(spark, data_dir, f"{tmp_path}/report").collect()
    )
    valid_rows = select(
        data_dir, "SELECT vec_id, embedding FROM embeddings WHERE len(embedding) = 64"
    )
    ids, vectors = zip(*valid_rows, strict=True)
    labels = [cluster_by_id[vec_id] for vec_id in ids]
    sizes = np.bincount(labels).tolist()
    assert len(sizes) == 10 and sizes == sorted(sizes, reverse=True)
    assert measure_convergence(vectors, labels)[0] >= 0.9
    report = json.loads(read_output_text(tmp_path / "report"))
    centres = np.array([cluster["centre"] for cluster in report["clusters"]])
    assert report["wssse"] == pytest.approx(
        ((np.array(vectors) - centres[labels]) ** 2).sum()
    )


def test_invalid_embeddings_get_null_cluster(spark, tmp_path):
    valid_embeddings = [[0.0] * 64, [0.0] * 64, [1.0] * 64]
    invalid_embeddings = [
        None,
        [],
        [0.0] * 63,
        [0.0] * 63 + [None],
        [0.0] * 63 + [float("nan")],
    ]
    write_rows(tmp_path, "embeddings", enumerate(valid_embeddings + invalid_embeddings))
    assert_same_rows(
        users.embedding_kmeans(spark, str(tmp_path)), enumerate([0, 0, 1] + [None] * 5)
    )


def test_user_hierarchy_assigns_leaf_and_squared_distance_to_centroid(
    spark, data_dir, tmp_path
):
    read_table(spark, data_dir, "user_profiles").write.json(f"{tmp_path}/users")
    result_df = users.run_user_hierarchy(spark, f"{tmp_path}/users", f"{tmp_path}/a")
    assignments = {row.user_id: row for row in result_df.collect()}
    rows = users.user_feature_vectors(spark, data_dir).collect()
    vectors = np.array([row.scaled for row in rows])
    nodes = np.array([assignments[row.user_id].node for row in rows])
    assert (
        sum(row.node is not None for row in assignments.values())
        == len(rows)
        < len(assignments)
        and len(set(nodes)) == 4
    )
    centroids = {node: vectors[nodes == node].mean(axis=0) for node in set(nodes)}
    distances = ((vectors - [centroids[node] for node in nodes]) ** 2).sum(axis=1)
    assert np.allclose(
        [assignments[row.user_id].sq_distance for row in rows], distances
    )
    assert json.loads(read_output_text(tmp_path / "a/report"))[
        "wssse"
    ] == pytest.approx(distances.sum())
    assert distances.sum() <= (vectors**2).sum() / 2
    paths = np.array([f"{node:b}" for node in nodes])
    for parent in {path[:length] for path in paths for length in range(1, len(path))}:
        left, right = (
            vectors[np.char.startswith(paths, parent + side)] for side in "01"
        )
        assert left[:, 0].mean() < right[:, 0].mean()


def test_loosely_typed_lines_are_cast_clustered_and_counted_by_status(spark, tmp_path):
    cases = [
        (
            '{"user_id":"a","review_count":900}',
            "superseded",
            "a",
            900,
            None,
            None,
            None,
            None,
        ),
        (
            '{"user_id":"a","review_count":4.0,"useful":" -1.5e1 "}',
            "clustered",
            "a",
            4,
            -15,
            None,
            0,
            8,
        ),
        (
            '{"user_id":"a","review_count":"4f","useful":true,"average_stars":3.5}',
            "no_count",
            "a",
            None,
            None,
            3.5,
        ),
        (
            '{"user_id":"b","review_count":"12","useful":1e19}',
            "clustered",
            "b",
            12,
            None,
            None,
            0,
            8,
        ),
        (
            '{"user_id":"c","review_count":1e3,"useful":[1]}',
            "clustered",
            "c",
            1000,
            None,
            None,
            1,
            1000,
        ),
        (
            '{"user_id":"d","review_count":9223372036854775808}',
            "clustered",
            "d",
            2**63,
            None,
            None,
            2,
            2**63,
        ),
        (
            '{"user_id":"e","review_count":5,"review_count":{"n":1,"n":2},"useful":1e999}',
            "no_count",
            "e",
        ),
        ('{"user_id":7,"review_count":1}', "no_id"),
        ('{"user_id":"f","review_count":1', "malformed"),
    ]
    (tmp_path / "users").write_text("\n".join(line for line, *_ in cases))
    result_df = users.run_user_line_kmeans(
        spark, f"{tmp_path}/users", f"{tmp_path}/out"
    )
    assert_same_rows(
        result_df,
        [
            (n, *fields, *[None] * (7 - len(fields)))
            for n, (_, *fields) in enumerate(cases)
        ],
    )
    status_counts = {
        "clustered": 4,
        "malformed": 1,
        "no_count": 2,
        "no_id": 1,
        "superseded": 1,
    }
    assert json.loads(read_output_text(tmp_path / "out/report")) == {
        "lines": status_counts,
        "wssse": 32.0,
    }
