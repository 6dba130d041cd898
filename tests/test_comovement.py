"""Test peer search, clustering and PCA factors against dense linear algebra on the full return panel."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import load_current_pandas_df, day, create_df, to_pandas
from tickloom.datasets import INDEX_MEMBERSHIP, STOCK_DAYS
from tickloom.equities import comovement, queries
from tickloom.operators import clustering, neighbours
from tickloom.operators.least_variance import solve_min_variance_weights
from tickloom.operators.vectors import truncated_svd

VECTORS_SCHEMA = "id bigint, vector array<double>"


@pytest.fixture(scope="module", params=["small_feeds", "rough_feeds", "large_feeds"])
def feeds(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def panel(feeds) -> pd.DataFrame:
    returns = load_current_pandas_df(feeds, STOCK_DAYS).pivot(
        index="permno", columns="date", values="ret"
    )
    returns = returns[returns.count(axis=1) >= 60].dropna(axis=1, how="all")
    return returns.sub(returns.mean(axis=1), axis=0).fillna(0)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_cost(points, k, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), k, replace=False)
    ]
    labels = None
    while not np.array_equal(
        labels, new_labels := squared_distances(points, centroids).argmin(axis=1)
    ):
        labels = new_labels
        centroids = pd.DataFrame(points).groupby(new_labels).mean().to_numpy()
    return squared_distances(points, centroids).min(axis=1).sum()


def assert_neighbour_recall(
    result: pd.DataFrame, vectors: pd.DataFrame, tolerance: float
) -> None:
    similarity = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(similarity, -np.inf)
    k = min(5, len(vectors) - 1)
    query_idx, neighbour_idx = (
        vectors.index.get_indexer(result.iloc[:, column]) for column in (0, 1)
    )
    assert (np.bincount(query_idx, minlength=len(vectors)) == k).all()
    assert len(set(zip(query_idx, neighbour_idx))) == len(result)
    np.testing.assert_allclose(
        result.iloc[:, 2], similarity[query_idx, neighbour_idx], atol=1e-12
    )
    assert (
        similarity[query_idx, neighbour_idx]
        >= np.sort(similarity)[query_idx, -k] - tolerance
    ).mean() >= 0.9


def test_approx_correlated_peers_have_high_recall(spark, feeds, panel):
    assert_neighbour_recall(
        to_pandas(queries.approx_correlated_peers(spark, feeds)),
        normalize_rows(panel),
        0.01,
    )


def test_neighbour_search_handles_skewed_cells_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BYTES_PER_TASK", 2**20)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(8, 24))[rng.integers(8, size=1500)] + 0.5 * rng.normal(
        size=(1500, 24)
    )
    points[:500] = points[0]
    vectors = pd.DataFrame(normalize_rows(points))
    result_df = neighbours.find_nearest_neighbours(
        create_df(spark, VECTORS_SCHEMA, list(enumerate(normalize_rows(points)))), 5
    )
    assert_neighbour_recall(to_pandas(result_df), vectors, 1e-9)


def test_neighbour_search_comparisons_scale_subquadratically(spark, monkeypatch):
    comparison_counts = {}
    original_compare = neighbours._compare

    def compare_spy(assignments_df, *args):
        (pair_count,) = (
            assignments_df.groupBy("meeting")
            .count()
            .selectExpr("sum(count * (count - 1) / 2)")
            .first()
        )
        comparison_counts[size] = comparison_counts.get(size, 0) + pair_count
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(neighbours, "_compare", compare_spy)
    for size in (600, 2400):
        points = normalize_rows(np.random.default_rng(size).normal(size=(size, 8)))
        result_df = neighbours.find_nearest_neighbours(
            create_df(spark, VECTORS_SCHEMA, list(enumerate(points))), 5, list_length=12
        )
        assert_neighbour_recall(to_pandas(result_df), pd.DataFrame(points), 1e-9)
    assert comparison_counts[2400] < 6 * comparison_counts[600]


def test_vector_replication_is_bounded_regardless_of_comparison_group_count(
    spark, monkeypatch
):
    replication_factors = []
    original_replicate = neighbours._guests

    def replicate_spy(*args):
        replicas_df = original_replicate(*args)
        replication_factors.append(replicas_df.count() / 1600)
        return replicas_df

    monkeypatch.setattr(neighbours, "_guests", replicate_spy)
    monkeypatch.setattr(neighbours, "_BYTES_PER_TASK", 2**17)
    rng = np.random.default_rng(12)
    points = normalize_rows(
        rng.normal(size=(32, 40))[np.arange(1600) % 32]
        + 0.3 * rng.normal(size=(1600, 40))
    )
    result_df = neighbours.find_nearest_neighbours(
        create_df(spark, VECTORS_SCHEMA, list(enumerate(points))), 5
    )
    assert_neighbour_recall(to_pandas(result_df), pd.DataFrame(points), 1e-9)
    assert max(replication_factors) <= 6


def test_clusters_are_converged_and_nearly_optimal(spark, feeds, panel):
    result = (
        to_pandas(queries.cluster_securities(spark, feeds))
        .set_index("permno")
        .sort_index()
    )
    points = normalize_rows(panel.to_numpy())
    k = min(6, len(panel))
    labels = result.cluster.to_numpy()
    assert list(result.index) == list(panel.index)
    assert set(labels) == set(range(k))
    sq_distances = squared_distances(
        points, pd.DataFrame(points).groupby(labels).mean().to_numpy()
    )
    np.testing.assert_allclose(
        result.distance,
        np.sqrt(sq_distances[np.arange(len(points)), labels]),
        atol=1e-9,
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (result.distance**2).sum() <= 1.05 * min(
        converged_cost(points, k, seed) for seed in range(10)
    ) + 1e-12


def test_k_means_finds_singleton_clusters(spark):
    points = np.eye(4)[[0] * 300 + [1, 2, 3]]
    result = to_pandas(
        clustering.k_means(create_df(spark, VECTORS_SCHEMA, list(enumerate(points))), 4)
    )
    assert sorted(result.cluster.value_counts()) == [1, 1, 1, 300]
    assert result.distance.max() < 1e-9


def test_factors_are_the_leading_singular_vectors(spark, feeds, panel):
    result = to_pandas(queries.return_factors(spark, feeds))
    scores = result.pivot(index="date", columns="factor", values="score")
    eigenvalues = np.linalg.svd(panel.to_numpy(), compute_uv=False) ** 2
    assert list(scores.index) == list(panel.columns)
    np.testing.assert_allclose(scores.T @ scores, np.eye(min(3, len(panel))), atol=1e-9)
    np.testing.assert_allclose(
        ((panel.to_numpy() @ scores.to_numpy()) ** 2).sum(axis=0), eigenvalues[:3]
    )
    np.testing.assert_allclose(
        result.groupby("factor").explained.first(), eigenvalues[:3] / eigenvalues.sum()
    )


def test_truncated_svd_of_wide_noisy_matrix_converges_or_raises(spark, monkeypatch):
    matrix = np.random.default_rng(6).normal(size=(300, 2100))
    df = create_df(spark, VECTORS_SCHEMA, list(enumerate(matrix)))
    eigenvalues, components = truncated_svd(df, 2100, 3)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.svd(matrix, compute_uv=False)[:3] ** 2, rtol=1e-6
    )
    np.testing.assert_allclose(
        ((matrix @ components) ** 2).sum(axis=0), eigenvalues, rtol=1e-6
    )
    monkeypatch.setattr("tickloom.operators.vectors._MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="didn't settle"):
        truncated_svd(df, 2100, 3)


def assert_minimum_variance(weights, vectors):
    """Assert near-minimum variance, using coordinate descent on the full covariance matrix as the reference."""
    covariance = vectors @ vectors.T * (0.9 + 0.1 * np.eye(len(vectors)))
    ref_weights = np.zeros(len(vectors))
    for i in list(range(len(vectors))) * 300:
        ref_weights[i] = max(
            0, ref_weights[i] + (1 - covariance[i] @ ref_weights) / covariance[i, i]
        )
    assert weights.min() >= 0
    assert weights.sum() == pytest.approx(1)
    assert (
        weights @ covariance @ weights
        <= 1.002 * ref_weights @ covariance @ ref_weights / ref_weights.sum() ** 2
    )


def test_index_member_portfolio_has_minimum_variance(spark, large_feeds):
    result = (
        to_pandas(queries.minimum_variance_portfolio(spark, large_feeds))
        .set_index("permno")
        .sort_index()
    )
    membership = load_current_pandas_df(large_feeds, INDEX_MEMBERSHIP)
    returns = load_current_pandas_df(large_feeds, STOCK_DAYS).pivot(
        index="date", columns="permno", values="ret"
    )
    returns = returns.loc[
        :,
        (returns.count() >= 60)
        & returns.columns.isin(membership.permno[membership.ending.isna()]),
    ]
    assert result.days.to_dict() == returns.count().to_dict()
    np.testing.assert_allclose(result.volatility, returns.std() * np.sqrt(252))
    vectors = ((returns - returns.mean()) / np.sqrt(returns.count() - 1)).fillna(0)
    assert_minimum_variance(result.weight.to_numpy(), vectors.to_numpy().T)


def test_min_variance_converges_with_more_holdings_than_tracked_directions(
    spark, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.least_variance._CURVED_DIRECTIONS", 16)
    rng = np.random.default_rng(7)
    vectors = np.outer(rng.normal(1, 0.5, 200), rng.normal(size=300)) + 2 * rng.normal(
        size=(200, 300)
    )
    weights_df = solve_min_variance_weights(
        create_df(spark, VECTORS_SCHEMA, list(enumerate(vectors))).coalesce(2), 300, 0.9
    )
    assert_minimum_variance(
        to_pandas(weights_df).sort_values("id").weight.to_numpy(), vectors
    )


def test_handles_constant_short_and_identical_return_histories(spark):
    daily_returns = np.random.default_rng(8).normal(size=60) / 100
    histories = {
        1: daily_returns,
        2: daily_returns,
        3: [0.01] * 60,
        4: daily_returns[:59],
    }
    dates = [day("2022-01-01") + timedelta(offset) for offset in range(60)]
    rows = [
        (permno, date, ret)
        for permno, returns in histories.items()
        for date, ret in zip(dates, returns)
    ]
    daily_df = create_df(
        spark,
        "permno bigint, date date, ret double",
        [*rows, (1, day("2022-06-01"), np.inf)],
    )
    assert sorted(
        row[:2] for row in comovement.find_correlated_peers(daily_df).collect()
    ) == [(1, 2), (2, 1)]
    assert sorted(
        row[:2] for row in comovement.cluster_by_returns(daily_df).collect()
    ) == [(1, 0), (2, 0)]
    assert {
        (row.factor, round(row.explained, 9))
        for row in comovement.compute_pca_factors(daily_df).collect()
    } == {(1, 1.0)}
