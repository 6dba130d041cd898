"""Test quality rules against a brute-force reference, and robust estimates against known distributions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.brute_force import base_statistics
from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tests.support import create_df, to_pandas
from tickloom.llm import quality, robust


def test_base_statistics_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a",
        "a",
        "a ",
        "b ",
        "#é😀|",
        " ",
        "\n",
        "\n",
        "\t\r",
        " ",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " \n\x0b",
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 50_000)} {generate_text(1, 30)}",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    stats_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality.text_statistics("text").alias("counts")
    )
    assert [
        tuple(row["counts"].values())[:5] for row in collect_sorted_by_id(stats_df)
    ] == [base_statistics(text)[:5] for text in texts]


def test_scores_quality_per_language_and_source(spark, written_plans):
    def generate_code_text(seed):
        return generate_text(seed, 80).replace(" ", " <> ")

    inliers = [(generate_text(n, 60 + n), "xx", "news") for n in range(150)] + [
        (generate_code_text(n), "xx", None) for n in range(50)
    ]
    inliers += [
        (generate_text(200, 90), "xx", "tiny"),
        (generate_text(201, 90), None, None),
    ]
    outliers = [
        (generate_code_text(300), "xx", "news"),
        (generate_text(301, 160), "xx", None),
        (generate_text(302, 99, ["x" * 9, "y"]), None, None),
    ]
    base_failures = [
        (None, "xx", "news"),
        ("", None, None),
        (generate_text(1, 19), "xx", "news"),
        ("again " * 30, "xx", "news"),
    ]
    rows = [(n, *row) for n, row in enumerate(inliers + outliers + base_failures)] + [
        (None, *inliers[0])
    ] * 2
    actual = collect_sorted_by_id(
        quality.score_quality(documents(spark, rows, "lang string, source string"))
    )
    expected = (
        [(False, True)] * len(inliers)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(base_failures)
    )
    assert [(row["base_failed"], row["kept"]) for row in actual] == [
        *expected,
        (False, True),
        (False, True),
    ]
    assert all((row["distance"] is None) == row["base_failed"] for row in actual)
    assert written_plans and not any(
        node in plan
        for plan in written_plans
        for node in ("Python", "InArrow", "Pandas")
    )


def test_detects_outliers_at_20_percent_contamination(spark, monkeypatch):
    monkeypatch.setattr(robust, "BROADCAST_BYTES", 0)
    rng = np.random.default_rng(3)
    covariance = np.array([[900.0, 810.0], [810.0, 900.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4000)
    points = np.vstack([inliers, rng.normal([50, -50], 3, (1000, 2))])
    rows = [(1, n, x, y) for n, (x, y) in enumerate(points)] + [
        (2, 5000 + n, 7.0, 7.0) for n in range(9)
    ]
    rows += [(2, 5009, 10.0, 11.0), (3, 5010, 1.0, 2.0)]
    features_df = create_df(spark, "scope long, row long, a double, b double", rows)
    distances_df = robust.with_squared_distances(
        features_df, robust.fit_estimates(features_df, ["a", "b"]), ["a", "b"]
    )
    distances = to_pandas(distances_df).sort_values("row").distance.to_numpy()

    def squared_mahalanobis(centre, scatter):
        return np.einsum(
            "ij,jk,ik->i", points - centre, np.linalg.inv(scatter), points - centre
        )

    cutoff = robust.chi_square_quantile(0.999, 2)
    assert (
        squared_mahalanobis(points.mean(axis=0), np.cov(points.T))[4000:].max()
        < cutoff
        < distances[4000:5000].min()
    )
    np.testing.assert_allclose(
        np.sqrt(distances[:5000]),
        np.sqrt(squared_mahalanobis(0, covariance)),
        rtol=0.07,
        atol=0.07,
    )
    np.testing.assert_allclose(distances[5000:], [0] * 9 + [25, 0], atol=1e-6)


def test_chi_square_quantiles_approximate_reference_values():
    assert robust.chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)
    assert robust.chi_square_quantile(0.999, 6) == pytest.approx(22.458, rel=0.01)
