"""Mixing rates beside those of plain numpy descent. The posteriors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselens.llm import mixing


def solved(tokens, posteriors, target):
    """Tokens per domain when descent with one small step for all documents has settled."""
    held = tokens[:, None] * posteriors
    present = held.sum(0)
    scaled, goal = held / np.sqrt(present), target / np.sqrt(present)
    rates = np.ones(len(tokens))
    steps = 1 / np.linalg.norm(scaled, 2) ** 2
    for _ in range(200_000):
        rates = np.maximum(0, rates - steps * scaled @ (rates @ scaled - goal))
    return rates @ held


@pytest.mark.parametrize("sharpness", [3.0, 8.0])
def test_domains_hold_what_settled_descent_reaches(spark, sharpness):
    r = np.random.default_rng(7)
    tokens = r.integers(5, 3000, 400)
    kinds = r.choice(3, 400, p=[0.8, 0.12, 0.08])
    odds = np.exp(r.normal(size=(400, 3)) + sharpness * np.eye(3)[kinds])
    posteriors = odds / odds.sum(1, keepdims=True)
    members = spark.createDataFrame([(int(t), *map(float, p)) for t, p in zip(tokens, posteriors)],
                                    "n_tokens long, p_good double, p_poor double, p_toxic double")
    weights = {"good": 0.9, "poor": 0.06, "toxic": 0.04}
    rate = mixing.fit_rates(members, weights, repeats=None)
    found = members.select("*", rate.alias("rate")).agg(
        F.min("rate"), *(F.sum(F.col("rate") * F.col("n_tokens") * F.col(f"p_{d}")) for d in mixing.DOMAINS)).first()
    total = (tokens * posteriors[:, 0]).sum() / weights["good"]
    best = solved(tokens, posteriors, total * np.array([weights[d] for d in mixing.DOMAINS]))
    assert found[0] >= 0
    assert list(found)[1:] == pytest.approx(list(best), abs=0.01 * total)
