"""Fitted rates against a plain gradient descent with small steps, on made-up posteriors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelhouse.llm import jobs, mixing


def brute_force(posteriors, tokens, targets, max_rate):
    """Domain tokens of the best rates, found by many small steps."""
    rates, size = np.ones(len(tokens)), tokens.sum()
    for _ in range(60_000):
        off = posteriors.T @ (tokens * rates) - targets
        rates = np.clip(rates - posteriors @ off / size, 0, max_rate)
    return posteriors.T @ (tokens * rates)


@pytest.mark.parametrize("max_rate", [None, 1.0])
@pytest.mark.parametrize("weights", [[0.97, 0.02, 0.01], [0.3, 0.3, 0.4]])
def test_rates_come_as_near_to_the_targets_as_they_can(spark, weights, max_rate):
    draw = np.random.default_rng(4)
    posteriors = draw.dirichlet([0.6, 0.15, 0.1], 150)
    tokens = draw.integers(1, 2000, 150).astype(float)
    rows = [(i, int(t), p.tolist()) for i, (t, p) in enumerate(zip(tokens, posteriors))]
    members = spark.createDataFrame(rows, "doc_id bigint, tokens bigint, posteriors array<double>")
    fitted = mixing.fit_rates(members, weights, max_rate=max_rate, ridge=1e-5)
    rates = np.array([r.rate for r in members.select("doc_id", fitted.rate.alias("rate")).orderBy("doc_id").collect()])
    reached = posteriors.T @ (tokens * rates)
    total = sum(fitted.targets)
    assert reached == pytest.approx(np.array(fitted.tokens), abs=1e-6 * total)
    assert rates.min() >= 0 and rates.max() <= (max_rate or np.inf)
    want = brute_force(posteriors, tokens, np.array(fitted.targets), max_rate or np.inf)
    off = [np.linalg.norm(x - fitted.targets) / total for x in (reached, want)]
    assert off[0] <= off[1] + 5e-4
    if max_rate is None:
        assert np.array(fitted.shares()) == pytest.approx(np.array(weights), abs=1e-3)


def test_no_tokens_and_empty_tables(spark, tmp_path):
    members = spark.createDataFrame([(1, 0, [0.5, 0.5])], "doc_id bigint, tokens bigint, posteriors array<double>")
    for rows in (members, members.limit(0)):
        assert [r.rate for r in rows.select(mixing.fit_rates(rows, [0.5, 0.5]).rate.alias("rate")).collect()] in ([1.0], [])
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = jobs.domain_mix(spark, str(tmp_path))
    assert got.isEmpty() and got.columns == ["doc_id", "tokens", "p_clean", "p_low_quality", "p_toxic", "rate", "copies"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_shares_meet_the_targets_on_whole_tables(spark, folder, request):
    mix = jobs.domain_mix(spark, request.getfixturevalue(folder))
    used = mix.agg(*(F.sum(F.expr(f"tokens * rate * p_{d}")).alias(d) for d in jobs.DOMAIN_WEIGHTS)).first().asDict()
    assert {d: t / sum(used.values()) for d, t in used.items()} == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=1e-3)
