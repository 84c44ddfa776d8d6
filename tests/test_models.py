"""Models checked by held-out accuracy and by planted outliers."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from daybook.plans import catalog, energy


def _auc(scores: np.ndarray, labels: np.ndarray) -> float:
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    # Average ranks over ties.
    for value in np.unique(scores):
        tied = scores == value
        ranks[tied] = ranks[tied].mean()
    pos = labels.sum()
    neg = len(labels) - pos
    return float((ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg))


def test_loss_classifier_ranks_losses(spark):
    base = tables_dir("sf0.01")
    out = catalog.order_loss_classifier(spark, base).toPandas()
    clean = catalog.sales_clean(spark, base)
    expected = clean.where(F.col("profit").isNotNull() & (F.year("order_date").isin(2016, 2017))).count()
    assert len(out) == expected and out.line_id.is_unique
    assert out.p_loss.between(0, 1).all()
    assert _auc(out.p_loss.to_numpy(), out.loss.to_numpy().astype(bool)) >= 0.75


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_anomaly_model_flags_planted_spikes(spark, name):
    base = tables_dir(name)
    current = catalog.energy_current(spark, base)
    flagged = catalog.energy_daily_anomaly_model(spark, base).select("site_id", "day")
    spikes = energy.spike_days(current, factor=10.0).select("site_id", "day")
    assert spikes.exceptAll(flagged).count() == 0
    total = current.where(F.col("consumption").isNotNull()).count()
    assert flagged.count() <= 0.01 * total


def test_site_clusters_cover_every_site(spark):
    base = tables_dir("sf0.1")
    current = catalog.energy_current(spark, base)
    out = catalog.site_profile_clusters(spark, base, k=4).toPandas()
    sites = current.where(F.col("consumption").isNotNull()).select("site_id").distinct().count()
    assert len(out) == sites and out.site_id.is_unique
    assert out.cluster.between(0, 3).all() and (out.distance >= 0).all()
    profiles = np.stack(out.profile.to_numpy())
    assert profiles.shape[1] == 12
    # Each site lies no farther from its own centre than from any other centre.
    centres = {c: profiles[out.cluster == c].mean(axis=0) for c in out.cluster.unique()}
    for row, profile in zip(out.itertuples(), profiles):
        own = np.linalg.norm(profile - centres[row.cluster])
        assert all(own <= np.linalg.norm(profile - c) + 1e-6 for c in centres.values())
