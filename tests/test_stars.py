"""Tests for fitting the logit model of star-rating probabilities."""

import numpy as np
import pytest
from halfstar.models.stars import fit_logit_weights


def test_logit_fit_recovers_true_weights_from_large_sample():
    features = np.random.default_rng(1).normal(size=(50, 10, 4))
    true_weights = np.array([6.0, -3.0, 0.0, 0.5])
    exp_logits = np.exp(features @ true_weights)
    counts = 1e12 * exp_logits / exp_logits.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        fit_logit_weights(features, counts), true_weights, atol=1e-6
    )
