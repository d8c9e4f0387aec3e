"""Conversions between probabilities and log odds."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to stay finite for single-class or empty input."""
    positives = labels.sum()
    return float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
