"""A generative model of tainted text: otherwise clean prose containing a few undesirable words, such as insults.

It differs from the clean-text model only in a sparse set of marker words. See Eisenstein et al., "Sparse Additive
Generative Models of Text" (2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Minimum ratio of a marker's frequency in tainted text to its frequency in clean text.
MIN_MARKER_LIFT = 10

# Additive smoothing for marker counts, so a marker never seen in clean text still has a nonzero probability there.
UNSEEN_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class TaintModel:
    """Sorted hash buckets of the ``markers``, their ``log_lifts``, and the log lift of other words (``log_rest``)."""

    markers: np.ndarray
    log_lifts: np.ndarray
    log_rest: float

    def log_ratio(self, word_buckets: np.ndarray) -> float:
        """Return a text's log-likelihood ratio of tainted to clean, given the hash buckets of its words."""
        indices = np.searchsorted(self.markers, word_buckets) % len(self.markers)
        matches = indices[self.markers[indices] == word_buckets]
        return self.log_lifts[matches].sum() + self.log_rest * (
            len(word_buckets) - len(matches)
        )


def fit_taint_model(
    tainted_counts: np.ndarray, clean_counts: np.ndarray
) -> TaintModel | None:
    """Fit the model to tainted and clean document counts per word bucket. Return None if there are no markers.

    A word is a marker only if it passes a likelihood-ratio test, corrected for the number of distinct words observed.
    """
    tainted_total = tainted_counts.sum()
    clean_total = clean_counts.sum()
    if not tainted_total or not clean_total:
        return None
    candidates = np.flatnonzero(
        tainted_counts / tainted_total > MIN_MARKER_LIFT * clean_counts / clean_total
    )
    observed = np.array([tainted_counts[candidates], clean_counts[candidates]])
    expected = np.outer([tainted_total, clean_total], observed.sum(axis=0)) / (
        tainted_total + clean_total
    )
    log_likelihood_ratio = (
        observed * np.log(np.where(observed > 0, observed / expected, 1))
    ).sum(axis=0)
    markers = candidates[
        log_likelihood_ratio > math.log(np.count_nonzero(tainted_counts + clean_counts))
    ]
    if not len(markers):
        return None
    smoothing_mass = UNSEEN_PSEUDOCOUNT * (len(markers) + 1)
    p_tainted = (tainted_counts[markers] + UNSEEN_PSEUDOCOUNT) / (
        tainted_total + smoothing_mass
    )
    p_clean = (clean_counts[markers] + UNSEEN_PSEUDOCOUNT) / (
        clean_total + smoothing_mass
    )
    return TaintModel(
        markers,
        np.log(p_tainted / p_clean),
        math.log((1 - p_tainted.sum()) / (1 - p_clean.sum())),
    )
