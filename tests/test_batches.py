"""Tests for compressing the site sequences sent to training tasks."""

import numpy as np

from fieldseries.model.batches import compress_site, expand_site


def test_site_compression_is_lossless_and_compact_for_sparse_data():
    features = np.zeros((1200, 7))
    targets = np.zeros(1200)
    observed = np.arange(1200) // 100 == 5
    features[observed], targets[observed] = (
        np.random.default_rng(0).normal(size=(100, 7)),
        0.1,
    )
    features[500, 3] = np.nan
    compressed = compress_site(features, targets, observed)
    for actual, expected in zip(
        expand_site(compressed), (features, targets, observed), strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)
    assert len(compressed) < features.nbytes / 10
