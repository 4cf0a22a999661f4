"""Tests for boosted trees, trial comparison jobs and model rollout."""

import numpy as np
import pytest

from tests.support import checkpoint, history
from wearline.plans.training import TrainingSettings


@pytest.mark.parametrize(
    "wrong",
    [{"model": "x"}, {"normalization": "z"}, {"model": "trees", "quantiles": (0.5,)}],
)
def test_rejects_invalid_training_settings(wrong):
    with pytest.raises(ValueError):
        TrainingSettings(**wrong)
