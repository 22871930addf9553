"""Tests for scoring new data with saved tree models, independently of the training session and data."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from tests.helpers import write_table
from tonegauge.columns import GBT_SCORE_COL
from tonegauge.plans import learning


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return str(tmp_path_factory.mktemp("trees"))


def test_saved_gbt_predictions_correlate_with_new_export_ratings(spark, sample_dir):
    scored = learning.score_export_with_saved_models(spark, sample_dir).toPandas()
    assert scored.notna().all(axis=None)
    assert scored[GBT_SCORE_COL].corr(scored.survey_score) > 0.25
