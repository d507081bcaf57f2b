"""Tree jobs on the small tables: laws of their results and errors against simple forecasts."""

from __future__ import annotations

import os
import shutil

import pytest
from panelcast.plans import forecasting


def test_capped_tree_beats_the_mean(spark, sf001):
    rows = {(r.model, r.split): r for r in forecasting.decision_tree(spark, sf001, most_leaves=20).collect()}
    assert len(rows) == 4 and rows["decision_tree", "train"].r2 > 0.5
    for split in ("train", "test"):
        assert rows["decision_tree", split].rmse < rows["training_mean", split].rmse
        assert rows["decision_tree", split].n == rows["training_mean", split].n > 0
    assert abs(rows["training_mean", "train"].r2) < 1e-9
