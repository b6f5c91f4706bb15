"""Validation jobs on the small study: other classes, later deliveries, folds, doubtful labels."""

from __future__ import annotations

import numpy as np
import pytest

from widelab.operators import evaluation, models

#: Quick enough to fit many times.
FEW = {name: models.CLASSIFIERS[name] for name in ("majority", "logreg_l2")}


def test_averages(spark):
    rows = [("m", label, predicted) for label, predicted in ["aa", "aa", "ab", "bb", "ca"]]
    preds = spark.createDataFrame(rows, "model string, label string, predicted string")
    found = {a: tuple(evaluation.averaged_metrics(preds, a).first())[1:] for a in ("macro", "weighted", "micro")}
    precision, recall, f1 = np.array([2 / 3, 1 / 2, 0]), np.array([2 / 3, 1, 0]), np.array([2 / 3, 2 / 3, 0])
    assert found["macro"] == pytest.approx((5, precision.mean(), recall.mean(), f1.mean()))
    assert found["weighted"] == pytest.approx((5, *(np.dot(x, [3, 1, 1]) / 5 for x in (precision, recall, f1))))
    assert found["micro"] == pytest.approx((5, 0.6, 0.6, 0.6))
    with pytest.raises(ValueError):
        evaluation.averaged_metrics(preds, "none")
