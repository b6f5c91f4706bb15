"""Probabilities of test statistics, and the choice of discoveries among many tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)
#: Where the density is left to itself, in standard deviations beyond the statistic.
_REACH = 12


def _angle_mass(start: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Integral of cos(u)^(freedom - 1) from ``start`` to a right angle."""
    half = np.minimum(math.pi / 2 - start, _REACH / np.sqrt(freedom)) / 2
    angles = start[:, None] + half[:, None] * (_NODES + 1)
    return half * (np.cos(angles) ** (freedom[:, None] - 1) @ _WEIGHTS)


def student_tail(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Two-sided p-values of Student's t; with t = sqrt(freedom) tan(u) its density is a power of cos(u)."""
    t, freedom = np.abs(np.asarray(t, dtype=float)), np.asarray(freedom, dtype=float)
    return _angle_mass(np.arctan(t / np.sqrt(freedom)), freedom) / _angle_mass(np.zeros_like(t), freedom)


def student_p(t: Column, freedom: Column) -> Column:
    """Two-sided p-value of Student's t; NULL without a statistic."""

    @F.pandas_udf("double")
    def tail(t: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series(student_tail(t.to_numpy(), freedom.to_numpy()))

    # The function also sees the rows without a statistic, which may have no degree of freedom.
    return F.when(t.isNotNull(), tail(t, F.greatest(freedom, F.lit(1)).cast("double")))


def chi_square_p(chi2: Column) -> Column:
    """P-value of a chi-square statistic with one degree of freedom; NULL without one."""

    @F.pandas_udf("double")
    def tail(chi2: pd.Series) -> pd.Series:
        return np.sqrt(chi2 / 2).map(math.erfc)

    return F.when(chi2.isNotNull(), tail(chi2))


def mark_discoveries(tests: DataFrame, family: str, p: str, rate: float = 0.05) -> DataFrame:
    """Add ``significant``: whether Benjamini and Hochberg's rule selects a test within its ``family``.

    Tests without a p-value don't count and get NULL.  A family is sorted in one
    task, so it should be bounded, as the features of a matrix are.
    """
    whole, so_far = Window.partitionBy(family), Window.partitionBy(family).orderBy(p)
    passes = F.col(p) <= rate * F.count(p).over(so_far) / F.count(p).over(whole)  # equal p-values share the last place
    marked = tests.withColumn("__passes", F.when(passes, F.col(p)))
    limit = F.coalesce(F.max("__passes").over(whole), F.lit(-1.0))
    return marked.withColumn("significant", F.col(p) <= limit).drop("__passes")
