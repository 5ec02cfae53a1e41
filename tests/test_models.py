"""Model tests: evaluate on held-out rows and check the supporting calculations against pandas."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from factorloom.models.linear import fit_logistic
from factorloom.operators.frames import assign
from factorloom.plans.dataset_sql import WITH_FOLDS
from factorloom.schemas import FEATURES
from tests.builders import column, history, collect_sorted_tuples, write_tables
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def folds(small_market) -> pd.DataFrame:
    """Return the rows of every fold with their scaled features, computed by DuckDB."""
    return run_sql(
        f"{WITH_FOLDS} FROM folds JOIN scaled USING (code, date, label)", small_market
    ).to_pandas()


@pytest.fixture(scope="module")
def train(folds) -> pd.DataFrame:
    return folds.query("fold == 5 and role == 'train'")


@pytest.fixture(scope="module")
def held_out(folds) -> pd.DataFrame:
    return folds.query("fold == 5 and role == 'test'")


@pytest.fixture(scope="module")
def cyclic_market(tmp_path_factory) -> str:
    """Write synthetic bars with predictable sinusoidal closes, plus duplicates, missing values and a rejected code."""
    bars = []
    for phase in range(6):
        bars += history(
            f"60000{phase}", [20 + math.sin(day / 4 + phase) for day in range(400)]
        )
    bars[100]["volume"], bars[500]["turnover"], bars[398]["close"] = 0.0, math.nan, None
    dirty_bars = [
        *bars[:50],
        bars[900] | {"date": None},
        *(bar | {"code": "000009", "volume": -1.0} for bar in bars[:80]),
    ]
    return write_tables(
        tmp_path_factory.mktemp("cyclic-market"), daily_bars=bars + dirty_bars
    )


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    doubled_concordant_counts = np.searchsorted(
        negatives, positives, "left"
    ) + np.searchsorted(negatives, positives, "right")
    return doubled_concordant_counts.mean() / (2 * len(negatives))


def compute_loss_gradient(pdf: pd.DataFrame, weights) -> np.ndarray:
    x = np.column_stack([pdf[list(FEATURES)].clip(-5, 5), np.ones(len(pdf))])
    w = weights.toPandas().set_index("term").weight[[*FEATURES, "intercept"]].to_numpy()
    return x.T @ (1 / (1 + np.exp(-x @ w)) - pdf.label.to_numpy()) / len(pdf) + 0.01 * w


@pytest.mark.parametrize("count", [1, 300])
def test_logistic_baseline_converges_with_single_class_and_constant_feature(
    spark, train, count
):
    pdf = (
        train.query("label == 1")
        .sort_values(["code", "date"])
        .head(count)
        .assign(rsi=2.0)
    )
    assert (
        np.linalg.norm(
            compute_loss_gradient(pdf, fit_logistic(spark.createDataFrame(pdf)))
        )
        < 1e-5
    )
