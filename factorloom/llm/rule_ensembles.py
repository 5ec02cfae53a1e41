"""Sparse rule ensembles (RuleFit), after Friedman and Popescu, *Predictive Learning via Rule Ensembles* (2008).

Shallow boosted trees generate candidate rules: the path to any node is a conjunction of threshold conditions.
An L1-regularized (lasso) logistic regression then selects a small subset of them, which is compiled to SQL.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.4
_MIN_LEAF_ROWS = 3
_LASSO_STEPS = 200
_LASSO_SWEEPS = 25


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, struct_name: str) -> str:
        """Return SQL for the probability of label 1, given the name of the feature struct."""
        terms = [f"{self.intercept!r}D"]
        for rule, weight in self.weights.items():
            predicate = " AND ".join(
                f"{struct_name}.{name} {comparison} {value!r}D"
                for name, comparison, value in rule
            )
            terms.append(f"if({predicate}, {weight!r}D, 0D)")
        return f"1 / (1 + exp(-({' + '.join(terms)})))"

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = " and ".join(
                f"{name} {comparison} {value:.4g}" for name, comparison, value in rule
            )
            lines.append(f"{weight:+.2f} if {conditions}")
        return "\n".join(lines)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit an ensemble to weighted rows labeled 0 or 1. If either class is missing, predict the smoothed base rate."""
    if len(set(labels.tolist())) < 2:
        return RuleEnsemble(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), {}
        )
    # Deduplicate rules that match the same rows, keeping the shortest.
    unique_rules = {}
    for rule, mask in sorted(
        _iter_boosted_paths(features, labels, trees, depth),
        key=lambda path: len(path[0]),
    ):
        unique_rules.setdefault(np.packbits(mask).tobytes(), (rule, mask))
    design = np.array(
        [np.ones(len(labels), bool), *[mask for _, mask in unique_rules.values()]],
        np.float32,
    )
    intercept, *coefs = _fit_lasso(
        design, labels, weights / weights.sum(), penalty
    ).tolist()
    return RuleEnsemble(
        intercept,
        {rule: coef for (rule, _), coef in zip(unique_rules.values(), coefs) if coef},
    )


def _iter_boosted_paths(
    features: dict[str, np.ndarray], labels: np.ndarray, trees: int, depth: int
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Yield the path and row mask of every non-root node. Each tree subsamples rows and features for diversity."""
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    sample_fraction = min(0.75, (100 + 12 * np.sqrt(len(labels))) / len(labels))
    for _ in range(trees):
        residuals = labels - sigmoid(log_odds)
        in_sample = rng.random(len(labels)) < sample_fraction
        feature_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            rows = np.flatnonzero(mask & in_sample)
            split = (
                _find_best_split(features, feature_names, residuals, rows)
                if len(path) < depth
                else None
            )
            if split is None:
                log_odds[mask] += (
                    _LEARNING_RATE * residuals[rows].sum() / max(len(rows), 1)
                )
                continue
            name, threshold = split
            left_mask = features[name] <= threshold
            for comparison, branch_mask in (("<=", left_mask), (">", ~left_mask)):
                nodes.append(
                    (
                        (*path, Condition(name, comparison, threshold)),
                        mask & branch_mask,
                    )
                )
                yield nodes[-1]


def _find_best_split(
    features: dict[str, np.ndarray],
    feature_names: Sequence[str],
    residuals: np.ndarray,
    rows: np.ndarray,
) -> tuple[str, float] | None:
    """Return the feature and midpoint threshold that most reduce the rows' squared residuals, or None."""
    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return None
    centered = residuals[rows] - residuals[rows].mean()
    n_left = np.arange(_MIN_LEAF_ROWS, len(rows) - _MIN_LEAF_ROWS + 1)
    best_split, best_gain = None, 1e-9
    for name in feature_names:
        order = np.argsort(features[name][rows], kind="stable")
        values = features[name][rows[order]]
        gains = np.cumsum(centered[order])[n_left - 1] ** 2 / (
            n_left * (len(rows) - n_left)
        )
        gains[values[n_left - 1] == values[n_left]] = 0
        if gains.max() > best_gain:
            split_index = n_left[gains.argmax()]
            best_split = (
                name,
                float(values[split_index - 1] + values[split_index]) / 2,
            )
            best_gain = gains.max()
    return best_split


def _fit_lasso(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L1-penalized logistic coefficients, one per row of ``design``. The first is the unpenalized intercept.

    Each iteration adds the rule with the steepest gradient to the active set, then takes a damped Newton
    step on that set using coordinate descent.
    """
    coefs = np.zeros(len(design))
    penalties = np.append(0, np.full(len(design) - 1, penalty))
    for _ in range(_LASSO_STEPS):
        nonzero = np.flatnonzero(coefs)
        predicted = sigmoid(coefs[nonzero] @ design[nonzero])
        gradient = design @ (weights * (predicted - labels)).astype(np.float32)
        kkt_violations = np.where(coefs == 0, np.abs(gradient) - penalties, 0)
        active = np.union1d(nonzero, [0, kkt_violations.argmax()])
        hessian = (design[active] * (weights * predicted * (1 - predicted))) @ design[
            active
        ].T

        new_coefs = coefs[active]
        active_gradient = gradient[active].astype(float)
        for j in list(range(len(active))) * _LASSO_SWEEPS:
            curvature = hessian[j, j] + 1e-9
            target = new_coefs[j] * curvature - active_gradient[j]
            thresholded = (
                np.sign(target) * max(abs(target) - penalties[active[j]], 0) / curvature
            )
            active_gradient += hessian[j] * (thresholded - new_coefs[j])
            new_coefs[j] = thresholded

        max_step = np.abs(new_coefs - coefs[active]).max()
        coefs[active] = (
            new_coefs
            if max_step <= 2
            else coefs[active] + (new_coefs - coefs[active]) * 2 / max_step
        )
        if max_step < 0.01 and kkt_violations.max() < 0.02 * penalty:
            break
    return coefs
