"""Naive reference implementations in Python and dense NumPy for results SQL cannot express."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from leadloom.queries.shared_sql import MASTER
from tests.helpers import run_sql

LEAD_TOKENS = {"17532010", "17531770", "17531650"}
EXCLUDED_TOKENS = LEAD_TOKENS | {"17553490", "17535490", "18230530", "17535370"}
PENALTY = 0.005


class Point(NamedTuple):
    user_tag: str
    metro_id: str
    label: int
    features: list[int]
    weight: float


def parse_tag(targeting: str | None) -> str:
    for pair in (targeting or "").split(";"):
        if "jy=" in pair:
            return pair.split("=")[1]
    return ""


def parse_tokens(segments: str | None) -> list[str]:
    text = segments or ""
    return text.split("," if "," in text else "|")


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def columns(folder: str) -> dict[str, int]:
    rows = run_sql(folder, f"WITH {MASTER} SELECT token, column_no FROM listed")
    return {row["token"]: row["column_no"] for row in rows}


def width(folder: str) -> int:
    return max(columns(folder).values(), default=0)


def points(folder: str, rows: Iterable[dict] | None = None) -> list[Point]:
    """Build class-weighted points from the given log rows, or from all impressions by default."""
    segments = defaultdict(set)
    for row in table(folder, "impressions") if rows is None else rows:
        profile = parse_tag(row["custom_targeting"]), row["metro_id"] or ""
        segments[profile].update(parse_tokens(row["audience_segment_ids"]))
    n_leads = sum(bool(tokens & LEAD_TOKENS) for tokens in segments.values())
    class_weights = (0.5, 0.5 * (len(segments) // n_leads)) if n_leads else (1.0, 1.0)
    vocabulary = columns(folder)
    result = []
    for profile, tokens in segments.items():
        label = int(bool(tokens & LEAD_TOKENS))
        features = sorted(
            {
                vocabulary[token] - 1
                for token in tokens - EXCLUDED_TOKENS
                if token in vocabulary
            }
        )
        result.append(Point(*profile, label, features, class_weights[label]))
    return result


def filter_points_for_model(all_points: Sequence[Point], model_id: str) -> list[Point]:
    return [point for point in all_points if model_id in ("0", point.metro_id)]


def load_listed_metros(folder: str) -> set[str]:
    names = [row["metro_name"] for row in table(folder, "major_metros")]
    rows = table(folder, "impressions")
    id_name_pairs = {(row["metro_id"] or "", row["metro"] or "") for row in rows}
    return {
        metro_id
        for metro_id, metro in id_name_pairs
        if metro_id.isdigit()
        and metro_id[0] != "0"
        and any(name in metro for name in names)
    }


def load_saved_weights(folder: str) -> dict[str, np.ndarray]:
    size = width(folder)
    return {
        row["model_id"]: np.array(
            [weight or 0.0 for weight in row["weights"] + [0] * size][:size]
        )
        for row in table(folder, "saved_models")
    }


def used(weights: np.ndarray) -> list[tuple[int, float]]:
    return [
        (index + 1, w) for index, w in enumerate(weights.tolist()) if abs(w) >= 1e-9
    ]


def auc(labels: Sequence[int], margins: Sequence[float]) -> float | None:
    labels = np.array(labels)
    margins = np.round(margins, 9)
    differences = margins[labels == 1, None] - margins[None, labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


class DenseProblem:
    """An L1-regularized logistic regression problem with a dense feature matrix."""

    def __init__(self, examples: Sequence[Point], n_columns: int) -> None:
        self.matrix = np.zeros((len(examples), n_columns))
        for row, point in zip(self.matrix, examples):
            row[point.features] = 1
        self.labels = np.array([point.label for point in examples])
        self.shares = np.array([point.weight for point in examples], float)
        self.shares /= self.shares.sum()

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        residuals = 1 / (1 + np.exp(-(self.matrix @ weights))) - self.labels
        return (self.shares * residuals) @ self.matrix

    def loss(self, weights: Sequence[float]) -> float:
        margins = self.matrix @ weights
        return float(
            self.shares @ (np.log(1 + np.exp(margins)) - self.labels * margins)
        )

    def objective(self, weights: Sequence[float]) -> float:
        return self.loss(weights) + PENALTY * float(np.abs(weights).sum())

    def path(
        self, penalty: float = PENALTY, start: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return the initial weights and the weights after each step."""
        path = [np.zeros(self.matrix.shape[1]) if start is None else start]
        for step in range(1, 101):
            updated = path[-1] - self.gradient(path[-1]) / step**0.5
            path.append(
                np.sign(updated) * np.maximum(np.abs(updated) - penalty / step**0.5, 0)
            )
            change_norm = np.linalg.norm(path[-1] - path[-2])
            weight_norm = np.linalg.norm(path[-1])
            if step > 1 and change_norm < 0.001 * max(weight_norm, 1):
                break
        return path

    def fit(self, **options) -> tuple[np.ndarray, int]:
        """Return the final weights and the number of steps."""
        path = self.path(**options)
        return path[-1], len(path) - 1


def national(folder: str) -> DenseProblem:
    return DenseProblem(points(folder), width(folder))
