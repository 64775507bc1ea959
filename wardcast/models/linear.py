"""Multi-horizon linear models: ridge regression and a variant with asymmetric loss.

A ridge fit needs only the cross products of features and targets. These are additive across
partitions, so one pass covers every horizon, every penalty and, when aggregated by period, every
training window.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.sql import array, balanced_sum, number
from wardcast.models.batches import add_up, map_matrices, matrix_column, sum_by_key
from wardcast.settings import UNDERPREDICTION_PENALTY
from wardcast.sources.files import VersionedDocument

# An asymmetric fit converges when predictions change by less than this fraction of the target's scale.
CONVERGENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``weights`` has shape ``(n_features, n_horizons)``."""

    features: list[str]
    intercepts: list[float]
    weights: list[list[float]]
    fill_values: dict[str, float] = field(default_factory=dict)

    @classmethod
    def repeating(
        cls, column: str, features: Sequence[str], n_targets: int
    ) -> "LinearModel":
        """Build a persistence model that predicts the feature ``column`` at every horizon."""
        weights = [[float(name == column)] * n_targets for name in features]
        return cls(list(features), [0.0] * n_targets, weights)

    @property
    def coefficients(self) -> np.ndarray:
        return np.array([self.intercepts, *self.weights])

    def formula(self, input_exprs: Sequence[str]) -> str:
        """Return SQL for the array of raw predictions, given a SQL expression for each feature.

        Intended for serving models with about a dozen terms. With dozens more, the generated code
        is too large for the JVM to compile, and ``predict`` is much faster.
        """
        imputed_exprs = imputed_feature_exprs(
            self.features, self.fill_values, input_exprs
        )
        return array(
            balanced_sum(
                [number(intercept)]
                + [
                    f"{number(row[index])} * {expr}"
                    for row, expr in zip(self.weights, imputed_exprs)
                ]
            )
            for index, intercept in enumerate(self.intercepts)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predictions`` array column with one unclamped value per horizon."""
        return predict_with_selected_model(df, [self], "0")

    def save(
        self, spark: SparkSession, path: str, notes: Mapping | None = None
    ) -> None:
        VersionedDocument(spark, path).write({"model": asdict(self), "notes": notes})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**VersionedDocument(spark, path).read()["model"])


def require_columns(df: DataFrame, features: Sequence[str]) -> None:
    if missing := sorted(set(features) - set(df.columns)):
        raise ValueError(f"The model's features {missing} are not among the columns")


def imputed_feature_exprs(
    features: Sequence[str],
    fill_values: Mapping[str, float],
    input_exprs: Sequence[str] | None = None,
) -> list[str]:
    """Return SQL that imputes each feature's nulls with its fill value, if it has one.

    ``input_exprs`` defaults to the feature columns.
    """
    return [
        (
            f"coalesce({expr}, {number(fill_values[name])})"
            if name in fill_values
            else expr
        )
        for name, expr in zip(features, input_exprs or features, strict=True)
    ]


def predict_linear(coefficients: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return ``(n_targets, n_rows)`` predictions for ``(n_features, n_rows)`` inputs."""
    return coefficients[:1].T + coefficients[1:].T @ inputs


def predict_with_selected_model(
    df: DataFrame, models: Sequence[LinearModel], index_expr: str
) -> DataFrame:
    """Add ``predictions`` using the model that ``index_expr`` selects for each row.

    All models must share the same features and fill values.
    """
    features = models[0].features
    fill_values = models[0].fill_values
    require_columns(df, features)
    coefficients = np.array([model.coefficients for model in models])

    def predict_batch(matrix: np.ndarray) -> np.ndarray:
        predictions = np.empty((coefficients.shape[2], matrix.shape[1]))
        for model_index in np.unique(matrix[0]):
            mask = matrix[0] == model_index
            predictions[:, mask] = predict_linear(
                coefficients[int(model_index)], matrix[1:, mask]
            )
        return predictions

    input_exprs = [index_expr, *imputed_feature_exprs(features, fill_values)]
    return df.withColumn("predictions", matrix_column(input_exprs, predict_batch))


def _build_design_matrix(matrix: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Subtract ``origin`` from the values and prepend a row of ones for the intercept."""
    return np.vstack([np.ones(matrix.shape[1]), matrix - origin[:, None]])


def _solve_ridge(gram: np.ndarray, n_features: int, alpha: float) -> np.ndarray:
    """Solve for intercepts and weights, one column per target. The intercept is not penalised."""
    n_coefs = n_features + 1
    system = gram[:n_coefs, :n_coefs] + np.diag([0.0] + [alpha] * n_features)
    if alpha > 0:
        return np.linalg.solve(system, gram[:n_coefs, n_coefs:])
    return np.linalg.lstsq(system, gram[:n_coefs, n_coefs:], rcond=None)[0]


@dataclass(frozen=True)
class CrossProducts:
    """Gram matrix of the intercept term, features and targets over a set of rows.

    Values are shifted by ``origin``, one of the input rows, to avoid losing floating-point
    precision when they have large offsets.
    """

    features: list[str]
    origin: np.ndarray
    sums: np.ndarray

    @classmethod
    def by_period(
        cls,
        df: DataFrame,
        features: Sequence[str],
        targets: Sequence[str],
        period_expr: str,
    ) -> dict[int, "CrossProducts"]:
        """Compute cross products grouped by ``period_expr``, an integer such as a week number."""
        columns = [*features, *targets]
        first_row = df.select(*columns).first()
        if first_row is None:
            return {}
        origin = np.array(first_row, dtype=float)

        def compute_products(matrices):
            for matrix in matrices:
                for key in np.unique(matrix[0]):
                    design = _build_design_matrix(matrix[1:, matrix[0] == key], origin)
                    yield int(key), design @ design.T

        partial_sums = map_matrices(
            df,
            [period_expr, *columns],
            lambda m: sum_by_key(compute_products(m)).items(),
        )
        return {
            key: cls(list(features), origin, sums)
            for key, sums in add_up(partial_sums).items()
        }

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], targets: Sequence[str]
    ) -> "CrossProducts | None":
        """Compute cross products over all rows, or return None if ``df`` is empty."""
        return cls.by_period(df, features, targets, "0").get(0)

    def __add__(self, other: "CrossProducts") -> "CrossProducts":
        return CrossProducts(self.features, self.origin, self.sums + other.sums)

    @property
    def n_rows(self) -> int:
        return int(self.sums[0, 0])

    def ridge(self, alpha: float = 1.0) -> LinearModel:
        """Fit a model that minimises squared error plus ``alpha`` times the squared weights."""
        return self.as_model(_solve_ridge(self.sums, len(self.features), alpha))

    def as_model(self, coefficients: np.ndarray) -> LinearModel:
        """Build a model from coefficients fitted on data shifted by ``origin``."""
        feature_origin, target_origin = np.split(self.origin, [len(self.features)])
        intercepts = coefficients[0] + target_origin - feature_origin @ coefficients[1:]
        return LinearModel(
            self.features, intercepts.tolist(), coefficients[1:].tolist()
        )


def _compute_cross_product_deltas(
    design_rdd: RDD, before: np.ndarray | None, after: np.ndarray
) -> dict[int, np.ndarray]:
    """Compute how a coefficient update changes the cross products of each target's underpredicted rows.

    Only rows that enter or leave that set are multiplied. Targets with no such rows are omitted.
    """

    def is_underpredicted(matrix: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        inputs, actuals = np.hsplit(matrix, [len(coefficients)])
        return inputs @ coefficients < actuals

    def compute_deltas(matrices):
        for matrix in matrices:
            is_under = is_underpredicted(matrix, after)
            changed = (
                is_under
                if before is None
                else is_under ^ is_underpredicted(matrix, before)
            )
            for target in np.flatnonzero(changed.any(axis=0)).tolist():
                rows = np.flatnonzero(changed[:, target])
                added = matrix[rows[is_under[rows, target]]]
                removed = matrix[rows[~is_under[rows, target]]]
                yield target, added.T @ added - removed.T @ removed

    return add_up(design_rdd.mapPartitions(compute_deltas))


def _minimise_asymmetric_loss(
    design_rdd: RDD,
    unweighted: CrossProducts,
    alpha: float,
    penalty: float,
    max_iterations: int,
) -> tuple[np.ndarray, list[dict]]:
    n_features = len(unweighted.features)
    best_coefs = _solve_ridge(unweighted.sums, n_features, alpha)
    n_coefs, n_targets = best_coefs.shape
    candidates = {target: best_coefs[:, target].copy() for target in range(n_targets)}
    best_loss = dict.fromkeys(candidates, np.inf)
    history = []
    prev_coefs = None
    underpredicted_sums = np.zeros((n_targets, *unweighted.sums.shape))

    for iteration in range(1, max_iterations + 1):
        coefs = (best_coefs if prev_coefs is None else prev_coefs).copy()
        coefs[:, list(candidates)] = np.column_stack(list(candidates.values()))
        for target, delta in _compute_cross_product_deltas(
            design_rdd, prev_coefs, coefs
        ).items():
            underpredicted_sums[target] += delta
        prev_coefs = coefs
        for target, candidate in list(candidates.items()):
            weighted = unweighted.sums + (penalty - 1) * underpredicted_sums[target]
            error_coefs = np.concatenate([candidate, -np.eye(n_targets)[target]])
            loss = float(
                error_coefs @ weighted @ error_coefs
                + alpha * candidate[1:] @ candidate[1:]
            )
            optimum = _solve_ridge(weighted, n_features, alpha)[:, target]
            step = optimum - candidate
            sum_squares = unweighted.sums[n_coefs + target, n_coefs + target]
            converged = bool(
                step @ unweighted.sums[:n_coefs, :n_coefs] @ step
                <= CONVERGENCE_TOLERANCE**2 * sum_squares
            )
            history.append(
                {
                    "target": target,
                    "iteration": iteration,
                    "loss": loss,
                    "converged": converged,
                }
            )
            if converged:
                best_coefs[:, target] = optimum
                del candidates[target]
            elif loss > best_loss[target] * (1 + CONVERGENCE_TOLERANCE):
                candidates[target] = (candidate + best_coefs[:, target]) / 2
            else:
                best_coefs[:, target], best_loss[target], candidates[target] = (
                    candidate,
                    loss,
                    optimum,
                )
        if not candidates:
            break
    return best_coefs, history


def fit_asymmetric(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    alpha: float = 1.0,
    penalty: float = UNDERPREDICTION_PENALTY,
    max_iterations: int = 100,
) -> tuple[LinearModel, list[dict]]:
    """Fit ridge with squared underpredictions weighted by ``penalty``; return the model and loss history.

    The loss is quadratic for a fixed set of underpredicted rows. Starting from the standard ridge
    solution, each pass finds those rows and solves that quadratic (Newton's method), halving any
    step that increases the loss. All targets share each pass, and the input is read only once.
    """
    first_row = df.select(*features, *targets).first()
    if first_row is None:
        raise ValueError("There are no rows to train on")
    origin = np.array(first_row, dtype=float)

    def to_design_rows(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        return (_build_design_matrix(matrix, origin).T.copy() for matrix in matrices)

    design_rdd = map_matrices(df, [*features, *targets], to_design_rows)
    design_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = add_up(design_rdd.map(lambda matrix: (0, matrix.T @ matrix)))[0]
        unweighted = CrossProducts(list(features), origin, sums)
        coefs, history = _minimise_asymmetric_loss(
            design_rdd, unweighted, alpha, penalty, max_iterations
        )
    finally:
        design_rdd.unpersist()
    return unweighted.as_model(coefs), [
        {**entry, "target": targets[entry["target"]]} for entry in history
    ]
