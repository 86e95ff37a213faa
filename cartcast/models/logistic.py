"""L2-regularised logistic regression on the nine features, as a baseline for the GBT model."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.features import feature_columns
from cartcast.models.encoding import assemble_features
from cartcast.models.tally import prepare_training_rows
from cartcast.operators.examples import with_features
from cartcast.schema import FEATURE_COLUMNS

L2_PENALTY = 0.005
TOLERANCE = 1e-11
MAX_ITERATIONS = 5_000

# After a Newton step with a predicted gain below this, the coefficients are accurate to nearly full precision.
NEGLIGIBLE_GAIN = 1e-16
MAX_NEWTON_STEPS = 20

# A fit that stalls on rounding error with a predicted gain above this has not converged.
ACCEPTABLE_GAIN = 1e-9


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. `coefficients` holds the intercept, then the weights of t1..t9."""

    coefficients: np.ndarray

    def terms(self) -> dict[str, float]:
        return dict(zip(["intercept", *FEATURE_COLUMNS], self.coefficients.tolist()))

    def score(self, counts: DataFrame) -> DataFrame:
        """Add `probability` to rows with columns type_1..type_4."""
        terms = self.terms()
        margin = (
            sum(value * terms[name] for name, value in feature_columns().items())
            + terms["intercept"]
        )
        return counts.withColumn("probability", 1 / (1 + F.exp(-margin)))


def fit_logistic(
    weighted_examples: DataFrame, penalty: float = L2_PENALTY
) -> LogisticModel:
    """Minimise the mean log loss plus `penalty` times the squared weights of the unscaled features.

    MLlib stops once the loss no longer changes. The features are collinear, so the loss plateaus while
    the coefficients are still off in the sixth digit. Newton steps on the gradient then refine them.
    """
    train_df = prepare_training_rows(weighted_examples)
    regression = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        weightCol="weight",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    mllib_model = regression.fit(assemble_features(with_features(train_df)))
    model = best_model = LogisticModel(
        np.r_[mllib_model.intercept, mllib_model.coefficients.toArray()]
    )
    best_gain = np.inf
    for _ in range(MAX_NEWTON_STEPS):
        step, gain = _newton_step(model, train_df, penalty)
        if not gain < best_gain:
            break
        best_model = model
        best_gain = gain
        model = LogisticModel(model.coefficients - step)
        if gain < NEGLIGIBLE_GAIN:
            return model
    if best_gain > ACCEPTABLE_GAIN:
        raise ArithmeticError(
            f"the linear model did not converge: a step still promises {best_gain:.1e}"
        )
    return best_model


def _newton_step(
    model: LogisticModel, train_df: DataFrame, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the Newton step and its predicted gain, computing the gradient and Hessian in one aggregation."""
    inputs = [F.lit(1.0), *map(F.col, FEATURE_COLUMNS)]
    weight = F.col("weight")
    probability = F.col("probability")
    gradient_expr = weight * F.col("input") * (probability - F.col("label"))
    hessian_factor = weight * F.col("input") * probability * (1 - probability)
    per_term = (
        with_features(model.score(train_df))
        .select("*", F.posexplode(F.array(*inputs)).alias("term", "input"))
        .groupBy("term")
        .agg(
            *[
                F.sum(expr) / F.sum(weight)
                for expr in (gradient_expr, *[hessian_factor * col for col in inputs])
            ]
        )
    )
    means = np.array(sorted(per_term.collect()))
    ridge = np.diag([0.0] + [2 * penalty] * len(FEATURE_COLUMNS))
    gradient = means[:, 1] + ridge @ model.coefficients
    hessian = means[:, 2:] + ridge
    scale = np.sqrt(np.diag(hessian))
    step = (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale, rcond=None)[
            0
        ]
        / scale
    )
    return step, abs(float(gradient @ step))
