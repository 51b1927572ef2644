"""A logistic model of the outcome, fitted and applied with Spark MLlib.

The model is a binomial generalised linear model with the logit link, fitted
by iteratively reweighted least squares: each iteration is one distributed
aggregate of a small weighted normal-equation system (features x features),
so the table is never gathered. IRLS converges to the maximum-likelihood fit
in a few iterations, which makes refits reproducible; with an intercept, the
fitted mean probability then equals the observed positive share.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import rule_test
from cohortlens.operators.reshape import q


def risk_features(study) -> dict[str, Column]:
    """Model inputs: the measures and vessel count (null as 0) and 0/1 risk indicators."""
    feats: dict[str, Column] = {}
    for c in ("age", "trestbps", "chol", "thalch", "oldpeak", "ca"):
        feats[f"f_{c}"] = F.coalesce(q(c).cast("double"), F.lit(0.0))
    feats["f_male"] = F.when(q(study.sex_column) == "Male", 1.0).otherwise(0.0)
    feats["f_asymptomatic"] = F.when(q("cp") == "asymptomatic", 1.0).otherwise(0.0)
    feats["f_fbs"] = F.when(q("fbs") == F.lit(True), 1.0).otherwise(0.0)
    feats["f_exang"] = F.when(q("exang") == F.lit(True), 1.0).otherwise(0.0)
    return feats


def fit_logistic(
    df: DataFrame, features: dict[str, Column], label: str, max_iter: int = 50, tol: float = 1e-10
) -> PipelineModel:
    """Fit an unregularised logistic regression of ``label`` on ``features``."""
    prepared = df.select(*[e.alias(n) for n, e in features.items()], q(label).cast("double").alias("label"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    glm = GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        featuresCol="features",
        labelCol="label",
        predictionCol="probability",
        maxIter=max_iter,
        tol=tol,
        regParam=0.0,
    )
    return Pipeline(stages=[assembler, glm]).fit(prepared)


def score_probability(model: PipelineModel, df: DataFrame, features: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """Apply a fitted model: ``keep`` columns and the positive-class probability."""
    prepared = df.select(*[q(k) for k in keep], *[e.alias(n) for n, e in features.items()])
    scored = model.transform(prepared)
    return scored.select(*[q(k) for k in keep], F.col("probability"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save for later scoring; load with ``PipelineModel.load(path)``."""
    model.write().overwrite().save(path)


#: Two-sided 95 % of the normal distribution.
Z_95 = 1.959964


def maximum_likelihood(x: np.ndarray, rows: np.ndarray, positives: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients of an unpenalised logistic regression and their standard errors, by Newton's method.

    ``x`` has a row for each pattern of inputs, of which ``rows`` were seen and
    ``positives`` had the outcome. Returns None if no finite maximum exists or it
    isn't unique: inputs that depend on each other, or that separate the outcomes.
    In the second case the coefficients grow by about one a step without end, until
    the information matrix has no inverse.
    """
    if not len(x) or np.linalg.matrix_rank(x) < x.shape[1]:
        return None

    def likelihood(b: np.ndarray) -> float:
        score = x @ b
        return float(positives @ score - rows @ np.logaddexp(0, score))

    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ b)))
        information = (x * (rows * p * (1 - p))[:, None]).T @ x
        if not np.isfinite(information).all() or np.linalg.cond(information) > 1e13:
            return None
        inverse = np.linalg.inv(information)
        step = inverse @ (x.T @ (positives - rows * p))
        if np.abs(step).max() < 1e-9:
            return b, np.sqrt(np.diag(inverse))
        # Halve a step that overshoots.
        now = likelihood(b)
        while likelihood(b + step) < now - 1e-9 * abs(now):
            step = step / 2
        b = b + step
    return None


def factor_odds_ratios(df: DataFrame, rules, target: str) -> DataFrame:
    """The odds ratio of ``target`` for each rule being met, adjusted for all the others, with its 95 % interval.

    Rules that a row meets are all the model sees of it, so the table is first
    counted by them: with eight rules that leaves 256 rows at most to fit. The last
    three columns are null if the data have no unique finite maximum.
    """
    met = [F.coalesce(rule_test(r), F.lit(False)).cast("int").alias(f"_{i}") for i, r in enumerate(rules)]
    patterns = df.select(*met, q(target).alias("_y")).groupBy(*[f"_{i}" for i in range(len(rules))])
    counted = patterns.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_y") == 1).alias("positives")).collect()
    table = np.array([tuple(r) for r in sorted(counted)], float).reshape(-1, len(rules) + 2)
    inputs, rows, positives = table[:, :-2], table[:, -2], table[:, -1]
    fitted = maximum_likelihood(np.column_stack([np.ones(len(table)), inputs]), rows, positives)
    out = []
    for i, rule in enumerate(rules):
        row = [rule.column, int(rule.points), int(inputs[:, i] @ rows)]
        if fitted is None:
            out.append((*row, None, None, None))
        else:
            b, error = fitted[0][i + 1], fitted[1][i + 1]
            out.append((*row, *(float(np.exp(b + z * error)) for z in (0, -Z_95, Z_95))))
    schema = "risk_factor string, points int, factor_rows bigint, odds_ratio double, ci_low double, ci_high double"
    return df.sparkSession.createDataFrame(out, schema)
