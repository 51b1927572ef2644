"""Derived columns of the cleaned table: outcome, age band, risk score and labels.

All are projections built from ``when`` chains, evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import band, binarize, normalize_key, points_score, recode
from cohortlens.study import HEART_STUDY, Study


def with_target(df: DataFrame, study: Study = HEART_STUDY) -> DataFrame:
    """Append the 0/1 outcome: 1 when the grade is above 0; a null grade gives 0."""
    return df.withColumn(study.target_column, binarize(F.col(study.grade_column), 0))


def enrich(df: DataFrame, study: Study = HEART_STUDY) -> DataFrame:
    """Append outcome, age band, risk score, risk level and severity, in that order.

    Null ages fall into the oldest band and a null grade is outcome 0 and the
    default severity, as the cohort's rules define.
    """
    score = points_score(study.score_rules)
    return df.withColumns(
        {
            study.target_column: binarize(F.col(study.grade_column), 0),
            study.age_band_column: band(F.col(study.age_column), study.age_edges, study.age_labels, "left"),
            study.score_column: score,
        }
    ).withColumns(
        {
            study.level_column: band(F.col(study.score_column), study.level_edges, study.level_labels, "right"),
            study.severity_column: recode(F.col(study.grade_column), study.severity_labels, study.severity_default),
        }
    )


def with_site(df: DataFrame, study: Study = HEART_STUDY, name: str = "site") -> DataFrame:
    """Append ``site``: the site code with outer white space removed, lower-cased."""
    return df.withColumn(name, normalize_key(F.col(study.site_column)))
