"""Tail probabilities of the t and chi-square distributions as column expressions.

Spark SQL has no incomplete gamma or beta function, but its runtime ships Apache
Commons Math. ``try_reflect`` calls the regularised functions on each row of an
already aggregated table (one row per tested variable), so no Python runs and no
rows leave the executors. ``try_reflect`` returns text; a failing call gives null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


#: From here on Student's t is the normal distribution to more than six decimals.
NORMAL_DOF = 1e7


def _clamp01(p: Column) -> Column:
    """``p`` kept between 0 and 1; a tail that could not be computed stays null."""
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for X ~ chi-square with ``dof`` degrees of freedom.

    It is 1 for ``dof = 0`` (no test possible) and for a zero statistic.
    """
    stat = stat.cast("double")
    dof = dof.cast("double")
    q = F.try_reflect(
        F.lit(_GAMMA), F.lit("regularizedGammaQ"), (dof / 2.0).cast("double"), (stat / 2.0).cast("double")
    ).cast("double")
    return (
        F.when(stat.isNull() | dof.isNull(), F.lit(None).cast("double"))
        .when((dof <= 0) | (stat <= 0), F.lit(1.0))
        .otherwise(_clamp01(q))
    )


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: I(dof / (dof + t^2); dof / 2, 1/2)."""
    t = t.cast("double")
    dof = dof.cast("double")
    x = (dof / (dof + t * t)).cast("double")
    p = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, (dof / 2.0).cast("double"), F.lit(0.5)).cast(
        "double"
    )
    normal = F.try_reflect(F.lit(_ERF), F.lit("erfc"), (F.abs(t) / math.sqrt(2.0)).cast("double")).cast("double")
    p = F.when(dof >= NORMAL_DOF, normal).otherwise(p)
    return F.when(t.isNull() | dof.isNull() | (dof <= 0), F.lit(None).cast("double")).otherwise(_clamp01(p))
