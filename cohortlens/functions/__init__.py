"""Column expressions: parsing, rounding, banding, scoring and tail probabilities.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from cohortlens.functions.columns import (
    band,
    binarize,
    finite_number,
    normalize_key,
    parse_flag,
    points_score,
    recode,
    round_half_up,
    utc_date,
)
from cohortlens.functions.distributions import chi2_upper_tail, t_two_sided_p

__all__ = [
    "band",
    "binarize",
    "chi2_upper_tail",
    "finite_number",
    "normalize_key",
    "parse_flag",
    "points_score",
    "recode",
    "round_half_up",
    "t_two_sided_p",
    "utc_date",
]
