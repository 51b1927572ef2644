"""Statistical tests as aggregations: correlations, t-tests, chi-square and Cramer's V.

Nothing is copied to one machine. Each test reduces the table to sufficient
statistics with one grouped aggregate (counts, means, variances, co-moments,
cell counts), and the statistic and its p-value are column expressions over
the aggregated rows: one row per variable, or per group and variable when a
``by`` key (such as the site) is given. The partial aggregate absorbs hot
groups, so a site holding a third of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.distributions import chi2_upper_tail, t_two_sided_p
from cohortlens.functions.columns import round_half_up
from cohortlens.operators.reshape import long_form, q, rows_from_struct_array


# --- Pearson correlation -------------------------------------------------------


def _pair_aggs(x: Column, y: Column, tag: str, pairwise: bool) -> list[Column]:
    """Co-moments and ranges of one pair. ``regr_*`` skip rows where either value is null."""
    if pairwise:
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
    else:
        xs, ys = x, y
    return [
        F.regr_count(y, x).alias(f"n_{tag}"),
        F.regr_sxy(y, x).alias(f"sxy_{tag}"),
        F.regr_sxx(y, x).alias(f"sxx_{tag}"),
        F.regr_syy(y, x).alias(f"syy_{tag}"),
        F.min(xs).alias(f"xlo_{tag}"),
        F.max(xs).alias(f"xhi_{tag}"),
        F.min(ys).alias(f"ylo_{tag}"),
        F.max(ys).alias(f"yhi_{tag}"),
    ]


def _pair_r(tag: str) -> Column:
    """r = Sxy / sqrt(Sxx * Syy), null unless both sides vary over the rows used.

    The range test (min < max) rather than a zero-variance test is what makes a
    constant column null: merging partial moments can leave a tiny non-zero
    variance for a constant column.
    """
    varies = (F.col(f"xlo_{tag}") < F.col(f"xhi_{tag}")) & (F.col(f"ylo_{tag}") < F.col(f"yhi_{tag}"))
    r = F.try_divide(F.col(f"sxy_{tag}"), F.sqrt(F.col(f"sxx_{tag}") * F.col(f"syy_{tag}")))
    bounded = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    return F.when(varies & (F.col(f"n_{tag}") >= 2) & r.isNotNull(), bounded)


def _prepared(df: DataFrame, cols: Sequence[str], nulls: str) -> list[Column]:
    if nulls not in ("pairwise", "zero"):
        raise ValueError("nulls must be 'pairwise' or 'zero'")
    if nulls == "zero":
        return [F.coalesce(q(c).cast("double"), F.lit(0.0)) for c in cols]
    return [q(c).cast("double") for c in cols]


def _zero_moments(xs: Sequence[Column]) -> list[Column]:
    """Moments for nulls read as zero: every pair uses every row, so variances and
    ranges are per column and only the covariances are per pair."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, x in enumerate(xs):
        aggs += [F.var_pop(x).alias(f"v_{i}"), F.min(x).alias(f"lo_{i}"), F.max(x).alias(f"hi_{i}")]
    for i in range(len(xs)):
        for j in range(i + 1, len(xs)):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(f"c_{i}_{j}"))
    return aggs


def _zero_r(i: int, j: int) -> Column:
    varies = (F.col(f"lo_{i}") < F.col(f"hi_{i}")) & (F.col(f"lo_{j}") < F.col(f"hi_{j}"))
    if i == j:
        return F.when(varies, F.lit(1.0))
    a, b = min(i, j), max(i, j)
    r = F.try_divide(F.col(f"c_{a}_{b}"), F.sqrt(F.col(f"v_{a}") * F.col(f"v_{b}")))
    return F.when(varies & (F.col("n") >= 2) & r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_matrix(df: DataFrame, cols: Sequence[str], nulls: str = "pairwise", scale: int = 4) -> DataFrame:
    """Symmetric Pearson matrix: a row per variable, a column per variable.

    ``nulls="pairwise"`` uses, for each pair, the rows where both are present;
    ``nulls="zero"`` reads a null as 0. A pair is null when either side does not
    vary on its rows (or fewer than two rows qualify); the diagonal is 1.0
    otherwise. All pairs come from one aggregate over one scan.
    """
    xs = _prepared(df, cols, nulls)
    k = len(cols)
    if nulls == "zero":
        wide = df.agg(*_zero_moments(xs))

        def cell(i: int, j: int) -> Column:
            return round_half_up(_zero_r(i, j), scale)

    else:
        aggs = []
        for i in range(k):
            for j in range(i, k):
                aggs += _pair_aggs(xs[i], xs[j], f"{i}_{j}", True)
        wide = df.agg(*aggs)

        def cell(i: int, j: int) -> Column:
            a, b = min(i, j), max(i, j)
            r = _pair_r(f"{a}_{b}")
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            return round_half_up(r, scale)

    structs = [
        F.struct(F.lit(cols[i]).alias("variable"), *[cell(i, j).alias(cols[j]) for j in range(k)]) for i in range(k)
    ]
    return rows_from_struct_array(wide, structs)


def target_correlations(
    df: DataFrame, cols: Sequence[str], target: str, nulls: str = "zero", scale: int = 4
) -> DataFrame:
    """Each column's r with ``target``, |r|, and labels from the unrounded |r|.

    Strength: ``Strong`` >= 0.5, ``Moderate`` >= 0.3, ``Weak`` >= 0.1, else
    ``Very Weak``. Direction: ``Positive`` when r > 0, else ``Negative``. An
    undefined r gives nulls throughout.
    """
    xs = _prepared(df, list(cols) + [target], nulls)
    k = len(cols)
    if nulls == "zero":
        wide = df.agg(*_zero_moments(xs))
    else:
        aggs = []
        for i in range(k):
            aggs += _pair_aggs(xs[i], xs[k], str(i), True)
        wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        r = _zero_r(i, k) if nulls == "zero" else _pair_r(str(i))
        a = F.abs(r)
        strength = (
            F.when(a >= 0.5, "Strong").when(a >= 0.3, "Moderate").when(a >= 0.1, "Weak").when(a.isNotNull(), "Very Weak")
        )
        direction = F.when(r > 0, "Positive").when(r.isNotNull(), "Negative")
        structs.append(
            F.struct(
                F.lit(c).alias("variable"),
                round_half_up(r, scale).alias("correlation"),
                round_half_up(a, scale).alias("abs_correlation"),
                strength.alias("strength"),
                direction.alias("direction"),
            )
        )
    return rows_from_struct_array(wide, structs)


# --- Two-sample pooled t-test ----------------------------------------------------


def t_test_moments(df: DataFrame, cols: Sequence[str], target: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by`` and variable: count, mean, sample variance and range per outcome.

    Outcome 0 is ``target = 0``, outcome 1 every other non-null value; nulls in a
    variable are dropped for that variable only.
    """
    y = q(target)
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        for g, cond in (("0", y == 0), ("1", y != 0)):
            v = F.when(cond, x)
            aggs += [
                F.count(v).alias(f"n{g}_{i}"),
                F.avg(v).alias(f"m{g}_{i}"),
                F.var_samp(v).alias(f"v{g}_{i}"),
                F.min(v).alias(f"lo{g}_{i}"),
                F.max(v).alias(f"hi{g}_{i}"),
            ]
    wide = df.groupBy(*[q(b) for b in by]).agg(*aggs) if by else df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("variable"),
            *[
                F.col(f"{s}{g}_{i}").alias(f"{s}{g}")
                for g in ("0", "1")
                for s in ("n", "m", "v", "lo", "hi")
            ],
        )
        for i, c in enumerate(cols)
    ]
    return rows_from_struct_array(wide, structs, keys=by)


def pooled_t(n0: Column, m0: Column, v0: Column, n1: Column, m1: Column, v1: Column) -> tuple[Column, Column]:
    """Student's pooled t of two groups given by size, mean and sample variance, and its degrees of freedom.

    It is null with an empty group, fewer than three values or no variance.
    """
    n0, n1 = n0.cast("double"), n1.cast("double")
    dof = n0 + n1 - 2
    s2 = ((n0 - 1) * v0 + (n1 - 1) * v1) / dof
    defined = (n0 > 0) & (n1 > 0) & (dof > 0) & (s2 > 0)
    return F.when(defined, (m0 - m1) / F.sqrt(s2 * (1.0 / n0 + 1.0 / n1))), dof


def _t_statistic(m: DataFrame) -> DataFrame:
    """Adds ``t`` and ``p`` (Student's pooled test) to a table of ``t_test_moments``."""
    v0 = F.when(F.col("lo0") == F.col("hi0"), F.lit(0.0)).otherwise(F.col("v0"))
    v1 = F.when(F.col("lo1") == F.col("hi1"), F.lit(0.0)).otherwise(F.col("v1"))
    t, dof = pooled_t(F.col("n0"), F.col("m0"), v0, F.col("n1"), F.col("m1"), v1)
    return m.withColumn("t", t).withColumn("dof", dof).withColumn("p", t_two_sided_p(F.col("t"), F.col("dof")))


def significance(p: Column, alpha: float) -> Column:
    """``Yes`` where ``p`` is below ``alpha``, else ``No``."""
    return F.when(p < alpha, F.lit("Yes")).otherwise(F.lit("No"))


def t_test(df: DataFrame, cols: Sequence[str], target: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled-variance t-test of each column between outcome 0 and the rest.

    ``t`` is (mean 0 - mean 1) while ``mean_difference`` is (mean 1 - mean 0). An
    empty group, fewer than three values or no pooled variance give null t and p
    and ``significant = 'No'``.
    """
    m = _t_statistic(t_test_moments(df, cols, target))
    return m.select(
        "variable",
        F.lit("Independent T-Test").alias("test_type"),
        round_half_up(F.col("m0"), 2).alias("mean_no_disease"),
        round_half_up(F.col("m1"), 2).alias("mean_disease"),
        round_half_up(F.col("m1") - F.col("m0"), 2).alias("mean_difference"),
        round_half_up(F.col("t"), 4).alias("t_statistic"),
        round_half_up(F.col("p"), 6).alias("p_value"),
        significance(F.col("p"), alpha).alias("significant"),
        F.lit(float(alpha)).alias("significance_level"),
    )


def grouped_t_test(
    df: DataFrame, by: str, cols: Sequence[str], target: str, alpha: float = 0.05
) -> DataFrame:
    """The pooled t-test of each column, run separately within every ``by`` group."""
    m = _t_statistic(t_test_moments(df, cols, target, by=[by]))
    return m.select(
        q(by),
        "variable",
        F.col("n0").alias("n_no_disease"),
        F.col("n1").alias("n_disease"),
        round_half_up(F.col("m1") - F.col("m0"), 2).alias("mean_difference"),
        round_half_up(F.col("t"), 4).alias("t_statistic"),
        round_half_up(F.col("p"), 6).alias("p_value"),
        significance(F.col("p"), alpha).alias("significant"),
    )


# --- Contingency tables, chi-square and Cramer's V ---------------------------------


def contingency(df: DataFrame, cols: Sequence[str], target: str, by: Sequence[str] = ()) -> DataFrame:
    """Category x outcome counts per variable (and ``by`` group), empty cells as 0.

    Rows with a null category are dropped for that variable. The grid is every
    category present times every outcome present among the variable's rows.
    The table is aggregated once; empty cells come from those counts.
    """
    keys = list(by)
    long = long_form(df, cols, keys=keys + [target]).where(F.col("category").isNotNull())
    counts = long.groupBy(*[q(k) for k in keys], "variable", "category", q(target)).agg(
        F.count(F.lit(1)).alias("count")
    )
    present = F.collect_set(F.struct(q(target).alias("outcome"))).over(Window.partitionBy(*[q(k) for k in keys], "variable"))
    rows = (
        counts.withColumn("_present", present)
        .groupBy(*[q(k) for k in keys], "variable", "category")
        .agg(F.first("_present").alias("_present"), F.collect_list(F.struct(q(target).alias("outcome"), "count")).alias("_counted"))
        .withColumn("_cell", F.explode("_present"))
    )
    same = F.filter("_counted", lambda c: c["outcome"].eqNullSafe(F.col("_cell.outcome")))
    return rows.select(
        *[q(k) for k in keys],
        "variable",
        "category",
        F.col("_cell.outcome").alias(target),
        F.coalesce(F.get(same, F.lit(0))["count"], F.lit(0)).cast("bigint").alias("count"),
    )


def chi_square_stats(cells: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Per variable (and group): n, categories r, outcomes c, k = (r-1)(c-1), chi2 and p.

    Expected counts use row total x column total / n in doubles. With one
    degree of freedom Yates' correction max(|O-E| - 0.5, 0) is applied; with
    none, chi2 = 0 and p = 1.
    """
    keys = [q(k) for k in by]
    per_var = Window.partitionBy(*keys, "variable")
    per_row = Window.partitionBy(*keys, "variable", "category")
    per_col = Window.partitionBy(*keys, "variable", q(target))
    o = F.col("count").cast("double")
    e = F.sum(o).over(per_row) * F.sum(o).over(per_col) / F.sum(o).over(per_var)
    terms = cells.withColumn("_e", e).select(
        *keys,
        "variable",
        "category",
        q(target),
        F.col("count"),
        (F.pow(o - F.col("_e"), 2) / F.col("_e")).alias("_plain"),
        (F.pow(F.greatest(F.abs(o - F.col("_e")) - 0.5, F.lit(0.0)), 2) / F.col("_e")).alias("_yates"),
    )
    agg = terms.groupBy(*keys, "variable").agg(
        F.sum("count").cast("bigint").alias("n"),
        F.count_distinct("category").cast("int").alias("categories"),
        F.count_distinct(q(target)).cast("int").alias("outcomes"),
        F.sum("_plain").alias("_plain"),
        F.sum("_yates").alias("_yates"),
    )
    k = ((F.col("categories") - 1) * (F.col("outcomes") - 1)).cast("bigint")
    chi2 = F.when(k == 0, F.lit(0.0)).when(k == 1, F.col("_yates")).otherwise(F.col("_plain"))
    out = agg.withColumn("dof", k).withColumn("chi2", chi2)
    out = out.withColumn("p", chi2_upper_tail(F.col("chi2"), F.col("dof")))
    dim = F.least(F.col("categories"), F.col("outcomes")) - 1
    v = F.when(dim <= 0, F.lit(0.0)).otherwise(F.sqrt(F.col("chi2") / (F.col("n") * dim)))
    return out.withColumn("v", v).drop("_plain", "_yates")


def _effect_size(v: Column) -> Column:
    return F.when(v >= 0.5, "Large").when(v >= 0.3, "Medium").when(v >= 0.1, "Small").otherwise("Negligible")


def chi_square(df: DataFrame, cols: Sequence[str], target: str, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence of each column and the outcome, with Cramer's V."""
    s = chi_square_stats(contingency(df, cols, target), target)
    return s.select(
        "variable",
        F.lit("Chi-Square").alias("test_type"),
        round_half_up(F.col("chi2"), 4).alias("chi2_statistic"),
        F.col("dof").alias("degrees_of_freedom"),
        round_half_up(F.col("p"), 6).alias("p_value"),
        round_half_up(F.col("v"), 4).alias("cramers_v"),
        _effect_size(F.col("v")).alias("effect_size"),
        significance(F.col("p"), alpha).alias("significant"),
    )


def cramers_v(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Cramer's V = sqrt(chi2 / (n (min(r, c) - 1))) per column, 0 for a single row or column."""
    s = chi_square_stats(contingency(df, cols, target), target)
    return s.select(
        "variable",
        "n",
        "categories",
        "outcomes",
        round_half_up(F.col("v"), 4).alias("cramers_v"),
        _effect_size(F.col("v")).alias("effect_size"),
    )


def grouped_chi_square(df: DataFrame, by: str, cols: Sequence[str], target: str, alpha: float = 0.05) -> DataFrame:
    """The chi-square test of each column against the outcome within every ``by`` group."""
    s = chi_square_stats(contingency(df, cols, target, by=[by]), target, by=[by])
    return s.select(
        q(by),
        "variable",
        "n",
        round_half_up(F.col("chi2"), 4).alias("chi2_statistic"),
        F.col("dof").alias("degrees_of_freedom"),
        round_half_up(F.col("p"), 6).alias("p_value"),
        significance(F.col("p"), alpha).alias("significant"),
    )
