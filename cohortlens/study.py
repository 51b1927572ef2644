"""Study settings: which columns play which role, and the thresholds and labels.

Operators never name a clinical column themselves; they take column names and
rules as arguments. A :class:`Study` bundles those arguments, and
:data:`HEART_STUDY` holds the values used for the heart-disease screening
cohort (UCI heart-disease layout).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PointRule:
    """``points`` are scored when ``column <op> value`` holds; a null scores 0.

    ``op`` is one of ``">="``, ``">"``, ``"<="``, ``"<"``, ``"=="`` or ``"is_true"``.
    """

    column: str
    op: str
    value: object = None
    points: int = 1


@dataclass(frozen=True)
class Study:
    # Cleaning roles.
    flag_columns: tuple[str, ...]
    zero_missing_columns: tuple[str, ...]
    zero_valid_columns: tuple[str, ...]
    category_columns: tuple[str, ...]
    impute_columns: tuple[str, ...]
    unknown_fill_columns: tuple[str, ...]
    unknown_label: str
    sentinel_columns: tuple[str, ...]
    sentinel_value: float
    impute_scale: int
    # Derived columns.
    grade_column: str
    target_column: str
    age_column: str
    age_band_column: str
    age_edges: tuple[float, ...]
    age_labels: tuple[str, ...]
    score_column: str
    score_rules: tuple[PointRule, ...]
    level_column: str
    level_edges: tuple[float, ...]
    level_labels: tuple[str, ...]
    severity_column: str
    severity_labels: tuple[tuple[float, str], ...]
    severity_default: str
    # Analyses.
    measure_columns: tuple[str, ...]
    frequency_columns: tuple[str, ...]
    test_columns: tuple[str, ...]
    rate_columns: tuple[str, ...]
    profile_top_columns: tuple[str, ...]
    site_column: str
    sex_column: str
    exam_time_column: str
    arrival_time_column: str
    record_id_column: str
    patient_id_column: str
    group_labels: tuple[str, str]
    group_measure_names: tuple[str, ...]
    severity_measure_names: tuple[str, ...]
    alpha: float = 0.05
    late_after_days: float = 7.0
    export_names: tuple[str, ...] = field(default_factory=tuple)


# Values of the heart-disease screening cohort. Column names follow the UCI
# heart-disease layout; thresholds and labels are the cohort's published rules.
HEART_STUDY = Study(
    flag_columns=("fbs", "exang"),
    zero_missing_columns=("trestbps", "chol", "thalch"),
    zero_valid_columns=("age", "oldpeak", "ca", "num"),
    category_columns=("sex", "cp", "restecg", "slope", "thal", "dataset"),
    impute_columns=("trestbps", "chol", "thalch", "oldpeak"),
    unknown_fill_columns=("thal", "slope"),
    unknown_label="unknown",
    sentinel_columns=("ca",),
    sentinel_value=-1.0,
    impute_scale=1,
    grade_column="num",
    target_column="has_heart_disease",
    age_column="age",
    age_band_column="age_group",
    # Age bands: each band includes its lower edge; null ages fall into the last band.
    age_edges=(40, 50, 60, 70),
    age_labels=("Under 40", "40-49", "50-59", "60-69", "70+"),
    score_column="risk_score",
    # Risk points: one each for age >= 55, male sex, blood pressure >= 140,
    # cholesterol >= 240, high fasting sugar, exercise angina and ST depression >= 2;
    # two for asymptomatic chest pain.
    score_rules=(
        PointRule("age", ">=", 55, 1),
        PointRule("sex", "==", "Male", 1),
        PointRule("cp", "==", "asymptomatic", 2),
        PointRule("trestbps", ">=", 140, 1),
        PointRule("chol", ">=", 240, 1),
        PointRule("fbs", "is_true", None, 1),
        PointRule("exang", "is_true", None, 1),
        PointRule("oldpeak", ">=", 2, 1),
    ),
    level_column="risk_level",
    # Risk levels: each band includes its upper edge.
    level_edges=(2, 4),
    level_labels=("Low", "Medium", "High"),
    severity_column="severity",
    # Diagnosis grade labels; any other grade, null included, is the default.
    severity_labels=((0, "None"), (1, "Mild"), (2, "Moderate")),
    severity_default="Severe",
    measure_columns=("age", "trestbps", "chol", "thalch", "oldpeak"),
    frequency_columns=("sex", "cp", "dataset", "restecg", "slope", "thal"),
    test_columns=("sex", "cp", "restecg", "slope", "thal"),
    rate_columns=("sex", "cp", "dataset", "restecg", "slope", "thal", "fbs", "exang"),
    profile_top_columns=("sex", "dataset", "cp", "restecg", "slope", "thal"),
    site_column="dataset",
    sex_column="sex",
    exam_time_column="exam_ts",
    arrival_time_column="loaded_at",
    record_id_column="id",
    patient_id_column="patient_id",
    group_labels=("No Disease", "Heart Disease"),
    group_measure_names=("avg_age", "avg_bp", "avg_cholesterol", "avg_max_hr", "avg_st_depression"),
    severity_measure_names=("avg_age", "avg_bp", "avg_cholesterol"),
    export_names=(
        "01_descriptive_stats",
        "02_categorical_frequencies",
        "03_correlation_matrix",
        "04_target_correlations",
        "05_ttest_results",
        "06_chi_square_results",
        "07_group_summary",
        "08_risk_by_age_group",
        "09_risk_by_sex",
        "10_risk_level_distribution",
        "11_severity_distribution",
        "12_age_sex_crosstab",
        "13_full_transformed_data",
    ),
)
