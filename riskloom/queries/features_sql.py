"""DuckDB SQL for the feature queries."""

from riskloom.queries import inputs_sql as sql
from riskloom.queries.inputs_sql import (
    CAPPED,
    FORMS,
    OUTLIERS,
    RAW,
    each,
    bin_level,
    unpivot,
)
from riskloom.screening import FEATURES, MEASURES, RECIPE


def _with_bin_categories(table: str) -> str:
    quartiles = "(quantile_cont({}, [0.25, 0.5, 0.75]) OVER ())"
    category_exprs = [
        f"{bin_level(b.measure, quartiles.format(b.measure), b.levels)} AS {b.name}"
        for b in RECIPE.binnings
    ]
    return f"(SELECT *, {', '.join(category_exprs)} FROM {table})"


def _z_score(value: str) -> str:
    return f"""
        CASE WHEN min({value}) OVER own = max({value}) OVER own THEN 0 * {value}
            ELSE ({value} - avg({value}) OVER own) / stddev_pop({value}) OVER own END"""


IQR_FENCES = f"SELECT * FROM {sql.FENCES}"

OUTLIER_REPORT = f"SELECT * FROM {OUTLIERS}"

CAP_OUTLIERS = f"SELECT * EXCLUDE (exercise_level) FROM {CAPPED}"

QUANTILE_BIN = (
    f"SELECT row_id, weight_category, income_category FROM {_with_bin_categories(RAW)}"
)

_INDICATORS = ", ".join(
    f"({binning.name} IS NOT DISTINCT FROM '{level}')::INT AS {indicator}"
    for binning in RECIPE.binnings
    for level, indicator in zip(binning.levels[1:], binning.indicators)
)

ONE_HOT = f"SELECT row_id, {_INDICATORS} FROM ({QUANTILE_BIN})"

INTERACTION = (
    f"SELECT row_id, hrs_exercise_wk * exercise_intensity AS exercise_level FROM {RAW}"
)

DERIVE_FEATURES = f"""
    SELECT row_id, weight_category, exercise_level, income_category FROM {_with_bin_categories(CAPPED)}"""

CATEGORY_POSITIVE_RATES = f"""
    SELECT coalesce(weight_category, 'Unknown') AS weight_category,
        coalesce(income_category, 'Unknown') AS income_category, count(*) AS n_rows,
        count(*) FILTER (is_diabetic IN (0, 1)) AS n_labelled,
        count(*) FILTER (is_diabetic = 1) AS n_positive,
        n_positive / nullif(n_labelled, 0) AS positive_rate
    FROM {_with_bin_categories(CAPPED)} GROUP BY 1, 2"""

STANDARDIZE_FEATURES = f"""
    SELECT row_id, {each(_z_score('@') + ' AS @')} FROM {RAW} WINDOW own AS ()"""

# Matches the output of prepare_features, excluding the randomly assigned split_name.
PREPARED_FEATURE_VALUES = f"""
    SELECT row_id, {each(_z_score('@') + ' AS @', RECIPE.numeric_features)}, {_INDICATORS}, is_diabetic
    FROM {_with_bin_categories(CAPPED)} WINDOW own AS ()"""

FIT_PREPARATION = f"""
    WITH clipped AS {CAPPED}
    SELECT feature, CASE WHEN capped THEN lower_fence END AS cap_low,
        CASE WHEN capped THEN upper_fence END AS cap_high,
        edges[1] AS edge_1, edges[2] AS edge_2, edges[3] AS edge_3, center, spread
    FROM (
        SELECT name AS feature, avg(value) AS center,
            CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS spread,
            quantile_cont(value, [0.25, 0.5, 0.75])
                FILTER (name IN ('weight', 'annual_income')) AS edges
        FROM {sql.names_subquery(RECIPE.numeric_features)}
        LEFT JOIN {unpivot('clipped', RECIPE.numeric_features)} USING (name) GROUP BY name)
    LEFT JOIN {OUTLIERS} USING (feature)"""

PREPARE_PER_SITE = f"""
    WITH cells AS {unpivot(RAW, MEASURES, keep='row_id, site')},
    fenced AS (
        SELECT *, quantile_cont(value, 0.25) OVER own AS q1, quantile_cont(value, 0.75) OVER own AS q3,
            q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM cells WINDOW own AS (PARTITION BY site, name)),
    capped AS (
        SELECT row_id, site, name,
            CASE WHEN value IS NOT NULL AND count(*) OVER own
                < 100 * count(*) FILTER (value NOT BETWEEN low - 1e-9 AND high + 1e-9) OVER own
            THEN least(greatest(value, low), high) ELSE value END AS x
        FROM fenced WINDOW own AS (PARTITION BY site, name)),
    scaled AS (SELECT *, {_z_score('x')} AS z FROM capped WINDOW own AS (PARTITION BY site, name))
    SELECT row_id, site, {each("max(z) FILTER (name = '@') AS @")} FROM scaled GROUP BY row_id, site"""

TRANSFORM_NEW_ROWS = (
    f"SELECT row_id, {each('@', FEATURES)} FROM {sql.apply_preparation(FORMS)}"
)

INTAKE_DRIFT = f"""
    WITH forms AS {FORMS}
    SELECT date_trunc('month', {sql.to_utc('received_at')})::DATE AS month_start, feature,
        count(*) AS n_rows, count(value) AS n_values,
        count(*) FILTER (value < cap_low OR value > cap_high) AS n_outside,
        avg((x - center) / spread) AS mean_z, stddev_pop((x - center) / spread) AS std_z,
        avg((x > edges[3])::INT) AS top_bin_share
    FROM (
        SELECT *, CASE WHEN value < cap_low THEN cap_low WHEN value > cap_high THEN cap_high
            ELSE value END AS x
        FROM {unpivot('forms', MEASURES, keep='received_at')} JOIN saved_preparation ON name = feature)
    GROUP BY 1, 2"""
