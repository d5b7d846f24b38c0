"""DuckDB SQL for the profiling queries."""

from riskloom.queries.inputs_sql import (
    CAPPED,
    CLEANED,
    RAW,
    each,
    finite_or_null,
    names_subquery,
    pearson,
    unpivot,
)
from riskloom.screening import FEATURES, LABEL, MEASURES, RECIPE

_NUMERIC_COLUMNS = (*MEASURES, LABEL)
_UNPIVOTED_VALUES = unpivot(
    "health_records", _NUMERIC_COLUMNS, finite_or_null("@"), "row_id, site"
)
_ALL_COLUMNS = f"(FROM {names_subquery(_NUMERIC_COLUMNS)} LEFT JOIN {_UNPIVOTED_VALUES} USING (name))"
_TEXT_COLUMNS = ("site", *MEASURES, "note")
_CORRELATION_COLUMNS = (*RECIPE.numeric_features, LABEL)
_STATISTICS = """
    count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""

_OVERVIEW = """
    SELECT '@' AS table_name, (cid + 1)::INT AS column_no, name AS column_name,
        CASE WHEN type = 'INTEGER' THEN 'int' WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(split_part(type, ' ', 1)) END AS column_type,
        type IN ('BIGINT', 'INTEGER', 'DOUBLE') AS is_numeric,
        (SELECT count(*) FROM @) AS n_rows, (count(*) OVER ())::INT AS n_columns, n_missing
    FROM pragma_table_info('@') JOIN (
        UNPIVOT (
            SELECT count(CASE WHEN COLUMNS(*) IS NULL
                OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') THEN 1 END)
            FROM @)
        ON COLUMNS(*) INTO NAME name VALUE n_missing) USING (name)"""

TABLE_OVERVIEW = each(
    _OVERVIEW,
    ("health_records", "intake_rows", "prepared_rows", "test_logits"),
    " UNION ALL ",
)

MISSING_COUNTS = f"""
    SELECT column_name, n_missing FROM ({each(_OVERVIEW, ['health_records'])}) WHERE n_missing > 0"""

HEAD = "SELECT * FROM health_records ORDER BY row_id LIMIT 5"

DESCRIBE_NUMERIC = (
    f"SELECT name AS column_name, {_STATISTICS} FROM {_ALL_COLUMNS} GROUP BY name"
)

SITE_PROFILES = f"""
    SELECT site, name AS column_name, count(*) AS n_rows, {_STATISTICS}
    FROM {_UNPIVOTED_VALUES} GROUP BY site, name"""

DESCRIBE_TEXT_COLUMNS = f"""
    SELECT name AS column_name, sum(n)::BIGINT AS n_values, count(value) AS n_distinct,
        first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
    FROM (
        SELECT name, value, count(value) AS n
        FROM {names_subquery(_TEXT_COLUMNS)} LEFT JOIN {unpivot('intake_rows', _TEXT_COLUMNS)} USING (name) GROUP BY name, value)
    GROUP BY name"""

FEATURE_RANGES = f"""
    WITH cleaned AS {CLEANED}
    SELECT split_name, name AS feature, count(*) AS n_rows, min(value) AS min_value,
        max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS std
    FROM {unpivot('cleaned', FEATURES, '@::DOUBLE', 'split_name')} GROUP BY split_name, name"""

POSITIVE_RATE = """
    SELECT avg(is_diabetic) AS positive_rate, 100 * avg(is_diabetic) AS positive_pct
    FROM health_records"""

CLASS_BALANCE = """
    SELECT is_diabetic, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
        (row_number() OVER (ORDER BY count(*) DESC, is_diabetic))::INT AS class_rank,
        (SELECT 100 * avg(is_diabetic) FROM health_records) AS positive_pct
    FROM health_records WHERE is_diabetic IS NOT NULL GROUP BY is_diabetic"""

CORRELATION_MATRIX = f"""
    SELECT a.name AS left_name, b.name AS right_name, count(a.value + b.value) AS n_pairs,
        {pearson('a.value', 'b.value')} AS r
    FROM {_ALL_COLUMNS} a JOIN {_ALL_COLUMNS} b ON a.row_id IS NOT DISTINCT FROM b.row_id
    GROUP BY a.name, b.name"""

WIDE_CORRELATION_MATRIX = f"""
    WITH cells AS (
        SELECT vec_id, place::INT AS place, {finite_or_null('embedding[place]')} AS value
        FROM (
            SELECT *, unnest(range(1, (SELECT max(len(embedding)) FROM embeddings) + 1)) AS place
            FROM embeddings))
    SELECT a.place AS left_no, b.place AS right_no, count(a.value + b.value) AS n_pairs,
        {pearson('a.value', 'b.value')} AS r
    FROM cells a JOIN cells b ON a.vec_id = b.vec_id AND a.place <= b.place
    GROUP BY a.place, b.place"""

TARGET_CORRELATIONS = f"""
    WITH capped AS {CAPPED}
    SELECT name AS feature, count(value + label) AS n_pairs, {pearson('value', 'label')} AS r,
        (row_number() OVER (ORDER BY r DESC NULLS LAST, name))::INT AS r_rank
    FROM {names_subquery(_CORRELATION_COLUMNS)} LEFT JOIN {unpivot('capped', _CORRELATION_COLUMNS, keep='is_diabetic AS label')} USING (name)
    GROUP BY name"""

DATASET_SUMMARY = f"""
    SELECT (SELECT count(*) FROM health_records) AS n_samples,
        9 AS n_columns_before_encoding, 12 AS n_features,
        (SELECT 100 * avg(is_diabetic) FROM health_records) AS positive_pct,
        ranked[1:3] AS top_correlates, ranked[greatest(len(ranked) - 2, 1):] AS bottom_correlates
    FROM (
        SELECT coalesce(list(feature ORDER BY r_rank), []) AS ranked
        FROM ({TARGET_CORRELATIONS}) WHERE r IS NOT NULL AND feature <> 'is_diabetic')"""


def _top_and_bottom_correlates(correlations_query: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, (row_number() OVER (
                PARTITION BY {group_keys} ORDER BY direction * round(r, 6), feature))::INT AS place,
            feature, r
        FROM ({correlations_query})
        JOIN (VALUES ('top', -1), ('bottom', 1)) sides (side, direction) ON r IS NOT NULL
        QUALIFY place <= 3"""


TOP_CORRELATES = _top_and_bottom_correlates(
    f"FROM ({TARGET_CORRELATIONS}) WHERE feature <> 'is_diabetic'", "side"
)

SITE_TOP_CORRELATES = _top_and_bottom_correlates(
    f"""
    WITH derived AS (SELECT *, hrs_exercise_wk * exercise_intensity AS exercise_level FROM {RAW})
    SELECT site, name AS feature, {pearson('value', 'is_diabetic')} AS r
    FROM {unpivot('derived', RECIPE.numeric_features, keep='site, is_diabetic')}
    GROUP BY site, name""",
    "site, side",
)
