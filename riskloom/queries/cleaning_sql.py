"""DuckDB SQL for the loading and cleaning queries."""

from riskloom.functions.parsing import MISSING_TOKENS
from riskloom.queries.inputs_sql import (
    CLEANED,
    LATEST_LABELS,
    FORMS,
    each,
    number,
    unpivot,
)
from riskloom.screening import FEATURES, LABEL, MEASURES

LOAD_SPLITS = f"""
    SELECT row_id, split_name, [{each('@', FEATURES)}] AS features, label
    FROM {CLEANED} WHERE split_name IN ('train', 'test')"""

CLEANING_REPORT = f"""
    WITH cells AS (
        SELECT split_name, name, value, count(*) AS n,
            CASE WHEN value IS NULL OR value IN {MISSING_TOKENS} THEN 'missing'
                WHEN {number('value')} IS NOT NULL THEN 'numbers'
                WHEN lower(value) IN ('true', 'false') THEN 'booleans' ELSE 'junk' END AS kind
        FROM {unpivot('prepared_rows', (*FEATURES, LABEL), keep='split_name')}
        GROUP BY split_name, name, value)
    SELECT split_name, name AS column_name, sum(n)::BIGINT AS n_rows,
        {each("sum(n * (kind = '@')::INT)::BIGINT AS n_@", ('missing', 'numbers', 'booleans', 'junk'))},
        first(value ORDER BY n DESC, value) FILTER (kind = 'junk') AS top_junk
    FROM cells GROUP BY split_name, name"""

COERCE_NUMERIC = f"SELECT row_id, {each(number('@') + ' AS @')} FROM intake_rows"

SELECT_NUMERIC = f"SELECT row_id, {each('@')} FROM health_records"

# Detect NaN via a string cast: DuckDB evaluates isnan from Parquet statistics, which exclude NaN.
_FILLED = "CASE WHEN @::VARCHAR NOT LIKE '%nan' THEN @ ELSE 0 END AS @"

FILL_MISSING = (
    f"SELECT * REPLACE ({each(_FILLED, (*MEASURES, LABEL))}) FROM health_records"
)

ATTACH_LABELS = f"""
    SELECT row_id,
        CASE WHEN received_at IS NULL THEN 'label_only' WHEN label IS NULL THEN 'form_only'
            ELSE 'both' END AS found_in,
        {each('@')}, label AS is_diabetic
    FROM {FORMS} FULL JOIN {LATEST_LABELS} USING (row_id)"""
