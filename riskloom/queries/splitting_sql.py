"""DuckDB SQL for the splitting queries whose result does not depend on the random order."""

SPLIT_REPORT = """
    WITH classes AS (
        SELECT is_diabetic, count(*) AS c, sum(count(*)) OVER () AS n, n - (n + 4) // 5 AS t
        FROM health_records WHERE is_diabetic IN (0, 1) GROUP BY is_diabetic),
    quotas AS (
        SELECT *, t * c // n + (
            row_number() OVER (ORDER BY t * c % n DESC, is_diabetic) <= t - sum(t * c // n) OVER ()
        )::INT AS quota
        FROM classes)
    SELECT *, (sum(n_rows) OVER (PARTITION BY split_name))::BIGINT AS split_size,
        n_rows / split_size AS class_share
    FROM (
        SELECT unnest(['train', 'test']) AS split_name, is_diabetic,
            unnest([quota, c - quota])::BIGINT AS n_rows
        FROM quotas)
    WHERE n_rows > 0"""

EVALUATION_BATCHES = """
    SELECT row_id, split_name, number // 64 AS batch_no, (number % 64)::INT AS slot,
        (count(*) OVER (PARTITION BY split_name, number // 64))::INT AS batch_size
    FROM (
        SELECT *, row_number() OVER (PARTITION BY split_name ORDER BY row_id) - 1 AS number
        FROM prepared_rows)"""
