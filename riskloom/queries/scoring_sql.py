"""DuckDB SQL for the scoring queries, including a SQL implementation of the forward pass."""

from riskloom.queries import inputs_sql as sql
from riskloom.queries.inputs_sql import (
    each,
    loss,
    probability,
    classification_metrics,
    score_rows,
    apply_preparation,
)
from riskloom.screening import FEATURES, MEASURES

_TEST_ROWS = f"(FROM {sql.CLEANED} WHERE split_name = 'test')"
_ANSWER = f"{probability()} AS probability, (logit >= 0)::INT AS prediction"
_RATIOS = 'accuracy, "precision", recall, f1_score, roc_auc'

SCORE_PREPARED_ROWS = (
    f"SELECT model_id, row_id, logit, {_ANSWER} FROM {score_rows(sql.CLEANED)}"
)

_COUNTED_FORMS = f"(SELECT *, {each('(@ IS NULL)::INT', separator=' + ')} AS n_missing FROM {sql.FORMS})"

SCORED_FORMS = f"(SELECT *, {_ANSWER} FROM {score_rows(apply_preparation(_COUNTED_FORMS), sql.LATEST_MODEL)})"

SCORE_NEW_ROWS = (
    f"SELECT row_id, model_id, n_missing, probability, prediction FROM {SCORED_FORMS}"
)

EVALUATE_SAVED_MODELS = f"""
    WITH scores AS {score_rows(_TEST_ROWS)}
    SELECT model_id, n_rows, test_loss, {_RATIOS}
    FROM {classification_metrics('scores', 'model_id')}
    JOIN {sql.mean_batch_loss('scores', 'model_id')} USING (model_id)"""

SITE_METRICS = f"""
    WITH labelled AS (SELECT *, is_diabetic AS label FROM {sql.RAW} WHERE is_diabetic IN (0, 1))
    SELECT site, n_rows, mean_loss, {_RATIOS}
    FROM {classification_metrics(score_rows(apply_preparation('labelled'), sql.LATEST_MODEL), 'site')}"""

EVALUATE_ON_NEW_LABELS = f"""
    WITH labelled AS (
        SELECT *, date_trunc('month', {sql.to_utc('received_at')})::DATE AS month_start
        FROM {sql.FORMS} JOIN {sql.LATEST_LABELS} USING (row_id))
    SELECT model_id, month_start, n_rows, mean_loss, {_RATIOS}
    FROM {classification_metrics(score_rows(apply_preparation('labelled')), 'model_id, month_start')}"""

COMPARE_SAVED_MODELS = f"""
    WITH scores AS (
        SELECT model_id, row_id, {probability()} AS p, (logit >= 0)::INT = label AS is_right
        FROM {score_rows(_TEST_ROWS)})
    SELECT a.model_id AS model_a, b.model_id AS model_b,
        count(*) FILTER (a.is_right AND b.is_right) AS both_right,
        count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
        count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
        count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
        avg(abs(a.p - b.p)) AS mean_gap, max(abs(a.p - b.p)) AS max_gap
    FROM scores a JOIN scores b ON a.row_id = b.row_id AND a.model_id < b.model_id GROUP BY 1, 2"""

FEATURE_ABLATION = f"""
    WITH variants AS (
        SELECT row_id, label, feature, {each("CASE WHEN feature <> '@' THEN @ END AS @", FEATURES)}
        FROM (SELECT *, unnest({['', *FEATURES]}) AS feature FROM {_TEST_ROWS})),
    scores AS {score_rows('variants')},
    base AS (SELECT model_id, row_id, logit AS base_logit FROM scores WHERE feature = '')
    SELECT model_id, feature, avg({loss('base_logit')}) AS base_loss, avg({loss()}) AS ablated_loss,
        count(*) FILTER ((logit >= 0) <> (base_logit >= 0)) AS n_flipped,
        (row_number() OVER (PARTITION BY model_id ORDER BY ablated_loss DESC, feature))::INT
            AS importance_rank
    FROM scores JOIN base USING (model_id, row_id) WHERE feature <> '' GROUP BY model_id, feature"""

_IS_GIVEN = f"subset >> (list_position({list(MEASURES)}, '@') - 1) & 1 = 1"
_SHARE = f"""sum(logit * CASE WHEN {_IS_GIVEN} THEN gamma(n) * gamma(6 - n) ELSE -gamma(n + 1) * gamma(5 - n) END)"""

EXPLAIN_SCORES = f"""
    WITH variants AS (
        SELECT row_id, subset, bit_count(subset) AS n, {each(f"CASE WHEN {_IS_GIVEN} THEN @ END AS @")}
        FROM (SELECT *, unnest(range(32)) AS subset FROM {sql.FORMS}))
    SELECT row_id, arg_min(logit, subset) AS base_logit, arg_max(logit, subset) AS logit,
        {each(_SHARE + " / 120 AS @")}
    FROM {score_rows(apply_preparation('variants'), sql.LATEST_MODEL)} GROUP BY row_id"""
