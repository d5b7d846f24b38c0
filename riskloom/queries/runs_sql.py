"""DuckDB SQL for the queries on past training runs."""

from riskloom.queries import inputs_sql as sql
from riskloom.queries.features_sql import QUANTILE_BIN
from riskloom.queries.inputs_sql import (
    VALID_LOGITS,
    counts,
    finite_or_null,
    probability,
    classification_metrics,
    confusion_ratios,
)

_LOGITS = f"""(
    SELECT DISTINCT run_id, row_id, is_diabetic AS label, {finite_or_null('logit')} AS logit FROM test_logits)"""
_RUN_METRICS = f"""(
    FROM {classification_metrics(VALID_LOGITS, 'run_id')}
    JOIN {sql.mean_batch_loss(VALID_LOGITS, 'run_id')} USING (run_id))"""
_LOSSES = f"""(
    SELECT DISTINCT run_id, step, {finite_or_null('train_loss')} AS train_loss, {finite_or_null('val_loss')} AS val_loss
    FROM epoch_losses)"""

CLASSIFY_LOGITS = f"""
    SELECT run_id, row_id, {probability()} AS probability, (logit >= 0)::INT AS prediction
    FROM {_LOGITS}"""

RUN_LOG_LOSS = f"""
    SELECT run_id, n_rows, n_batches, mean_loss, test_loss AS batch_mean_loss FROM {_RUN_METRICS}"""

RUN_CLASSIFICATION_METRICS = f"""
    SELECT run_id, n - tp - fp - fn - tn AS n_skipped, tp, fp, fn, tn, {confusion_ratios()}
    FROM (SELECT run_id, count(*) AS n, {counts()} FROM {_LOGITS} GROUP BY run_id)"""

RUN_ROC_AUC = f"""
    SELECT run_id, tp + fn AS n_positive, fp + tn AS n_negative, roc_auc
    FROM {classification_metrics(VALID_LOGITS, 'run_id')}"""

RUN_CALIBRATION = f"""
    SELECT run_id, least(floor(10 * p), 9)::INT AS band, count(*) AS n_rows,
        avg(p) AS mean_probability, avg(label) AS positive_rate
    FROM (SELECT *, {probability()} AS p FROM {VALID_LOGITS}) GROUP BY run_id, band"""

RUN_ROC_CURVES = f"""
    SELECT DISTINCT run_id, dense_rank() OVER downwards AS point_no, logit AS threshold_logit,
        (sum(label) OVER downwards)::BIGINT AS tp, (sum(1 - label) OVER downwards)::BIGINT AS fp,
        tp / nullif(sum(label) OVER whole, 0) AS recall,
        fp / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate,
        tp / (tp + fp) AS "precision"
    FROM {VALID_LOGITS}
    WINDOW whole AS (PARTITION BY run_id), downwards AS (PARTITION BY run_id ORDER BY logit DESC)"""

THRESHOLD_SWEEP = f"""
    SELECT *, {confusion_ratios()},
        row_number() OVER (PARTITION BY run_id ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best
    FROM (
        SELECT run_id, threshold_pct, {counts(f'{probability()} >= threshold_pct / 100')}
        FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM {VALID_LOGITS})
        GROUP BY run_id, threshold_pct)"""

RUN_METRICS_BY_INCOME = f"""
    WITH scores AS (
        SELECT run_id, label, logit, coalesce(income_category, 'Unknown') AS income_category
        FROM {VALID_LOGITS} LEFT JOIN ({QUANTILE_BIN}) USING (row_id))
    SELECT run_id, income_category, n_rows, accuracy, "precision", recall, f1_score, roc_auc
    FROM {classification_metrics('scores', 'run_id, income_category')}"""


def replay_early_stopping(patience_query: str) -> str:
    """Build a subquery that replays early stopping for each given ``run_id`` and ``patience``."""
    return f"""(
        WITH numbered AS (
            SELECT *, row_number() OVER run AS epoch,
                val_loss < coalesce(min(val_loss) OVER earlier, 'inf'::DOUBLE) AS improves
            FROM {_LOSSES}
            WINDOW run AS (PARTITION BY run_id ORDER BY step),
                earlier AS (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
        waiting AS (
            SELECT *, epoch - coalesce(
                max(epoch) FILTER (improves) OVER (PARTITION BY run_id ORDER BY step), 0) AS stale
            FROM numbered),
        judged AS (
            SELECT *, min(step) FILTER (stale >= patience) OVER (PARTITION BY run_id, patience) AS stop,
                stop IS NULL OR step <= stop AS used
            FROM waiting JOIN ({patience_query}) USING (run_id))
        SELECT run_id, patience, max(step) FILTER (used AND improves) AS best_step,
            min(val_loss) FILTER (used) AS best_val_loss, max(step) FILTER (used) AS stop_step,
            count(stop) > 0 AS stopped_early, (count(*) FILTER (used))::INT AS n_epochs,
            count(*) AS n_logged, min(val_loss) AS lowest
        FROM judged GROUP BY run_id, patience)"""


def _replay_all_runs(patience_values: list[int]) -> str:
    runs_query = "SELECT DISTINCT run_id FROM epoch_losses"
    return replay_early_stopping(
        f"SELECT run_id, unnest({patience_values}) AS patience FROM ({runs_query})"
    )


EARLY_STOPPING = (
    f"SELECT * EXCLUDE (patience, n_logged, lowest) FROM {_replay_all_runs([10])}"
)

_PATIENCES = [1, 2, 3, 5, 10, 20]

PATIENCE_SWEEP = f"""
    SELECT patience, count(run_id) AS n_runs, count(*) FILTER (stopped_early) AS n_stopped,
        coalesce(sum(n_epochs), 0)::BIGINT AS epochs_used,
        coalesce(sum(n_logged - n_epochs), 0)::BIGINT AS epochs_saved,
        count(*) FILTER (best_val_loss IS DISTINCT FROM lowest) AS n_worse,
        avg(best_val_loss) AS mean_best_loss
    FROM (SELECT unnest({_PATIENCES}) AS patience)
    LEFT JOIN (FROM {_replay_all_runs(_PATIENCES)} WHERE lowest IS NOT NULL) USING (patience)
    GROUP BY patience"""

LOSS_CURVES = f"""
    SELECT coalesce(params['optimizer'], 'unknown') AS optimizer,
        coalesce(params['activation'], 'unknown') AS activation, step, count(*) AS n_runs,
        avg(train_loss) AS mean_train_loss, avg(val_loss) AS mean_val_loss,
        median(val_loss) AS median_val_loss, min(val_loss) AS min_val_loss
    FROM {_LOSSES} LEFT JOIN training_runs USING (run_id)
    WHERE train_loss IS NOT NULL AND val_loss IS NOT NULL GROUP BY 1, 2, 3"""

_BEST_STEPS = f"""(
    SELECT run_id, first(step ORDER BY val_loss, step) AS best_step, min(val_loss) AS best_val_loss
    FROM {_LOSSES} WHERE val_loss IS NOT NULL GROUP BY run_id)"""

RUN_LEADERBOARD = f"""
    SELECT run_id, row_number() OVER (ORDER BY best_val_loss, started_at, run_id) AS place, run_name,
        {sql.each("params['@'] AS @", ('activation', 'optimizer', 'hidden_dims', 'learning_rate'))},
        best_step, best_val_loss, roc_auc
    FROM training_runs JOIN {_BEST_STEPS} USING (run_id) LEFT JOIN ({RUN_ROC_AUC}) USING (run_id)
    WHERE status = 'FINISHED'"""

PARAMETER_EFFECTS = f"""
    SELECT param_name, param_value, count(*) AS n_runs,
        count(*) FILTER (status = 'FINISHED') AS n_finished, count(diverged) AS n_diverged,
        count(best_val_loss) AS n_with_loss, min(best_val_loss) AS min_best_loss,
        avg(best_val_loss) AS mean_best_loss, median(best_val_loss) AS median_best_loss
    FROM (
        SELECT run_id, status, unnest(map_keys(params)) AS param_name,
            unnest(map_values(params)) AS param_value
        FROM training_runs)
    LEFT JOIN {_BEST_STEPS} USING (run_id)
    LEFT JOIN (
        SELECT DISTINCT run_id, true AS diverged FROM epoch_losses
        WHERE NOT isfinite(train_loss) OR NOT isfinite(val_loss)) USING (run_id)
    WHERE param_value IS NOT NULL GROUP BY param_name, param_value"""

_FINAL_METRICS = ("test_loss", "accuracy", "precision", "recall", "f1_score", "roc_auc")

RECORD_RUNS = f"""
    WITH evaluated AS {_RUN_METRICS}
    SELECT * FROM (
        SELECT run_id, 'param' AS kind, unnest(map_keys(params)) AS entry, 0 AS step,
            unnest(map_values(params)) AS text_value, NULL::DOUBLE AS number_value
        FROM training_runs
        UNION ALL
        SELECT run_id, 'epoch', name, step, NULL, value
        FROM {sql.unpivot(_LOSSES, ('train_loss', 'val_loss'), keep='run_id, step')}
        UNION ALL
        SELECT run_id, 'final', name, 0, NULL, value
        FROM {sql.unpivot('evaluated', _FINAL_METRICS, '"@"', 'run_id')})
    WHERE run_id IN (SELECT run_id FROM training_runs)"""
