"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from riskloom.queries.inputs_sql import (
    LATEST_LABELS,
    FORMS,
    counts,
    confusion_ratios,
    unpivot,
    to_utc,
)
from riskloom.queries.runs_sql import replay_early_stopping
from riskloom.queries.scoring_sql import SCORED_FORMS
from riskloom.screening import MEASURES

STREAM_SCORE_INTAKE = (
    f"SELECT row_id, person_id, probability, prediction FROM {SCORED_FORMS}"
)

STREAM_LATEST_RISK = f"""
    SELECT person_id, row_id, probability, prediction FROM {SCORED_FORMS} WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY person_id ORDER BY measured_at DESC NULLS LAST, row_id DESC) = 1"""

STREAM_DAILY_PROFILE = f"""
    WITH forms AS (FROM {FORMS} WHERE measured_at IS NOT NULL)
    SELECT {to_utc('measured_at')}::DATE AS measured_on, name AS feature, count(*) AS n_rows,
        count(*) FILTER ({to_utc('received_at')} > {to_utc('measured_at')} + INTERVAL 24 HOURS) AS n_late,
        count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
        avg(value) AS mean, stddev_samp(value) AS std
    FROM {unpivot('forms', MEASURES, keep='measured_at, received_at')} GROUP BY 1, 2"""

STREAM_LIVE_METRICS = f"""
    SELECT *, {confusion_ratios()}
    FROM (SELECT site, {counts()} FROM {SCORED_FORMS} JOIN {LATEST_LABELS} USING (row_id) GROUP BY site)"""

_RUN_PATIENCE = """
    SELECT run_id,
        coalesce(nullif(TRY_CAST(regexp_extract(params['patience'], '^[0-9]{1,9}$') AS INT), 0), 10)
            AS patience
    FROM (SELECT DISTINCT run_id FROM epoch_losses) LEFT JOIN training_runs USING (run_id)"""

STREAM_EARLY_STOPPING = f"""
    SELECT run_id, patience, best_step, best_val_loss,
        CASE WHEN stopped_early THEN stop_step END AS stop_step
    FROM {replay_early_stopping(_RUN_PATIENCE)}"""
