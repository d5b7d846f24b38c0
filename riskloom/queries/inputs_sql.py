"""Shared DuckDB SQL fragments. Each public constant is a subquery."""

from riskloom.screening import FEATURES, INCOME_BINS, MEASURES, WEIGHT_BINS


def each(template: str, names=MEASURES, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(value: str) -> str:
    """Return SQL that casts a value to double, replacing NaN and infinity with null."""
    return f"CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END"


def number(text: str) -> str:
    """Return SQL that parses a decimal literal, yielding null for invalid input."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite_or_null(f"TRY_CAST(trim({text}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def cell(text: str) -> str:
    """Return SQL that coerces text as in training: its numeric value, 1 for true, otherwise 0."""
    return (
        f"coalesce({number(text)}, CASE WHEN lower({text}) = 'true' THEN 1 ELSE 0 END)"
    )


def unpivot(table: str, columns, value_template: str = "@", keep: str = "") -> str:
    """Return a subquery that unpivots ``columns`` to ``name`` and ``value``, retaining ``keep``."""
    select_template = (
        f"SELECT '@' AS name, {value_template} AS value, {keep} FROM {table}"
    )
    return f"({each(select_template, columns, ' UNION ALL ')})"


def names_subquery(names) -> str:
    """Return a subquery with one row per ``name``."""
    return f"(SELECT unnest({list(names)}) AS name)"


def pearson(x: str, y: str) -> str:
    """Return SQL for the pairwise-complete Pearson correlation, null if either input is constant."""
    not_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = each(
        f"min(@) {not_null_filter} < max(@) {not_null_filter}", (x, y), " AND "
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def bin_level(value: str, edges: str, levels) -> str:
    """Return SQL that maps a value to the level of its right-closed bin."""
    when_clauses = [
        f"WHEN {value} <= {edges}[{i}] THEN '{level}'"
        for i, level in enumerate(levels[:-1], 1)
    ]
    return f"CASE {' '.join(when_clauses)} WHEN {value} IS NOT NULL THEN '{levels[-1]}' END"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def loss(logit: str = "logit") -> str:
    """Return SQL for the per-row binary cross-entropy against ``label``."""
    margin = f"({logit} * (1 - 2 * label))"
    return f"CASE WHEN {margin} > 40 THEN {margin} ELSE ln(1 + exp({margin})) END"


def probability(logit: str = "logit") -> str:
    """Return SQL for the sigmoid of a logit."""
    return f"CASE WHEN {logit} < -700 THEN 0 ELSE 1 / (1 + exp(-{logit})) END"


def counts(predicted_positive: str = "logit >= 0") -> str:
    """Return SQL aggregates for the four confusion matrix counts."""
    return f"""
        count(*) FILTER (label = 1 AND {predicted_positive}) AS tp,
        count(*) FILTER (label = 0 AND {predicted_positive}) AS fp,
        count(*) FILTER (label = 1 AND NOT ({predicted_positive})) AS fn,
        count(*) FILTER (label = 0 AND NOT ({predicted_positive})) AS tn"""


def confusion_ratios() -> str:
    """Return SQL for accuracy, precision, recall and F1 score from the confusion matrix counts."""
    return """
        coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""


def classification_metrics(scores_table: str, group_keys: str) -> str:
    """Return a subquery with all metrics per group. ROC AUC uses the rank sum of the positives."""
    return f"""(
        SELECT *, {confusion_ratios()},
            (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
        FROM (
            SELECT {group_keys}, count(*) AS n_rows, avg({loss()}) AS mean_loss, {counts()},
                sum(label * mid_rank) AS rank_sum
            FROM (
                SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY logit)
                    + (count(*) OVER (PARTITION BY {group_keys}, logit) - 1) / 2 AS mid_rank
                FROM {scores_table})
            GROUP BY {group_keys}))"""


def mean_batch_loss(scores_table: str, group_keys: str) -> str:
    """Return a subquery that averages the mean losses of 64-row batches within each group."""
    return f"""(
        SELECT {group_keys}, count(*) AS n_batches, avg(batch_loss) AS test_loss
        FROM (
            SELECT {group_keys}, avg({loss()}) AS batch_loss
            FROM (
                SELECT *, (row_number() OVER (PARTITION BY {group_keys} ORDER BY row_id) - 1) // 64 AS batch
                FROM {scores_table})
            GROUP BY {group_keys}, batch)
        GROUP BY {group_keys})"""


def apply_preparation(table: str) -> str:
    """Return a subquery that maps measures to the twelve features using the stored preparation."""

    def lookup_param(field: str, feature: str = "@") -> str:
        return f"(SELECT {field} FROM saved_preparation WHERE feature = '{feature}')"

    low = lookup_param("cap_low")
    high = lookup_param("cap_high")
    capped_exprs = each(
        f"CASE WHEN @ < {low} THEN {low} WHEN @ > {high} THEN {high} ELSE @ END AS @"
    )
    scaled_exprs = each(
        f"(@ - {lookup_param('center')}) / {lookup_param('spread')} AS @", FEATURES[:6]
    )
    indicator_exprs = ", ".join(
        f"coalesce({bin_level(b.measure, lookup_param('edges', b.measure), b.levels)} = '{level}', false)::INT"
        f" AS {indicator}"
        for b in (WEIGHT_BINS, INCOME_BINS)
        for level, indicator in zip(b.levels[1:], b.indicators)
    )
    return f"""(
        SELECT * REPLACE ({scaled_exprs})
        FROM (
            SELECT *, hrs_exercise_wk * exercise_intensity AS exercise_level, {indicator_exprs}
            FROM (SELECT * REPLACE ({capped_exprs}) FROM {table})))"""


def score_rows(features_table: str, models_table: str = "saved_models") -> str:
    """Return a subquery that scores feature rows with each model, adding ``model_id`` and ``logit``."""
    when_clauses = each("WHEN '@' THEN coalesce(@, 0)::DOUBLE", FEATURES, " ")
    layer_query = f"""
        SELECT *, list_transform(feature_names, lambda n: CASE n {when_clauses} END) AS x
        FROM {features_table} JOIN {models_table} ON true"""
    for block in ("blocks[1]", "blocks[2]", "blocks[3]"):
        linear_expr = f"list_dot_product({block}.weights[u]::DOUBLE[], x) + {block}.bias[u]::DOUBLE"
        batch_norm_expr = f"""
            ({linear_expr} - {block}.bn_mean[u]::DOUBLE) / sqrt({block}.bn_var[u]::DOUBLE + 1e-5)
            * {block}.bn_scale[u]::DOUBLE + {block}.bn_shift[u]::DOUBLE"""
        layer_query = f"""
            SELECT * REPLACE (list_transform(
                list_transform(range(1, len({block}.bias) + 1), lambda u: {batch_norm_expr}),
                lambda z: CASE WHEN activation = 'tanh' THEN tanh(z) WHEN z > 0 THEN z
                    WHEN activation = 'elu' THEN exp(z) - 1
                    WHEN activation = 'leaky_relu' THEN 0.01 * z ELSE 0 END) AS x)
            FROM ({layer_query})"""
    return f"""(
        SELECT * EXCLUDE (x, blocks, feature_names, out_weights),
            list_dot_product(out_weights::DOUBLE[], x) + out_bias::DOUBLE AS logit
        FROM ({layer_query}))"""


RAW = f"(SELECT * REPLACE ({each(finite_or_null('@') + ' AS @')}) FROM health_records)"

FENCES = f"""(
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (
        SELECT name AS feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM {names_subquery(MEASURES)} LEFT JOIN {unpivot(RAW, MEASURES)} USING (name) GROUP BY name))"""

OUTLIERS = f"""(
    SELECT *, coalesce(outlier_pct > 1, false) AS capped
    FROM (
        SELECT f.*, count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS n_outliers,
            100 * n_outliers / nullif(count(name), 0) AS outlier_pct
        FROM {unpivot(RAW, MEASURES)} RIGHT JOIN {FENCES} f ON name = feature
        GROUP BY feature, q1, q3, iqr, lower_fence, upper_fence))"""

_CAPS = each(
    "any_value([lower_fence, upper_fence]) FILTER (capped AND feature = '@') AS @_caps"
)
_CLIPPED = "CASE WHEN @ < @_caps[1] THEN @_caps[1] WHEN @ > @_caps[2] THEN @_caps[2] ELSE @ END AS @"

CAPPED = f"""(
    SELECT *, hrs_exercise_wk * exercise_intensity AS exercise_level
    FROM (
        SELECT row_id, {each(_CLIPPED)}, is_diabetic
        FROM {RAW} JOIN (SELECT {_CAPS} FROM {OUTLIERS}) ON true))"""

_CAST_TO_FLOAT = (
    f"coalesce({finite_or_null('TRY_CAST(' + cell('@') + ' AS FLOAT)')}, 0)::FLOAT AS @"
)

CLEANED = f"""(
    SELECT row_id, split_name, {each(_CAST_TO_FLOAT, FEATURES)}, ({cell('is_diabetic')} = 1)::INT AS label
    FROM prepared_rows)"""

FORMS = f"""(
    SELECT * REPLACE ({each(number('@') + ' AS @')})
    FROM (SELECT DISTINCT * EXCLUDE (note) FROM intake_rows))"""

LATEST_LABELS = """(
    SELECT row_id, is_diabetic AS label FROM intake_labels WHERE is_diabetic IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, is_diabetic DESC) = 1)"""

LATEST_MODEL = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"

VALID_LOGITS = """(
    SELECT DISTINCT run_id, row_id, is_diabetic AS label, logit + 0.0 AS logit
    FROM test_logits WHERE is_diabetic IN (0, 1) AND isfinite(logit))"""
