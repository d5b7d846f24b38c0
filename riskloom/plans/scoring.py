"""Scoring job: compute risk scores from raw intake forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.functions.columns import finite, named
from riskloom.learning.scoring import RiskModel
from riskloom.operators.cleaning import coerce_numeric, require_columns
from riskloom.sources.versions import replace_table


def score_forms(forms_df: DataFrame, model: RiskModel, output_path: str) -> DataFrame:
    """Deduplicate and score forms, then overwrite and return the table at ``output_path``.

    Incomplete forms are retained: ``n_missing`` counts each form's missing or invalid measures.
    """
    recipe = model.preparation.recipe
    require_columns(forms_df, [recipe.key, *recipe.inputs])
    parsed_df = coerce_numeric(forms_df, recipe.inputs).dropDuplicates([recipe.key])
    n_missing = sum(finite(name).isNull().cast("int") for name in recipe.inputs)
    scores_df = model.score(parsed_df.withColumn("n_missing", n_missing)).select(
        named(recipe.key),
        lit(model.model_id).cast("bigint").alias("model_id"),
        "n_missing",
        "probability",
        "prediction",
    )
    return replace_table(scores_df, output_path)
