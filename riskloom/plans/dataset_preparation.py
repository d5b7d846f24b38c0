"""Prepare many datasets in one job, each with its own schema, statistics and train/test split.

Each row stores its values in an array, and the fitted state has one row per file and feature. The job
therefore runs the same few steps for any number of files, and no file has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    first,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from riskloom import screening
from riskloom.functions.columns import clip, finite, integer_divide
from riskloom.functions.parsing import parse_boolean, parse_number
from riskloom.operators.dataset_reports import schema_verdicts
from riskloom.operators.features import bin_probabilities, scaling_aggregate
from riskloom.operators.joins import join_group_stats
from riskloom.operators.ordering import with_positions
from riskloom.operators.outliers import exceeds_outlier_threshold
from riskloom.operators.preparation import FENCE_TOLERANCE
from riskloom.operators.profiling import range_aggregates
from riskloom.operators.quantiles import grouped_quantiles
from riskloom.operators.splitting import DEFAULT_SEED, draw, share_of
from riskloom.recipe import Recipe
from riskloom.runtime import checkpoint, materialize, write_tables
from riskloom.sources.datasets import Datasets
from riskloom.sources.versions import VersionedFolder

_FEATURE_KEYS = ["path", "feature_no"]


def prepare_each(
    datasets: Datasets,
    output: str,
    recipe: Recipe = screening.RECIPE,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare and split each valid file independently, returning one row per input row and feature.

    Numeric columns outside the recipe are capped and kept but not scaled, and booleans become 1 or 0.
    The tables published under ``output`` are ``train``, ``test``, ``features`` (each file's feature
    names and fitted state), ``ranges`` and ``skipped`` (each excluded file and the reason).
    """
    spark = datasets.files.sparkSession
    schema_checks = checkpoint(
        schema_verdicts(datasets, recipe.measures, recipe.label).select(
            "path", "verdict"
        )
    )
    valid_files = datasets.schemas.join(
        schema_checks.filter(col("verdict") == "ok"), "path"
    )
    raw, columns = _numeric_rows(datasets, valid_files, recipe.label)

    caps = checkpoint(_fit_caps(raw, columns, recipe))
    capped = _apply_caps_and_interactions(raw, caps, recipe)
    state = checkpoint(_fit_scaling_and_bin_edges(capped, caps, recipe))
    quotas = checkpoint(_train_quotas(raw, test_share))
    failures = (
        schema_checks.filter(col("verdict") != "ok")
        .union(
            quotas.filter(~col("can_split")).select(
                "path", lit("too_few_rows_to_split")
            )
        )
        .union(
            state.filter("repeats_an_edge").select("path", lit("repeated_bin_edges"))
        )
    )
    skipped = failures.groupBy("path").agg(F.max("verdict").alias("reason"))

    valid_quotas = quotas.join(skipped, "path", "anti")
    state = state.join(valid_quotas, "path", "semi")
    prepared = _assign_splits(
        _transform_features(capped, state, recipe), valid_quotas, seed
    ).withColumnRenamed("label", recipe.label)
    tables = {
        name: prepared.filter(col("split_name") == name) for name in ("train", "test")
    } | {
        "features": _append_indicator_features(state, recipe),
        "ranges": state.select(*_FEATURE_KEYS, "feature", "range.*"),
        "skipped": skipped,
    }
    with VersionedFolder(spark, output).publish() as version:
        write_tables(spark, version.path, tables)

    def read_published(*names: str) -> DataFrame:
        return spark.read.schema(tables[names[0]].schema).parquet(
            *(f"{version.path}/{name}" for name in names)
        )

    long_df = _explode_features(
        read_published("train", "test"), "row_no", "split_name", recipe.label
    )
    named_df = join_group_stats(
        long_df,
        read_published("features").select(*_FEATURE_KEYS, "feature"),
        _FEATURE_KEYS,
    )
    return named_df.select(
        "path", "row_no", "feature_no", "feature", "value", "split_name", recipe.label
    )


def _explode_features(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    exploded = df.select(
        "path", *passthrough_columns, posexplode("values").alias("feature_no", "value")
    )
    return exploded.withColumn("feature_no", col("feature_no") + 1)


def _with_feature_stats(
    df: DataFrame, feature_stats: DataFrame, *stat_columns: str
) -> DataFrame:
    """Add ``facts``, an array of the file's per-feature statistics ordered by ``feature_no``."""
    sorted_stats = sort_array(
        collect_list(struct("feature_no", "feature", *stat_columns))
    )
    return join_group_stats(
        df, feature_stats.groupBy("path").agg(sorted_stats.alias("facts")), ["path"]
    )


def _get_feature_element(array: str, name: str) -> Column:
    return element_at(array, array_position("facts.feature", name).cast("int"))


def _numeric_rows(
    datasets: Datasets, files: DataFrame, label: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows parsed into ``label`` and ``values``, and a DataFrame of feature names and types."""
    names = col("column_names")

    def drop_label(array: str | Column) -> Column:
        return F.filter(array, lambda _, index: names[index] != label)

    def parse_cell(cell: Column) -> Column:
        return coalesce(parse_number(cell), parse_boolean(cell).cast("double"))

    parsed = datasets.rows_of(files.select("path", names)).select(
        "path",
        "row_no",
        parse_cell(element_at("cells", array_position(names, label).cast("int")))
        .cast("int")
        .alias("label"),
        transform(drop_label("cells"), parse_cell).alias("values"),
    )
    header = arrays_zip(
        names.alias("feature"), col("column_types").alias("column_type")
    )
    return materialize(parsed), _explode_features(
        files.withColumn("values", drop_label(header))
    ).select(*_FEATURE_KEYS, "value.*")


def _fit_caps(df: DataFrame, columns: DataFrame, recipe: Recipe) -> DataFrame:
    quartiles = grouped_quantiles(
        _explode_features(df), _FEATURE_KEYS, "value", {"q1": 0.25, "q3": 0.75}
    )
    long_df = join_group_stats(
        _explode_features(df),
        columns.join(quartiles, _FEATURE_KEYS, "left"),
        _FEATURE_KEYS,
    )
    value = col("value")
    iqr_margin = recipe.whisker * (col("q3") - col("q1"))
    low = col("q1") - iqr_margin
    high = col("q3") + iqr_margin
    is_outlier = (col("column_type") != "boolean") & ~value.between(
        low - FENCE_TOLERANCE, high + FENCE_TOLERANCE
    )
    is_capped = exceeds_outlier_threshold(count_if(is_outlier), recipe.min_outlier_pct)
    return long_df.groupBy(*_FEATURE_KEYS, "feature").agg(
        when(is_capped, first(low)).alias("cap_low"),
        when(is_capped, first(high)).alias("cap_high"),
        struct(*range_aggregates(value)).alias("raw_range"),
    )


def _apply_caps_and_interactions(
    df: DataFrame, caps: DataFrame, recipe: Recipe
) -> DataFrame:
    """Cap outliers, then append the recipe's interaction terms computed from the capped values."""
    capped = _with_feature_stats(df, caps, "cap_low", "cap_high").withColumn(
        "values",
        zip_with(
            "values",
            "facts",
            lambda value, stats: clip(value, stats["cap_low"], stats["cap_high"]),
        ),
    )
    interactions = [
        finite(
            _get_feature_element("values", p.left)
            * _get_feature_element("values", p.right)
        )
        for p in recipe.interactions
    ]
    return materialize(
        capped.withColumn("values", concat("values", F.array(*interactions))).drop(
            "facts"
        )
    )


def _fit_scaling_and_bin_edges(
    capped: DataFrame, caps: DataFrame, recipe: Recipe
) -> DataFrame:
    interaction_names = [interaction.name for interaction in recipe.interactions]
    features = _append_features(caps, interaction_names)
    long_df = join_group_stats(
        _explode_features(capped),
        features.select(*_FEATURE_KEYS, "feature"),
        _FEATURE_KEYS,
    )
    value, name = col("value"), col("feature")
    moments = long_df.groupBy(*_FEATURE_KEYS).agg(
        scaling_aggregate(value).alias("scaling"),
        struct(*range_aggregates(value)).alias("range"),
    )

    probs_by_measure = {
        binning.measure: bin_probabilities(binning) for binning in recipe.binnings
    }
    aliases = {
        p: f"quantile_{i}"
        for i, p in enumerate({p for probs in probs_by_measure.values() for p in probs})
    }
    quantiles = grouped_quantiles(
        long_df.filter(name.isin(*probs_by_measure)),
        _FEATURE_KEYS,
        "value",
        {v: p for p, v in aliases.items()},
    )
    bounds = coalesce(
        *[
            when(name == measure, F.array(*map(aliases.get, probs)))
            for measure, probs in probs_by_measure.items()
        ]
    )
    widths = transform(bounds, lambda bound, index: bound - get(bounds, index - 1))

    is_scaled = name.isin(*recipe.measures) | col("raw_range").isNull()
    return (
        features.join(moments, _FEATURE_KEYS)
        .join(quantiles, _FEATURE_KEYS, "left")
        .select(
            *_FEATURE_KEYS,
            "feature",
            "cap_low",
            "cap_high",
            F.slice(bounds, 2, array_size(bounds) - 2).alias("edges"),
            when(is_scaled, col("scaling.center")).otherwise(0.0).alias("center"),
            when(is_scaled, col("scaling.spread")).otherwise(1.0).alias("spread"),
            coalesce("raw_range", "range").alias("range"),
            (
                name.isin(*probs_by_measure)
                & coalesce(array_min(widths) <= FENCE_TOLERANCE, lit(True))
            ).alias("repeats_an_edge"),
        )
    )


def _append_features(features: DataFrame, names: list[str]) -> DataFrame:
    """Append the named features after each file's existing ones, leaving their statistics null."""
    new_features = (
        features.groupBy("path")
        .count()
        .select("*", posexplode(lit(names).cast("array<string>")))
    )
    feature_no = (col("count") + col("pos") + 1).cast("int")
    return features.unionByName(
        new_features.select(
            "path", feature_no.alias("feature_no"), col("col").alias("feature")
        ),
        allowMissingColumns=True,
    )


def _append_indicator_features(state: DataFrame, recipe: Recipe) -> DataFrame:
    indicators = [name for binning in recipe.binnings for name in binning.indicators]
    return _append_features(state.drop("range", "repeats_an_edge"), indicators)


def _transform_features(
    capped: DataFrame, state: DataFrame, recipe: Recipe
) -> DataFrame:
    def get_bin_index(measure: str) -> Column:
        edges = _get_feature_element("facts.edges", measure)
        value = _get_feature_element("values", measure)
        return size(F.filter(edges, lambda edge: value > edge + FENCE_TOLERANCE))

    scaled = zip_with(
        "values",
        "facts",
        lambda value, stats: (value - stats["center"]) / stats["spread"],
    )
    indicators = [
        (get_bin_index(binning.measure) == bin_index).cast("double")
        for binning in recipe.binnings
        for bin_index in range(1, len(binning.levels))
    ]
    df = _with_feature_stats(capped, state, "edges", "center", "spread")
    return df.withColumn("values", concat(scaled, F.array(*indicators))).drop("facts")


def _train_quotas(df: DataFrame, test_share: float) -> DataFrame:
    """Compute each file's training row counts for classes 0 and 1, as in ``splitting.train_quotas``."""
    n_rows = count("*")
    n_positive = count_if(col("label") == 1)
    n_train = share_of(n_rows, 1 - test_share)
    n_minority = least(n_positive, n_rows - n_positive)
    positive_quota = integer_divide(2 * n_train * n_positive + n_rows - 1, 2 * n_rows)
    n_classes = 1 + (n_minority > 0).cast("int")
    return df.groupBy("path").agg(
        F.array(n_train - positive_quota, positive_quota).alias("quotas"),
        ((n_minority != 1) & (least(n_train, n_rows - n_train) >= n_classes)).alias(
            "can_split"
        ),
    )


def _assign_splits(df: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    randomized = df.withColumn("draw", draw("row_no", seed, "test"))
    ranked = join_group_stats(
        with_positions(randomized, ["path", "label"], ["draw", "row_no"]),
        quotas,
        ["path"],
    )
    split_name = when(col("position") < col("quotas")[col("label")], "train").otherwise(
        "test"
    )
    return ranked.select(*df.columns, split_name.alias("split_name"))
