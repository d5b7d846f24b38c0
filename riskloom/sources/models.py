"""Save and load fitted state as plain Parquet tables, which are portable and contain no pickled code."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskloom.learning.network import NETWORK_SCHEMA, Network
from riskloom.learning.scoring import RiskModel
from riskloom.operators.preparation import STATE_SCHEMA, Preparation
from riskloom.recipe import Recipe
from riskloom.runtime import checkpoint, create_local_dataframe
from riskloom.sources import storage
from riskloom.sources.versions import VersionedFolder, current_path

MODEL_SCHEMA = f"model_id bigint, {NETWORK_SCHEMA}"

# Networks that are used together are serialized to every task, so network tables are paginated.
NETWORKS_PER_PAGE = 256


def build_network_table(
    spark: SparkSession, networks: Mapping[int, Network]
) -> DataFrame:
    """Build a DataFrame with one row per network, keyed by ``model_id``."""
    rows = [
        {"model_id": model_id, **network.to_record()}
        for model_id, network in networks.items()
    ]
    return create_local_dataframe(spark, rows, MODEL_SCHEMA)


def iter_network_pages(networks_df: DataFrame) -> Iterator[dict[int, Network]]:
    """Yield pages of networks in ascending ``model_id`` order. Raise ``ValueError`` if there are none."""

    def fetch_page(df: DataFrame) -> dict[int, Network]:
        records = df.orderBy("model_id").limit(NETWORKS_PER_PAGE).toArrow().to_pylist()
        return {record["model_id"]: Network.from_record(record) for record in records}

    if not (page := fetch_page(networks_df)):
        raise ValueError("there are no stored models")
    while page:
        yield page
        page = (
            fetch_page(networks_df.filter(col("model_id") > max(page)))
            if len(page) == NETWORKS_PER_PAGE
            else {}
        )


def map_network_pages(
    networks_df: DataFrame, func: Callable[[dict[int, Network]], DataFrame]
) -> DataFrame:
    """Apply ``func`` to each page and union the results, checkpointing full pages to release their networks."""
    results = [
        checkpoint(func(page)) if len(page) == NETWORKS_PER_PAGE else func(page)
        for page in iter_network_pages(networks_df)
    ]
    return reduce(DataFrame.unionByName, results)


def get_latest_network(networks_df: DataFrame) -> tuple[int, Network]:
    """Return the highest ``model_id`` and its network."""
    return next(
        iter_network_pages(networks_df.orderBy(desc("model_id")).limit(1))
    ).popitem()


def save_networks(
    spark: SparkSession, networks: Mapping[int, Network], folder: str
) -> None:
    """Append networks to the ``networks`` table in an output folder."""
    build_network_table(spark, networks).coalesce(1).write.parquet(
        f"{folder}/networks", "append"
    )


def read_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``networks`` table from an output folder, or from its latest version."""
    return spark.read.schema(MODEL_SCHEMA).parquet(
        f"{current_path(spark, folder)}/networks"
    )


def save_preparation(
    spark: SparkSession, preparation: Preparation, folder: str
) -> None:
    """Write the ``preparation`` table and its ``recipe.json`` to an output folder."""
    preparation.to_frame(spark).coalesce(1).write.parquet(f"{folder}/preparation")
    recipe_json = json.dumps(asdict(preparation.recipe), indent=2)
    storage.write_bytes(spark, f"{folder}/recipe.json", recipe_json.encode())


def load_preparation(spark: SparkSession, folder: str) -> Preparation:
    """Load the preparation from an output folder, or from its latest version."""
    folder = current_path(spark, folder)
    recipe = Recipe.from_dict(
        json.loads(storage.read_bytes(spark, f"{folder}/recipe.json"))
    )
    state = spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/preparation")
    return Preparation.from_frame(state, recipe)


def find_preparation(spark: SparkSession, folder: str) -> Preparation | None:
    """Load the folder's preparation, or return None if it has none."""
    has_recipe = storage.exists(spark, f"{current_path(spark, folder)}/recipe.json")
    return load_preparation(spark, folder) if has_recipe else None


def publish_model(
    spark: SparkSession,
    root: str,
    network: Network,
    preparation: Preparation | None = None,
    beside: Mapping[int, Network] | None = None,
) -> Network:
    """Save a network and its preparation as a new version, and return the reloaded network.

    Its ``model_id`` is higher than that of any earlier version and of the extra networks in ``beside``.
    """
    folder = VersionedFolder(spark, root)
    beside = dict(beside or {})
    model_id = max([0, *beside, *(version.number for version in folder.versions())]) + 1
    with folder.publish(model_id) as version:
        save_networks(spark, beside | {model_id: network}, version.path)
        if preparation is not None:
            save_preparation(spark, preparation, version.path)
    return get_latest_network(read_networks(spark, version.path))[1]


def load_risk_model(spark: SparkSession, root: str) -> RiskModel:
    """Load the latest network saved by ``publish_model``, along with its preparation."""
    folder = current_path(spark, root)
    return RiskModel(
        load_preparation(spark, folder),
        *get_latest_network(read_networks(spark, folder)),
    )
