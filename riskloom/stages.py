"""Feature preparation and classification as ``pyspark.ml`` stages that can be saved in a Pipeline.

model = Pipeline(stages=[FeaturePreparer(), NetworkClassifier()]).fit(train_df)
model.save(path)
PipelineModel.load(path).transform(new_df)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from riskloom import screening
from riskloom.learning.network import Network
from riskloom.learning.options import TrainingOptions
from riskloom.learning.scoring import score
from riskloom.learning.trainer import fit_network
from riskloom.operators.cleaning import assemble_features, feature_vector
from riskloom.operators.preparation import FeatureState, Preparation, fit_preparation
from riskloom.recipe import Recipe


class _DefaultParamsPersistence(DefaultParamsReadable, DefaultParamsWritable):
    """All params are JSON-serializable, so Spark's default reader and writer are sufficient."""


class _HasRecipe(Params):
    recipe = Param(Params._dummy(), "recipe", "the fields of the Recipe")

    def _get_recipe(self) -> Recipe:
        return Recipe.from_dict(self.getOrDefault(self.recipe))


class FeaturePreparer(Estimator, _HasRecipe, _DefaultParamsPersistence):
    """Fits the capping, binning and scaling steps of a recipe."""

    def __init__(self, recipe: Recipe = screening.RECIPE):
        super().__init__()
        self._set(recipe=asdict(recipe))

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        return FeaturePreparerModel(fit_preparation(dataset, self._get_recipe()))


class FeaturePreparerModel(Model, _HasRecipe, _DefaultParamsPersistence):
    """Transforms raw measures into model features."""

    states = Param(
        Params._dummy(), "states", "the fitted state of each numeric feature"
    )

    def __init__(self, preparation: Preparation | None = None):
        super().__init__()
        if preparation is not None:
            states = {
                name: state._asdict() for name, state in preparation.states.items()
            }
            self._set(recipe=asdict(preparation.recipe), states=states)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        serialized_states = self.getOrDefault(self.states)
        states = {
            name: FeatureState(**fields) for name, fields in serialized_states.items()
        }
        return Preparation(self._get_recipe(), states).transform(dataset)


class NetworkClassifier(
    Estimator, HasInputCols, HasLabelCol, _DefaultParamsPersistence
):
    """Trains the network with early stopping. Missing features are imputed with 0."""

    keyCol = Param(Params._dummy(), "keyCol", "the unique key that orders the rows")
    options = Param(Params._dummy(), "options", "the training options, as text")

    def __init__(
        self,
        options: TrainingOptions = TrainingOptions(),
        features: Sequence[str] = screening.FEATURES,
        label: str = screening.LABEL,
        key: str = screening.KEY,
    ):
        super().__init__()
        self._set(
            options=options.to_text(),
            inputCols=list(features),
            labelCol=label,
            keyCol=key,
        )

    def _fit(self, dataset: DataFrame) -> NetworkClassifierModel:
        key = self.getOrDefault(self.keyCol)
        features = self.getInputCols()
        options = TrainingOptions.from_text(self.getOrDefault(self.options))
        examples = assemble_features(dataset, features, self.getLabelCol(), keep=[key])
        return NetworkClassifierModel(
            fit_network(examples, key, features, options).network
        )


class NetworkClassifierModel(Model, _DefaultParamsPersistence):
    """Adds the ``logit``, ``probability`` and ``prediction`` columns."""

    network = Param(Params._dummy(), "network", "the network's shape and weights")

    def __init__(self, network: Network | None = None):
        super().__init__()
        if network is not None:
            self._set(network=network.to_record())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = Network.from_record(self.getOrDefault(self.network))
        features = feature_vector(dataset, network.feature_names)
        return score(
            dataset.withColumn("features", features), network, network.feature_names
        )
