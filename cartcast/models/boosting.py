"""Gradient-boosted trees that predict purchase probability from a user-item pair's counts."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.models.encoding import assemble_features, category_indexer, label_indexer
from cartcast.models.tally import prepare_training_rows
from cartcast.operators.examples import with_features
from cartcast.operators.joins import lookup
from cartcast.schema import COUNT_COLUMNS, FEATURE_COLUMNS
from cartcast.session import materialize
from cartcast.settings import SMALL_GBT_CONFIG, GBTConfig, FeatureWeights
from cartcast.sources.folders import Folder

CUTOFF = 0.5
SETTINGS_FILE = "boosting.json"


def _model_input(counts: DataFrame, config: GBTConfig) -> DataFrame:
    return assemble_features(with_features(counts, config.weights), config.inputs)


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted pipeline of indexers and a GBT classifier, with the config used to derive its features."""

    pipeline: PipelineModel
    boosting: GBTConfig

    @property
    def trees(self) -> GBTClassificationModel:
        return self.pipeline.stages[-1]

    def score(self, counts: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` to rows with columns type_1..type_4. No label column is required."""
        stages = [
            stage
            for stage in self.pipeline.stages
            if not isinstance(stage, StringIndexerModel)
        ]
        scored = PipelineModel(stages).transform(_model_input(counts, self.boosting))
        probability = vector_to_array("probability")[1].alias("probability")
        prediction = (F.col("probability") > CUTOFF).cast("double")
        return scored.select(*counts.columns, probability).withColumn(
            "prediction", prediction
        )

    def score_by_counts(self, counts: DataFrame) -> DataFrame:
        """Like `score`, but score each distinct count combination once. All features must derive from the counts."""
        counts = materialize(counts)
        scores = materialize(self.score(counts.select(COUNT_COLUMNS).distinct()))
        return lookup(counts, scores, COUNT_COLUMNS).select(
            *counts.columns, "probability", "prediction"
        )

    def loss_by_tree(self, weighted_examples: DataFrame) -> list[float]:
        """Return the mean log loss on the weighted examples after each boosting iteration."""
        encoded = PipelineModel(self.pipeline.stages[:-1]).transform(
            _model_input(weighted_examples, self.boosting)
        )
        # MLlib reports the deviance, which is twice the log loss.
        return [deviance / 2 for deviance in self.trees.evaluateEachIteration(encoded)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its config to `path`, overwriting any existing model."""
        folder = Folder(spark, path)
        folder.require_only("metadata", "stages", SETTINGS_FILE)
        self.pipeline.write().overwrite().save(path)
        folder.write_text(SETTINGS_FILE, json.dumps(asdict(self.boosting), indent=2))
        folder.mark_finished()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        """Load the model that `save` wrote to `path`. Raise FileNotFoundError if it is missing or incomplete."""
        folder = Folder(spark, path)
        if not folder.is_finished():
            raise FileNotFoundError(f"{path} holds no completely saved model")
        saved_config = json.loads(folder.read_text(SETTINGS_FILE))
        weights = FeatureWeights(
            **{name: tuple(values) for name, values in saved_config["weights"].items()}
        )
        config = GBTConfig(
            **{
                **saved_config,
                "inputs": tuple(saved_config["inputs"]),
                "weights": weights,
            }
        )
        return cls(PipelineModel.load(path), config)


def fit_purchase_model(
    weighted_examples: DataFrame,
    config: GBTConfig = SMALL_GBT_CONFIG,
    both_classes: bool = True,
) -> PurchaseModel:
    """Fit the indexers and GBT classifier on weighted examples. With `both_classes`, reject single-class data."""
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step,
        seed=config.seed,
        weightCol="weight",
    )
    indexers = []
    if config.max_categories is not None:
        indexers = [
            label_indexer(),
            category_indexer(config.max_categories, config.unseen_category),
        ]
        classifier.setLabelCol(indexers[0].getOutputCol()).setFeaturesCol(
            indexers[1].getOutputCol()
        )
    extra_cols = [
        name for name in config.inputs if name not in COUNT_COLUMNS + FEATURE_COLUMNS
    ]
    # The label indexer needs both classes: fitted on one, it would map that class to 0 regardless of its value.
    train_df = prepare_training_rows(
        weighted_examples, both_classes or bool(indexers), extra_cols
    )
    return PurchaseModel(
        Pipeline(stages=[*indexers, classifier]).fit(_model_input(train_df, config)),
        config,
    )
