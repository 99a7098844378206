"""Shared feature and training helpers. Each model is an end-to-end pipeline, so a saved model can score raw rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel, Predictor
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import DOUBLE, schema
from orderloom.sources.records import from_records
from orderloom.sources.scratch import materialize

# Without standardization, regularization shrinks the coefficients of rare stores but barely affects large sellers.
# Training stops only on the convergence tolerance, usually after a few dozen iterations.
LINEAR_SETTINGS = {"standardization": False, "maxIter": 2**31 - 1, "tol": 1e-4}


@dataclass(frozen=True)
class HashedFeatures:
    """Categorical features defined by named SQL expressions and hashed into a vector of size 2^`bits`.

    Feature hashing needs no vocabulary of stores or pincodes, so the model size is fixed and unseen values need no
    special handling. Missing values form their own category.
    """

    categories: Mapping[str, str]
    bits: int = 16

    def fit(self, estimator: Predictor, examples: DataFrame) -> PipelineModel:
        """Fit a pipeline on `examples`, which must contain the raw columns and a numeric `label`.

        Examples with identical features (and class, for classifiers) are aggregated into one weighted row, so each
        iteration scans the distinct rows rather than the full history. Least squares uses each group's mean label.
        Sorting makes the estimator's floating-point sums independent of the input row order.
        """
        feature_cols = [f"feature_{name}" for name in self.categories]
        feature_exprs = (
            f"coalesce(string({sql}), '') AS {name}"
            for name, sql in zip(feature_cols, self.categories.values())
        )
        extractor = SQLTransformer(
            statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
        )
        hasher = FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=1 << self.bits
        )

        group_cols = (
            [*feature_cols, F.col("label").alias("class")]
            if isinstance(estimator, Classifier)
            else feature_cols
        )
        weighted_examples = (
            extractor.transform(examples)
            .groupBy(*group_cols)
            .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
            .sortWithinPartitions(*feature_cols, "label")
        )
        model = estimator.setWeightCol("weight").fit(
            hasher.transform(materialize(weighted_examples))
        )
        return PipelineModel(
            [extractor, hasher, _without_summary(model, examples.sparkSession)]
        )


def _without_summary(model: Model, spark: SparkSession) -> Model:
    """Drop the training summary: it references the session, which Spark 4.1 cannot serialize after observing a metric."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def with_prior(examples: DataFrame, *labels: float) -> DataFrame:
    """Add one pseudo-example per label, with all other columns null.

    These have a negligible effect on real data, but allow training on an empty or single-class dataset.
    """
    pseudo_examples = from_records(
        examples.sparkSession,
        ({"label": label} for label in labels),
        schema(label=DOUBLE),
    )
    return examples.unionByName(pseudo_examples, allowMissingColumns=True)


def positive_class_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]
