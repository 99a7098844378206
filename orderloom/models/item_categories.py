"""Predict missing consolidated item categories from the items that have one.

The model is naive Bayes. Because categories are free text and stores have high cardinality, it is stored as tables
derived from counts, and scoring is done with joins.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.keys import PROVIDER_KEY_SQL
from orderloom.functions.text import null_if_empty
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import materialize

ITEM_FEATURES = {
    "fine_category": "lower(trim(item_category))",
    "domain": "domain_code",
    "fine_category_in_domain": "concat_ws('|', lower(trim(item_category)), domain_code)",
    "store": PROVIDER_KEY_SQL,
}
_SMOOTHING = 0.01


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes tables. A category's log score is `base` (all features unseen) plus each seen feature's `gain`.

    `labels` has the columns `label` and `base`; `evidence` also has `feature` and `gain`.
    """

    labels: DataFrame
    evidence: DataFrame

    def save(self, path: str) -> None:
        self.labels.write.parquet(f"{path}/labels")
        self.evidence.write.parquet(f"{path}/evidence")

    @classmethod
    def load(cls, path: str) -> "CategoryModel":
        return cls(
            *(
                SparkSession.active().read.parquet(f"{path}/{table_name}")
                for table_name in ("labels", "evidence")
            )
        )


def item_records(feed: DataFrame) -> DataFrame:
    """Return deduplicated order feed records with the model inputs and `known_category` (null if not provided)."""
    known_category = null_if_empty("item_consolidated_category").alias("known_category")
    input_cols = ("item_category", "domain_code", "seller_np", "provider_id")
    return feed.select(
        "record_id", "row_updated_at", *input_cols, known_category
    ).distinct()


def train(records: DataFrame) -> CategoryModel:
    """Fit the model in one pass over the labeled records. If there are none, the model predicts null."""
    labeled_features = records.select(
        F.col("known_category").alias("label"), F.explode(_features()).alias("feature")
    ).dropna()
    counts = materialize(labeled_features.groupBy("feature", "label").count())
    smoothed_total = (
        F.sum("count") + _SMOOTHING * counts.select("feature").distinct().count()
    )
    base = F.log(F.sum("count")) + len(ITEM_FEATURES) * (
        math.log(_SMOOTHING) - F.log(smoothed_total)
    )
    labels = counts.groupBy("label").agg(base.alias("base"))
    gain = F.log1p(F.col("count") / _SMOOTHING).alias("gain")
    return CategoryModel(
        labels,
        join_summary(counts, labels, ["label"]).select(
            "feature", "label", "base", gain
        ),
    )


def score(model: CategoryModel, records: DataFrame) -> DataFrame:
    """Add `predicted_category` to each record. Each distinct feature combination is scored once."""
    featurized = records.withColumn("features", _features())
    exploded_features = (
        featurized.select("features")
        .distinct()
        .withColumn("feature", F.explode("features"))
    )
    total_gains = (
        exploded_features.join(model.evidence, "feature")
        .groupBy("features", "label", "base")
        .agg(F.sum("gain").alias("gain"))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    candidate = F.struct(
        F.round(F.col("base") + F.col("gain"), 9).alias("score"), "label"
    )
    best_candidates = total_gains.groupBy("features").agg(
        F.max(candidate).alias("best")
    )
    fallback_score, fallback_label = model.labels.agg(
        F.max(F.struct("base", "label"))
    ).first()[0] or (0.0, None)
    predicted = F.when(
        F.col("best.score") > fallback_score, F.col("best.label")
    ).otherwise(fallback_label)
    scored = join_summary(featurized, best_candidates, ["features"], "left")
    return scored.select(*records.columns, predicted.alias("predicted_category"))


def _features() -> Column:
    """Build the array of hashed features, treating a missing value as its own feature."""
    return F.array(
        *(
            F.xxhash64(F.lit(name), F.expr(f"nvl({sql}, '')"))
            for name, sql in ITEM_FEATURES.items()
        )
    )
