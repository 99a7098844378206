"""Toxicity scoring with weak supervision.

Labeling functions (lexicons and patterns) vote on every document. A label model estimates each function's reliability
and converts the votes into soft labels. A logistic regression over term and pattern features is trained on those
labels, so it also learns words that no labeling function covers. Optional manual labels add corpus-specific lexicons
and anchor the label model; the classifier is never trained on them directly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.documents import SampleLimit, uniform_hash, sample_texts
from orderloom.llm.label_model import LabelModel, fit_label_model
from orderloom.llm.linear import CumulativeLink, SparseRows, fit_cumulative_link
from orderloom.llm.terms import select_predictive_terms, find_term_matches
from orderloom.llm.voters import LabelingFunctions
from orderloom.sources.scratch import temporary_scratch

# Bounds the number of distinct vote bitmasks.
MAX_VOTERS = 20

_MIN_LEXICON_PRECISION = 0.7
_MIN_GAIN = 3


@dataclass(frozen=True)
class ToxicityFeatures:
    """Binary match features: one for each of `terms`, followed by one for each pattern in `voters`."""

    terms: Sequence[str]
    voters: LabelingFunctions

    @property
    def width(self) -> int:
        return len(self.terms) + len(self.voters.patterns)

    def of(self, texts: pa.Array) -> SparseRows:
        (rows, term_ids), (pattern_rows, pattern_ids) = find_term_matches(
            texts, self.terms
        ), np.nonzero(self.voters.matches(texts))
        rows = np.append(rows, pattern_rows)
        columns = np.append(term_ids, len(self.terms) + pattern_ids)
        order = np.argsort(rows, kind="stable")
        return SparseRows(rows[order], columns[order], np.ones(len(rows)), len(texts))

    def collect(self, sample: DataFrame) -> tuple[SparseRows, np.ndarray, np.ndarray]:
        """Collect the features, labels and weights of a size-limited sample to the driver."""

        def extract_feature_indices(texts: pa.Array) -> pa.Array:
            features = self.of(texts)
            return pa.ListArray.from_arrays(
                words.group_offsets(features.rows, len(texts)), features.columns
            )

        table = sample.select(
            "doc_id",
            "label",
            "weight",
            words.apply_text_udf(extract_feature_indices, "array<long>"),
        ).toArrow()
        _, labels, weights, feature_indices = (
            column.combine_chunks() for column in table.sort_by("doc_id").columns
        )
        rows = pc.list_parent_indices(feature_indices).to_numpy()
        columns = feature_indices.flatten().to_numpy()
        return (
            SparseRows(rows, columns, np.ones(len(rows)), len(feature_indices)),
            labels.to_numpy(),
            weights.to_numpy(),
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: ToxicityFeatures
    label_model: LabelModel
    classifier: CumulativeLink

    def score(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add a `score` from 0 to 1 and a `predicted` flag: 1 if the score is at least `threshold`, otherwise 0.

        The score depends only on the text, which is not truncated, so abuse at the end of a long text counts in full.
        Duplicate rows get the same score. Null or empty text scores as non-toxic. Empty input returns no rows.
        """
        score = words.apply_text_udf(self._chances, "double")
        return documents.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def _chances(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.classifier.tail_chances(self.features.of(texts))[:, 0])


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: LabelingFunctions = LabelingFunctions(),
    max_learned_lexicons: int = 8,
    max_terms: int = 4096,
    bound: SampleLimit = SampleLimit(),
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train on labeling function votes over all `documents`, plus optional manual `labels` `(doc_id, toxic)`.

    Lexicons are learned from a sample of the labeled documents. The classifier uses up to `max_terms` terms beyond
    those in the lexicons. It is trained on a weighted sample of all documents that favors those with a vote, to include
    enough toxic examples even when they are rare. Both samples are limited by `bound`. Multiple labels for one id are
    averaged; null labels and labels without a document are ignored. With no training signal, nothing is predicted toxic.
    """
    if len(labeling_functions.names) + max_learned_lexicons > MAX_VOTERS:
        raise ValueError(
            f"there can be {MAX_VOTERS} voters at most, the learned lexicons included"
        )
    if labels is None:
        labels = documents.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    manual_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg((F.col("toxic").cast("int") > 0).cast("int")).alias("label"))
        .dropna()
    )
    with temporary_scratch(documents.sparkSession) as scratch:
        learned_terms = _select_covering_terms(
            sample_texts(documents, manual_labels, bound, scratch), max_terms
        )
        lexicons = {
            f"learned {n}": learned_terms[n::max_learned_lexicons]
            for n in range(min(max_learned_lexicons, len(learned_terms)))
        }
        labeling_functions = LabelingFunctions(
            {**labeling_functions.lexicons, **lexicons}, labeling_functions.patterns
        )
        votes, metrics = scratch.store_with(
            documents.select(
                "doc_id",
                words.apply_text_udf(labeling_functions.ballots, "long").alias(
                    "ballot"
                ),
            ),
            voted=F.count_if(F.col("ballot") > 0),
            silent=F.count_if(F.col("ballot") == 0),
        )
        label_model = _fit_label_model_to_votes(
            votes, manual_labels, labeling_functions
        )

        def predict_soft_labels(texts: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(labeling_functions.ballots(texts).to_numpy())
            )

        unlabeled_sample = sample_texts(
            documents,
            _balance_classes(votes, metrics["voted"], metrics["silent"], bound.rows),
            bound,
            scratch,
        )
        sample = scratch.store(
            unlabeled_sample.withColumn(
                "label", words.apply_text_udf(predict_soft_labels, "double")
            )
        )
        predictive_terms = select_predictive_terms(
            sample, max_terms, least_precision=0.5, least_evidence=14
        )
        features = ToxicityFeatures(
            list(dict.fromkeys(labeling_functions.terms + predictive_terms)),
            labeling_functions,
        )
        feature_matrix, soft_labels, weights = features.collect(sample)
    # One empty, non-toxic example anchors the intercept when the sample alone cannot determine it.
    empty_example = features.of(pa.array([""])), np.array([[1.0, 0.0]])
    examples = [
        (
            feature_matrix,
            np.stack([1 - soft_labels, soft_labels], axis=1) * weights[:, None],
        ),
        empty_example,
    ]
    return ToxicityModel(
        features, label_model, fit_cumulative_link(examples, features.width, 2, penalty)
    )


def _balance_classes(
    votes: DataFrame, flagged_count: int, unflagged_count: int, sample_rows: int
) -> DataFrame:
    """Return the ids of all documents with a vote, downsampling the rest to match their count or fill the sample.

    Each `weight` is the inverse sampling probability, which keeps scores calibrated to the full corpus.
    """
    unflagged_weight = max(
        unflagged_count / max(flagged_count, sample_rows - flagged_count, 1), 1.0
    )
    weight = F.when(F.col("ballot") > 0, 1.0).otherwise(unflagged_weight)
    # Hash twice so this downsampling is independent of the hash-based sampling that follows.
    downsampled = votes.withColumn("draw", F.xxhash64("doc_id")).filter(
        uniform_hash("draw") * weight < 1
    )
    return downsampled.groupBy("doc_id").agg(F.min(weight).alias("weight"))


def _select_covering_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select a few high-precision terms that cover most toxic texts, using greedy set cover.

    A word that appears in toxic texts by chance is skipped, because better terms already cover those texts.
    """
    sample = sample.withColumn("weight", F.lit(1.0))
    candidates = select_predictive_terms(
        sample, max_terms, _MIN_LEXICON_PRECISION, least_evidence=8
    )
    matches, labels, _ = ToxicityFeatures(
        candidates, LabelingFunctions({}, {})
    ).collect(sample)
    row_gains = (labels - _MIN_LEXICON_PRECISION) / (1 - _MIN_LEXICON_PRECISION)
    selected_terms = []
    while (term_gains := matches.transposed_times(row_gains, len(candidates))).max(
        initial=0
    ) >= _MIN_GAIN:
        selected_terms.append(candidates[term_gains.argmax()])
        covered_rows = matches.rows[matches.columns == term_gains.argmax()]
        row_gains[covered_rows] = np.minimum(row_gains[covered_rows], 0)
    return selected_terms


def _fit_label_model_to_votes(
    votes: DataFrame, manual_labels: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    counts = F.count_if(F.isnull("label")), F.sum(1 - F.col("label")), F.sum("label")
    histogram = (
        votes.join(manual_labels, "doc_id", "left")
        .groupBy("ballot")
        .agg(*counts)
        .toArrow()
        .sort_by("ballot")
    )
    vote_masks, unlabeled_counts, *labeled_counts = (
        column.fill_null(0).to_numpy() for column in histogram.columns
    )
    return fit_label_model(
        vote_masks,
        unlabeled_counts,
        np.stack(labeled_counts),
        len(labeling_functions.names),
    )
