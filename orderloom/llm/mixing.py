"""Mix sources according to target weights, with exact word counts.

Each source's documents are ordered by a pseudo-random hash and repeated until the source's word budget is used up.
The plan for a source is therefore a number of full epochs plus one cutoff in that order. Computing the cutoffs sorts
only a few numbers per document, and applying them does not shuffle any text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.documents import text_or_empty
from orderloom.llm.prefix_sums import SortedRanges
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import Scratch, materialize, temporary_scratch


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. `sources` has one row per source, with its `source_size`, `target`, full `epochs` and cutoff."""

    documents: DataFrame
    sized: DataFrame
    sources: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return the number of words `taken` from each input row across all epochs, with its source's statistics."""
        joined = join_summary(self.sized, self.sources, ["source"], nulls_match=True)
        size, key = F.col("size"), F.col("draw")
        last_epoch_words = F.when(key < F.col("cut_draw"), size).when(
            key == F.col("cut_draw"), _size_before_cutoff(size)
        )
        allocated_words = F.col("epochs") * size + F.coalesce(
            last_epoch_words, F.lit(0)
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            allocated_words.alias("taken"),
            "source",
            "epochs",
        )

    def rows(self, epoch_column: str | None = "epoch") -> DataFrame:
        """Return each document once per epoch that includes it. The document at the cutoff is truncated."""
        non_blank = self.documents.filter(F.col("text").rlike(r"\S"))
        nested = non_blank.select(
            F.struct("*").alias("document"), "source", _sampling_hash(self.seed)
        )
        joined = join_summary(nested, self.sources, ["source"], nulls_match=True)
        copies = F.expr("epochs + if(draw <= cut_draw, 1, 0)")
        repeated = joined.filter(copies > 0).withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), copies.cast("int") - 1))
        )
        text = F.col("document.text")
        is_cutoff = F.expr("epoch = epochs AND draw = cut_draw")
        truncated = F.when(
            is_cutoff, _first_words(text, _size_before_cutoff(_word_count(text)))
        ).otherwise(text)
        mixed = repeated.withColumn(
            "document", F.col("document").withField("text", truncated)
        ).filter(text != "")
        if epoch_column:
            mixed = mixed.withColumn(
                "document", F.col("document").withField(epoch_column, F.col("epoch"))
            )
        return mixed.select("document.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget` words across the `source` values by their `weights`. The default budget is the corpus size.

    `weights` has the columns `source` and `weight`. Each source's target is capped at `max_epochs` times its size. The
    excess is redistributed by weight, or left unallocated once every source is capped. Each source contributes exactly
    its rounded target.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing, nor do null or
    empty texts. Ids may be null and only affect the order. Duplicate rows are each counted and treated identically: if
    the cutoff falls on them, they split the remaining words, rounded down. Empty input produces an empty mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs has to be positive, and the budget must not be negative"
        )
    doc_sizes = materialize(
        documents.select(
            "doc_id",
            "source",
            _word_count(text_or_empty()).alias("size"),
            _sampling_hash(seed),
        )
    )
    with temporary_scratch(documents.sparkSession) as scratch:
        targets = _compute_targets(doc_sizes, weights, budget, max_epochs, scratch)
        sources = join_summary(
            targets,
            _compute_cutoffs(doc_sizes, targets, scratch),
            ["source"],
            "left",
            nulls_match=True,
        )
        return MixPlan(documents, doc_sizes, materialize(sources), seed)


def _compute_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: int | None,
    max_epochs: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each source's `target` word count, split into full `epochs` and a remainder (`rest`)."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources, totals = scratch.store_with(
        join_summary(
            source_sizes, positive_weights, ["source"], "left", nulls_match=True
        ),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    budget = (totals["size"] or 0) if budget is None else budget
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    # Water-filling: sources reach their caps in this order. Words per unit of weight peak at the first uncapped source.
    sorted_sources = SortedRanges.of(
        sources.filter("weight > 0"), [], [cap / weight, "source"], scratch
    )
    prefix_sums = sorted_sources.with_sums_before(spent=cap, weight_spent=weight).rows
    words_per_weight = F.try_divide(
        float(budget) - F.col("spent"),
        (totals["weight"] or 0.0) - F.col("weight_spent"),
    )
    scale_factor = prefix_sums.agg(F.max(words_per_weight)).first()[0] or 0.0
    target = F.least(cap.cast("double"), F.coalesce(weight, F.lit(0.0)) * scale_factor)
    return sources.withColumn("target", target).selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )


def _compute_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each source with a partial final epoch, return the cutoff hash, its word count and how many words to keep."""
    hash_sizes = doc_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    offsets = (
        SortedRanges.of(hash_sizes, ["source"], ["draw"], scratch)
        .with_sums_before(start=F.col("size"))
        .rows
    )
    return (
        join_summary(
            offsets, targets.select("source", "rest"), ["source"], nulls_match=True
        )
        .filter("start < rest AND rest <= start + size")
        .selectExpr(
            "source",
            "draw AS cut_draw",
            "size AS cut_size",
            "rest - start AS cut_words",
        )
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("draw")


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def _size_before_cutoff(size: Column) -> Column:
    return F.call_function(
        "div", size.cast("decimal(19)") * F.col("cut_words"), F.col("cut_size")
    )


def _first_words(text: Column, count: Column) -> Column:
    return F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), ""
    )
