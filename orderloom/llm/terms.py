"""Term matching and selection of terms that predict a label.

A term is a lowercase word without punctuation, or a stem: a word prefix, written `idiot*`.
A term with a plus suffix, such as `trash+`, only matches texts where it is frequent: at least two occurrences, plus one
per 500 words. This distinguishes abuse from incidental use of a word that also has a harmless meaning.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words

STEM_LENGTHS = range(4, 9)
FREQUENT_TERM_MARKER = "+"

_WORDS_PER_OCCURRENCE = 500
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
# Non-ASCII quotation marks, dashes and similar punctuation.
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„…"


def find_term_matches(
    texts: pa.Array, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term index) matches as two parallel arrays."""
    text_indices, word_ids, forms = _word_forms(texts)
    term_to_index = {term: index for index, term in enumerate(terms)}
    width = max(len(terms), 1)
    pairs = []
    base_terms = list({term.removesuffix(FREQUENT_TERM_MARKER) for term in terms})
    base_indices, frequent_indices = (
        np.array([term_to_index.get(term + suffix, -1) for term in base_terms], int)
        for suffix in ("", FREQUENT_TERM_MARKER)
    )
    for form in forms:
        rows, term_ids, is_frequent = _term_occurrences(
            text_indices,
            pc.index_in(form, pa.array(base_terms, pa.string())).take(word_ids),
        )
        for indices in (
            base_indices[term_ids],
            np.where(is_frequent, frequent_indices[term_ids], -1),
        ):
            pairs.append(rows[indices >= 0] * width + indices[indices >= 0])
    return np.divmod(words.distinct(np.concatenate(pairs)), width)


def select_predictive_terms(
    sample: DataFrame, limit: int, least_precision: float, least_evidence: float
) -> list[str]:
    """Return up to `limit` terms with a high mean label in `sample` `(text, label, weight)`, strongest evidence first.

    Labels range from 0 to 1, and each text is weighted by `weight`. A term's evidence is the log-likelihood ratio of
    the mean label of its matching texts against the mean label of the whole sample.
    """
    weighted = sample.selectExpr("text", "weight", "weight * label AS label")
    prior = weighted.agg(F.sum("label") / F.sum("weight")).first()[0]
    if prior is None or not 0 < prior < 1:
        return []
    partial_counts = words.map_texts(
        weighted, _count_terms, "term string, texts double, labels double"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("labels").alias("labels")
    )
    precision = F.col("labels") / F.col("texts")
    evidence = F.round(
        F.col("texts")
        * (
            _kl_divergence_term(precision, prior)
            + _kl_divergence_term(1 - precision, 1 - prior)
        ),
        6,
    )
    predictive_terms = totals.filter(
        (precision >= max(least_precision, prior)) & (evidence >= least_evidence)
    )
    top_terms = predictive_terms.orderBy(
        evidence.desc(), F.length("term").desc(), "term"
    ).limit(limit)
    return [row.term for row in top_terms.collect()]


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)


def _word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each token's text index and word id, plus the words and stems by word id (null if too short to stem)."""
    data, offsets = words.raw_bytes(texts)
    tokens, text_indices = words.split(
        words.as_binary(_PUNCTUATION_TO_SPACE.take(data), offsets).view(pa.string())
    )
    encoded = tokens.dictionary_encode()
    vocabulary = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION))
    lengths = pc.utf8_length(vocabulary)
    forms = [vocabulary]
    for length in STEM_LENGTHS:
        eligible_words = pc.if_else(pc.greater_equal(lengths, length), vocabulary, None)
        forms.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(eligible_words, 0, length), "*", ""
            )
        )
    return text_indices, encoded.indices.to_numpy(), forms


def _term_occurrences(
    text_indices: np.ndarray, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct non-null (text index, term id) pairs, and whether each term is frequent in its text."""
    pairs = (
        text_indices[term_ids.is_valid().to_numpy(False)] << 32
        | term_ids.drop_null().to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    rows = pairs >> 32
    return (
        rows,
        pairs - (rows << 32),
        counts >= 2 + np.bincount(text_indices)[rows] // _WORDS_PER_OCCURRENCE,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_indices, word_ids, forms = _word_forms(batch["text"])
        for encoded in (form.dictionary_encode() for form in forms):
            rows, term_ids, is_frequent = _term_occurrences(
                text_indices, encoded.indices.take(word_ids)
            )
            for suffix, selector in (
                ("", slice(None)),
                (FREQUENT_TERM_MARKER, is_frequent),
            ):
                weight_arrays = (
                    batch[name].to_numpy()[rows[selector]]
                    for name in ("weight", "label")
                )
                text_counts, label_sums = (
                    np.bincount(term_ids[selector], weights).astype(float)
                    for weights in weight_arrays
                )
                terms = pc.binary_join_element_wise(
                    encoded.dictionary.take(np.flatnonzero(text_counts)), suffix, ""
                )
                yield pa.record_batch(
                    {
                        "term": terms,
                        "texts": text_counts[text_counts > 0],
                        "labels": label_sums[text_counts > 0],
                    }
                )
