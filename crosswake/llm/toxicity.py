"""A toxicity classifier on averaged subword embeddings (after Joulin et al., 2016).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged and
fed into a linear softmax layer, and both are trained jointly. A misspelt or newly inflected insult
still shares most of its n-grams, and so most of its vector, with the forms seen in training.

A few words can determine the label of a long text, and averaging dilutes them. Spark therefore
first counts every n-gram over all labelled texts. Every n-gram that is significantly more common in
toxic texts gets an embedding, with no cap on their number and a learning rate scaled by its
evidence; the rest share the zero vector. N-grams associated with clean texts are never selected,
since harmless words do not offset an insult.

A score depends on the whole text and on no other column. Duplicate rows get the same score, rows
without an id are scored but excluded from training, and empty input gives empty output.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    lit,
    ln,
    log1p,
    size,
    xxhash64,
    zeroifnull,
)

from crosswake.llm.arrays import (
    columns,
    from_lists,
    offsets_of,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    sorted_unique,
    to_lists,
    to_structs,
)
from crosswake.llm.batches import MEGABYTE, map_texts, sanitize_text, text_slices
from crosswake.llm.frames import checkpoint, join_labels
from crosswake.llm.words import character_ngrams, code_points, distinct_tokens
from crosswake.operators.frames import broadcast_if_small, union_all

THRESHOLD = 0.3

_NGRAM_SIZES = range(3, 7)
_HASH_BITS = 22
_SLICE_BYTES = 2 * MEGABYTE
_BAG_SCHEMA = "struct<rows: array<int>, shares: array<double>>"

# Critical value of the G statistic at p = 0.001.
_SIGNIFICANT_G = 10.83
# At or above this log odds ratio, an n-gram almost never occurs in clean texts.
_DECISIVE_LOG_ODDS = 5


@dataclass(frozen=True)
class Training:
    """Training settings. Gradient descent uses at most `max_documents_per_class` per class.

    Documents are sampled by a hash of their id. Gradients are computed on the driver if the bags
    hold at most `max_local_entries` n-grams in total, and otherwise in one Spark job per step.
    """

    max_documents_per_class: int = 10_000
    max_local_entries: int = 16_000_000
    dimensions: int = 16
    steps: int = 600
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The `embeddings` of the hashed `ngrams`, and a softmax layer over clean and toxic."""

    ngrams: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty texts use only the bias."""
        return map_texts(text, self._probabilities, "double", _SLICE_BYTES)

    @cached_property
    def _log_odds_by_hash(self) -> np.ndarray:
        """Log odds per n-gram hash. Averaging and projection are both linear, so they commute."""
        table = np.zeros(2**_HASH_BITS)
        table[self.ngrams] = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        return table

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        word_ids, offsets, subwords = _extract_subwords(texts)
        totals, counts = 0, 0
        for hashes, word_offsets in subwords:
            totals = totals + reduce_rows(self._log_odds_by_hash[hashes], word_offsets)
            counts = counts + np.diff(word_offsets)
        sizes = np.maximum(reduce_rows(counts[word_ids], offsets), 1)
        log_odds = (
            reduce_rows(totals[word_ids], offsets) / sizes + self.bias[1] - self.bias[0]
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training: Training = Training()
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `label`: 1 for toxic, 0 for clean.

    Null labels are ignored, and null texts are treated as empty. Without any labels every text
    scores about 0; with labels of only one class, every text scores as that class.
    """
    labelled_ids = checkpoint(
        join_labels(documents.select("doc_id").distinct(), labels)
    )
    class_sizes = np.zeros(2)
    for label, count in labelled_ids.groupBy("label").count().collect():
        class_sizes[label] = count
    if not class_sizes.all():
        bias = np.array([0, 10.0 if class_sizes[1] else -10.0])
        return ToxicityModel(np.empty(0, int), np.empty((0, 1)), np.zeros((1, 2)), bias)

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    ngrams, evidence = _select_significant_ngrams(
        texts.join(broadcast_if_small(labelled_ids), "doc_id"), training
    )
    sample = union_all(
        _sample_class_ids(labelled_ids, label, class_sizes[label], training)
        for label in (0, 1)
    )
    bag = map_texts(
        "text", partial(_build_ngram_bags, ngrams=ngrams), _BAG_SCHEMA, _SLICE_BYTES
    )
    examples = texts.join(broadcast(sample), "doc_id").select(
        "doc_id", "label", bag.alias("bag")
    )
    examples = examples.groupBy("doc_id", "label").agg(F.max("bag").alias("bag"))
    examples = checkpoint(examples.select("doc_id", "label", "bag.*"))
    gradient_fn = _make_gradient_fn(examples, class_sizes, training)
    return _train(gradient_fn, ngrams, evidence, class_sizes, training)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, keeping all columns."""
    return documents.filter(model.score() < threshold)


def _sample_class_ids(
    labelled_ids: DataFrame, label: int, class_size: float, training: Training
) -> DataFrame:
    """Sample a class's lowest-hash ids, prefiltering so only about twice as many are sorted."""
    unit_hash = xxhash64("doc_id", lit(training.seed)) / 2.0**64 + 0.5
    fraction = (2 * training.max_documents_per_class + 100) / class_size
    candidates = labelled_ids.filter((col("label") == label) & (unit_hash < fraction))
    return candidates.orderBy(unit_hash, "doc_id").limit(
        training.max_documents_per_class
    )


def _extract_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Iterator]:
    """Return each word's vocabulary index, per-text offsets, and the vocabulary's n-grams."""
    words, word_ids, offsets = distinct_tokens(pc.ascii_split_whitespace(texts))
    normalized = pc.utf8_lower(
        pc.ascii_trim(words, string.punctuation)
    ).dictionary_encode()
    ngrams = character_ngrams(
        *code_points(normalized.dictionary), _NGRAM_SIZES, _HASH_BITS
    )
    return normalized.indices.to_numpy()[word_ids], offsets, ngrams


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by class. Words are deduplicated within each text."""
    counts = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in batches:
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            word_ids, offsets, subwords = _extract_subwords(batch["text"][chunk])
            text_idx, word_idx = np.divmod(
                sorted_unique(offsets_to_row_indices(offsets) << 32 | word_ids), 2**32
            )
            labels = batch["label"][chunk].to_numpy()[text_idx]
            for hashes, word_offsets in subwords:
                for label in (0, 1):
                    doc_freq = np.bincount(
                        word_idx[labels == label], minlength=len(word_offsets) - 1
                    )
                    np.add.at(
                        counts[label],
                        hashes,
                        doc_freq.astype(np.int32).repeat(np.diff(word_offsets)),
                    )
    seen = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"ngram": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_significant_ngrams(
    examples: DataFrame, training: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams that a G-test associates with toxicity, and their evidence scores.

    Evidence rises steeply with the log odds ratio, up to 1, and is discounted when few texts
    support it. The scale is fixed, so a common insult does not keep rarer ones from being learned.
    """
    counts = examples.mapInArrow(_count_ngrams, "ngram long, clean int, toxic int")
    classes = "clean", "toxic"
    counts = checkpoint(
        counts.groupBy("ngram").agg(*(F.sum(c).alias(c) for c in classes))
    )
    totals = counts.agg(*((zeroifnull(F.sum(c)) + 1).alias(c) for c in classes)).first()
    # Scale each class's counts to the size of the whole corpus.
    scaled = {c: col(c) * (sum(totals) / totals[c]) for c in classes}
    ngram_count = col("clean") + col("toxic")
    g_statistic = 2 * sum(
        zeroifnull(col(c) * ln(scaled[c] / ngram_count)) for c in classes
    )
    log_odds_ratio = log1p(scaled["toxic"]) - log1p(scaled["clean"])
    strength = least(log_odds_ratio / _DECISIVE_LOG_ODDS, lit(1.0))
    evidence = strength**4 * (g_statistic / (g_statistic + 20)) ** 2
    significant = counts.filter((log_odds_ratio > 0) & (g_statistic > _SIGNIFICANT_G))
    # Safe to collect: there is at most one row per hash value.
    scored = (
        significant.select("ngram", evidence.alias("evidence"))
        .toArrow()
        .sort_by("ngram")
    )
    ngrams, evidence = columns(scored, "ngram", "evidence")
    return ngrams, evidence


def _build_ngram_bags(texts: pa.Array, ngrams: np.ndarray) -> pa.Array:
    """Return each text's embedding indices (`rows`) and their `shares` of all its n-grams."""
    row_by_hash = np.zeros(2**_HASH_BITS, np.int32)
    row_by_hash[ngrams] = np.arange(1, len(ngrams) + 1)
    word_ids, offsets, subwords = _extract_subwords(texts)
    word_to_text = offsets_to_row_indices(offsets)
    packed_keys = []
    counts = 0
    for hashes, word_offsets in subwords:
        rows = row_by_hash[hashes]
        embedded_offsets = offsets_of(rows > 0)[word_offsets]
        n_embedded = np.diff(embedded_offsets)[word_ids]
        matched_rows = (
            rows[rows > 0][concat_ranges(embedded_offsets[word_ids], n_embedded)] - 1
        )
        packed_keys.append(np.repeat(word_to_text, n_embedded) << 32 | matched_rows)
        counts = counts + np.diff(word_offsets)
    keys, occurrences = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_idx, rows = np.divmod(keys, 2**32)
    shares = occurrences / reduce_rows(counts[word_ids], offsets)[text_idx]
    bag_offsets = text_idx.searchsorted(np.arange(len(offsets)))
    return to_structs(
        rows=to_lists(rows, bag_offsets), shares=to_lists(shares, bag_offsets)
    )


def _make_gradient_fn(
    examples: DataFrame, class_sizes: np.ndarray, training: Training
) -> Callable:
    """Build the full-batch gradient function, reweighting classes to their true proportions."""
    sizes = examples.groupBy("label").agg(F.count("*"), F.sum(size("rows"))).collect()
    _, n_examples, n_entries = np.array(sorted(sizes)).T
    importance = class_sizes / class_sizes.sum() / n_examples
    if n_entries.sum() <= training.max_local_entries:
        batches = examples.toArrow().sort_by("doc_id").to_batches(max_chunksize=1024)
        return partial(_cross_entropy_gradient, batches, importance)

    def compute_distributed_gradient(terms: np.ndarray) -> np.ndarray:
        def compute_partition_gradient(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gradient = _cross_entropy_gradient(batches, importance, terms)
            nonzero = np.flatnonzero(gradient)
            yield pa.record_batch({"term": nonzero, "blame": gradient[nonzero]})

        by_term = examples.mapInArrow(
            compute_partition_gradient, "term long, blame double"
        ).groupBy("term")
        totals = by_term.agg(F.sum("blame").alias("blame")).toArrow()
        return np.bincount(*columns(totals, "term", "blame"), len(terms))

    return compute_distributed_gradient


def _cross_entropy_gradient(
    examples: Iterable[pa.RecordBatch], importance: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Compute the loss gradient with respect to `terms`: each n-gram's log odds, then the bias."""
    gradient = np.zeros(len(terms))
    for batch in examples:
        (rows, offsets), (shares, _) = from_lists(batch["rows"]), from_lists(
            batch["shares"]
        )
        rows = rows.astype(np.intp)
        labels = batch["label"].to_numpy()
        log_odds = reduce_rows(terms[rows] * shares, offsets) + terms[-1]
        errors = importance[labels] * (np.exp(-np.logaddexp(0, -log_odds)) - labels)
        gradient += np.bincount(
            rows, shares * errors.repeat(np.diff(offsets)), len(terms)
        )
        gradient[-1] += errors.sum()
    return gradient


def _train(
    gradient_fn: Callable,
    ngrams: np.ndarray,
    evidence: np.ndarray,
    class_sizes: np.ndarray,
    training: Training,
) -> ToxicityModel:
    """Minimize the cross-entropy loss with full-batch Adam."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((len(ngrams), training.dimensions))
    weights = rng.standard_normal((training.dimensions, 2))
    bias = np.log(class_sizes)
    parameters = (embeddings, weights, bias)
    lr_scales = (evidence[:, None], 1, 1)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    # With two classes, only the difference between the logits matters.
    contrast = np.array([-1.0, 1.0])

    for step in range(1, training.steps + 1):
        term_grad = gradient_fn(
            np.append(embeddings @ weights @ contrast, bias @ contrast)
        )
        logit_grad = np.outer(term_grad[:-1], contrast)
        gradients = (
            logit_grad @ weights.T,
            embeddings.T @ logit_grad,
            term_grad[-1] * contrast,
        )
        for parameter, gradient, (mean, mean_sq), lr_scale in zip(
            parameters, gradients, moments, lr_scales
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-12)
            )
            parameter -= training.learning_rate * lr_scale * direction
    return ToxicityModel(ngrams, embeddings, weights, bias)
