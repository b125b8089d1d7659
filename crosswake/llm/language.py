"""Document-level and span-level language identification.

A word's script restricts its candidates to the languages written in that script, and each
candidate is scored by character n-gram frequencies. Viterbi decoding over the words, with a penalty
for each language switch, gives the spans. The text is assigned the language with the most letters.

Predictions use the full text and no other column, so duplicate rows get the same result. In
training, duplicates count each time, null texts add no n-grams, and empty input learns no language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from crosswake.llm.arrays import (
    offsets_of,
    concat_ranges,
    reduce_rows,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
    to_structs,
)
from crosswake.llm.batches import MEGABYTE, map_texts, sanitize_text, text_slices
from crosswake.llm.scripts import N_SCRIPTS, letter_runs, script_table
from crosswake.llm.words import character_ngrams, code_points, distinct_tokens

UNDETERMINED = "und"
# The model takes half a megabyte for each language.
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0

_NGRAM_SIZES = range(1, 5)
_HASH_BITS = 17
_N_CELLS = N_SCRIPTS + 2**_HASH_BITS
_MIN_SCRIPT_SHARE = 0.05
# Log likelihoods relative to the best candidate: the per-word floor and the script mismatch score.
_WORD_FLOOR, _RULED_OUT = -10.0, -100.0
_SLICE_BYTES = 4 * MEGABYTE
_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>"


@dataclass(frozen=True)
class _Words:
    """Dictionary-encoded words of a batch of texts. `forms` maps each occurrence to its form."""

    forms: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    form_letters: np.ndarray
    form_lengths: np.ndarray
    form_scripts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, scripts: np.ndarray) -> "_Words":
        tokens, token_ids, text_offsets = distinct_tokens(pc.split_pattern(texts, " "))
        characters, token_offsets = code_points(pc.utf8_lower(tokens))
        starts, ends, form_scripts = letter_runs(characters, token_offsets, scripts)
        first_forms = starts.searchsorted(token_offsets)
        form_counts = np.diff(first_forms)[token_ids]
        forms = concat_ranges(first_forms[token_ids], form_counts)

        positions = offsets_of(np.diff(token_offsets)[token_ids] + 1)
        positions = positions[:-1] - np.repeat(
            positions[text_offsets[:-1]], np.diff(text_offsets)
        )
        positions = (
            np.repeat(positions - token_offsets[token_ids], form_counts) + starts[forms]
        )
        letters = characters[concat_ranges(starts, ends - starts)]
        offsets = offsets_of(form_counts)[text_offsets]
        return cls(forms, positions, offsets, letters, ends - starts, form_scripts)

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        form_offsets = offsets_of(self.form_lengths)
        return character_ngrams(
            self.form_letters, form_offsets, _NGRAM_SIZES, _HASH_BITS
        )


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and script usage for each of `languages`, most frequent first."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    scripts: np.ndarray

    def predict(
        self, text: Column | str = "text", switch_penalty: float = SWITCH_PENALTY
    ) -> Column:
        """Return a struct of each text's `lang`, `score` and `spans` (as code point offsets).

        The score is the language's share of the letters times the model's confidence on those
        letters. The result is `und` with score 0 if the text is null or has no letters, or if the
        model is empty. Ties and scripts that no language uses resolve to the most frequent language.
        """
        # Memory per slice scales with the number of words times the number of languages.
        slice_bytes = _SLICE_BYTES * 8 // max(len(self.languages), 8)
        predict = partial(self._predict, switch_penalty=switch_penalty)
        return map_texts(text, predict, _PREDICTION_SCHEMA, slice_bytes)

    def _form_scores(self, words: _Words) -> np.ndarray:
        """Return log likelihoods by language and form, relative to each form's best candidate."""
        scores = np.zeros((len(self.languages), len(words.form_lengths)), np.float32)
        for hashes, form_offsets in words.ngrams():
            for language, log_probs in enumerate(self.log_probabilities):
                scores[language] += reduce_rows(log_probs[hashes], form_offsets)
        is_unknown_script = ~self.uses_script.any(axis=0)
        scores[:, is_unknown_script[words.form_scripts]] = 0
        is_candidate = (self.uses_script | is_unknown_script)[:, words.form_scripts]
        # Normalize, since each letter was counted once per n-gram size.
        scores = np.where(is_candidate, scores / len(_NGRAM_SIZES), -np.inf)
        relative_scores = np.maximum(scores - scores.max(axis=0), _WORD_FLOOR)
        return np.where(is_candidate, relative_scores, _RULED_OUT)

    def _predict(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = _Words.split(texts, self.scripts)
        scores = self._form_scores(words)
        path = viterbi(scores, words.forms, words.offsets, switch_penalty)
        text_indices = offsets_to_row_indices(words.offsets)
        lengths = words.form_lengths[words.forms]

        span_offsets = run_offsets(text_indices, path)
        first_words = span_offsets[:-1]
        last_words = span_offsets[1:] - 1
        text_offsets = first_words.searchsorted(words.offsets)
        letter_counts = np.zeros((len(texts), len(self.languages)), np.int64)
        np.add.at(
            letter_counts,
            (text_indices[first_words], path[first_words]),
            reduce_rows(lengths, span_offsets),
        )
        top_languages = letter_counts.argmax(axis=1)

        span_scores = np.column_stack(
            [reduce_rows(row[words.forms], span_offsets) for row in scores]
        )
        is_top_language = path[first_words] == top_languages[text_indices[first_words]]
        text_scores = reduce_rows(
            span_scores * is_top_language[:, None], text_offsets
        ).astype(float)
        log_confidence = text_scores[
            np.arange(len(texts)), top_languages
        ] - np.logaddexp.reduce(text_scores, axis=1)

        labels = pa.array([*self.languages, UNDETERMINED])
        spans = to_structs(
            lang=labels.take(path[first_words]),
            start=words.starts[first_words],
            end=words.starts[last_words] + lengths[last_words],
        )
        return to_structs(
            lang=labels.take(
                np.where(letter_counts.any(axis=1), top_languages, len(self.languages))
            ),
            score=np.exp(log_confidence)
            * (letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1))
            * self.uses_script.any(),
            spans=to_lists(spans, text_offsets),
        )


def fit_languages(documents: DataFrame, label: str = "lang") -> LanguageModel:
    """Fit a model from the script and n-gram counts per `label`, ignoring unlabelled rows."""
    examples = documents.select(
        col(label).cast("string").alias("lang"), sanitize_text().alias("text")
    )
    examples = examples.filter("lang IS NOT NULL")
    language_counts = examples.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)] or [
        UNDETERMINED
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")

    scripts = script_table()
    count_features = partial(
        _count_scripts_and_ngrams, languages=languages, scripts=scripts
    )
    sparse_counts = (
        examples.mapInArrow(count_features, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), _N_CELLS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    script_freqs, ngram_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [N_SCRIPTS])
    )
    # Smooth towards the mean so that unseen n-grams do not favour any language.
    log_probs = np.log(
        0.99 * ngram_freqs + 0.01 * ngram_freqs.mean(axis=0) + 1e-12
    ).astype(np.float32)
    return LanguageModel(
        languages, log_probs, script_freqs >= _MIN_SCRIPT_SHARE, scripts
    )


def viterbi(
    scores: np.ndarray, forms: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best language for each word of ragged texts, given `scores[language, form]`.

    Decoding is vectorized across texts, one word per step. Texts are sorted longest first so that
    those still active at each step form a prefix.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.sort(lengths).searchsorted(
        np.arange(lengths.max()), "right"
    )
    step_offsets = offsets_of(n_active)
    word_indices = offsets[order][
        concat_ranges(np.zeros_like(n_active), n_active)
    ] + offsets_to_row_indices(step_offsets)
    trellis = scores.take(forms[word_indices], axis=1)
    steps = list(zip(n_active.tolist(), step_offsets.tolist()))

    # Scores are relative to each text's best path, which is the one a language switch starts from.
    path_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for count, start in steps:
        path_scores = (
            np.maximum(path_scores[:, :count], -switch_penalty)
            + trellis[:, start : start + count]
        )
        path_scores -= path_scores.max(axis=0)
        trellis[:, start : start + count] = path_scores

    best_states = trellis.argmax(axis=0)
    columns = np.arange(len(word_indices))
    next_states = best_states[:0]
    for count, start in reversed(steps):
        step_slice = slice(start, start + len(next_states))
        np.copyto(
            best_states[step_slice],
            next_states,
            where=trellis[next_states, columns[step_slice]] >= -switch_penalty,
        )
        next_states = best_states[start : start + count]
    path = np.empty_like(best_states)
    path[word_indices] = best_states
    return path


def _count_scripts_and_ngrams(
    batches: Iterable[pa.RecordBatch], languages: list[str], scripts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count letters by script and n-grams by hash for each language in a partition."""
    counts = np.zeros((len(languages), _N_CELLS), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            script_counts, ngram_counts = np.split(
                counts[languages.index(language.as_py())], [N_SCRIPTS]
            )
            for row_slice in text_slices(texts, _SLICE_BYTES):
                words = _Words.split(texts[row_slice], scripts)
                form_counts = np.bincount(words.forms)
                np.add.at(
                    script_counts, words.form_scripts, form_counts * words.form_lengths
                )
                for hashes, form_offsets in words.ngrams():
                    np.add.at(
                        ngram_counts,
                        hashes,
                        np.repeat(form_counts, np.diff(form_offsets)),
                    )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts.flat[nonzero_indices]})
