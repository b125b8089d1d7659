from itertools import product

import numpy as np
import pytest

from crosswake.llm import queries
from crosswake.llm.arrays import offsets_of
from crosswake.llm.language import fit_languages, viterbi
from tests.compare import sample_folder
from tests.llm.corpus import make_documents_df, make_text, read_sample_rows

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "north": ["sk", "jø", "rn", "vik", "ha"],
    "south": ["la", "mo", "ci", "zu", "ha"],
    "east": ["ба", "ло", "ни", "ст"],
    "marked": ["का", "कि", "मु", "र"],
}


def make_language_text(lang, word_count, seed=0):
    return make_text(word_count, seed, SYLLABLES[lang])


@pytest.fixture(scope="module")
def predict(spark):
    rows = [
        (n, make_language_text(lang, 60, n), lang)
        for n, lang in enumerate([*SYLLABLES, "south"] * 9)
    ]
    rows += [
        (None, None, "north"),
        (98, "", "east"),
        (99, make_language_text("north", 50), None),
        rows[1],
    ]
    model = fit_languages(make_documents_df(spark, rows, ", lang string"))
    return lambda *texts: [
        row[0]
        for row in make_documents_df(spark, enumerate(texts))
        .select(model.predict())
        .collect()
    ]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = offsets_of(rng.integers(0, 7, 40))
    scores = rng.uniform(-4, 0, (3, 9))
    observations = rng.integers(0, 9, offsets[-1])

    def score_path(path, sequence):
        return scores[list(path), sequence].sum() - 1.5 * np.count_nonzero(
            np.diff(path)
        )

    paths = np.split(viterbi(scores, observations, offsets, 1.5), offsets[1:-1])
    for path, sequence in zip(paths, np.split(observations, offsets[1:-1])):
        best_score = max(
            score_path(candidate, sequence)
            for candidate in product(range(3), repeat=len(sequence))
        )
        assert score_path(path, sequence) == pytest.approx(best_score)


def test_detects_language_spans_in_mixed_text(predict):
    parts = [("north", 12), ("south", 40), ("east", 1), ("marked", 3)]
    texts = [make_language_text(lang, count, "mixed").upper() for lang, count in parts]
    text = "😀  " + ",\n".join(texts) + "."
    (prediction,) = predict(text)
    assert [(span.lang, text[span.start : span.end]) for span in prediction.spans] == [
        (lang, part) for (lang, _), part in zip(parts, texts)
    ]
    assert prediction.lang == "south" and 0.5 < prediction.score < 0.9


def test_single_foreign_word_does_not_trigger_language_switch(predict):
    (prediction,) = predict(
        f"{make_language_text('south', 9)} skjørnvik {make_language_text('south', 9)}"
    )
    assert [span.lang for span in prediction.spans] == ["south"]


def test_predict_handles_edge_case_texts(predict):
    assert predict(None, "", "12 ?! ́ 😀") == [("und", 0.0, [])] * 3
    unknown_pred, long_pred = predict(
        "한국어",
        f"{make_language_text('south', 3000)} {make_language_text('north', 30_000)}",
    )
    assert (unknown_pred.lang, unknown_pred.score) == ("south", pytest.approx(0.25))
    assert long_pred.lang == "north"


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(make_documents_df(spark, [], ", lang string"))
    assert make_documents_df(spark, []).select(model.predict()).collect() == []
    assert make_documents_df(spark, [(1, "word")]).select(model.predict()).first()[0][
        :2
    ] == ("und", 0.0)


def test_held_out_accuracy(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_folder("sf0.01")).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
