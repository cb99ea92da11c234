"""Tests for language identification, including finite-difference gradient checks and held-out accuracy."""

import base64
import math
import zlib
from dataclasses import replace

import numpy as np
import pytest

from corpus_pipeline import keep_known_languages
from lexibind.llm.gru import PADDING, Network
from lexibind.llm.jobs import identify_languages
from lexibind.llm.language import LanguageIdentifier, filter_by_language
from tests.llm.support import DOCUMENTS_SCHEMA, index_by_key, documents, generate_text
from tests.support import to_multiset, create_df, read_table

# Two synthetic languages.
SYLLABLES_BY_LANGUAGE = {"aa": "ba de ki lo", "zz": "zü wy xö qä"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(40, seed, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(20)
    ]
    rows += [rows[0], (None, "aa"), ("", "aa"), ("123", "digits"), ("unlabelled", None)]
    return LanguageIdentifier.fit(
        create_df(spark, "text string, lang string", rows), steps=30
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(float) for weights in Network.untrained(3, 2, rng))
    )
    windows = np.array([[1, 2, 3, 1, 0], [2, 2, 1, PADDING, PADDING]])
    labels = np.array([0, 1])

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows.T != PADDING]
        ).mean()

    for weights, gradient in zip(
        network, network.gradient(windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        if weights is network.inputs:
            perturbation[:, :, PADDING] = 0
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_probabilities_ignore_padding_but_depend_on_later_bytes():
    network = Network.untrained(4, 3, np.random.default_rng(0))
    padded, unpadded, modified = (
        network.probabilities(np.array([w])) for w in ([5, 6, PADDING], [5, 6], [5, 7])
    )
    assert np.allclose(padded[:2], unpadded) and not np.allclose(
        unpadded[0], modified[0]
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions = index_by_key(identify_languages(spark, sample_dir))
    docs = read_table(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )


def test_whole_text_is_pooled_and_text_without_letters_is_undetermined(
    spark, identifier
):
    mixed_text = (
        generate_text(5000, 1, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + generate_text(30_000, 2, SYLLABLES_BY_LANGUAGE["zz"])
    )
    docs = documents(spark, [mixed_text, "BADE KILO", None, "", "12 + 3 !"])
    predictions = index_by_key(
        docs.select("doc_id", identifier.predict("text").alias("guess"))
    )
    assert identifier.languages == ("aa", "zz")
    assert [predictions[doc_id].guess.lang_pred for doc_id in range(5)] == [
        "zz",
        "aa",
        "und",
        "und",
        "und",
    ]
    assert 0.8 < predictions[0].guess.score < 0.92 and predictions[2].guess.score == 0


def test_spans_detect_language_boundaries(spark, identifier):
    aa_text = generate_text(30, 1, SYLLABLES_BY_LANGUAGE["aa"]).ljust(256, "a")
    zz_text = generate_text(30, 2, SYLLABLES_BY_LANGUAGE["zz"])
    docs = documents(spark, [None, aa_text + zz_text, "", aa_text]).coalesce(1)
    result = index_by_key(
        docs.select("doc_id", identifier.spans("text").alias("spans"))
    )
    assert [[tuple(span) for span in result[doc_id].spans] for doc_id in range(4)] == [
        [],
        [(0, 256, "aa"), (256, 256 + len(zz_text.encode()), "zz")],
        [],
        [(0, 256, "aa")],
    ]


def test_filter_keeps_rows_unchanged(spark, identifier):
    valid_rows = [(1, "bade kilo"), (1, "bade kilo"), (None, "züwy xöqä")]
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [*valid_rows, (2, None), (3, "...")]
    ).selectExpr("*", "0 as score")
    assert to_multiset(filter_by_language(docs, identifier)) == to_multiset(
        (*row, 0) for row in valid_rows
    )
    assert filter_by_language(docs.limit(0), identifier).count() == 0


def test_filter_drops_unseen_scripts_but_tolerates_a_quoted_word(spark, identifier):
    scripts = ["да но ви ку", "的 是 在 有", "κα το μι νε", "ال من في"]
    texts = [
        f"{generate_text(40, 1, SYLLABLES_BY_LANGUAGE['aa'])} “да” 🙂",
        *(generate_text(40, 1, syllables) for syllables in scripts),
    ]
    assert to_multiset(
        filter_by_language(documents(spark, texts), identifier), "doc_id"
    ) == to_multiset([(0,)])


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = LanguageIdentifier.fit(
        create_df(spark, "text string, lang string", [])
    )
    assert tuple(
        documents(spark, ["words"]).select(empty_model.predict("text")).first()[0][:2]
    ) == ("und", 0.0)


def test_prediction_matches_scalar_forward_pass_with_mean_pooling(spark, identifier):
    inputs, recurrent, outputs, bias = (
        weights.tolist() for weights in identifier.network
    )
    units = range(len(outputs[0][0]))

    def compute_hidden_states(direction: int, window: bytes) -> list[list[float]]:
        states = [[0.0 for _ in units]]
        for byte in window:
            prev_state, next_state = states[-1], []
            for unit in units:
                input_proj = [gate[byte][unit] for gate in inputs[direction]]
                hidden_proj = [
                    sum(prev_state[j] * gate[j][unit] for j in units)
                    for gate in recurrent[direction]
                ]
                reset, update = (
                    1 / (1 + math.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
                    for gate in (0, 1)
                )
                next_state.append(
                    (1 - update) * prev_state[unit]
                    + update * math.tanh(input_proj[2] + reset * hidden_proj[2])
                )
            states.append(next_state)
        return states[1:]

    text = f"{generate_text(14, 1, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(5, 2, SYLLABLES_BY_LANGUAGE['zz'])}"
    encoded, probabilities = text.encode(), []
    for window in (encoded[start : start + 64] for start in range(0, len(encoded), 64)):
        for state_pair in zip(
            compute_hidden_states(0, window),
            compute_hidden_states(1, window[::-1])[::-1],
            strict=True,
        ):
            aa_logit, zz_logit = (
                bias[n][0]
                + sum(math.sumprod(outputs[d][n], state_pair[d]) for d in (0, 1))
                for n in (0, 1)
            )
            probabilities.append(1 / (1 + math.exp(zz_logit - aa_logit)))
    prediction = documents(spark, [text]).select(identifier.predict("text")).first()[0]
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(sum(probabilities) / len(encoded), abs=1e-4),
    )


def test_ties_are_broken_by_language_name(spark, identifier):
    zero_weight_model = replace(
        identifier, network=Network(*map(np.zeros_like, identifier.network))
    )
    assert documents(spark, ["züwy"]).select(zero_weight_model.predict("text")).first()[
        0
    ][:2] == ("aa", 0.5)


def test_filter_selects_languages(spark, identifier):
    docs = documents(
        spark,
        [
            generate_text(30, 99, syllables)
            for syllables in SYLLABLES_BY_LANGUAGE.values()
        ],
    )
    assert to_multiset(
        filter_by_language(docs, identifier, ["zz"]), "doc_id"
    ) == to_multiset([(1,)])
    with pytest.raises(ValueError, match="xx"):
        filter_by_language(docs, identifier, ["xx"])


def test_drops_code_base64_and_unseen_languages_but_keeps_quality_documents(
    spark, sample_dir
):
    out_of_distribution_texts = [
        "static int sum(int *values, size_t n) {\n  int total = 0;\n  while (n--) total += values[n];\n}\n"
        * 5,
        base64.b64encode(np.random.default_rng(0).bytes(600)).decode(),
        "Wczoraj wieczorem poszliśmy nad rzekę, żeby zobaczyć, jak zachodzi słońce za starym młynem. "
        * 5,
        "Eilen illalla kävelimme joen rantaan katsomaan, kuinka aurinko laskee vanhan myllyn taakse. "
        * 5,
    ]
    corpus = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs = corpus.union(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(-1, text) for text in out_of_distribution_texts]
        )
    )
    retained_ids = to_multiset(keep_known_languages(spark, docs, sample_dir), "doc_id")
    high_quality_ids = [
        (label["doc_id"],)
        for label in read_table(sample_dir, "labels")
        if label["quality"]
    ]
    assert (
        not retained_ids[-1,]
        and np.mean([doc_id in retained_ids for doc_id in high_quality_ids]) >= 0.99
    )
