"""Tests for model holdout accuracy, label leakage and reproducibility."""

from pathlib import Path

import pytest

from lexibind.learning.chapters import (
    learn_condition_chapters,
    learn_study_chapter_from_topics,
)
from lexibind.learning.linking import learn_organisation_matches
from lexibind.operators.similarity import spelling_key, generate_typo_keys
from tests.support import to_multiset, create_df, make_records

PREDICTION_COLUMNS = "subset true_chapter predicted_chapter"


@pytest.mark.parametrize(
    ("job", "target", "min_accuracy"),
    [
        (learn_condition_chapters, "chapter", 0.85),
        (learn_study_chapter_from_topics, "chapter", 0.38),
        (learn_organisation_matches, "org_id", 0.84),
    ],
)
def test_holdout_accuracy(spark, large_sample_dir, tmp_path, job, target, min_accuracy):
    predictions = job(spark, large_sample_dir, model_dir=f"{tmp_path}/model").collect()
    holdout = [row for row in predictions if row.subset == "holdout"]
    assert len(holdout) > 500
    assert sum(
        row[f"predicted_{target}"] == row[f"true_{target}"] for row in holdout
    ) >= min_accuracy * len(holdout)
    assert all(0 <= row.confidence <= 1 for row in predictions)
    assert Path(tmp_path, "model", "stages").is_dir()


def test_holdout_term_label_does_not_leak_into_training(spark, tables):
    terms = [
        ("kidney stone", "N1"),
        ("kidney stone", "P1"),
        ("lung fever", "Z1"),
        ("lung cyst", "J1"),
    ]
    terms += [("both ailments", "A1//B1"), ("nameless", ""), ("", "C1")]
    phrases = ["KIDNEY pain", "kidney pain", "both ailments", "", None]
    data_dir = tables(
        term_lookup=make_records("entry code", *terms, vocabulary="icd_terms"),
        study_conditions=[{"original_value": phrase} for phrase in phrases],
    )
    assert to_multiset(
        learn_condition_chapters(spark, data_dir), f"phrase {PREDICTION_COLUMNS}"
    ) == to_multiset(
        [("lung fever", "holdout", "Z", "J"), ("kidney pain", "unmatched", None, "N")]
    )


def test_holdout_study_label_does_not_leak_into_training(spark, tables):
    keywords = [
        ("S1", "Dialysis"),
        ("S2", "inhaler"),
        ("S5", "dialysis"),
        ("S7", "INHALER"),
        ("S8", None),
    ]
    codes = [
        ("S1", "N1"),
        ("S1", "N2"),
        ("S1", "A1"),
        ("S2", "J1"),
        ("S5", "Z1"),
        ("S5", "Y1"),
        ("S7", "A//B"),
    ]
    data_dir = tables(
        topics=make_records(
            "sd_sid original_value",
            *keywords,
            (None, "orphan"),
            source_table="study_topics",
        ),
        study_conditions=make_records("sd_sid icd_code", *codes),
    )
    assert to_multiset(
        learn_study_chapter_from_topics(spark, data_dir), f"sd_sid {PREDICTION_COLUMNS}"
    ) == to_multiset([("S5", "holdout", "Y", "N"), ("S7", "uncoded", None, "J")])


def test_prediction_is_null_without_training_terms(spark, tables):
    data_dir = tables(study_conditions=[{"original_value": "?"}])
    assert to_multiset(learn_condition_chapters(spark, data_dir)) == to_multiset(
        [("?", "unmatched", None, None, None)]
    )


@pytest.mark.parametrize("held_out_id", [1, 2])
def test_holdout_org_id_does_not_leak_into_training(spark, tables, held_out_id):
    # The names are synthetic and intentionally misspelt.
    training = [
        ("Brolvan clinic.", 1),
        ("Zintar trust.", 2),
        ("Unit 5, Zintar", 2),
        ("Unit 6, Brolvan", 1),
    ]
    other_mentions = [
        ("Unit 77, Brolvan", held_out_id),
        ("Zinter trust", None),
        ("?", None),
        ("", 1),
    ]
    aliases = [(1, "Brolvan Clinic"), (2, "Zintar Trust"), (3, "Trust")]
    data_dir = tables(
        org_names=make_records("org_id name", *aliases, qualifier_id=1),
        org_mentions=make_records(
            "org_name org_id", *training, *other_mentions, source_table="study_people"
        ),
    )
    predictions = {
        row.match_name: row[1:4]
        for row in learn_organisation_matches(spark, data_dir).collect()
    }
    assert predictions.keys() == {"unit 77, brolvan", "zinter trust", "?"}
    assert predictions["unit 77, brolvan"] == ("holdout", held_out_id, 1)
    assert predictions["?"] == ("unmatched", None, None)


def test_alias_matches_regardless_of_position_or_name_length(spark, tables):
    # The names are synthetic. Each long alias has a competing candidate with the same rarest token and half of the rest.
    def make_alias(number: int, suffix: str = "f g h i j") -> str:
        return f"zintar{number:04} a b c d {suffix}"

    aliases = [(number, make_alias(number)) for number in range(1, 41)]
    aliases += [(-number, make_alias(number, "p q r s t")) for number in range(1, 41)]
    training = [
        (f"unit {'x ' * (org_id % 9)}{alias}.", org_id)
        for org_id, alias in aliases
        if abs(org_id) > 3
    ]
    unmatched = {
        f"{'unit ' * 30}{make_alias(1)}": 1,
        f"{'x' * 200_000} {make_alias(2)}": 2,
        f"{'ward, ' * 10_000}{make_alias(3)}": 3,
    }
    data_dir = tables(
        org_names=make_records("org_id name", *aliases, qualifier_id=1),
        org_mentions=make_records(
            "org_name org_id",
            *training,
            *((name, None) for name in unmatched),
            source_table="any",
        ),
    )
    predictions_df = learn_organisation_matches(spark, data_dir).filter(
        "subset = 'unmatched'"
    )
    assert to_multiset(predictions_df, "match_name predicted_org_id") == to_multiset(
        unmatched.items()
    )


def test_typo_keys_cover_original_and_single_character_deletions(spark):
    word = "añna😀"
    variants_df = create_df(
        spark,
        "text string",
        [(word[:i] + word[i + 1 :],) for i in range(len(word) + 1)],
    )
    keys_df = generate_typo_keys(
        create_df(spark, "id int, text string", [(1, word)]), "text", "id"
    )
    assert (
        to_multiset(keys_df, "key")
        == to_multiset(variants_df.select(spelling_key("text")))
        and len(to_multiset(keys_df)) == len(word) + 1
    )


def test_models_train_on_single_class_data(spark, tables):
    data_dir = tables(
        term_lookup=make_records("entry code", ("itch", "L1"), vocabulary="icd_terms"),
        study_conditions=make_records(
            "sd_sid original_value icd_code", ("S1", "itch", "L1"), (None, "rash", None)
        ),
        topics=make_records(
            "sd_sid original_value",
            ("S1", "?"),
            ("S2", "cream"),
            source_table="study_topics",
        ),
        org_names=make_records("org_id name", (1, "Zintar"), qualifier_id=1),
        org_mentions=make_records(
            "org_name org_id",
            ("Zintar.", 1),
            ("Zintar!", None),
            source_table="study_people",
        ),
    )
    for job in (learn_condition_chapters, learn_study_chapter_from_topics):
        assert to_multiset(
            job(spark, data_dir), "predicted_chapter confidence"
        ) == to_multiset([("L", 1.0)])
    assert to_multiset(
        learn_organisation_matches(spark, data_dir), "predicted_org_id confidence"
    ) == to_multiset([(1, 1.0)])
