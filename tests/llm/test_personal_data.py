"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import random
import re
import time

import numpy as np
import pytest

from lexibind.llm.identifiers import BASE_KINDS, find_base_spans
from lexibind.llm.jobs import find_personal_data, redact_personal_data
from lexibind.llm.labelers import PII_KINDS, find_candidates
from lexibind.llm.personal_data import PersonalDataFinder, redact
from lexibind.llm.weak_supervision import LabelModel
from tests.llm.plain_dialogues import sha256
from tests.llm.support import DOCUMENTS_SCHEMA, index_by_key, documents, generate_text
from tests.support import to_multiset, create_df, read_table

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# PII spans are delimited by « and ». Each # is replaced with a random digit and each § with a hex digit.
SENTENCE_TEMPLATES = [
    ("email", "write to «jane.##[at]gmail[dot]com» soon"),
    ("ip", "the client «2a01:4f8:§§§::1§» came back"),
    ("card", "my visa card «4###.####.####.####» expired"),
    ("phone", "please call «(2##) 555-01##» today"),
    ("phone", "or else «3##-555-01##» works"),
    ("national_id", "her ssn is «1##-1#-1###» now"),
    ("iban", "pay to «DE89 3704 0044 0532 0130 00» now"),
    ("secret", f'set api_key = "«a1{"§" * 30}»" first'),
    ("address", "she lives at «1# Quince Street» now"),
    ("name", "thanks to Dr. «Okonta» for this"),
    ("name", "an interview with «Maria Schmidt» who"),
    (None, "your order ############# has left"),
    (None, "since version 3##.1.4.1# it works"),
    (None, "on the date 20##-0#-1# it rained"),
    (None, "sort key: last_name then go"),
    (None, "password = ${PASSWORD} is read"),
    (None, "we met in New Harbour and the Glass Museum"),
    (None, "a cup of Green Tea helps"),
]


def find_spans_by_regex(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def make_texts_with_pii(n_texts: int, seed: int) -> tuple[list[str], set[tuple]]:
    rng, texts, spans = random.Random(seed), [], set()
    for doc_id in range(n_texts):
        kind, template = SENTENCE_TEMPLATES[doc_id % len(SENTENCE_TEMPLATES)]
        sentence = re.sub(
            "[#§]",
            lambda match: f"{rng.randrange(10 if match[0] == '#' else 16):x}",
            template,
        )
        text = f"🙂 {generate_text(8, rng.random())} {sentence} {generate_text(8, rng.random())}"
        texts.append(re.sub("[«»]", "", text))
        if kind:
            spans.add((doc_id, kind, text.index("«"), text.index("»") - 1))
    return texts, spans


@pytest.fixture(scope="module")
def finder(spark):
    return PersonalDataFinder.fit(documents(spark, make_texts_with_pii(900, seed=1)[0]))


def test_base_spans_match_regex_reference_and_triggers_miss_no_candidates():
    rng = random.Random(0)
    fragments = [
        *"@@..--+ ()_aé\n",
        "1",
        "25",
        "0256",
        "4111",
        "b.c",
        "1.2.3",
        "4242 4242",
    ]
    fragments += ["Ab ", "Dr ", "DE", ":", "key="]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 7), k=14))
        assert find_base_spans(text) == find_spans_by_regex(text), text
        triggered_kinds = [kind for kind in PII_KINDS if re.search(kind.trigger, text)]
        assert list(find_candidates(text)) == list(
            find_candidates(text, triggered_kinds)
        )
        seen_kinds.update(span.kind for span in find_base_spans(text))
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    "piece",
    ["a", "1", "1.", "1 ", "a@", "@a.", "+1(", "Ab ", "key=", "sk-", "a[at]", "abcd:"],
)
def test_adversarial_inputs_take_linear_time(piece):
    start_time = time.process_time()
    text = piece * 100_000
    find_base_spans(text), list(find_candidates(text))
    assert time.process_time() - start_time < 10


def test_label_model_recovers_labeler_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.reliabilities == pytest.approx(
        accuracies, abs=0.06
    ) and model.share == pytest.approx(0.3, abs=0.03)
    predictions = np.array([model.probabilities(votes) > 0.5, votes.sum(axis=1) > 0])
    model_accuracy, majority_accuracy = (predictions == (true_labels[:, 0] > 0)).mean(
        axis=1
    )
    assert model_accuracy > majority_accuracy + 0.03


def test_precision_and_recall_on_held_out_texts(spark, finder):
    texts, expected = make_texts_with_pii(360, seed=2)
    spans = documents(spark, texts).select(
        "doc_id", finder.spans("text").alias("spans")
    )
    detected = set(
        to_multiset(
            spans.selectExpr("doc_id", "inline(spans)"), "doc_id kind start end"
        )
    )
    assert len(detected & expected) >= 0.97 * max(len(detected), len(expected)), (
        detected - expected,
        expected - detected,
    )
    assert (
        finder.reliabilities("card")["cue"] > finder.reliabilities("card")["validity"]
    )


def test_classifier_uses_context_when_all_labelers_abstain(spark, finder):
    texts = ["an interview with Zorba Quill who said no", "a cup of Zorba Quill helps"]
    assert not any(
        any(candidate.votes) for text in texts for candidate in find_candidates(text)
    )
    redacted = documents(spark, texts).select(redact("text", finder.spans("text")))
    assert to_multiset(redacted) == to_multiset(
        [("an interview with <name> who said no",), (texts[1],)]
    )


@pytest.mark.parametrize(
    ("sentence", "kind", "base_kind"),
    [
        ("write to «josé.müller@gmail.com» soon", "email", "email"),
        ("write to «jane@mail.bücher.de» soon", "email", "email"),
        ("pay to «GB94 NWBK 6016 1331 9268 13» now", "iban", "card"),
        ('set password = "«x7Kq!9z@b4.Tr#58wLm»" first', "secret", "email"),
    ],
)
def test_span_enclosing_a_base_span_is_fully_redacted(
    sentence, kind, base_kind, spark, finder
):
    text = re.sub("[«»]", "", sentence)
    result = documents(spark, [text]).withColumn("spans", finder.spans("text"))
    spans, redacted = result.select("spans", redact("text", "spans")).first()
    base_spans = [span[:3] for span in spans if span.is_base]
    assert base_spans == find_spans_by_regex(text) and [
        span[0] for span in base_spans
    ] == [base_kind]
    assert redacted == re.sub("«.*»", f"<{kind}>", sentence)


def test_handles_nulls_duplicates_overlaps_long_texts_and_column_collisions(
    spark, finder
):
    filler = "word " * 600_000
    rows = [
        (1, "a@b.c"),
        (1, "a@b.c"),
        (None, None),
        (2, ""),
        (3, "x 1.2.3.4@b.org y"),
        (4, f"{filler}+12345678901"),
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "0 as examples", "1 as kind"
    )
    expected = [(1, 1, "<email>")] * 2 + [(None, 0, None), (2, 0, "")]
    expected += [(3, 2, "x <email> y"), (4, 1, f"{filler}<phone>")]
    for model in (
        finder,
        PersonalDataFinder.fit(docs),
        PersonalDataFinder.fit(docs.limit(0)),
    ):
        result = docs.withColumn("spans", model.spans("text")).withColumn(
            "text", redact("text", "spans")
        )
        assert to_multiset(
            result.selectExpr("doc_id", "size(spans)", "text")
        ) == to_multiset(expected)


def test_detects_base_spans_and_secrets_in_sample_corpus(spark, sample_dir):
    detected = index_by_key(find_personal_data(spark, sample_dir))
    redacted = index_by_key(redact_personal_data(spark, sample_dir))
    docs = read_table(sample_dir, "documents")
    assert len(detected) == len(docs)
    for doc in docs:
        row, base_spans = detected[doc["doc_id"]], sorted(
            find_spans_by_regex(doc["text"]), key=lambda span: span[1]
        )
        formatted_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:6] == (
            *(sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS),
            sha256(",".join(formatted_spans)),
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
        assert row.spans.count("secret") == len(
            re.findall('(?i)token = "[0-9a-f]{40}"', doc["text"])
        )
        assert (
            re.search("[0-9]{2}", doc["text"])
            or redacted[doc["doc_id"]].text == doc["text"]
        )
        assert not find_spans_by_regex(redacted[doc["doc_id"]].text)
