"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldseries.llm.label_model import LabelModel
from fieldseries.llm.pii import fit_pii_model, redact
from fieldseries.llm.pii_candidates import HIGH_CONFIDENCE_PATTERNS, find_candidates
from fieldseries.llm.pii_labelers import Gazetteers, Labeler, default_labelers
from fieldseries.llm.queries import personal_data_spans, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    collect_rows,
)


def passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            int("0246813579"[int(digit)] if i % 2 else digit)
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 9 <= len(digits) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"a@._-+ (é🙂\n0",
    "b.c",
    "@x.y",
    "1.2",
    ".255",
    ".256",
    ".0007",
    "+49 ",
    "4111 1111",
    "1111",
    "0000",
    "٣",
]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_high_confidence_spans_match_reference_patterns(text):
    [candidates] = find_candidates(pa.array([text])).to_pylist()
    assert [
        tuple(span.values())[:3]
        for span in candidates
        if span["kind"] in HIGH_CONFIDENCE_PATTERNS
    ] == reference_spans(text)


def test_long_repetitive_texts_are_scanned_in_linear_time():
    pattern_triggers = (
        " a@b.c 1.2.3.4 +1 x(at)y ::1 123-45-6789 DE12 3456 7890 1/2/20 Ab Cd 1 A"
    )
    units = ("a", "7", "7 ", "a.", "a@", "+1 ", "f:", "Ab-", "Жж de ")
    start_time = time.process_time()
    find_candidates(
        pa.array([unit * (100_000 // len(unit)) + pattern_triggers for unit in units])
    )
    assert time.process_time() - start_time < 10


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    labeler_classes = np.array([1, 1, 1, 1, 0])
    rates = np.array([[0.01, 0.05, 0.3, 0.35, 0.6], [0.7, 0.6, 0.35, 0.3, 0.05]])
    true_labels = (rng.random(50_000) < 0.2).astype(int)
    votes = (rng.random((len(true_labels), 5)) < rates[true_labels]).astype(int)
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), labeler_classes
    )

    expected = [
        np.mean(true_labels[fired == 1] == vote)
        for fired, vote in zip(votes.T, labeler_classes)
    ]
    np.testing.assert_allclose(model.reliabilities, expected, atol=0.03)
    assert model.rates[0, 3] == model.rates[1, 3]
    majority_vote = votes @ (2 * labeler_classes - 1) > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.1
    )


def generate_mention(seed: int, is_person: bool) -> tuple[str, str]:
    """Return (text, name) for a person or non-person mention. "patient" is the only cue that no labeler covers."""
    rng = random.Random(seed)
    gazetteers = Gazetteers()
    first, last = (
        generate_text(seed, 2, ("zu", "bra", "kel", "dor", "fi", "gan", "wex"))
        .title()
        .split()
    )
    if is_person:
        first = (
            rng.choice(gazetteers.given_names).title() if rng.random() < 0.7 else first
        )
        last = rng.choice(gazetteers.surnames).title() if rng.random() < 0.7 else last
        before = rng.choice(["dear", "signed", "patient", "with"])
        after = rng.choice(["said", "wrote", "and"])
    else:
        last = (
            rng.choice(gazetteers.public_names).title() if rng.random() < 0.4 else last
        )
        before = rng.choice(["the", "near", "with"])
        after = rng.choice(["opens", "and"])
    return (
        f"{generate_text(seed, 5)} {before} {first} {last} {after} {generate_text(-seed, 5)}",
        f"{first} {last}",
    )


NUMBER_REDACTION_CASES = {
    "call me on (415) 555-2671": "call me on <LOCAL_PHONE>",
    "+1 (415) 555-2671 81.2.69.160": "<LOCAL_PHONE> <IP>",
    "ssn 078-05-1120, born 12.03.1984": "ssn <NATIONAL_ID>, born <BIRTH_DATE>",
    "pay to DE89 3704 0044 0532 0130 00.": "pay to <IBAN>.",
    "my bank account is 83920174": "my bank account is <ACCOUNT>",
    "write to zu.bra [at] gmail [dot] com": "write to <MASKED_EMAIL>",
    "login from 2a02:8109:9c40::1f": "login from <IPV6>",
    "🙂 lives in Kelweg 12": "🙂 lives in <ADDRESS>",
    "info@example.org 4111 1111 1111 1111 +49 30 901820": "<EMAIL> <CARD> <PHONE>",
    "order 83920174 was released 12.03.1984 at 10:20:30, pages 100-1200": None,
    "it rained on 01/02/2003": None,
}


@pytest.fixture(scope="module")
def model(spark):
    texts = (
        [generate_mention(seed, seed % 3 == 0)[0] for seed in range(1, 1500)]
        + list(NUMBER_REDACTION_CASES) * 2
        + EDGE_CASE_TEXTS
    )
    random_labeler = Labeler(
        "guesser", True, {"name": "pmod(hash(span.before), 3) = 0"}
    )
    docs = documents(spark, list(enumerate(texts)))
    return fit_pii_model(
        docs, [*default_labelers(), random_labeler], examples_per_class=600
    )


def test_random_labeler_gets_chance_level_reliability(spark, model):
    reliability = dict(
        model.reliabilities(spark).filter("kind = 'name'").drop("kind").collect()
    )
    assert (
        reliability.pop("guesser") == pytest.approx(1 / 3, abs=0.07)
        and min(reliability.values()) > 0.9
    )


def test_detects_person_names_and_ignores_other_entities_in_unseen_texts(spark, model):
    mentions = {
        seed: generate_mention(seed, seed % 2 == 0) for seed in range(5000, 5600)
    }
    rows = collect_rows(
        model.annotate(
            documents(spark, [(seed, text) for seed, (text, _) in mentions.items()])
        )
    )
    detected = {
        row["doc_id"]: [
            row["text"][span["start"] : span["end"]] for span in row["spans"]
        ]
        for row in rows
    }
    assert (
        np.mean(
            [
                detected[seed] == [name]
                for seed, (_, name) in mentions.items()
                if seed % 2 == 0
            ]
        )
        > 0.93
    )
    assert np.mean([bool(detected[seed]) for seed in mentions if seed % 2]) < 0.01


def test_classifier_learns_cue_not_covered_by_labelers(spark, model):
    docs = documents(
        spark,
        [
            (doc_id, f"{cue} Anna Quorx and")
            for doc_id, cue in enumerate(["patient", "with"])
        ],
        partitions=1,
    )
    score_with_cue, score_without_cue = (
        row["spans"][0]["score"] for row in collect_rows(model.annotate(docs))
    )
    assert score_with_cue > score_without_cue


def test_compound_and_non_ascii_names_are_fully_redacted(spark, model):
    names = [
        "Anna Schmidt-Weber",
        "Jean-Pierre O'Kel",
        "John F. Smith",
        "Maria van der Dor",
        "Laura McGan",
    ]
    names += ["Łucja Żubra", "Đặng Trần", "Зубра Келдор", "Ζούβρα Κέλδορ"]
    texts = [f"dear {name} wrote back" for name in names] + [
        "near Zubra de la Keldor opens",
        "the Зубра Келдор opens",
    ]
    rows = collect_rows(
        redact(model.annotate(documents(spark, list(enumerate(texts)))))
    )
    assert [row["redacted_text"] for row in rows] == ["dear <NAME> wrote back"] * len(
        names
    ) + texts[len(names) :]


def test_numbers_are_redacted_by_format_and_context(spark, model):
    rows = collect_rows(
        redact(
            model.annotate(documents(spark, list(enumerate(NUMBER_REDACTION_CASES))))
        )
    )
    assert [row["redacted_text"] for row in rows] == [
        redacted or text for text, redacted in NUMBER_REDACTION_CASES.items()
    ]


def test_edge_case_and_very_long_texts_are_scanned_without_truncation(spark, model):
    texts = [f"{VERY_LONG_TEXT} a@b.c", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    docs = documents(spark, [(None, text) for text in texts])
    first, *others = rows = collect_rows(
        redact(
            model.annotate(docs.withColumns({"spans": docs.lang, "span": docs.lang}))
        )
    )
    assert [(span["kind"], span["start"]) for span in first["spans"]] == [
        ("email", len(VERY_LONG_TEXT) + 1)
    ]
    assert [(row["spans"], row["redacted_text"]) for row in others] == [
        ([], text) for text in texts[1:]
    ]
    assert_extra_columns_unchanged(rows)


def test_model_fitted_on_empty_corpus_finds_only_high_confidence_spans(spark):
    docs = documents(spark, [(1, "dear Anna Smith, 1.2.3.4@b.c")])
    [row] = collect_rows(redact(fit_pii_model(documents(spark, [])).annotate(docs)))
    assert [span["kind"] for span in row["spans"]] == ["email", "ip"]
    assert row["redacted_text"] == "dear Anna Smith, <EMAIL>"


def test_query_returns_and_hashes_all_high_confidence_spans(spark, small_tables):
    rows = collect_rows(
        personal_data_spans(spark, small_tables).join(
            read_corpus_table(spark, small_tables), "doc_id"
        )
    )
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in reference_spans(row["text"] or "")
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )
    assert 0 < sum(bool(row["spans"]) for row in rows) < len(rows) / 10
