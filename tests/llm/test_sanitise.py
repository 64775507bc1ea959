"""All addresses, numbers and medical notes in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    keeps_clashing_columns,
    records,
    with_clashing_columns,
    words,
)
from wardcast.llm.identifiers import find_identifiers, replace_spans
from wardcast.llm.jobs import personal_data
from wardcast.llm.sanitise import DisclosureConfig, sanitise

REFERENCE_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
REFERENCE_IP_PATTERN = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 a.b+c@mail.example.org.", "😀 [EMAIL]."),
        ("a@b.c_d@e.f", "[EMAIL][EMAIL]"),
        (
            "10.0.0.255 10.0.0.256 0001.2.3.4 999.1.2.3.4",
            "[IP] 10.0.0.256 [IP] 999.1.2.3.4",
        ),
        ("4111 1111-1111 1111, 4111111111111112", "[CARD], 4111111111111112"),
        ("4111 1111 1111 1111 0000", "4111 1111 1111 1111 0000"),
        ("+1 (555) 555-0100. Or +1234567", "[PHONE]. Or +1234567"),
        ("+15555550100@sms.example", "[EMAIL]"),
    ],
)
def test_identifiers_are_detected_and_validated(text, expected):
    assert replace_spans(text, find_identifiers(text)) == expected


@settings(max_examples=500, derandomize=True)
@given(
    st.lists(st.sampled_from([*"a1.@_- é", "a@b.c", "1.2", "300"]), max_size=14).map(
        "".join
    )
)
def test_linear_time_patterns_match_reference_patterns(text):
    expected = [
        ("email", *match.span()) for match in re.finditer(REFERENCE_EMAIL_PATTERN, text)
    ] + [
        ("ip", *match.span())
        for match in re.finditer(REFERENCE_IP_PATTERN, text)
        if max(map(int, match[0].split("."))) <= 255
    ]
    assert [
        span[:3] for span in find_identifiers(text) if span.kind != "card"
    ] == expected


def test_long_character_runs_take_linear_time():
    assert find_identifiers("a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1") == []


def test_sensitive_terms_are_generalised_or_redacted(spark):
    cases = {
        "The Leukaemia, then imatinib": "The [REDACTED], then medicine",
        "the leukaemia “Imatinib” quillon": "the [REDACTED] “medicine” [REDACTED]",
        "the quillon of leukaemia": "the [REDACTED] of [REDACTED]",
        "the zorblat is at jo@example.org": "the [REDACTED] is at [EMAIL]",
        "JO@example.org 😀 Zorblat": "[EMAIL] 😀 [REDACTED]",
        "seen once with 10.1.2.3": "seen once with [IP]",
        "word " * 200_000 + "al@example.org": "word " * 200_000 + "[EMAIL]",
        None: None,
        "": "",
    }
    safe_text = "then the aspirin is at the top of it"
    config = DisclosureConfig(
        protected=["leukaemia"],
        taxonomy={
            "imatinib": "cancer drug",
            "cancer drug": "medicine",
            "aspirin": "medicine",
        },
    )
    docs = documents(spark, [(None, text) for text in [*cases, *[safe_text] * 30]])
    result = records(sanitise(with_clashing_columns(docs), config))
    assert Counter(row["text"] for row in result) == Counter(
        [*cases.values(), *[safe_text] * 30]
    )
    assert keeps_clashing_columns(result)


def test_duplicate_passages_do_not_trigger_redaction_in_other_documents(spark):
    cases = [
        *[("a quillon a tarn a jo@example.org", "a quillon a [REDACTED] a [EMAIL]")]
        * 3,
        ("a quillon", "a quillon"),
        ("a zorblat at 10.1.2.3", "a [REDACTED] at [IP]"),
        ("the zorblat is 10.1.2.3", "the [REDACTED] is [IP]"),
        ("a zorblat", "a [REDACTED]"),
        *[("a note", "a note")] * 100,
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result = sanitise(docs, DisclosureConfig(max_disclosure=0.8)).select(
        "doc_id", "text"
    )
    assert [row.text for row in sorted(result.collect())] == [
        expected for _, expected in cases
    ]


def test_spans_match_brute_force_disclosure_scoring(spark, tmp_path):
    rng = random.Random(2)
    config = DisclosureConfig(max_disclosure=0.7, window=3)
    texts = [words(rng, 12, 400) for _ in range(150)]
    for tokens in texts[:60]:
        person_id = rng.randrange(12)
        tokens[6], tokens[rng.randrange(6)] = (
            f"p{person_id}@mail.example",
            f"w{person_id}",
        )
    texts = [" ".join(tokens) for tokens in texts]

    term_counts = Counter(
        term for text in texts for term in set(re.findall(r"\w+", text))
    )
    entity_counts = Counter(text.split()[6] for text in texts[:60])
    cooccurrences = Counter(
        (text.split()[6], term)
        for text in texts[:60]
        for term in set(text.split()[3:10])
    )
    unsafe = {
        term
        for (entity, term), count in cooccurrences.items()
        if count >= 2
        and term != entity
        and math.log(150 * count / entity_counts[entity] / term_counts[term])
        >= 0.7 * math.log(150 / entity_counts[entity])
    }
    assert any(unsafe & set(text.split()) for text in texts[60:])

    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result = records(personal_data(spark, str(tmp_path), config))
    assert len(result) == 150
    for row in result:
        text = texts[row["doc_id"]]
        base = [
            "email:%d:%d" % match.span()
            for match in re.finditer(REFERENCE_EMAIL_PATTERN, text)
        ]
        terms = [
            "term:%d:%d" % x.span() for x in re.finditer(r"\S+", text) if x[0] in unsafe
        ]
        assert (row["spans"], row["n_email"], row["n_ip"]) == (
            ",".join(base + terms),
            len(base),
            0,
        )
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "rules",
    [
        DisclosureConfig(protected=["two words"]),
        DisclosureConfig(taxonomy={"a": "b", "b": "a"}),
    ],
)
def test_rejects_invalid_config(spark, rules):
    with pytest.raises(ValueError):
        sanitise(documents(spark, []), rules)
