"""Tests for PII detection against reference regexes, and for redaction of disclosing terms.

All names, addresses and numbers here are synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, when

from countyloom.llm.identifiers import (
    IDENTIFIER_KINDS,
    find_identifiers,
    make_named_entity_kind,
)
from countyloom.llm.jobs import personal_data_spans
from countyloom.llm.sanitisation import SanitisationPolicy, sanitise
from countyloom.operators.joins import BROADCAST_BYTES
from tests.llm.made_up import (
    make_documents_df,
    make_document,
    make_documents_from_texts,
)
from tests.support import (
    assert_same_rows,
    read_input_rows,
    get_physical_plan,
    collect_rows,
)

TERM = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_card(value):
    weighted = (
        int(digit) * (position % 2 + 1)
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def identifiers(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def reference_redaction_spans(texts, policy):
    """Yield the term spans to redact in each text, computed directly from the definition."""

    def parse_text(text):
        entities, masked_chars = set(), list(text)
        for kind, start, end in identifiers(text):
            masked_chars[start:end] = " " * (end - start)
            value = (
                text[start:end].lower()
                if kind in ("email", "ip")
                else extract_digits(text[start:end])
            )
            entities.add((kind, value))
        term_matches = list(TERM.finditer("".join(masked_chars)))
        terms = {match[0].lower() for match in [*term_matches, *TERM.finditer(text)]}
        return entities, terms, term_matches

    parsed = list(map(parse_text, texts))
    term_doc_freq = Counter(term for _, terms, _ in parsed for term in terms)
    entity_doc_freq = Counter(
        entity for entities, _, _ in parsed for entity in entities
    )
    cooccurrences = Counter(
        (e, t) for entities, terms, _ in parsed for e in entities for t in terms
    )

    def is_disclosing(entity, term):
        pair_count = cooccurrences[entity, term]
        information_content = math.log2(len(texts) / entity_doc_freq[entity])
        pmi = information_content + math.log2(pair_count / term_doc_freq[term])
        return pair_count > 1 and pmi > 0 and pmi >= information_content / policy.alpha

    for entities, terms, term_matches in parsed:
        redacted_terms = {
            term for entity in entities for term in terms if is_disclosing(entity, term)
        }
        yield [
            ("term", *match.span())
            for match in term_matches
            if match[0].lower() in redacted_terms
        ]


def detect_spans_with_spark(spark, texts):
    spans_df = make_documents_from_texts(spark, texts).select(
        "doc_id", find_identifiers(col("text"))
    )
    sorted_rows = sorted(collect_rows(spans_df))
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for _, spans in sorted_rows
    ]


def sanitise_texts(spark, texts, policy=SanitisationPolicy()):
    background_texts = [
        "Write to our office or call, said the kowtowing doctor. Take aspirin."
    ] * 60
    result = sanitise(
        make_documents_from_texts(spark, [*texts, *background_texts]), policy
    ).select("doc_id", "text")
    sanitised = [text for _, text in sorted(collect_rows(result))]
    assert sanitised[len(texts) :] == background_texts
    return sanitised[: len(texts)]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..--++_() \né😀aZ01",
        "25",
        "256",
        "007",
        "b.c",
        "1.2.",
        "4111111111111111",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f a@b a@@b.c x@y..z",
        "😀 1.2.3.4.5.6.7.8 1.2.3.256 0000000000000000001.2.3.4 99999999999999999999.1.1.1",
        "+4111 1111 1111 1111 +1 (202) 555-0143) +000000000000",
        *("".join(rng.choices(fragments, k=60)) for _ in range(2_000)),
    ]
    expected = list(map(identifiers, texts))
    assert {kind for spans in expected[5:] for kind, _, _ in spans} == set(
        REFERENCE_DETECTORS
    )
    assert detect_spans_with_spark(spark, texts) == expected


def test_long_inputs_do_not_overflow_or_hang(spark):
    size = 300_000
    texts = ["a" * size + " @", "1 " * size, "a@b" + ".c" * size, "1" * size + ".1"]
    texts.append("é a@b.c" * size)
    actual = detect_spans_with_spark(spark, texts)
    assert actual[:4] == [[], [], [("email", 0, 3 + 2 * size)], []]
    assert actual[4] == [("email", 7 * n + 2, 7 * n + 7) for n in range(size)]


def test_disclosing_terms_are_generalised_or_removed(spark):
    texts = [
        "Write to Zyxa Kowalczyk, zk@mail.example\ufeff, said 😀 KOWALCZYK.",
        "Zyxa Kowalczyk: ZK@mail.example or call +4111 1111 1117 once",
        "Quirinus: qq@mail.example",
    ]
    assert sanitise_texts(spark, texts) == [
        "Write to  kow*, [EMAIL]\ufeff, said 😀 kow*.",
        " kow*: [EMAIL] or call [PHONE] once",
        "Quirinus: [EMAIL]",
    ]


def test_terms_are_redacted_regardless_of_position(spark):
    body = "Write to our office. " * 50
    cases = {
        "far from the identifier": [(f"Wojtczak {body}a@b.example", f" {body}[EMAIL]")]
        * 2,
        "behind another identifier": [
            (f"Zyxa Kowalczyk, 10.0.0.{n}, zk@mail.example", " kow*, [IP], [EMAIL]")
            for n in (1, 2)
        ],
        "near in some texts and far in another": [
            *[("Quirinus qq@mail.example", " [EMAIL]")] * 2,
            (f"Quirinus {body}qq@mail.example", f" {body}[EMAIL]"),
        ],
        "also inside the identifier": [
            ("Vexley: vexley@mail.example", ": [EMAIL]"),
            ("vexley@mail.example", "[EMAIL]"),
        ],
        "attached to the identifier": [("Ulbrich10.9.9.9", "[IP]")] * 2,
    }
    sanitised = iter(
        sanitise_texts(spark, [text for pairs in cases.values() for text, _ in pairs])
    )
    actual = {
        name: [(text, next(sanitised)) for text, _ in pairs]
        for name, pairs in cases.items()
    }
    assert actual == cases


@pytest.mark.parametrize(
    "broadcast_bytes", [1_000_000, 0], ids=["broadcast", "shuffled"]
)
def test_pruning_does_not_miss_disclosing_terms(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure(BROADCAST_BYTES[0], broadcast_bytes)
    monkeypatch.setattr("countyloom.llm.sanitisation._COMPARED_DOCUMENTS", 5)
    rng, texts = random.Random(0), []
    for _ in range(300):
        person_ids = [int(rng.paretovariate(0.5)) for _ in range(rng.randrange(4))]
        words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(60)]
        words += [
            f"{mailbox}{n}@mail.example"
            for n in person_ids
            for mailbox in ("home", "work")
        ]
        words += [f"name{n}" for n in person_ids if rng.random() < 0.8]
        texts.append(" ".join([*rng.sample(words, len(words)), "all@mail.example"]))
    rows = sorted(
        collect_rows(
            sanitise(make_documents_from_texts(spark, texts)).select("doc_id", "spans")
        )
    )
    term_spans = [
        [
            ("term", span["start"], span["end"])
            for span in spans
            if span["kind"] == "term"
        ]
        for _, spans in rows
    ]
    assert any(term_spans)
    assert term_spans == list(reference_redaction_spans(texts, SanitisationPolicy()))


def test_duplicated_address_list_is_fully_redacted(spark):
    address_list = "".join(f"Name{n} box{n}@mail.example\n" for n in range(5_000))
    assert sanitise_texts(spark, [address_list] * 2) == [" [EMAIL]\n" * 5_000] * 2


def test_named_entities_with_a_taxonomy(spark):
    policy = SanitisationPolicy(
        kinds=[
            *IDENTIFIER_KINDS,
            make_named_entity_kind("diagnosis", ["blue fever", "a+b"]),
        ],
        generalise=lambda term: when(term.isin("azuritol", "aspirin"), "medicine"),
    )
    texts = [
        "Azuritol or Blue Fever",
        "blue fever, said the doctor: azuritol",
        "true blue feverish",
    ]
    assert sanitise_texts(spark, texts, policy) == [
        "medicine or [DIAGNOSIS]",
        "[DIAGNOSIS], said the doctor: medicine",
        "true blue feverish",
    ]


def test_handles_edge_cases_and_empty_input(spark, odd_rows, no_docs):
    pii_rows = [
        make_document(None, "a@b.c"),
        make_document(7, "1.1.1.1"),
        make_document(7, "1.1.1.1"),
    ]
    result = sanitise(make_documents_df(spark, [*odd_rows, *pii_rows]))
    unchanged = [(row["doc_id"], row["text"]) for row in odd_rows]
    expected = [*unchanged, (None, "[EMAIL]"), (7, "[IP]"), (7, "[IP]")]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert sanitise(no_docs).isEmpty()


def test_job_matches_reference_without_python_udfs(spark, sample_dir):
    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )

    rows = read_input_rows(sample_dir, "documents")
    expected = []
    for row, term_spans in zip(
        rows,
        reference_redaction_spans([row["text"] for row in rows], SanitisationPolicy()),
    ):
        identifier_spans = identifiers(row["text"])
        counts = [
            sum(kind == span[0] for span in identifier_spans)
            for kind in REFERENCE_DETECTORS
        ]
        digest = hashlib.sha256(format_spans(identifier_spans).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest,
                format_spans(identifier_spans + term_spans),
                len(term_spans),
            )
        )
    result = personal_data_spans(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(result, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
