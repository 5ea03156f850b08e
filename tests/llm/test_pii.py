"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import regex

from flyby.llm import pii, queries
from tests.compare import assert_same_rows, read_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_random_text,
    with_conflicting_columns,
)

WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, str.lower),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
        str,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn, extract_digits),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
        extract_digits,
    ),
}


def reference_pii_spans(
    texts: list[str], max_disclosure: float = 0.9
) -> list[list[tuple[str, int, int]]]:
    entity_spans = [
        [
            (kind, *match.span(), (kind, normalise(match[0])))
            for kind, (pattern, is_valid, normalise) in REFERENCE_PII_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for text in texts
    ]
    entities = [{span[-1] for span in spans} for spans in entity_spans]
    masked_texts = list(texts)
    for i, spans in enumerate(entity_spans):
        for _, start, end, _ in spans:
            masked_texts[i] = (
                masked_texts[i][:start] + " " * (end - start) + masked_texts[i][end:]
            )
    terms = [
        set(WORD_PATTERN.findall(f"{text} {masked}".lower()))
        for text, masked in zip(texts, masked_texts)
    ]
    doc_freq = Counter(item for group in (*entities, *terms) for item in group)
    cooccurrences = Counter(
        (entity, term)
        for doc_entities, doc_terms in zip(entities, terms)
        for entity in doc_entities
        for term in doc_terms
    )

    def discloses_entity(term: str, entity: tuple) -> bool:
        if cooccurrences[entity, term] < 2 or doc_freq[entity] == len(texts):
            return False
        pmi = math.log(
            cooccurrences[entity, term]
            * len(texts)
            / (doc_freq[entity] * doc_freq[term])
        )
        return pmi / math.log(len(texts) / doc_freq[entity]) >= max_disclosure

    results = []
    for text, spans, doc_entities in zip(masked_texts, entity_spans, entities):
        disclosing_spans = [
            word.span()
            for word in WORD_PATTERN.finditer(text)
            if any(discloses_entity(word[0].lower(), entity) for entity in doc_entities)
        ]
        results.append(
            [span[:3] for span in spans]
            + [("term", *span) for span in disclosing_spans]
        )
    return results


def format_spans(spans) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = [
        (
            row["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES),
            hashlib.sha256(
                format_spans(span for span in spans if span[0] != "term").encode()
            ).hexdigest(),
            format_spans(spans),
        )
        for row, spans in zip(rows, reference_pii_spans([row["text"] for row in rows]))
    ]
    result_df = queries.personal_data(spark, sample_dir)
    assert "Python" not in get_physical_plan(result_df)
    assert_same_rows(result_df.drop("n_term", "sanitised_text"), expected)


def test_dense_overlapping_candidates_match_brute_force(spark, large_plan):
    fragments = [
        "a",
        "Z_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        ")",
        "0",
        "25",
        "256",
        "é",
        "🙂",
        "﻿",
        "b@c.de",
        "1.2.3.4",
    ]
    fragments += ["4111 1111 1111 1111", "555-010-0199", "00000000000007."]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(600)]
    result_df = pii.sanitise(make_documents_df(spark, texts), max_disclosure=0.62)
    spans = [
        [(span.kind, span.start, span.end) for span in doc_spans]
        for _, doc_spans in collect_sorted_rows(result_df, "doc_id", "spans")
    ]
    assert spans == reference_pii_spans(texts, 0.62)
    assert {span[0] for doc_spans in spans for span in doc_spans} == {
        *REFERENCE_PII_RULES,
        "term",
    }


def test_generalises_or_redacts_disclosing_terms_and_preserves_clean_texts(spark):
    rng = random.Random(7)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"call or write to the market {generate_random_text(rng, 5)}"
            for _ in range(60)
        ),
    ]
    redactions = {
        "﻿🙂 call Marlowe Quux +1 (555) 010-0199﻿": "﻿🙂 call mar* [REDACTED] [PHONE]﻿",
        "+1 555 0100199 QUUX, the marlowe once": "[PHONE] [REDACTED], the mar* once",
        "write 10.0.0.1@example.org or +4222222222222": "write [IP][EMAIL] or [PHONE]",
    }
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*clean_texts, *redactions],
            [None] * (len(clean_texts) + len(redactions)),
        )
    )
    result_df = pii.sanitise(docs)
    assert result_df.columns == [*docs.columns, "spans"]
    assert_same_rows(
        result_df.select("text"),
        [(text,) for text in [*clean_texts, *redactions.values()]],
    )


def test_supports_custom_entity_kind(spark):
    texts = [
        "Greyfever needs Zolbactin",
        "zolbactin for greyfever",
        *(f"it needs rest for {n} days" for n in range(9)),
    ]
    result_df = pii.sanitise(
        make_documents_df(spark, texts),
        kinds=[pii.EntityKind("illness", "(?i)greyfever")],
    )
    assert collect_sorted_rows(result_df, "doc_id", "text")[:2] == [
        (0, "[ILLNESS] needs [REDACTED]"),
        (1, "[REDACTED] for [ILLNESS]"),
    ]


def test_handles_long_character_runs_and_duplicated_email_list(spark):
    email_list = "".join(
        f"é{number} user{number}@example.org\n" for number in range(10_000)
    )
    texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        email_list,
        email_list,
    ]
    actual = collect_sorted_rows(
        pii.sanitise(make_documents_df(spark, texts)), "doc_id", "text"
    )
    assert [text for _, text in actual] == [
        *texts[:3],
        "[EMAIL]",
        *["[REDACTED] [EMAIL]\n" * 10_000] * 2,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert pii.sanitise(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_disclosure"):
        pii.sanitise(make_documents_df(spark, []), max_disclosure=0)
