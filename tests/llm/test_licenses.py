import random
import re

import pytest

from flyby.llm import licenses, queries
from flyby.llm.license_templates import TEMPLATES, Template
from tests.compare import assert_same_rows, read_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def find_phrase_positions(words: list[str], phrase: list[str]) -> list[int]:
    return [
        pos
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]


def lcs_length(left: list[str], right: list[str]) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def reference_license_matches(text: str | None) -> list[tuple[int, str]]:
    words, matches = tokenize_words(text), []
    for template in TEMPLATES:
        template_words = tokenize_words(template.text)
        anchor_offset = len(tokenize_words(template.text.split("{")[0]))
        anchor_phrase, *other_phrases = map(
            tokenize_words, re.findall(r"\{(.*?)\}", template.text)
        )
        for pos in find_phrase_positions(words, anchor_phrase):
            window = words[
                max(pos - anchor_offset - licenses.SLACK_WORDS, 0) : pos
                - anchor_offset
                + len(template_words)
                + licenses.SLACK_WORDS
            ]
            if all(
                find_phrase_positions(window, phrase) for phrase in other_phrases
            ) and 5 * lcs_length(template_words, window) >= 4 * len(template_words):
                matches.append((pos, template.name))
    return sorted(matches)


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        words = tokenize_words(row["text"])
        matches = sorted(
            (pos, label)
            for label, phrase in PHRASES.items()
            for pos in find_phrase_positions(words, phrase)
        )
        first_pos, last_pos = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(matches),
                first_pos,
                last_pos,
                ",".join(sorted({label for _, label in matches})),
            )
        )
    result_df = queries.license_findings(spark, sample_dir)
    assert_same_rows(result_df.drop("labels", "score"), expected)
    assert {("apache", "apache,apache-2.0", 0.9), ("", "", 0)} <= set(
        collect_sorted_rows(result_df, "base_labels", "labels", "score")
    )


def test_index_finds_all_matches_in_edited_notices(spark):
    rng = random.Random(8)
    texts = list(EDGE_CASE_TEXTS)
    # Perturb the license notices with random word deletions, substitutions and insertions.
    for template in TEMPLATES * 8:
        word_variants = (
            [word, "", "other", f"{generate_random_text(rng, 3)} {word}"]
            for word in tokenize_words(template.text)
        )
        edited_words = (
            rng.choices(variants, [30, 1, 1, 1])[0] for variants in word_variants
        )
        texts.append(
            f"{generate_random_text(rng, rng.randint(0, 20))} {' '.join(edited_words)} {generate_random_text(rng, rng.randint(0, 20))}"
        )
    result_df = licenses.scan_licenses(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    rows = collect_sorted_rows(result_df, "doc_id", "n_words", "matches")
    assert [word_count for _, word_count, _ in rows] == [
        len(tokenize_words(text)) for text in texts
    ]
    assert [[(m.start, m.template) for m in matches] for _, _, matches in rows] == list(
        map(reference_license_matches, texts)
    )
    assert any(0.8 <= match.score < 0.9 for _, _, matches in rows for match in matches)


def test_mandatory_phrase_distinguishes_similar_licenses(spark):
    notice = (
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation; either version {} of the License, or any later version."
    )
    texts = [
        notice.format(2),
        notice.format(3),
        notice.format(9),
        "CC BY-NC 4.0",
        "A permit license, MIT and license",
    ]
    rows = collect_sorted_rows(
        licenses.scan_licenses(make_documents_df(spark, texts)),
        "doc_id",
        "matches.label",
    )
    expected = [
        {"gpl", "gpl-2.0"},
        {"gpl", "gpl-3.0"},
        {"gpl"},
        {"cc-by-nc-4.0"},
        set(),
    ]
    assert [set(labels) for _, labels in rows] == expected


def test_only_rarest_words_are_indexed():
    template = Template("own", "own", "use of the {Quux terms}")
    index = licenses.RareWordIndex(
        [template], {b"use": 40, b"of": 900, b"the": 990, b"quux": 1, b"terms": 30}, 0.8
    )
    assert index.indexed_words() == {b"quux", b"terms", b"use"}


def test_handles_long_text_duplicate_rows_and_empty_input(spark):
    texts = [
        "filler " * 1_000_000 + "MIT License " * 5000,
        "mit license",
        "mit license",
    ]
    result_df = licenses.scan_licenses(
        make_documents_df(spark, texts, [1, None, None])
    ).selectExpr("n_words", "size(matches)")
    assert collect_sorted_rows(result_df) == [(2, 1), (2, 1), (1_010_000, 5000)]
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rejects_template_without_mandatory_phrase():
    with pytest.raises(ValueError, match="mandatory"):
        licenses.RareWordIndex([Template("loose", "loose", "word")], {b"word": 1}, 0.8)
