from random import Random

import pytest

from quayside.llm.license_templates import BASE_PHRASES, NOTICES, Template
from quayside.llm.licenses import lcs_length, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    plain_words,
    make_random_text,
    windows,
)


def test_phrase_matches_have_exact_offsets(spark):
    rng = Random(1)
    fragments = "CC cc by BY- general public General-Public license all all_rights reserved. x".split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=40)) for _ in range(200)),
        "cc by " * 3000,
    ]
    templates = [
        *BASE_PHRASES,
        Template("single", "x"),
        Template("long", "cc by cc by cc"),
    ]
    actual = collect_by_id(
        scan_licenses(documents(spark, texts), templates), "n_words", "matches"
    )
    for doc_id, words in enumerate(map(plain_words, texts)):
        expected = {
            (template_id, template.label, start, start + len(window), 1.0)
            for template_id, template in enumerate(templates)
            for start, window in enumerate(windows(words, len(template.text.split())))
            if " ".join(window) == template.text
        }
        assert (actual[doc_id][0], sorted(actual[doc_id][1])) == (
            len(words),
            sorted(expected),
        )


def test_notice_matching_tolerates_word_edits(spark, as_if_large):
    (notice,) = (
        plain_words(template.text) for template in NOTICES if template.label == "mit"
    )
    # Deliberately altered versions of the notice: edited, truncated, shuffled and repeated.
    edited = [
        *notice[:8],
        "new",
        "words",
        *notice[8:20],
        *notice[21:35],
        "other",
        *notice[36:],
    ]
    variants = (
        notice,
        edited,
        notice[:20],
        Random(1).sample(notice, len(notice)),
        notice + notice,
    )
    texts = [
        f"{make_random_text(1, 100)}\n{' '.join(words)}\n{make_random_text(2, 100)}"
        for words in variants
    ]
    actual = collect_by_id(scan_licenses(documents(spark, texts)), "matches")
    spans = {
        doc_id: [(match.label, match.start, match.end) for match in matches]
        for doc_id, matches in actual.items()
    }
    first_span = ("mit", 100, 100 + len(notice))
    second_span = ("mit", 100 + len(notice), 100 + 2 * len(notice))
    assert spans == {
        0: [first_span],
        1: [("mit", 100, 100 + len(edited))],
        2: [],
        3: [],
        4: [first_span, second_span],
    }
    assert actual[0][0].score == 1 > actual[1][0].score > 0.9


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    docs_df = documents(
        spark,
        ["cc by", "by cc", "cc by", "MIT License", "none"],
        ids=[1, 1, 1, None, None],
    )
    actual = sorted(
        (row.text, [match.label for match in row.matches])
        for row in scan_licenses(docs_df).collect()
    )
    assert actual == [
        ("MIT License", ["mit"]),
        ("by cc", []),
        ("cc by", ["cc-by"]),
        ("cc by", ["cc-by"]),
        ("none", []),
    ]
    with pytest.raises(ValueError, match="need a word"):
        scan_licenses(docs_df, [Template("empty", "?")])


def test_lcs_length_matches_dynamic_programming_reference():
    rng = Random(2)
    for _ in range(300):
        left, right = (rng.choices("abc", k=rng.randrange(12)) for _ in range(2))
        lengths = [0] * (len(right) + 1)
        for left_word in left:
            prev_lengths, lengths = lengths, [0]
            for i, right_word in enumerate(right):
                lengths.append(
                    max(
                        lengths[-1],
                        prev_lengths[i + 1],
                        prev_lengths[i] + (left_word == right_word),
                    )
                )
        assert lcs_length(left, right) == lengths[-1]
