import random
import re

import pytest

from snapledger.llm.license_templates import TEMPLATES
from snapledger.llm.licenses import BAND_ROWS, min_lsh_bands, scan_licenses
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    collect_sorted,
    with_clashing_columns,
    words,
)


def collect_license_matches(spark, texts, **options):
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [row["matches"] for row in scanned_df.toArrow().to_pylist()]


def test_matches_every_template_at_every_alignment_with_exact_byte_offsets(spark):
    rng = random.Random(1)
    cases = [
        (name, template.rstrip("."), random_text(rng, num_prefix_words, "de") + " “")
        for name, templates in TEMPLATES.items()
        for template in templates
        for num_prefix_words in range(9)
    ]
    texts = [
        f"{prefix}{template.upper()}”\n{random_text(rng, rng.randrange(3))}"
        for _, template, prefix in cases
    ]
    for (name, template, prefix), matches in zip(
        cases, collect_license_matches(spark, texts)
    ):
        start = len(prefix.encode())
        assert matches == [
            {
                "license": name,
                "start": start,
                "end": start + len(template),
                "containment": 1.0,
            }
        ]


def test_edited_notice_detection_matches_brute_force(spark):
    rng = random.Random(2)
    notice = re.findall(r"\w+", TEMPLATES["ISC"][0].lower())
    notice_bigrams = set(zip(notice, notice[1:]))
    texts, expected = [], []
    for _ in range(400):
        edited = list(notice)
        for _ in range(rng.randrange(7)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randrange(2)] = words(
                rng, rng.randrange(2)
            )
        tokens = words(rng, rng.randrange(30)) + edited + words(rng, rng.randrange(30))
        bigrams, window_size = list(zip(tokens, tokens[1:])), (len(notice) - 1) * 3 // 2
        max_containment = max(
            len(notice_bigrams & set(bigrams[start : start + window_size]))
            for start in range(len(bigrams))
        ) / len(notice_bigrams)
        texts.append(" ".join(tokens))
        expected.append([max_containment] if max_containment >= 0.8 else [])
    assert [
        [match["containment"] for match in matches]
        for matches in collect_license_matches(spark, texts)
    ] == expected
    assert 20 < expected.count([]) < 380


def test_finds_multiple_notices_in_long_text_and_ignores_scattered_words(spark):
    rng = random.Random(3)
    multi_notice_text = f"© All rights reserved. All rights reserved. {random_text(rng, 50_000)}\nLicensed under CC BY-NC 4.0."
    scattered_text = f" {random_text(rng, 20)} ".join(
        ["released under", "under the", "the MIT", "MIT license", "all rights"]
    )
    matches, *other_matches = collect_license_matches(
        spark, [multi_notice_text, scattered_text, "reserved"]
    )
    assert [match["license"] for match in matches] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 2 + ["CC-BY-NC-4.0"]
    assert other_matches == [[], []]


def test_distinguishes_license_variants(spark):
    gnu_template = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General "
        "Public License as published by the Free Software Foundation, either version {} of the License."
    )
    notices = {
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "CC-BY-ND-4.0",
        gnu_template.format("Affero", "3"): "AGPL-3.0",
        gnu_template.format("Lesser", "2.1"): "LGPL-2.1",
        "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
        "# SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
    }
    actual = [
        [match["license"] for match in matches]
        for matches in collect_license_matches(spark, notices)
    ]
    assert actual == [[name] for name in notices.values()]


def test_edge_case_rows_and_empty_input(spark):
    scanned_df = scan_licenses(
        with_clashing_columns(documents(spark, edge_case_rows()))
    )
    assert collect_sorted(scanned_df, "licenses", "matches", "score") == [
        ([], [], "extra")
    ] * len(edge_case_rows())
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_band_count_is_minimal_for_collision_probability():
    num_bands = min_lsh_bands(0.5, 0.9999)
    assert (
        (1 - 0.5**BAND_ROWS) ** num_bands
        <= 0.0001
        < (1 - 0.5**BAND_ROWS) ** (num_bands - 1)
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), {"MIT": ["MIT"]})
