import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import queries
from creditloom.llm.license_templates import TEMPLATES, Template
from creditloom.llm.licenses import MIN_COVERAGE, LicenseScanner, scan_licenses
from creditloom.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import read_table, table

SCANNER = LicenseScanner(TEMPLATES, MIN_COVERAGE)
LONG_TEMPLATES = {
    template.license: template for template in TEMPLATES if len(template.wording) > 150
}


def strip_template_braces(template):
    return template.wording.replace("{", "").replace("}", "")


def increasing(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_patience_sorting_finds_longest_increasing_subsequence(positions):
    pairs = list(enumerate(positions))
    subsequence = longest_increasing_subsequence(pairs)
    assert increasing(subsequence) and not any(
        map(increasing, combinations(pairs, len(subsequence) + 1))
    )


@settings(deadline=None, database=None)
@given(st.text("abcdefgh"), st.text("abcdefgh"))
def test_align_returns_common_subsequence(text, template):
    pairs = align(text, template)
    assert increasing(pairs) and all(text[i] == template[j] for i, j in pairs)
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_tokens_within_gaps():
    assert align("1t2A3t4B5", "6t7A8t9B0") == [(1, 1), (3, 3), (5, 5), (7, 7)]


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{generate_text(0, 30)}\n{strip_template_braces(template)}\n{generate_text(1, 30)}"
        for template in TEMPLATES
    ]
    licenses, _, coverages, findings = SCANNER.scan(pa.array(texts))
    assert list(licenses) == [template.license for template in TEMPLATES]
    assert set(coverages) == {1.0} and set(map(len, findings)) == {1}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("RELEASED under the terms of the MIT licence", ["MIT"]),
        ("Licensed under the MIT License. " * 3, ["MIT"] * 3),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        ("Licensed under the Apache License, Version 1.1", []),
        ("Released under the Acme License", []),
        (
            "Wir fahren mit dem Zug, and all the rights are reserved for Apache helicopters",
            [],
        ),
    ],
)
def test_detects_notices_without_false_positives(text, expected):
    assert [finding[0] for finding in SCANNER.scan(pa.array([text]))[3][0]] == expected


def test_handles_edited_license_after_long_text_and_null_or_empty_input(spark):
    [mit] = [
        strip_template_braces(template)
        for template in TEMPLATES
        if template.wording.startswith("{Permission is")
    ]
    # The license is deliberately corrupted for the test: eight of its words are replaced.
    edited_mit = mit[:40] + replace_random_words(mit[40:-40], 0, 8) + mit[-40:]
    text = f"Ünï. All rights reserved. {generate_text(0, 200_000)}\n{edited_mit}"
    rows = [(None, text), (1, None), (2, ""), (2, "")]
    scanned_df = scan_licenses(
        with_extra_columns(
            table(spark, "doc_id long, text string", rows), "license", "findings"
        )
    )
    results = collect_by_doc_id(scanned_df)
    assert results[None].license == "MIT" and 0.9 < results[None].coverage < 1
    assert [
        text[finding.start : finding.stop] for finding in results[None].findings
    ] == ["All rights reserved", edited_mit[:-1]]
    assert (
        scanned_df.filter(
            "license IS NULL AND coverage = 0 AND size(findings) = 0"
        ).count()
        == 3
    )
    assert scan_licenses(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "license, phrase, changed",
    [
        ("MIT", "is hereby granted", "is granted"),
        ("ISC", "Permission to use", "Permission to freely use"),
        ("BSD-2-Clause", "Redistribution and use", "Redistribution & use"),
        ("BSD-3-Clause", "Redistribution and use", "Redistri-bution and use"),
        ("BSD-3-Clause", "endorse or promote", "endorse and promote"),
        ("Apache-2.0", "Apache License", "Apache Software License"),
        ("LGPL-3.0", "GNU Lesser", "Lesser GNU"),
        ("AGPL-3.0", "GNU Affero", "Affero GNU"),
    ],
)
def test_detects_license_with_edited_key_phrase(license, phrase, changed):
    # The edits are made up for the test.
    edited_text = strip_template_braces(LONG_TEMPLATES[license]).replace(
        phrase, changed
    )
    [detected], _, [coverage], [findings] = SCANNER.scan(
        pa.array([f"{generate_text(0, 30)}\n{edited_text}\n{generate_text(1, 30)}"])
    )
    assert detected == license and coverage > 0.95 and len(findings) == 1


@pytest.mark.parametrize("license", LONG_TEMPLATES)
def test_tolerates_replacing_any_single_word_except_version(license):
    # The license is deliberately corrupted for the test: each word in turn is replaced.
    text = strip_template_braces(LONG_TEMPLATES[license])
    spans = [
        word.span()
        for word in re.finditer("[A-Za-z]+", text)
        if word[0] not in ("Lesser", "Affero")
    ]
    assert set(
        SCANNER.scan(
            pa.array([f"{text[:start]}zzz{text[stop:]}" for start, stop in spans])
        )[0]
    ) == {license}


def test_detects_consecutive_edited_licenses():
    # The licenses are deliberately corrupted for the test: each loses its first word, and five others are replaced.
    names = ["MIT", "MIT", "ISC", "BSD-3-Clause", "BSD-2-Clause", "BSD-2-Clause", "MIT"]
    text = "\n".join(
        replace_random_words(
            strip_template_braces(LONG_TEMPLATES[name]).partition(" ")[2], seed, 5
        )
        for seed, name in enumerate(names)
    )
    assert [finding[0] for finding in SCANNER.scan(pa.array([text]))[3][0]] == names


def test_ignores_fragments_and_unsupported_versions():
    # These variants are made up for the test.
    mit, gpl, apache = (
        strip_template_braces(LONG_TEMPLATES[license])
        for license in ("MIT", "GPL-2.0", "Apache-2.0")
    )
    texts = [
        mit[:500],
        mit[500:],
        " ".join(sorted(mit.split())),
        apache.replace("2.0", "1.1"),
        gpl.replace("2", "1"),
    ]
    texts += [gpl.replace("GNU", f"GNU {name}") for name in ("Lesser", "Library")]
    assert set(SCANNER.scan(pa.array(texts))[0]) == {None}


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="braces"):
        LicenseScanner(
            [Template("Own", "permissive", "do as you please")], MIN_COVERAGE
        )


def test_corpus_findings_match_substring_search(spark, medium_dir):
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-AllRightsReserved",
    }
    results = collect_by_doc_id(queries.license_findings(spark, str(medium_dir)))
    for doc in read_table(medium_dir, "documents"):
        expected = {
            license for notice, license in notices.items() if notice in doc["text"]
        }
        assert {
            finding.license for finding in results[doc["doc_id"]].findings
        } == expected
