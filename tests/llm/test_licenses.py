"""Test license signature matching, precedence and keyword prefiltering on synthetic notices."""

import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dormer.llm.license_signatures import SIGNATURES, parse_signatures
from dormer.llm.licenses import LicenseScanner, scan_licenses
from dormer.llm.queries import license_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    stored,
    add_conflicting_columns,
)

NOTICES = {
    "// SPDX-License-Identifier: MIT": ["mit"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "Licensed under the Apache\n * License, Version 2.0": ["apache-2.0"],
    "see https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License v2 or later": ["gpl-2.0-or-later"],
    "a General Public License of some sort": ["gpl"],
    "GPLv3, or LGPLv2.1 if you prefer": ["gpl-3.0", "lgpl-2.1"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software": ["mit"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Photo: CC BY-SA 3.0": ["cc-by-sa"],
    "the 3-clause BSD license and the Mozilla Public License 2.0": [
        "bsd-3-clause",
        "mpl-2.0",
    ],
    "Copyright © 2021 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "This is not licensed under the MIT License.": [],
    "It is compatible with the GPL.": [],
    "Please submit license plates; the Apache licensed a helicopter.": [],
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(SIGNATURES)


def detections(scanner, text):
    return scanner(pa.array([text]))[0]["detections"].as_py()


def get_unsuppressed_labels(scanner, text):
    return sorted(
        {d["label"] for d in detections(scanner, text) if not d["suppressed"]} - {None}
    )


@pytest.mark.parametrize("notice", NOTICES)
def test_detects_expected_licenses_in_notices(scanner, notice):
    assert get_unsuppressed_labels(scanner, notice) == NOTICES[notice]


def test_keyword_prefilter_preserves_all_detections(scanner):
    unfiltered_scanner = LicenseScanner(
        [signature._replace(keyword=" ") for signature in SIGNATURES]
    )
    assert len(SIGNATURES) > 300
    assert all(
        detections(scanner, notice) == detections(unfiltered_scanner, notice)
        for notice in NOTICES
    )


@pytest.mark.parametrize(
    "signature", SIGNATURES, ids=lambda sig: f"{sig.kind.name} {sig.label}"
)
@given(data=st.data())
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
def test_signature_detects_text_generated_from_its_pattern(scanner, signature, data):
    non_ascii_chars = (char for char in signature.pattern if not char.isascii())
    alphabet = "".join([string.ascii_lowercase, string.digits, " ", *non_ascii_chars])
    text = data.draw(
        st.from_regex(signature.pattern, fullmatch=True, alphabet=alphabet)
    )
    matches = detections(scanner, f"Before ({text.replace(' ', '\n * ')}), after.")
    assert (signature.label, signature.kind.name, 1) in {
        (match["label"], match["kind"], match["first_word"]) for match in matches
    }


@pytest.mark.parametrize(
    "pattern", ["none", "(<a>|b) c", "<a> b|c", "<ab>?", "<a.b>", "<a> <b>"]
)
def test_rejects_pattern_without_a_single_required_literal_keyword(pattern):
    with pytest.raises(ValueError, match="keyword"):
        parse_signatures(f"label {pattern}")


def test_resolves_overlaps_by_priority_then_containment_then_order():
    signature_table = (
        "[tag]\nhigh <x> a\n[name]\nlong <a> b c\ntwin a <b> c\ninner <b>\nacross <c> d"
    )
    scanner = LicenseScanner(parse_signatures(signature_table))
    assert get_unsuppressed_labels(scanner, "a b c d") == ["across", "long"]
    assert get_unsuppressed_labels(scanner, "x a b c d") == ["across", "high", "inner"]


def test_handles_edge_cases_and_reports_match_offsets(spark):
    text = f"😀 {prose(1, 30_000)} (MIT\nLicense)"
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, text]), "detections", "licenses", "n_words"
    )
    *edge_case_rows, licensed_row = collect_sorted_by_id(scan_licenses(docs_df))
    assert all(
        (row["licenses"], row["confidence"]) == ([], 0) for row in edge_case_rows
    )
    (detection,) = licensed_row["detections"]
    assert (text[detection["start"] : detection["end"]], detection["first_word"]) == (
        "MIT\nLicense",
        30_001,
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_counts_base_phrases_even_when_suppressed(spark, data_dir, tmp_path):
    sample_texts = [row["text"] for row in stored(data_dir, "documents")]
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "MIT_license mit-LICENSE, mit\xa0license émit license",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    phrase_labels = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    for text, row in zip(
        texts, collect_sorted_by_id(license_findings(spark, str(tmp_path))), strict=True
    ):
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        ngrams = (
            (i, " ".join(words[i : i + size]))
            for i in range(len(words))
            for size in (2, 3)
        )
        labels_by_offset = {
            start: phrase_labels[ngram]
            for start, ngram in ngrams
            if ngram in phrase_labels
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_offset))
        assert row["first_word"] == min(labels_by_offset, default=None)
        assert row["last_word"] == max(labels_by_offset, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_offset.values())))
        assert (
            set(labels_by_offset.values()) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )
