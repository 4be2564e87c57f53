"""Test that license notices are detected anywhere in a document and that similar licenses are distinguished."""

import textwrap

from barcast.llm.license_templates import TEMPLATES, LicenseTemplate
from barcast.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)


def collect_licenses(spark, texts, **options):
    scanned_df = scan_licenses(make_documents(spark, list(enumerate(texts))), **options)
    return [row.licenses for row in scanned_df.orderBy("doc_id").collect()]


def test_identifies_each_template_in_prose_and_comments(spark):
    prose_texts = [
        f"{generate_text(seed, 200)}\nThis work is {template.wording}.\n{generate_text(-seed, 200)}"
        for seed, template in enumerate(TEMPLATES)
    ]
    comment_texts = [
        textwrap.indent(textwrap.fill(template.wording.upper(), 30), " * ")
        for template in TEMPLATES
    ]
    assert (
        collect_licenses(spark, prose_texts + comment_texts)
        == [[template.license_id] for template in TEMPLATES] * 2
    )


def test_detects_all_adjacent_notices(spark):
    text = "\n".join(template.wording for template in TEMPLATES)
    notices = scan_licenses(make_documents(spark, [(1, text)])).first().notices
    assert [notice.license_id for notice in notices] == [
        template.license_id for template in TEMPLATES
    ]


def test_fuzzy_match_reports_offsets_and_differences(spark):
    text = "Préface. This Source Code File is subject to the terms of the Mozilla Public Licence, v. 2.0. More."
    (notice,) = scan_licenses(make_documents(spark, [(1, text)])).first().notices
    assert text[notice.start : notice.stop] == text[9:-7] and notice.bytes_saved > 20
    assert (notice.license_id, list(map(tuple, notice.differences))) == (
        "MPL-2.0",
        [("form", "file")],
    )


def test_ignores_other_versions_negations_and_incidental_mentions(spark):
    texts = [
        "Licensed under the Apache License, Version 1.1.",
        "This work is licensed under the GNU General Public License, version 4.",
        "This work is not released under the MIT License.",
        "She studied at MIT and was released under guard. Her license to drive had all its rights, reserved or not.",
    ]
    assert collect_licenses(spark, texts) == [[]] * len(texts)


def test_supports_custom_templates(spark):
    # A license made up for the test.
    templates = [
        LicenseTemplate(
            "LicenseRef-Cake",
            "You may share this text if you bring cake (any kind).",
            "bring cake",
        )
    ]
    texts = [
        "You may share this text if you bring cake, any kind.",
        "All rights reserved.",
    ]
    assert collect_licenses(spark, texts, templates=templates) == [
        ["LicenseRef-Cake"],
        [],
    ]


def test_handles_edge_cases_and_empty_input(spark):
    unlicensed_rows = [*enumerate([*EDGE_CASE_TEXTS, "license", "license " * 3000])]
    licensed_rows = [
        (None, f"{generate_text(0, 100_000)} Released under the MIT License.")
    ]
    licensed_rows += [(30, "licensed under the MIT license")] * 2
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents(spark, unlicensed_rows + licensed_rows))
    ).select("doc_id", "licenses")
    assert collect_sorted(scanned_df) == sort_rows(
        [(doc_id, []) for doc_id, _ in unlicensed_rows]
        + [(doc_id, ["MIT"]) for doc_id, _ in licensed_rows]
    )
    assert collect_licenses(spark, []) == []


def test_detects_short_notices_surrounded_by_prose(spark):
    short_templates = [
        template
        for template in TEMPLATES
        if template.license_id.startswith(("CC-", "LicenseRef"))
    ] * 10
    texts = [
        f"{generate_text(seed, 150)}\n{template.wording}\n{generate_text(seed + 1, 150)}"
        for seed, template in enumerate(short_templates)
    ]
    assert collect_licenses(spark, texts) == [
        [template.license_id] for template in short_templates
    ]
