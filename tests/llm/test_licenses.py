import math
import re
import textwrap
from collections import Counter
from random import Random

import pytest

from cloud_estate.llm import licenses
from cloud_estate.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from cloud_estate.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

LICENSE_TEXTS = dict(reversed(TEMPLATES))


def files(spark, *rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_conflicting_columns(
        make_dataframe(
            spark, "doc_id long, repo string, path string, text string", *rows_with_ids
        )
    )


def make_licensed_source_file(license_name: str) -> str:
    """Return synthetic source file content with the given license as its header."""
    notice = textwrap.fill(
        " ".join(LICENSE_TEXTS[license_name].split()),
        70,
        initial_indent="# ",
        subsequent_indent="# ",
    )
    body = prose(Random(1), 300)
    return f"# Copyright 2020 Example Ltd. All rights reserved.\n#\n{notice}\n\n{body}"


def test_file_uses_own_notice_or_inherits_nearest_ancestor_license(spark):
    cases = [
        ("a", "LICENSE", LICENSE_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
        ("a", "main.c", "code", "MIT", "inherited", "LICENSE"),
        ("a", "main.c", "code", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        (
            "a",
            "lib/licence",
            LICENSE_TEXTS["ISC"],
            "ISC",
            "license_file",
            "lib/licence",
        ),
        ("a", "./lib//x/y/z.c", None, "GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("a", "library/z.c", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "lib/own.py",
            make_licensed_source_file("Apache-2.0"),
            "Apache-2.0",
            "header",
            "lib/own.py",
        ),
        (
            "a",
            "tag.c",
            "// SPDX-License-Identifier: MPL-2.0\ncode",
            "MPL-2.0",
            "header",
            "tag.c",
        ),
        (
            "a",
            "license_check.py",
            "check the license key",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("a", "bare.c", "All rights reserved.", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "vendor/LICENSE",
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "vendor/LICENSE",
        ),
        ("a", "vendor/v.c", "code", UNRECOGNISED, "inherited", "vendor/LICENSE"),
        ("a", None, "code", None, "none", None),
        ("b", "lib/z.c", "code", None, "none", None),
        (
            "b",
            "bare.c",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
            "bare.c",
        ),
        (
            "b",
            "long",
            prose(Random(1), 80_000) + "\nReleased under the MIT License.",
            "MIT",
            "header",
            "long",
        ),
        (None, "LICENSE", LICENSE_TEXTS["ISC"], "ISC", "license_file", "LICENSE"),
        (None, "z.c", "code", None, "none", None),
    ]
    result_df = scan_licenses(files(spark, *(case[:3] for case in cases)))
    assert collect_sorted_rows(
        result_df, "doc_id", "license", "basis", "stated_in"
    ) == [(doc_id, *case[3:]) for doc_id, case in enumerate(cases)]


def test_distinguishes_similar_licenses(spark):
    names = sorted(LICENSE_TEXTS)
    result_df = scan_licenses(
        files(
            spark,
            *(("r", f"{name}.c", make_licensed_source_file(name)) for name in names),
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(enumerate(names))


def test_detects_every_template_as_header(spark):
    body = prose(Random(1), 100)
    result_df = scan_licenses(
        files(spark, *(("r", "f", f"{text}\n\n{body}") for _, text in TEMPLATES))
    )
    headers = collect_sorted_rows(
        result_df.where("basis = 'header'"), "doc_id", "license"
    )
    assert len(headers) == len(TEMPLATES)
    assert headers == [(doc_id, name) for doc_id, (name, _) in enumerate(TEMPLATES)]


def test_detects_notice_without_legal_terms_or_rarest_template_term(spark):
    texts = ["code\nshare this with anyone you like\ncode", "code"]
    result_df = scan_licenses(
        files(spark, *(("r", "f", text) for text in texts)),
        [("Sample", "share this freely with anyone you like")],
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (0, "Sample"),
        (1, None),
    ]


def make_license_paragraphs(license_name: str) -> str:
    """Return the license text with a dummy copyright line and one paragraph per sentence."""
    paragraphs = re.sub(r"(?<=[.:])\s+", "\n\n", LICENSE_TEXTS[license_name].strip())
    return f"Copyright (c) 2009-2022, Example Ltd and Sample Works\n\n{paragraphs}\n"


def test_matching_includes_clauses_in_separate_paragraphs(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    texts = [
        f"{make_license_paragraphs(name)}\n{prose(Random(1), 300)}" for name in names
    ]
    result_df = scan_licenses(files(spark, *(("r", "main.c", text) for text in texts)))
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(enumerate(names))


def test_third_party_notices_do_not_override_primary_license(spark):
    primary_license = make_license_paragraphs("BSD-3-Clause")
    texts = [
        f"{primary_license}\n----\n\n{LICENSE_TEXTS['GPL-3.0']}",
        f"{primary_license}\nCopyright 2001 Other Example Ltd\n\n{LICENSE_TEXTS['Apache-2.0']}",
        f"All rights reserved.\n{primary_license}",
    ]
    result_df = scan_licenses(files(spark, *(("r", "LICENSE", text) for text in texts)))
    assert collect_sorted_rows(result_df, "doc_id", "license", "all_licenses") == [
        (0, "BSD-3-Clause", ("BSD-3-Clause", "GPL-3.0")),
        (1, "BSD-3-Clause", ("Apache-2.0", "BSD-3-Clause")),
        (2, "BSD-3-Clause", ("BSD-3-Clause",)),
    ]


def test_lists_all_licenses_for_multi_licensed_files(spark):
    spdx_tag = "// SPDX-License-Identifier:"
    cases = [
        ("a", "LICENSE-MIT", make_license_paragraphs("MIT"), ("MIT",)),
        ("a", "LICENSE-APACHE", LICENSE_TEXTS["Apache-2.0"], ("Apache-2.0",)),
        ("a", "src/lib.rs", "code", ("Apache-2.0", "MIT")),
        ("a", "vendor/LICENSE", "Ask us first.", (UNRECOGNISED,)),
        ("a", "vendor/v.c", "code", (UNRECOGNISED,)),
        (
            "b",
            "two.c",
            f"{spdx_tag} MIT OR Apache-2.0\nthis or ISC",
            ("Apache-2.0", "MIT"),
        ),
        (
            "b",
            "three.c",
            f"{spdx_tag} (GPL-2.0 OR Zlib) AND 0BSD",
            ("0BSD", "GPL-2.0", "Zlib"),
        ),
        ("b", "one.c", f"this or ISC\n{spdx_tag} MIT", ("MIT",)),
        ("b", "bare.c", "All rights reserved.", (ALL_RIGHTS_RESERVED,)),
        ("b", "none.c", "code", None),
    ]
    result_df = scan_licenses(files(spark, *(case[:3] for case in cases)))
    assert collect_sorted_rows(result_df, "doc_id", "all_licenses") == [
        (doc_id, case[3]) for doc_id, case in enumerate(cases)
    ]


def test_cosine_similarity_matches_reference_tfidf(spark):
    template = "licensed under the sample license 1.0"
    texts = [
        "licensed under under the big sample license 1.0",
        "the sample",
        "the the code",
        None,
    ]

    def compute_tfidf(text):
        term_counts = Counter(text.split())
        doc_freqs = {
            term: sum(term in (doc or "").split() for doc in texts)
            for term in term_counts
        }
        return {
            t: (1 + math.log(n)) * (1 + math.log(5 / (doc_freqs[t] + 1)))
            for t, n in term_counts.items()
        }

    doc_vector = compute_tfidf(texts[0])
    template_vector = compute_tfidf(template)
    dot_product = sum(
        doc_vector[term] * template_vector[term] for term in template_vector
    )
    expected = (
        dot_product
        / math.hypot(*doc_vector.values())
        / math.hypot(*template_vector.values())
    )
    result_df = scan_licenses(
        files(spark, *(("r", "f", text) for text in texts)), [("Sample", template)]
    )
    assert result_df.where("doc_id = 0").first().cosine == pytest.approx(
        expected, abs=1e-6
    )


def test_scan_avoids_python_udfs_and_nested_loop_joins_and_handles_empty_input(
    spark, monkeypatch
):
    captured_dfs = []
    original_materialize = licenses.materialize
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df, name: captured_dfs.append(df) or original_materialize(df, name),
    )
    captured_dfs.append(scan_licenses(files(spark, ("r", "f", "text"))))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|InArrow|NestedLoop|Cartesian", plans)
    assert scan_licenses(files(spark)).count() == 0
