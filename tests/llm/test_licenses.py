"""Test licence detection, including which text differences affect a match and which are ignored."""

import hashlib
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    with_conflicting_columns,
)
from tripgrid.llm import queries
from tripgrid.llm.license_catalog import (
    DIGESTS,
    FULL_TEXTS,
    known_licenses,
    read_licenses,
)
from tripgrid.llm.licenses import scan_licenses

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
SYSTEM_LICENSES = Path("/usr/share/common-licenses")

# The copyright holders are fictional.
FULL_TEXT_CASES = [
    *((text, name) for name, text in FULL_TEXTS.items()),
    (f"MIT License\n\nCopyright (c) 2019-2024 Ada Example\n{MIT}", "MIT"),
    (
        f"The MIT Licence (MIT)\r\n© Example Ltd\r\n{MIT.upper()}".replace(
            "\n", "\r\n"
        ),
        "MIT",
    ),
    (textwrap.indent(textwrap.fill(MIT, 25), " * ").replace('"', "”"), "MIT"),
    (MIT.replace("sublicense", "sub-license").replace("NONINF", "NON-INF"), "MIT"),
    (MIT.replace(" and this", " & this"), "MIT"),
    (
        f"Copyright 2001 Example\nAll rights reserved.\n{BSD}".replace("2.", "b)"),
        "BSD-3-Clause",
    ),
    (BSD.replace("copyright holder ", "copyright\nowner "), "BSD-3-Clause"),
    (FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
    (f"Copyright The Example Authors\n{MIT}", "MIT"),
    (
        f"MIT License\n\nCopyright Ada Example and others. All\nrights reserved.\n{MIT}",
        "MIT",
    ),
    (BSD.replace("of the copyright holder", "of Example, Inc."), "BSD-3-Clause"),
    (
        BSD.replace("COPYRIGHT HOLDERS", "REGENTS").replace("HOLDER OR", "OR"),
        "BSD-3-Clause",
    ),
    (f"{MIT}\nCopyright holders may revoke this permission.", None),
    (BSD.replace("IN NO EVENT", "IN ANY EVENT"), None),
    (MIT.replace("free of charge", "for a fee"), None),
    (f"{MIT} The Software shall not be used on Sundays.", None),
    (MIT[:-30], None),
]


def test_full_text_match_depends_only_on_normalized_wording(spark):
    docs = create_df(spark, enumerate(text for text, _ in FULL_TEXT_CASES))
    result = scan_licenses(docs).orderBy("doc_id").collect()
    assert [row.license for row in result] == [name for _, name in FULL_TEXT_CASES]
    assert {row.category for row in result if row.license == "BSD-3-Clause"} == {
        "permissive"
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of Debian"
)
def test_catalog_digests_match_published_licenses(spark):
    texts = []
    for file in SYSTEM_LICENSES.iterdir():
        terms, end_marker, appendix = file.read_text("utf-8").partition(
            "END OF TERMS AND CONDITIONS"
        )
        texts += [
            terms,
            terms + end_marker,
            textwrap.indent(terms + end_marker + appendix, "# ").upper(),
        ]
    result = scan_licenses(create_df(spark, enumerate(texts))).select(
        "license", "digest"
    )
    assert set(map(tuple, result.collect())) >= set(DIGESTS)


def test_license_directory_extends_catalog(spark, tmp_path):
    # Both licence texts are synthetic.
    (tmp_path / "Own 1.0+.txt").write_text(
        "Copyright <year> <owner>\nKeep it\nto yourself."
    )
    (tmp_path / "Unlicense.txt").write_text("Do as you please.")
    catalog = known_licenses(spark).union(read_licenses(spark, tmp_path))
    docs = create_df(
        spark, enumerate(["KEEP IT TO YOURSELF", "Do as\nyou please!", MIT])
    )
    result = (
        scan_licenses(docs, catalog).orderBy("doc_id").select("license", "category")
    )
    expected = [
        ("Own 1.0+", None),
        ("Unlicense", "public_domain"),
        ("MIT", "permissive"),
    ]
    assert list(map(tuple, result.collect())) == expected


def test_detects_all_notices_in_sample_corpus(spark, corpus_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0-only",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    expected = [
        (
            doc["doc_id"],
            [
                name
                for phrase, name in license_by_phrase.items()
                if phrase in doc["text"]
            ],
        )
        for doc in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]
    result = queries.document_licenses(spark, corpus_dir).select("doc_id", "notices")
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_edge_case_rows_with_custom_catalog(spark, as_if_huge):
    catalog = create_df(
        spark,
        [
            ("B", "permissive", "Use it."),
            ("A", "permissive", "USE IT"),
            ("C", "copyleft", "Share it."),
            ("D", "copyleft", None),
        ],
        "license string, category string, text string",
    )
    rows = [
        (20, "Use\nit!"),
        (20, "Use\nit!"),
        (None, "x " * 50_000 + "\nuse it\n# Share it"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)]),
        "license unit pos col lines",
    )
    result = scan_licenses(docs, catalog).collect()
    expected = [
        *[(20, "A", [], "permissive")] * 2,
        (None, None, ["A", "C"], "copyleft"),
    ]
    expected += [(n, None, [], None) for n in range(len(EDGE_CASE_TEXTS))]
    assert sort_rows((row[0], *row[2:]) for row in result) == sort_rows(expected)
    digests = {row.doc_id: row.digest for row in result}
    assert digests[20] == hashlib.sha256(b"use it").hexdigest()
    assert digests[0] == digests[1] == digests[2] == hashlib.sha256(b"").hexdigest()
    assert scan_licenses(create_df(spark, []), catalog).collect() == []
