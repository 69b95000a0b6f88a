"""Tests for license detection and inheritance on a synthetic file tree."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm import licenses
from cinelake.llm.full_licenses import load_full_texts
from cinelake.llm.license_templates import TEXTS, standard_templates
from cinelake.llm.notices import Passages, TemplateIndex
from tests.llm.corpus import make_df, random_text
from tests.support import assert_rows

FILES_SCHEMA = "path string, text string"


def test_cosine_similarity_matches_hand_computed_values(spark):
    templates_df = make_df(
        spark, [("A", "free use"), ("B", "no use")], "license string, template string"
    )
    passages_df = make_df(
        spark,
        [(1, "Free, free use here"), (2, "nothing shared")],
        "id int, passage string",
    )
    rare_idf = math.log(3)
    common_idf = math.log(2)
    repeated_tf = 1 + math.log(2)
    norm_product = math.hypot(
        repeated_tf * rare_idf, common_idf, rare_idf
    ) * math.hypot(rare_idf, common_idf)
    expected = [
        (1, "A", (repeated_tf * rare_idf**2 + common_idf**2) / norm_product),
        (1, "B", common_idf**2 / norm_product),
    ]
    assert_rows(
        licenses.compute_template_similarities(passages_df, templates_df),
        [(*row[:2], round(row[2], 9)) for row in expected],
    )


def test_detects_license_texts_headers_and_notices_at_any_position(spark):
    comment_header = "".join(f"// {line}\n" for line in TEXTS["GPL-2.0"].splitlines())
    copyright_line = "Copyright 2020 Some One. All rights reserved."
    cases = [
        (f"{license_id}/LICENSE", f"{copyright_line}\n{text}", license_id)
        for license_id, text in TEXTS.items()
    ]
    cases += [
        ("a.c", f"{comment_header}int main() {{ {random_text(1, 500)} }}", "GPL-2.0"),
        ("b.js", f"/* {TEXTS['ISC']} */ {random_text(2, 500)}", "ISC"),
        ("c.py", "# SPDX-License-Identifier: BSD-2-Clause\nimport os", "BSD-2-Clause"),
        (
            "d.txt",
            f"{random_text(3, 50_000)}\nReleased under the MIT licence. {random_text(4, 50)}",
            "MIT",
        ),
        ("e.txt", "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("f.txt", "Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("g.txt", "The pub lost its license under the new mayor.", None),
    ]
    detected_df = licenses.detect_licenses(
        make_df(spark, [case[:2] for case in cases], FILES_SCHEMA),
        standard_templates(spark),
    )
    assert_rows(detected_df.select("path", "license"), [case[::2] for case in cases])


def test_files_inherit_from_nearest_license_file(spark):
    cases = [
        ("LICENSE", TEXTS["MIT"], "MIT", "own", "LICENSE"),
        ("lib/COPYING.txt", TEXTS["GPL-3.0"], "GPL-3.0", "own", "lib/COPYING.txt"),
        ("lib/LICENSE", None, "NOASSERTION", "own", "lib/LICENSE"),
        (
            "lib/vendor/license.md",
            "Ask us first.",
            "NOASSERTION",
            "own",
            "lib/vendor/license.md",
        ),
        *[("main.c", "code", "MIT", "inherited", "LICENSE")] * 2,
        ("library/a.c", "", "MIT", "inherited", "LICENSE"),
        ("./lib//deep/er/b.c", None, "GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("lib/vendor/c.c", "code", "NOASSERTION", "inherited", "lib/vendor/license.md"),
        *[("lib/d.c", "// Licensed under the ISC License.", "ISC", "own", "lib/d.c")]
        * 2,
        (None, "code", None, None, None),
        (None, "All rights reserved.", "LicenseRef-Proprietary", "own", None),
    ]
    files_df = make_df(spark, [case[:2] for case in cases], FILES_SCHEMA).withColumns(
        {"folder": F.lit(1), "license": F.lit(2)}
    )
    detected_df = licenses.detect_licenses(files_df, standard_templates(spark))
    assert_rows(
        detected_df.drop("similarity"),
        [(path, 1, *expected) for path, _, *expected in cases],
    )


def test_full_license_texts_are_detected_and_inherited(spark):
    texts = load_full_texts()
    assert {
        "AGPL-3.0",
        "Apache-2.0",
        "CC-BY-NC-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "MPL-2.0",
    } <= texts.keys()
    cases = [
        (
            f"{license_id}/COPYING",
            f"Copyright 2020 Some One\n\n{text}",
            license_id,
            "own",
        )
        for license_id, text in texts.items()
    ]
    cases += [
        (f"{license_id}/src/main.c", "code", license_id, "inherited")
        for license_id in texts
    ]
    detected_df = licenses.detect_licenses(
        make_df(spark, [case[:2] for case in cases], FILES_SCHEMA),
        standard_templates(spark),
    )
    assert_rows(
        detected_df.select("path", "license", "origin"),
        [(path, *expected) for path, _, *expected in cases],
    )


def test_detects_multiline_notices_at_any_position(spark):
    cases = []
    for license_id, text in TEXTS.items():
        block_comment = "".join(f" * {line}\n" for line in text.splitlines())
        cases += [
            (
                f"{license_id}/plain.txt",
                f"Copyright 2020 Some One. All rights reserved.\n{text}\n{random_text(1, 500)}",
                license_id,
            ),
            (
                f"{license_id}/index.php",
                f"<?php\n/*\n{block_comment} */\n$a = 3;\n$b = 3;\n$c = 3;\n{random_text(2, 500)}",
                license_id,
            ),
            (
                f"{license_id}/narrow.txt",
                "\r\n".join(
                    f"{random_text(3, 300)} {text} {random_text(4, 300)}".split()
                ),
                license_id,
            ),
        ]
    cases += [
        (
            "manual.txt",
            f"{random_text(5, 20_000)}\n{load_full_texts()['GPL-2.0']}\n{random_text(6, 500)}",
            "GPL-2.0",
        )
    ]
    detected_df = licenses.detect_licenses(
        make_df(spark, [case[:2] for case in cases], FILES_SCHEMA),
        standard_templates(spark),
    )
    assert_rows(detected_df.select("path", "license"), [case[::2] for case in cases])


def test_passage_search_matches_brute_force():
    rng = random.Random(1)
    for _ in range(40):
        index = TemplateIndex(
            (name, " ".join(rng.choices("bcdefghijk", k=rng.randint(1, 20))))
            for name in "ABCD"
        )
        passages = Passages(index, rng.choices("bcdefghijkxyz\n\n\n\n", k=100))
        max_scores = np.max(
            [
                index.cosines(passages.terms[start:end])
                for start, end in combinations(passages.offsets, 2)
            ],
            0,
        )
        actual_scores = np.zeros(4)
        for template, similarity, _, _ in passages.closest(
            np.arange(4), np.zeros(4), 0.7
        ):
            actual_scores[template] = similarity
        assert np.allclose(
            actual_scores, max_scores * (max_scores >= 0.7), rtol=0, atol=1e-8
        )


def test_detects_notices_without_license_keywords(spark):
    cases = [
        ("LICENSE", "MIT", "MIT", "own"),
        (
            "a.txt",
            f"{random_text(1, 200)}\nCC BY-NC 4.0\n{random_text(2, 200)}",
            "CC-BY-NC-4.0",
            "own",
        ),
        (
            "b.txt",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
            "own",
        ),
        ("c.txt", "This work is available under CC BY-NC 4.0", "CC-BY-NC-4.0", "own"),
        ("d.c", "// GPLv3\nint main() {}", "GPL-3.0", "own"),
        (
            "data/COPYING",
            "CC0 1.0 Universal Public Domain Dedication",
            "CC0-1.0",
            "own",
        ),
        ("data/e.txt", "Kommst du\nmit?", "CC0-1.0", "inherited"),
        ("data/f.h", "int flags; /* reserved */", "CC0-1.0", "inherited"),
        (
            "g.txt",
            "Distributed under the terms of the\nAcme Widget Charter.",
            "MIT",
            "inherited",
        ),
        ("h.txt", "This is under the 0.\n0 0 0", "MIT", "inherited"),
    ]
    detected_df = licenses.detect_licenses(
        make_df(spark, [case[:2] for case in cases], FILES_SCHEMA),
        standard_templates(spark),
    )
    assert_rows(
        detected_df.select("path", "license", "origin"),
        [(path, *expected) for path, _, *expected in cases],
    )


def test_detects_notices_from_custom_templates(spark):
    templates = [
        ("Beer", "Keep this note.\nBuy me a beer if we meet."),
        ("Closed", "Confidential"),
        ("Blank", None),
    ]
    cases = [
        (name, f"{random_text(1, 50)}\n{template}\n{random_text(2, 50)}")
        for name, template in templates[:2]
    ]
    detected_df = licenses.detect_licenses(
        make_df(spark, cases, FILES_SCHEMA),
        make_df(spark, templates, "license string, template string"),
    )
    assert_rows(
        detected_df.select("path", "license", "similarity"),
        [(name, name, 1.0) for name, _ in cases],
    )


def test_handles_empty_input(spark):
    assert licenses.detect_licenses(
        make_df(spark, [], FILES_SCHEMA), standard_templates(spark)
    ).isEmpty()
