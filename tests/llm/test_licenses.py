import math
import random
import re
import textwrap
from collections import Counter
from pathlib import PurePosixPath

import pytest

from ledgerlift.llm.license_templates import ALL_RIGHTS_RESERVED, FULL_TEXTS
from ledgerlift.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import generate_text

FILE_SCHEMA = "doc_id bigint, repo string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."

# The copyright holders are made up for the test.
NOTICES = {
    f"{generate_text(1, 200)}\n{MIT}": "MIT",
    f"{generate_text(2, 30)}. {APACHE} {generate_text(3, 30).capitalize()}": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "// Distributed under the GNU General Public Licence v2": "GPL-2.0",
    "# SPDX-License-Identifier: LGPL-2.1\nimport os": "LGPL-2.1",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Copyright 2020 Example Ltd. All rights reserved.": ALL_RIGHTS_RESERVED,
    f"Copyright 2020 Example Ltd. All rights reserved.\n{MIT}": "MIT",
    "Er kommt mit.\nMit.\nApache\nNd.": None,
    "They lost their driving license in 2004 under unclear conditions.": None,
}


def format_as_comment(text):
    lines = textwrap.wrap(text, 60)
    return (
        "/* Copyright (c) 2021 Jo Example\n *\n * "
        + "\n * ".join(lines)
        + "\n */\nint main();"
    )


def test_detects_notices_and_rewrapped_headers_without_python_udfs(
    table, executed_plans
):
    cases = NOTICES | {
        format_as_comment(text): name for name, text in FULL_TEXTS.items()
    }
    files_df = table(
        FILE_SCHEMA, *((n, "r", f"{n}.c", text) for n, text in enumerate(cases))
    )
    assert_same_rows(
        scan_licenses(files_df).select("doc_id", "license"), enumerate(cases.values())
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian", executed_plans())


def test_cosine_similarity_matches_dense_vector_reference(table):
    templates = [
        ("A", "red red green blue"),
        ("B", "green yellow pink"),
        ("C", "green blue black"),
    ]
    texts = ["red green green other", "blue black green", "pink yellow yellow red"]
    doc_freq = Counter(term for _, text in templates for term in set(text.split()))

    def unit_vector(text):
        counts = Counter(text.split()).items()
        weights = {
            term: (1 + math.log(n)) * math.log(4 / (doc_freq[term] + 0.5))
            for term, n in counts
        }
        return Counter(
            {
                term: value / math.hypot(*weights.values())
                for term, value in weights.items()
            }
        )

    def cosine(left, right):
        return sum(
            value * unit_vector(right)[term]
            for term, value in unit_vector(left).items()
        )

    files_df = table(
        FILE_SCHEMA, *((n, str(n), "LICENSE", text) for n, text in enumerate(texts))
    )
    result_df = scan_licenses(files_df, templates, min_cosine=0.1).select(
        "cosine", "license"
    )
    assert_same_rows(
        result_df,
        [
            max(
                (round(cosine(text, template), 9), name) for name, template in templates
            )
            for text in texts
        ],
    )


def test_prefers_header_then_nearest_license_file_in_same_repo(table):
    tree = {
        ("r", "LICENSE"): (FULL_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
        ("r", "a/b/c.py"): ("code", "MIT", "inherited", "LICENSE"),
        ("r", "a/own.py"): (APACHE, "Apache-2.0", "header", "a/own.py"),
        ("r", "v/COPYING.txt"): (
            FULL_TEXTS["ISC"],
            "ISC",
            "license_file",
            "v/COPYING.txt",
        ),
        ("r", "./v//x/y.c"): ("code", "ISC", "inherited", "v/COPYING.txt"),
        ("r", "vv/license.py"): ("code", "MIT", "inherited", "LICENSE"),
        ("r", "w/LICENSE"): (
            "ask us first",
            "NOASSERTION",
            "license_file",
            "w/LICENSE",
        ),
        ("r", "w/z.c"): ("code", "NOASSERTION", "inherited", "w/LICENSE"),
        ("other", "a/b/c.py"): ("code", None, "none", None),
    }
    files_df = table(
        FILE_SCHEMA, *((0, *file_key, text) for file_key, (text, *_) in tree.items())
    )
    result_df = scan_licenses(files_df).drop("doc_id", "cosine")
    assert_same_rows(
        result_df, [(*file_key, *expected) for file_key, (_, *expected) in tree.items()]
    )


def test_inheritance_in_random_tree_matches_nearest_ancestor_lookup(table):
    rng = random.Random(3)
    folders = sorted(
        {PurePosixPath(*rng.choices("ab", k=rng.randint(0, 5))) for _ in range(80)}
    )
    licensed = set(rng.sample(folders[1:], 8))
    rows = [(0, "r", str(folder / "LICENSE"), MIT) for folder in licensed]
    rows += [(1, "r", str(folder / "f"), "") for folder in folders]

    def find_nearest_license(path):
        return next(
            (
                str(parent / "LICENSE")
                for parent in PurePosixPath(path).parents
                if parent in licensed
            ),
            None,
        )

    result_df = scan_licenses(table(FILE_SCHEMA, *rows)).select("path", "license_path")
    assert_same_rows(
        result_df, [(path, find_nearest_license(path)) for _, _, path, _ in rows]
    )


def test_handles_edge_case_rows(table):
    cases = [
        ((1, None, "LICENSE", MIT), "MIT"),
        ((2, None, "a", None), "MIT"),
        ((3, None, None, ""), None),
        ((4, None, "", ""), "MIT"),
        ((None, "r", None, APACHE), "Apache-2.0"),
        *[((5, "r", "long", f"{generate_text(1, 40_000)}\n{MIT}"), "MIT")] * 2,
        ((6, "tie", "LICENSE-1", MIT), "MIT"),
        ((7, "tie", "LICENSE-2", "Released under the ISC License."), "ISC"),
        ((8, "tie", "a", ""), "MIT"),
        ((9, "blank", "LICENSE", None), "NOASSERTION"),
    ]
    files_df = table(FILE_SCHEMA, *(row for row, _ in cases)).selectExpr(
        "*", "1 AS license", "2 AS file"
    )
    result_df = scan_licenses(files_df).select("doc_id", "license")
    assert_same_rows(result_df, [(row[0], name) for row, name in cases])


def test_empty_input_returns_no_rows(table):
    assert rows_of(scan_licenses(table(FILE_SCHEMA))) == []


def test_rejects_templates_too_large_to_broadcast(table):
    with pytest.raises(ValueError, match="too large"):
        scan_licenses(table(FILE_SCHEMA), [("huge", "word " * 2_000_000)])
