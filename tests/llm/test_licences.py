"""Test licence detection and inheritance on a synthetic source tree."""

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import PurePosixPath

import pytest
from pyspark.sql import functions as F

from marquee.llm.licence_templates import get_standard_templates
from marquee.llm.licences import UNRECOGNISED, scan_licences, compute_similarities
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text

LONGEST_TEMPLATES = dict(
    sorted(get_standard_templates(), key=lambda template: len(template[1]))
)
GPL_HEADER = """/*
 * Copyright (C) 2003 Example Ltd
 *
 * Frobnicator is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main(void) { return 0; }"""

# Maps each path to (text, expected licence, expected evidence path).
SOURCE_TREE = {
    "a/LICENSE": (
        f"MIT License\n\nCopyright (c) 2020 Example Ltd\n\n{LONGEST_TEMPLATES['MIT']}",
        "MIT",
        "a/LICENSE",
    ),
    "a/main.py": ("print('hello')", "MIT", "a/LICENSE"),
    "a/x/y/z/deep.py": (None, "MIT", "a/LICENSE"),
    "a/license.py": ("def check(): ...", "MIT", "a/LICENSE"),
    "a/story.txt": (
        "She lost her driving license at MIT in the year 2.",
        "MIT",
        "a/LICENSE",
    ),
    "a/gpl.c": (GPL_HEADER, "GPL-2.0", "a/gpl.c"),
    "a/tagged.rs": (
        "// SPDX-License-Identifier: Apache-2.0\nfn main() {}",
        "Apache-2.0",
        "a/tagged.rs",
    ),
    "a/long.txt": (
        f"{generate_text(1, 200_000)}. Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "a/long.txt",
    ),
    "a/lib/COPYING.txt": (
        f"All rights reserved.\n\n{LONGEST_TEMPLATES['BSD-3-Clause']}",
        "BSD-3-Clause",
        "a/lib/COPYING.txt",
    ),
    "a/lib/sub/code.c": ("", "BSD-3-Clause", "a/lib/COPYING.txt"),
    "a/library/code.c": ("", "MIT", "a/LICENSE"),
    "a/own/LICENCE": (
        "Released under the Frobnicator License.",
        UNRECOGNISED,
        "a/own/LICENCE",
    ),
    "a/own/code.c": ("", UNRECOGNISED, "a/own/LICENCE"),
    "b/LICENSE-MIT": ("MIT License", "MIT", "b/LICENSE-MIT"),
    "b/LICENSE-GPL": ("Licensed under the GPLv3", "GPL-3.0", "b/LICENSE-GPL"),
    "b/code.c": ("", "GPL-3.0", "b/LICENSE-GPL"),
    "c/both.cs": (
        "// Copyright Example Ltd. All rights reserved.\n// MIT licensed.",
        "MIT",
        "c/both.cs",
    ),
    "c/code.c": ("no notice", None, None),
    "top.txt": ("All rights reserved.", "LicenseRef-Proprietary", "top.txt"),
    None: ("no notice", None, None),
}


def create_files_df(spark, pairs):
    return spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, path string, text string",
    )


def test_file_uses_own_licence_or_inherits_from_nearest_directory(spark):
    rows = scan_licences(
        create_files_df(
            spark, [(path, text) for path, (text, *_) in SOURCE_TREE.items()]
        )
    ).collect()
    expected = {path: case[1:] for path, case in SOURCE_TREE.items()}
    assert {row.path: (row.licence, row.evidence_path) for row in rows} == expected
    assert Counter(row.origin for row in rows) == {
        "licence file": 5,
        "notice": 5,
        "inherited": 8,
        None: 2,
    }


def test_declared_licence_overrides_inherited_licence(spark):
    tags = [
        "GPL-3.0-or-later",
        "GPL-2.0-only",
        "AGPL-3.0-only",
        "EPL-2.0",
        "MIT OR Apache-2.0",
        "Frobnicator-1.0",
    ]
    tags.append("(GPL-2.0+ WITH Linux-syscall-note) AND BSD-3-Clause")
    expected = {
        f"/* SPDX-License-Identifier: {tag} */\nint x;": tag for tag in tags
    } | {
        "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "# Released under the terms of the Frobnicator Licence.": UNRECOGNISED,
    }
    scanned_df = scan_licences(
        create_files_df(
            spark,
            [*(("code.c", text) for text in expected), ("LICENSE", "MIT License")],
        )
    )
    notices_df = scanned_df.filter("origin = 'notice'").orderBy("doc_id")
    assert [row.licence for row in notices_df.collect()] == list(expected.values())


def test_random_tree_matches_reference_cosine_similarity_and_inheritance(spark):
    rng = random.Random(4)
    templates = {f"L{i}": generate_text(i, 12) for i in range(6)}

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tfidf(text: str) -> Counter:
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(7 / (1 + doc_freqs[term])))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def detect_licence(text: str) -> str | None:
        text_vector = compute_tfidf(text)
        template_vectors = {
            name: compute_tfidf(template) for name, template in templates.items()
        }
        similarity, name = max(
            (sum(text_vector[term] * vector[term] for term in vector), name)
            for name, vector in template_vectors.items()
        )
        return name if similarity >= 0.7 else None

    def resolve_licence(path: str) -> str | None:
        candidate_paths = (
            str(parent / "LICENSE") for parent in PurePosixPath(path).parents
        )
        inherited = next(
            (
                detect_licence(tree[candidate]) or UNRECOGNISED
                for candidate in candidate_paths
                if candidate in tree
            ),
            None,
        )
        return detect_licence(tree[path]) or inherited

    tree = {}
    for i in range(80):
        path = "/".join(
            [*rng.choices("abc", k=rng.randint(1, 4)), "LICENSE" if i < 9 else f"{i}.c"]
        )
        tree[path] = " ".join(
            rng.choice(list(templates.values())).split()[rng.randrange(12) :]
        )
    scanned_df = scan_licences(
        create_files_df(
            spark, [(path, f"License {text}") for path, text in tree.items()]
        ),
        spark.createDataFrame(templates.items(), "licence string, text string"),
    )
    assert dict(scanned_df.select("path", "licence").collect()) == {
        path: resolve_licence(path) for path in tree
    }


def test_every_template_is_recognised_as_its_own_licence(spark):
    scanned_df = scan_licences(
        create_files_df(
            spark,
            [(name, f"License: {text}") for name, text in get_standard_templates()],
        )
    )
    assert scanned_df.filter("NOT licence <=> path").collect() == []


def test_cosine_similarity_matches_hand_computed_values(spark):
    templates_df = spark.createDataFrame(
        [("one", "red blue"), ("two", "red")], "licence string, text string"
    )
    passages_df = spark.createDataFrame(
        [(1, "Red, red green")], "passage long, text string"
    )
    # "red" is in both templates, "blue" and "red blue" in one; "green", "red red" and "red green" in none.
    red_weight = 1 + math.log(2)
    rare_weight = 1 + math.log(3 / 2)
    unseen_weight = 1 + math.log(3)
    similarity_to_two = red_weight / math.hypot(
        red_weight, unseen_weight, unseen_weight, unseen_weight
    )
    actual = {
        row.licence: row.similarity
        for row in compute_similarities(passages_df, templates_df).collect()
    }
    assert actual == pytest.approx(
        {
            "one": similarity_to_two / math.hypot(1, rare_weight, rare_weight),
            "two": similarity_to_two,
        }
    )


def test_edge_case_rows_inherit_root_licence(spark, odd_docs):
    root_licence_df = create_files_df(spark, [("LICENSE", "MIT License")])
    files_df = odd_docs.withColumn("path", F.lit("a/b")).unionByName(
        root_licence_df, allowMissingColumns=True
    )
    assert to_multiset(scan_licences(files_df), "doc_id", "licence") == Counter(
        (doc_id, "MIT") for doc_id, _ in [*EDGE_CASE_ROWS, (0, "")]
    )


def test_handles_empty_input(spark):
    assert scan_licences(create_files_df(spark, [])).collect() == []
