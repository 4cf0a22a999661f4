import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from wearline.llm.licenses import (
    LICENSE_GRANTS,
    builtin_templates,
    declared_licenses,
    license_report,
    scan_licenses,
    template_rows,
)

FILES_SCHEMA = "path string, text string"


def header(spdx: str, comment_prefix: str) -> str:
    """Build source text with a line-wrapped license header and a fictional copyright holder."""
    lines = [
        "Copyright 2020 Example Ltd.",
        "All rights reserved.",
        *textwrap.wrap(LICENSE_GRANTS[spdx], 60),
    ]
    return "".join(f"{comment_prefix} {line}\n" for line in lines) + "\nrun()\n"


def test_files_inherit_nearest_directory_license_unless_they_declare_one(spark):
    # Synthetic source tree: path -> (text, expected license, expected declaring file).
    tree = {
        "a/LICENSE": (
            f"Copyright (c) Example\n\n{LICENSE_GRANTS['MIT']}",
            "MIT",
            "a/LICENSE",
        ),
        "a/src/deep/main.py": ("run()", "MIT", "a/LICENSE"),
        "a/src/license.py": ("def check_license(key): pass", "MIT", "a/LICENSE"),
        "a/null.py": (None, "MIT", "a/LICENSE"),
        "a/src/old.c": (header("BSD-3-Clause", "//"), "BSD-3-Clause", "a/src/old.c"),
        "a/src/two.c": (header("BSD-2-Clause", "//"), "BSD-2-Clause", "a/src/two.c"),
        "a/src/gnu.py": (header("GPL-2.0", "#"), "GPL-2.0", "a/src/gnu.py"),
        "a/lib/COPYING.txt": (
            LICENSE_GRANTS["LGPL-3.0"],
            "LGPL-3.0",
            "a/lib/COPYING.txt",
        ),
        "a/lib/x/y.py": ("", "LGPL-3.0", "a/lib/COPYING.txt"),
        "a/library/y.py": ("", "MIT", "a/LICENSE"),
        "a/closed/LICENSE": ("Ask our lawyers.", "unknown", "a/closed/LICENSE"),
        "a/closed/z.py": ("run()", "unknown", "a/closed/LICENSE"),
        "b/long.txt": (
            "word word\n" * 100_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "b/long.txt",
        ),
        "b/notes.py": ("# note\n" * 100_000, None, None),
        "b/tag.rs": (
            "// SPDX-License-Identifier: Apache-2.0",
            "Apache-2.0",
            "b/tag.rs",
        ),
        "b/essay.txt": (
            "Her driving licence had expired, and the copyright debate bored her.",
            None,
            None,
        ),
        "b/german.txt": ("Komm mit", None, None),
        "top": ("Some prose.\nAll rights reserved.", "all-rights-reserved", "top"),
    }
    rows = [(path, text) for path, (text, *_) in tree.items()]
    files_df = spark.createDataFrame(
        [*rows, *rows[:5], (None, "MIT License")], FILES_SCHEMA
    )
    scanned_rows = scan_licenses(
        files_df.withColumn("license", lit(1)), builtin_templates(spark)
    ).collect()
    assert sorted(
        (row.path, row.license, row.declared_in) for row in scanned_rows
    ) == sorted((path, *expected) for path, (_, *expected) in tree.items())
    assert all(
        row.inherited == (row.declared_in not in (None, row.path))
        for row in scanned_rows
    )


def test_detects_bare_license_names_and_wrapped_notices_outside_comments(spark):
    # Synthetic files that must not inherit their directory's license.
    notices = [
        ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("A poem.\nReleased under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ]
    body = "\n".join(f"step{index} = run({index + 1000})" for index in range(400))
    for spdx in ("AGPL-3.0", "LGPL-3.0", "BSD-3-Clause"):
        grant = textwrap.fill(LICENSE_GRANTS[spdx], 78)
        double_spaced = grant.replace("\n", "\n\n")
        texts = [
            f"{grant}\n\n{body}",
            f'#!/bin/python\n"""{grant}"""\n{body}',
            f"{body}\n{grant}\n{body}",
        ]
        notices += [
            (text, spdx)
            for text in [
                *texts,
                f"Copyright 2020 Example Ltd.\n\n{double_spaced}\n{body}",
            ]
        ]

    rows = [(f"a/{index}.txt", text) for index, (text, _) in enumerate(notices)]
    files_df = spark.createDataFrame(
        [*rows, ("a/LICENSE", LICENSE_GRANTS["MIT"])], FILES_SCHEMA
    )
    actual = dict(
        scan_licenses(files_df, builtin_templates(spark))
        .select("path", "license")
        .collect()
    )
    assert [actual[path] for path, _ in rows] == [spdx for _, spdx in notices]


def test_distinguishes_similar_licenses(spark):
    # Synthetic source files and license texts in an MIT-licensed directory.
    tags = dict.fromkeys(
        [
            "LicenseRef-Proprietary",
            "UNLICENSED",
            "BUSL-1.1",
            "MIT-0",
            "MIT AND BUSL-1.1",
        ],
        "unknown",
    )
    tags |= {"EPL-2.0": "EPL-2.0", "GPL-2.0-or-later": "GPL-2.0", "ISC": "ISC"}
    texts = {
        f"/* SPDX-License-Identifier: {tag} */\n// Copyright Example\nrun()": spdx
        for tag, spdx in tags.items()
    }
    texts |= {
        "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC 3.0": "unknown",
        "Licensed under the Apache License, Version 1.1": "unknown",
        "// All rights reserved. Use of this code is governed by the license in the LICENSE file.": "MIT",
    }
    clauses = "".join(
        f"\nClause {index} binds party{index} and heirs." for index in range(60)
    )
    gpl_mention = f"{clauses}\nLicensed under the GNU General Public License, version 3"
    license_files = {
        "GNU Free Documentation License\nVersion 1.3, 3 November 2008": "GFDL-1.3",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": "LGPL-2.1",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "LGPL-2.0",
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": "MPL-1.1",
        "Example Ltd. End User Agreement": "unknown",
    }
    rows = [
        (f"a/{index}.c", text, spdx) for index, (text, spdx) in enumerate(texts.items())
    ]
    rows += [
        (f"a/{i}/COPYING", title + gpl_mention, spdx)
        for i, (title, spdx) in enumerate(license_files.items())
    ]
    files_df = spark.createDataFrame(
        [*rows, ("a/LICENSE", LICENSE_GRANTS["MIT"], "MIT")],
        ["path", "text", "expected"],
    )
    actual = dict(
        scan_licenses(files_df, builtin_templates(spark))
        .select("path", "license")
        .collect()
    )
    assert actual == dict(files_df.select("path", "expected").collect())


def test_single_line_notices_match_brute_force_template_scoring(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())

    def count_terms(text: str) -> Counter:
        return Counter([*tokenize(text), *zip(tokenize(text), tokenize(text)[1:])])

    def normalize(text: str) -> str:
        return (
            f" {' '.join(word.removesuffix('.0') for word in tokenize(text))} "
            + "$" * text.endswith("$")
        )

    rng, templates = random.Random(4), template_rows()
    doc_freq = Counter(term for _, text, _ in templates for term in count_terms(text))
    idf = {
        term: 1 + math.log((1 + len(templates)) / (1 + count))
        for term, count in doc_freq.items()
    }

    def vectorize(text: str) -> dict:
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    # Corrupt the notices to cover both sides of the similarity threshold, with and without their required phrases.
    notices = [
        " ".join(
            word if rng.random() > noise_rate else rng.choice(["other", "version", "2"])
            for word in text.split()
        )
        for _, text, _ in templates
        for noise_rate in (0, 0.1, 0.4)
    ]
    template_vectors = [vectorize(text) for _, text, _ in templates]
    expected = {}
    for path, notice in enumerate(notices):
        matches, notice_vector = [], vectorize(notice)
        for (spdx, text, phrases), template_vector in zip(templates, template_vectors):
            cosine = round(
                sum(
                    weight * template_vector.get(term, 0)
                    for term, weight in notice_vector.items()
                ),
                9,
            )
            if (cosine >= 0.5 or spdx == "unknown") and all(
                normalize(p) in normalize(f"{notice}$") for p in phrases
            ):
                priority = (
                    0
                    if text.startswith("SPDX")
                    else {"unknown": 2, "all-rights-reserved": 3}.get(spdx, 1)
                )
                matches.append((priority, spdx == "unknown", -cosine, spdx))
        if matches:
            expected[str(path)] = min(matches)[3], pytest.approx(-min(matches)[2])
    files_df = spark.createDataFrame(
        [(str(path), notice) for path, notice in enumerate(notices)], FILES_SCHEMA
    )
    actual = {
        row.path: row[1:]
        for row in declared_licenses(files_df, builtin_templates(spark)).collect()
    }
    assert actual == expected and len(templates) < len(actual) < len(notices)


def test_prefilters_do_not_drop_matches(spark, monkeypatch):
    rng = random.Random(3)
    templates_df = builtin_templates(spark)
    rows = []
    for words in [row.text.split() for row in templates_df.collect()] * 10:
        # Take random template fragments to cover both sides of the similarity threshold.
        start = rng.randrange(len(words))
        rows.append(
            (
                str(len(rows)),
                " ".join(words[start : rng.randint(start + 1, len(words))]),
            )
        )
    files_df = spark.createDataFrame(rows, FILES_SCHEMA)

    filtered = sorted(declared_licenses(files_df, templates_df).collect())
    for prefilter in ("_can_match", "_can_hold_marks"):
        monkeypatch.setattr(f"wearline.llm.licenses.{prefilter}", lambda *_: lit(True))
    assert filtered == sorted(
        declared_licenses(files_df, templates_df).collect()
    ) and 50 < len(filtered) < len(rows)


def test_scores_by_tf_idf_cosine_and_breaks_ties_by_name(spark):
    templates = {
        "B": "red licence red terms",
        "A": "Red licence, red terms",
        "C": "blue licence 2.0",
    }
    notice = "the red licence, red terms 2.0"

    def count_terms(text: str) -> Counter:
        words = re.findall(r"[a-z]+|\d\.\d", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text: str) -> dict:
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(4 / (1 + count)) for term, count in doc_freq.items()}
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = sum(
        weight * vectorize(templates["A"]).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    files_df = spark.createDataFrame([("f", notice)], FILES_SCHEMA)
    result_df = declared_licenses(
        files_df,
        spark.createDataFrame(list(templates.items()), ["license", "text"]),
        0.1,
    )
    assert tuple(result_df.first()) == ("f", "A", pytest.approx(expected))


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], FILES_SCHEMA).write.parquet(f"{tmp_path}/files.parquet")
    assert license_report(spark, str(tmp_path), str(tmp_path)).collect() == []
