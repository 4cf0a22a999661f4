"""Detect the license of every file in a dataset using only built-in Spark functions.

License files, headers and one-line notices are matched to templates by the cosine similarity of their
sparse TF-IDF vectors, computed with a join on terms. A single word can change a license's meaning, so a
passage must also contain the template's key phrases (`marks`), such as its name and version. A file
with no declaration inherits from the license file in its nearest ancestor directory, found with a join
on path prefixes.
"""

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wearline.llm.distributed import checkpoint_and_release_shuffle

MIN_SIMILARITY = 0.5
MAX_BROADCAST_TERMS = 500_000
# The template vocabulary and prefix terms are inlined in the query plan, so cap the number of distinct terms.
MAX_TEMPLATE_TERMS = 200_000
# Key phrase prefixes are searched for individually, so that prefilter is skipped above this limit.
MAX_TEMPLATE_PREFIXES = 100
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_.](mit|apache|bsd|l?gpl|lesser)[-\d.]*)?(\.(txt|md|rst))?$"
# The comments at the start of a file, and the docstring or paragraph that follows any such comments.
COMMENT = r"\s*+(?:/\*.*?\*/|<!--.*?-->|(?:#|//|--|;)[^\n]*+)"
LEADING_COMMENTS = rf"(?s)\A(?:{COMMENT})++"
LEADING_BLOCK = rf"(?s)\A(?:{COMMENT})*+\s*+([ru]?(\"\"\"|''').*?\2|.*?(?:\n\s*\n|\z))"
# The first two non-blank lines of a text.
TITLE = r"\A(?:\s*+[^\n]*+){2}"
# A version number counts as a single token.
WORD = r"\p{L}+|\d+(?:\.\d+)?"
# Document frequencies are estimated from the start of this many files. This affects scan cost, never results.
SAMPLE_FILES = 1000
SAMPLE_CHARS = 2000
# This notice often precedes an actual license, so any grant in the same file takes precedence.
ALL_RIGHTS_RESERVED = "all-rights-reserved"
# A declared license that matches no template. It still blocks inheritance from ancestor directories.
UNKNOWN = "unknown"
SPDX_TAG = "SPDX-License-Identifier:"
HEADER, BLOCK, LINE = range(3)

# Common license names as they appear in one-line notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}
# Standard headers and grant clauses for the same licenses.
GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
LICENSE_GRANTS = {
    "AGPL-3.0": GNU_GRANT.format("Affero General", 3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied."
    ),
    "BSD-2-Clause": BSD_GRANT,
    "BSD-3-Clause": (
        f"{BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "GPL-2.0": GNU_GRANT.format("General", 2),
    "GPL-3.0": GNU_GRANT.format("General", 3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.1": GNU_GRANT.format("Lesser General", 2.1),
    "LGPL-3.0": GNU_GRANT.format("Lesser General", 3),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
# Phrases that a text must contain to match each grant.
GRANT_KEY_PHRASES = {
    "AGPL-3.0": ["GNU Affero General Public License as published", "version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["Redistribution and use", "are permitted"],
    "BSD-3-Clause": ["Redistribution and use", "are permitted", "endorse or promote"],
    "GPL-2.0": ["GNU General Public License as published", "version 2"],
    "GPL-3.0": ["GNU General Public License as published", "version 3"],
    "ISC": ["Permission to use, copy, modify", "for any purpose with or without fee"],
    "LGPL-2.1": ["GNU Lesser General Public License as published", "version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License as published", "version 3"],
    "MIT": ["Permission is hereby granted", "without restriction", "and/or sell"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "Unlicense": ["unencumbered software", "public domain"],
    ALL_RIGHTS_RESERVED: ["rights reserved"],
}


def template_rows() -> list[tuple[str, str, list[str]]]:
    """Return a (license, text, key phrases) tuple for each built-in notice, SPDX tag and grant.

    A tag's key phrase is end-anchored so it cannot match a prefix of a longer identifier or expression.
    """
    rows = [
        (spdx_id, grant, GRANT_KEY_PHRASES[spdx_id])
        for spdx_id, grant in LICENSE_GRANTS.items()
    ]
    rows += [(UNKNOWN, prefix, [prefix]) for prefix in (SPDX_TAG, "Licensed under")]
    for spdx_id, names in LICENSE_NAMES.items():
        for name in names:
            # Drop redundant words after a version or clause count. Keep "MIT License" whole: "mit" is a German word.
            key_phrases = re.split(
                "(?i), version ", re.sub(r"(\d|Clause) [A-Za-z ]+$", r"\1", name)
            )
            rows.append((spdx_id, f"Licensed under the {name}", key_phrases))
        for suffix in (
            ("", "-only", "-or-later") if names[0].startswith("GNU") else ("",)
        ):
            rows.append(
                (
                    spdx_id,
                    f"{SPDX_TAG} {spdx_id}{suffix}",
                    [f"{SPDX_TAG} {spdx_id}{suffix}$"],
                )
            )
    return rows


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return `template_rows` as a DataFrame with columns `license`, `text` and `marks`."""
    columns = (lit(list(column)) for column in zip(*template_rows()))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(*columns)))
        .toDF("license", "text", "marks")
    )


def _normalize_text(text: Column) -> Column:
    """Normalize text to lowercase words surrounded by spaces, shortening versions such as 2.0 to 2."""
    words = array_join(regexp_extract_all(lower(text), lit(WORD), 0), " ")
    return replace(concat(lit(" "), words, lit(" ")), lit(".0 "), lit(" "))


def _can_hold_marks(templates: DataFrame) -> Column:
    """Build a prefilter on lowercase `text` from the first two words of each template's first key phrase.

    Any text that contains all of a template's key phrases is guaranteed to pass.
    """
    prefix_expr = regexp_extract(get("marks", 0), r"^ (\p{L}+(?: \p{L}+)?) ", 1)
    prefixes = [
        prefix
        for (prefix,) in templates.select(prefix_expr)
        .distinct()
        .take(MAX_TEMPLATE_PREFIXES + 1)
    ]
    if len(prefixes) > MAX_TEMPLATE_PREFIXES or not all(prefixes):
        return lit(True)
    predicate, text = lit(False), col("text")
    for first_word, phrases in groupby(
        sorted(prefixes), lambda prefix: prefix.split()[0]
    ):
        pattern = "|".join(phrases).replace(" ", r"[^\p{L}\d]++")
        predicate |= text.contains(first_word) & text.rlike(
            rf"(?:{pattern})(?!\p{{L}})"
        )
    return predicate


def _term_frequencies(passages: DataFrame, *key: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each unigram and bigram, grouped by `key`."""
    words = regexp_extract_all(lower("text"), lit(WORD), 0)
    bigram = concat("word", lit(" "), get("words", col("index") + 1))
    return (
        passages.select(*key, words.alias("words"))
        .select(*key, "words", posexplode("words").alias("index", "word"))
        .select(*key, explode(array("word", bigram)).alias("term"))
        .filter(col("term").isNotNull())
        .groupBy(*key, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _can_match(
    template_terms: DataFrame, files: DataFrame, min_similarity: float
) -> Column:
    """Build a prefilter that accepts every lowercase `text` reaching `min_similarity` with any template.

    Uses prefix filtering (Bayardo, Ma and Srikant 2007). Cosine similarity is at most the norm of the
    template's unit vector restricted to the shared terms. Each template's most common terms are excluded
    while their norm stays below the threshold, so a match must contain one of the remaining prefix terms.
    """
    sample = files.select(
        "path", substring("text", 1, SAMPLE_CHARS).alias("text")
    ).limit(SAMPLE_FILES)
    doc_frequencies = _term_frequencies(sample, "path").groupBy("term").count()
    frequency_window = Window.partitionBy("license", "template").orderBy(
        desc("count"), length("term"), "term"
    )
    prefix_terms_df = (
        template_terms.join(doc_frequencies, "term", "left")
        .select("term", "count", inline("postings"))
        .withColumn(
            "length", sqrt(F.sum(col("unit") * col("unit")).over(frequency_window))
        )
        # Allow a tolerance because similarities are rounded before comparison.
        .filter(col("length") >= min_similarity - 1e-9)
        .select("term")
        .distinct()
    )
    prefix_terms = {row.term for row in prefix_terms_df.collect()}
    unigrams = {term for term in prefix_terms if " " not in term}
    bigrams = {term for term in prefix_terms if unigrams.isdisjoint(term.split(" "))}
    bigram_first_words = {bigram.split(" ")[0] for bigram in bigrams}

    def contains_prefix_term(words: Column) -> Column:
        def is_prefix_term(word: Column, index: Column) -> Column:
            bigram = concat(word, lit(" "), get(words, index + 1))
            return word.isin(unigrams) | (
                word.isin(bigram_first_words) & bigram.isin(bigrams)
            )

        return size(F.filter(words, is_prefix_term)) > 0

    # Wrap the words in a single-element array so the text is tokenized once rather than per bigram.
    return exists(array(regexp_extract_all("text", lit(WORD), 0)), contains_prefix_term)


def declared_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the best `license` and its `similarity` for each `path` whose own text matches a template.

    Three kinds of passages are extracted from each file, in order of precedence:

    1. Header: the leading comments, or the full text of a license file.
    2. Blocks: the leading docstring or paragraph, and every run of lines made up mostly of template
       vocabulary. This finds line-wrapped notices regardless of position or surrounding text.
    3. Individual lines.

    License files often mention other licenses, so their blocks and lines come from the title only.

    A passage must contain all of a template's key phrases (the optional `marks` column) word for word.
    A trailing "$" anchors a phrase to the end of the passage. SPDX tags rank first, then grants, unknown
    licenses and "all rights reserved". Ties are broken by passage kind, highest similarity, then license name.
    """

    def normalize_phrase(phrase: Column) -> Column:
        return concat(
            _normalize_text(phrase), when(phrase.endswith("$"), "$").otherwise("")
        )

    phrases = (
        col("marks")
        if "marks" in templates.columns
        else lit(None).cast("array<string>")
    )
    templates = checkpoint_and_release_shuffle(
        templates.select(
            "license",
            "text",
            transform(coalesce(phrases, array()), normalize_phrase).alias("marks"),
        )
        .dropna()
        .distinct()
        .withColumn("template", xxhash64("text", "marks"))
    )
    # Compute IDF over the templates so that a file's result does not depend on the other files.
    idf = 1 + log(
        (1 + templates.count()) / (1 + count("*").over(Window.partitionBy("term")))
    )
    weight = col("tf") * col("idf")
    template_terms = checkpoint_and_release_shuffle(
        _term_frequencies(templates, "license", "template")
        .withColumn("idf", idf)
        .withColumn(
            "unit",
            weight
            / sqrt(
                F.sum(weight * weight).over(Window.partitionBy("license", "template"))
            ),
        )
        .groupBy("term", "idf")
        .agg(collect_list(struct("license", "template", "unit")).alias("postings"))
    )
    n_terms, n_postings = template_terms.agg(
        count("*"), F.sum(size("postings"))
    ).first()
    if n_terms > MAX_TEMPLATE_TERMS:
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_TERMS} distinct words and pairs of words"
        )
    vocabulary = [
        row.term
        for row in template_terms.filter(~col("term").contains(" "))
        .select("term")
        .collect()
    ]
    phrase_filter = _can_hold_marks(templates)
    term_filter = _can_match(template_terms, files, min_similarity)
    match_rules = templates.select(
        "license", "template", "marks", col("text").startswith(SPDX_TAG).alias("is_tag")
    )
    if (n_postings or 0) <= MAX_BROADCAST_TERMS:
        template_terms, match_rules = broadcast(template_terms), broadcast(match_rules)

    def mask_non_license_line(line: Column) -> Column:
        vocabulary_score = aggregate(
            regexp_extract_all(line, lit(WORD), 0),
            lit(0),
            lambda acc, word: acc + when(word.isin(vocabulary), 1).otherwise(-1),
        )
        return when(vocabulary_score >= 0, line).otherwise("\n")

    lines = split("text", "\n")
    title = regexp_extract("text", TITLE, 0)
    line_runs = split(
        array_join(transform(lines, mask_non_license_line), " "), r"\n\s*"
    )
    blocks = array_prepend(line_runs, regexp_extract("text", LEADING_BLOCK, 1))
    passages_by_kind = when(
        col("path").rlike(LICENSE_FILE),
        array(array("text"), array(title), split(title, "\n")),
    ).otherwise(
        array(array(regexp_extract("text", LEADING_COMMENTS, 0)), blocks, lines)
    )
    passages = checkpoint_and_release_shuffle(
        # The explode makes Spark lowercase each text once rather than once per search term.
        files.select("path", explode(array(lower("text"))).alias("text"))
        .filter(phrase_filter)
        .select("path", posexplode(passages_by_kind).alias("kind", "texts"))
        .select("path", "kind", explode("texts").alias("text"))
        .filter(phrase_filter & term_filter)
        .select("path", "kind", xxhash64("text").alias("passage"), "text")
        .distinct()
    )
    passage_key = ["path", "kind", "passage"]
    is_unknown = col("license") == UNKNOWN
    tier = (
        when(col("is_tag"), 0)
        .when(is_unknown, 2)
        .when(col("license") == ALL_RIGHTS_RESERVED, 3)
        .otherwise(1)
    )
    rank = struct(tier, is_unknown, "kind", -col("similarity"), "license", "similarity")
    return (
        # Every step up to the cosine similarity reuses this partitioning, so texts are shuffled instead of terms.
        _term_frequencies(passages.repartition("path"), *passage_key)
        .join(template_terms, "term", "left")
        # Out-of-vocabulary terms, such as the copyright holder's name, get the minimum IDF.
        .fillna({"idf": 1.0})
        .withColumn(
            "length",
            sqrt(F.sum(weight * weight).over(Window.partitionBy(*passage_key))),
        )
        .select(
            *passage_key, (weight / col("length")).alias("weight"), inline("postings")
        )
        .groupBy(*passage_key, "license", "template")
        .agg(F.round(F.sum(col("weight") * col("unit")), 9).alias("similarity"))
        .filter(is_unknown | (col("similarity") >= min_similarity))
        .join(match_rules, ["license", "template"])
        .filter(~col("is_tag") | (col("kind") == LINE))
        .join(
            passages.select(
                *passage_key,
                concat(_normalize_text(col("text")), lit("$")).alias("wording"),
            ),
            passage_key,
        )
        .filter(forall("marks", lambda phrase: col("wording").contains(phrase)))
        .groupBy("path")
        .agg(F.min(rank).alias("best"))
        .select("path", "best.license", "best.similarity")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the `license`, match `similarity` and declaring file (`declared_in`) for each `path` in `files`.

    Paths are "/"-separated and should start with their repository or site. A file's own notice takes
    precedence. Otherwise, the license is `inherited` from the nearest directory with a license file, using
    the highest similarity if there are several. A recognized inherited license also overrides a bare
    "all rights reserved" notice. If nothing is declared or inherited, the license is null.

    Null and empty texts match no template, and texts are never truncated. Rows with the same path are
    treated as one file with their notices combined. Rows with a null path are dropped, other columns are
    ignored, and empty input gives empty output.
    """
    files = files.filter(col("path").isNotNull()).select("path", "text")
    is_license_file = col("path").rlike(LICENSE_FILE)
    declaration = struct(
        coalesce("similarity", lit(0.0)).alias("similarity"),
        coalesce("license", lit(UNKNOWN)).alias("license"),
        col("path").alias("declared_in"),
    )
    paths = checkpoint_and_release_shuffle(
        files.select("path")
        .distinct()
        .join(declared_licenses(files, templates, min_similarity), "path", "left")
        .select(
            "path",
            regexp_extract("path", r"(?s)\A.*/", 0).alias("directory"),
            when(col("license").isNotNull() | is_license_file, declaration).alias(
                "own"
            ),
        )
    )

    # Checkpoint both lookups: Spark's skew join can only split a large directory when the inputs are plain scans.
    directory_licenses = checkpoint_and_release_shuffle(
        paths.filter(is_license_file)
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max("own").alias("offered"))
    )
    depths = sequence(lit(0), regexp_count("directory", lit("/")))
    ancestor = when(
        col("depth") > 0,
        concat(array_join(F.slice("names", 1, "depth"), "/"), lit("/")),
    )
    nearest_licenses = checkpoint_and_release_shuffle(
        paths.select("directory")
        .distinct()
        .select(
            "directory",
            split("directory", "/").alias("names"),
            explode(depths).alias("depth"),
        )
        .select("directory", "depth", ancestor.otherwise("").alias("ancestor"))
        .join(directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(max_by("offered", "depth").alias("offered"))
    )
    is_overridden = (col("own.license") == ALL_RIGHTS_RESERVED) & ~col(
        "offered.license"
    ).isin(ALL_RIGHTS_RESERVED, UNKNOWN)
    return (
        paths.join(nearest_licenses, "directory", "left")
        .withColumn(
            "inherited", col("offered").isNotNull() & (isnull("own") | is_overridden)
        )
        .withColumn(
            "found", when(col("inherited"), col("offered")).otherwise(col("own"))
        )
        .select(
            "path",
            "found.license",
            "found.similarity",
            "found.declared_in",
            "inherited",
        )
    )


def license_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    templates_dir: str | None = None,
) -> DataFrame:
    """Scan the `files` table (`path`, `text`) and write the result to `licenses`.

    The built-in templates are short. To match long licenses by their full text rather than their title
    lines, set `templates_dir` to a Parquet dataset with `license` and `text` columns, such as the SPDX list.
    """
    templates = (
        spark.read.parquet(templates_dir) if templates_dir else builtin_templates(spark)
    )
    licenses = scan_licenses(spark.read.parquet(f"{data_dir}/files.parquet"), templates)
    licenses.write.mode("overwrite").parquet(f"{output_dir}/licenses")
    return licenses
