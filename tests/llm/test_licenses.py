"""Tests licence matching against a dense cosine reference, and licence inheritance on a synthetic file tree."""

import math
import re
import textwrap
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import concat, format_string, lit

from tarnflow.llm import licenses
from tarnflow.llm.license_templates import TEMPLATES, LicenseTemplate
from tarnflow.llm.licenses import match_templates, scan_licenses

LICENSE_TEXTS = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda template: len(template.text))
}


def reference_match(passage):
    def count_terms(text):
        return Counter(
            re.findall(r"[^\W_]+(?:\.\d+)*", text.lower().replace("licenc", "licens"))
        )

    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in count_terms(text)
        }
    )

    def to_unit_vector(text):
        idf = {
            term: 1 + math.log((1 + len(LICENSE_TEXTS)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: math.sqrt(count) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query = to_unit_vector(passage)
    cosines = [
        (sum(query.get(term, 0) * x for term, x in to_unit_vector(text).items()), name)
        for name, text in TEMPLATES
    ]
    return max(cosines)


def comment_out(text, prefix):
    return "".join(f"{prefix} {line}\n" for line in text.splitlines())


def detect_own_licenses(spark, texts, **options):
    files_df = spark.createDataFrame(list(texts.items()), "path string, text string")
    return {
        row.path: row.license
        for row in scan_licenses(files_df, **options).collect()
        if row.license_origin == "own"
    }


def count_plan_output_rows(plan):
    """Sum the numOutputRows metric over all nodes of an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    descendant_rows = sum(
        count_plan_output_rows(children.apply(i)) for i in range(children.size())
    )
    return descendant_rows + (metric.get().value() if metric.isDefined() else 0)


def test_sparse_cosine_similarity_matches_dense_reference(spark):
    passages = {
        "Made available under the MIT licence": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        LICENSE_TEXTS["BSD-2-Clause"].replace(
            "THE COPYRIGHT HOLDERS", "ACME"
        ): "BSD-2-Clause",
        LICENSE_TEXTS["LGPL-3.0"].replace("program", "library"): "LGPL-3.0",
    }
    passages_df = spark.createDataFrame(
        enumerate(passages), "passage_id int, passage string"
    )
    actual = sorted(match_templates(passages_df).collect())
    assert [row.license for row in actual] == list(passages.values())
    assert [row.score for row in actual] == pytest.approx(
        [reference_match(passage)[0] for passage in passages], abs=1e-6
    )


@pytest.mark.parametrize("salted", [False, True])
def test_files_use_own_license_or_inherit_nearest(spark, request, salted):
    if salted:
        request.getfixturevalue("nothing_fits_a_broadcast")
    bsd = f"Copyright (c) 2020 Acme\nAll rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}"
    filler = "just some words\n" * 20_000
    files = [
        ("a/LICENSE", bsd, "BSD-3-Clause", "own", "a/LICENSE"),
        ("a/x/y/deep.py", "print(1)", "BSD-3-Clause", "inherited", "a/LICENSE"),
        ("/a//x/./null.py", None, "BSD-3-Clause", "inherited", "a/LICENSE"),
        ("a/x/license.py", "Mit.\nMit der", "BSD-3-Clause", "inherited", "a/LICENSE"),
        (
            "a/own.c",
            comment_out(LICENSE_TEXTS["Apache-2.0"], " *") + "int x;",
            "Apache-2.0",
            "own",
            "a/own.c",
        ),
        ("a/own.c", "", "BSD-3-Clause", "inherited", "a/LICENSE"),
        (
            "a/long.txt",
            f"{filler}Released under the ISC License.",
            "ISC",
            "own",
            "a/long.txt",
        ),
        (
            "a/vendor/COPYING.txt",
            LICENSE_TEXTS["MIT"],
            "MIT",
            "own",
            "a/vendor/COPYING.txt",
        ),
        (
            "a/vendor/LICENSE-SHORT",
            "Licensed under CC BY 4.0",
            "CC-BY-4.0",
            "own",
            "a/vendor/LICENSE-SHORT",
        ),
        *[("a/vendor/lib/z.js", "", "MIT", "inherited", "a/vendor/COPYING.txt")] * 30,
        (
            "a/secret/LICENSE",
            "Ask our lawyers first.",
            "NOASSERTION",
            "own",
            "a/secret/LICENSE",
        ),
        ("a/secret/plan.txt", "x", "NOASSERTION", "inherited", "a/secret/LICENSE"),
        ("ab/other.py", "He lost his driving license at sea.", None, "none", None),
        (None, "# SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "own", None),
        (None, None, None, "none", None),
    ]
    rows = [(i, *file[:2]) for i, file in enumerate(files)]
    files_df = spark.createDataFrame(rows, "file int, path string, text string")
    actual = sorted(
        scan_licenses(
            files_df.withColumns({"license": lit(1), "folder": lit(2)})
        ).collect()
    )
    assert [
        (row.path, row.text, row.license, row.license_origin, row.license_path)
        for row in actual
    ] == files
    assert {row.folder for row in actual} == {2}


def test_root_license_applies_to_all_files_and_empty_input_returns_no_rows(spark):
    files_df = spark.createDataFrame(
        [("LICENSE", LICENSE_TEXTS["MIT"]), ("x", ""), ("p/q/r", "")],
        "path string, text string",
    )
    assert [row.license for row in scan_licenses(files_df).collect()] == ["MIT"] * 3
    assert scan_licenses(files_df.limit(0)).collect() == []


def test_wrapped_headers_without_line_prefixes_match_as_one_passage(spark):
    # The copyright holder and the code around the headers are synthetic.
    code = "".join(f"value{i} = compute{i}()\n" for i in range(200))
    layouts = {
        "c": "/*\n{}\n*/\n",
        "html": "<!--\n{}\n-->\n",
        "py": '"""\n{}\n"""\n',
        "pyi": "'''{}'''\n",
        "txt": "\n{}\n\n",
    }
    clause_start = r"(?=Redistributions |Neither |THIS SOFTWARE IS|THE SOFTWARE IS|The above|This program is d|You should)"
    texts = {"LICENSE": LICENSE_TEXTS["Apache-2.0"]}
    expected = {"LICENSE": "Apache-2.0"}
    for name in (
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "MPL-2.0",
    ):
        for style, parts in {
            "solid": [LICENSE_TEXTS[name]],
            "spaced": re.split(clause_start, LICENSE_TEXTS[name]),
        }.items():
            body = "\n\n".join(textwrap.fill(part, 78) for part in parts)
            for suffix, layout in layouts.items():
                path = f"{style}/{name}.{suffix}"
                texts[path] = (
                    code
                    + layout.format(
                        f"Copyright (c) 2020 Acme\nAll rights reserved.\n\n{body}"
                    )
                    + code
                )
                expected[path] = name
    texts["crlf.txt"], expected["crlf.txt"] = (
        texts["spaced/BSD-3-Clause.txt"].replace("\n", "\r\n"),
        "BSD-3-Clause",
    )
    texts["short.txt"], expected["short.txt"] = (
        "All rights reserved.\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
    )
    assert detect_own_licenses(spark, texts) == expected


def test_detects_every_template_as_header_and_ignores_incidental_words(spark):
    cases = {
        f"{i}.py": (comment_out(text, "#") + "print(1)", name)
        for i, (name, text) in enumerate(TEMPLATES)
    }
    cases |= {
        "reworded.txt": (
            "Some words first.\nReleased under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
        ),
        "bare.txt": ("CC BY-NC", "CC-BY-NC-4.0"),
        "named.txt": ("MIT License", "MIT"),
        "terse/LICENSE": ("MIT", "MIT"),
        "german.txt": ("Mit.", None),
        "changes.txt": ("Version 2.0", None),
    }
    actual = detect_own_licenses(
        spark, {path: text for path, (text, _) in cases.items()}
    )
    assert actual == {path: name for path, (_, name) in cases.items() if name}


def test_custom_templates_match_without_legal_keywords(spark):
    # Both licences are fictional.
    templates = [
        LicenseTemplate("Tea", "Do as you please and buy me a tea"),
        LicenseTemplate("Short", "Giftware"),
    ]
    texts = {
        "a.c": "// Do as you please, and buy me tea\nint x;",
        "b.c": "/* Giftware */ int y;",
        "c.c": "int tea;",
    }
    assert detect_own_licenses(spark, texts, templates=templates) == {
        "a.c": "Tea",
        "b.c": "Short",
    }


@pytest.mark.parametrize("min_score", [0.3, 0.6])
def test_prefilter_keeps_passages_that_reach_min_score(spark, min_score):
    # Build passages by corrupting templates: drop random words and append noise tokens.
    rng, texts = Random(5), {}
    for i, template in enumerate([*TEMPLATES[::4], *TEMPLATES[-13:]]):
        sampled_words = [word for word in template.text.split() if rng.random() < 0.8]
        texts[str(i)] = " ".join(
            sampled_words + ["zzz"] * rng.randint(0, len(sampled_words))
        )
    scored = match_templates(
        spark.createDataFrame(list(texts.items()), "passage_id string, passage string")
    ).collect()
    expected = {
        row.passage_id: row.license
        for row in scored
        if row.score >= min_score and row.shared >= 3
    }
    assert len(expected) > 10
    assert (
        expected.items()
        <= detect_own_licenses(spark, texts, min_score=min_score).items()
    )


def test_scoring_does_not_explode_passages_by_term_or_template(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")

    def count_scoring_rows(num_passages):
        # The copyright holders are synthetic.
        passage = concat(
            format_string("Copyright holder%d. ", "id"), lit(LICENSE_TEXTS["MIT"])
        )
        matches_df = match_templates(
            spark.range(num_passages)
            .select("id", passage)
            .toDF("passage_id", "passage")
        )
        assert [row.license for row in matches_df.collect()] == ["MIT"] * num_passages
        return count_plan_output_rows(matches_df._jdf.queryExecution().executedPlan())

    assert 100 <= count_scoring_rows(200) - count_scoring_rows(100) <= 1000


def test_near_duplicate_prose_with_common_template_terms_is_pruned_before_scoring(
    spark, monkeypatch
):
    original_best_matches = licenses._best_matches
    scored_passages = []

    def spy_best_matches(passages_df, *args):
        scored_passages.extend(row.passage for row in passages_df.collect())
        return original_best_matches(passages_df, *args)

    monkeypatch.setattr(licenses, "_best_matches", spy_best_matches)
    # The prose is synthetic.
    prose = "This is the source of the river, and the end of a long walk. " * 20
    notice = "MIT License"
    texts = {f"{i}.txt": f"{prose}Day {i + 100}." for i in range(50)}
    assert detect_own_licenses(spark, texts | {"stated.txt": f"{prose}\n{notice}"}) == {
        "stated.txt": "MIT"
    }
    assert scored_passages == [notice]


def test_scoring_groups_by_passage_id_and_drops_passages_without_shared_terms(spark):
    parts = ["Released under the", "MIT License", "MIT License", "zzz zzz"]
    rows = [
        *((1, part) for part in parts),
        (1, None),
        (2, None),
        (3, ""),
        (4, "zzz"),
        (None, "MIT License"),
    ]
    (actual,) = match_templates(
        spark.createDataFrame(rows, "passage_id int, passage string")
    ).collect()
    assert tuple(actual) == (
        1,
        "MIT",
        pytest.approx(reference_match(" ".join(parts))[0], abs=1e-6),
        9,
        5,
        5,
    )
