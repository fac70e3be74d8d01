"""Detect the license of every file in a directory tree.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors. A file that declares
no license inherits one from the nearest ancestor directory that contains a license file.
"""

import re
from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    map_from_entries,
    max_by,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from tarnflow.llm.frames import pack_rows, document_join_key, unpack_rows
from tarnflow.llm.license_templates import TEMPLATES, LicenseTemplate
from tarnflow.llm.words import words
from tarnflow.operators.joins import lookup_join
from tarnflow.scratch import materialize

MIN_SCORE = 0.6
UNRECOGNIZED = "NOASSERTION"

LICENSE_FILE = r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][^/]*|\.(?:txt|md|rst|lesser|lib))?\z"
# Minimum terms a header must share with its template, to avoid false positives such as German "Mit." or "Version 2.0".
MIN_SHARED_TERMS = 3
# Passages containing one of these keywords, such as "MIT License", need fewer shared terms.
LEGAL_TERMS = (
    "licen",
    "copyright",
    "rights",
    "redistribut",
    "permission",
    "public domain",
    "creative commons",
    "cc0 ",
)

_TERM = r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"
_COMMENT_BLOCK_OR_LINE = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\R?)++|^.++"
_BLANK_LINES = r"\n\s*\n"
_BLOCK_DELIMITERS = (
    ("/*", "*/"),
    ("<!--", "-->"),
    ('"""', '"""'),
    ("'''", "'''"),
    ("(*", "*)"),
    ("{-", "-}"),
    ("<#", "#>"),
    ("--[[", "]]"),
    ("=begin", "=end"),
)
# Adjacent paragraphs are also matched as one passage if each has at least this fraction of in-vocabulary words.
_MIN_VOCABULARY_SHARE = 0.75


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Add `license`, `license_score` (cosine similarity), `license_path` (the declaring file) and `license_origin`.

    The origin is `own`, `inherited` or `none`; for `none`, the other three columns are null. A header can be any
    comment block, docstring, paragraph, run of mostly in-vocabulary paragraphs, or line outside a block of line
    comments, anywhere in the text. It must share `MIN_SHARED_TERMS` terms with its template (all terms, for a shorter
    template) or contain one of `LEGAL_TERMS`. A license file is also matched on its full text, regardless of length.
    Among a file's passages that reach `min_score`, the one with the most shared terms, weighted by score, is selected,
    so a license outranks its own "All rights reserved" line. License files in one directory are ranked the same way,
    with ties broken by name. An unmatched license file yields `NOASSERTION`, which overrides ancestor licenses.

    Null and empty texts declare no license, and null paths inherit none. Each row is matched on its own text, even
    with duplicate paths. Input columns are preserved unless an output column has the same name. Empty input returns
    no rows.
    """
    path = col(path_column).cast("string")
    packed = pack_rows(
        files,
        file=document_join_key(path_column, text_column),
        path=path,
        folder=_directory_components(path),
    )
    texts = packed.select(
        "file", "path", col("row")[text_column].cast("string").alias("text")
    )
    declared = materialize(_detect_declared_licenses(texts, templates, min_score))
    inherited = _resolve_inherited_licenses(
        packed.select("folder").distinct(), declared
    )
    joined = lookup_join(
        lookup_join(packed, declared, ["file"], "left"), inherited, ["folder"], "left"
    )
    resolved = coalesce("own", "inherited")
    origin = (
        when(col("own").isNotNull(), "own")
        .when(resolved.isNotNull(), "inherited")
        .otherwise("none")
    )
    license_columns = {
        "license": resolved["license"],
        "license_score": resolved["score"],
        "license_path": resolved["path"],
    }
    return unpack_rows(joined, **license_columns, license_origin=origin)


def match_templates(
    passages: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return `license`, `score` and `terms` for each `passage_id` whose `passage` shares a term with a template.

    A term's weight is the square root of its count times its smoothed IDF across licenses, so a file's score does
    not depend on other files. Out-of-vocabulary terms have the highest IDF and only lower the cosine similarity.
    `template_terms` counts the best template's distinct terms, and `shared` counts those also in the passage. Rows
    with the same id are concatenated into one passage, and rows with a null id are dropped.
    """
    licenses = len({template.license for template in templates})
    grouped = passages.filter(col("passage_id").isNotNull()).groupBy("passage_id")
    merged = grouped.agg(
        array_join(collect_list(col("passage").cast("string")), "\n").alias("passage")
    )
    return _best_matches(
        merged,
        _build_template_vectors(passages.sparkSession, templates, licenses),
        licenses,
    )


def _best_matches(passages: DataFrame, vectors: DataFrame, licenses: int) -> DataFrame:
    """Score each passage within its row. Common terms match most templates, producing too many pairs to shuffle."""
    vocabulary = _collect_vocabulary(vectors)
    squared_idf = _build_squared_idf_lookup(vectors)

    def add_squared_idf(acc: Column, term: Column) -> Column:
        return acc + when(term.isin(vocabulary), squared_idf(term)).otherwise(
            _out_of_vocabulary_idf(licenses) ** 2
        )

    vectorized = passages.select(
        "passage_id", _tokenize("passage").alias("words")
    ).select(
        "passage_id",
        size("words").cast("bigint").alias("terms"),
        sqrt(aggregate("words", lit(0.0), add_squared_idf)).alias("norm"),
        _term_counts(col("words"), vocabulary).alias("counts"),
    )
    best_match = array_min(
        transform(
            "templates", lambda template: _template_overlap(col("counts"), template)
        )
    )
    joined = vectorized.crossJoin(
        broadcast(_pack_template_vectors(vectors, vocabulary))
    )
    # Use inline: with a plain projection, a downstream filter on the score would re-evaluate the template search.
    matches = joined.select(
        "passage_id", "terms", "norm", inline(array(best_match))
    ).filter(col("shared") > 0)
    score = F.round(try_divide(-col("minus_dot"), "norm"), 6).alias("score")
    return matches.select(
        "passage_id", "license", score, "terms", "shared", "template_terms"
    )


def _term_counts(terms: Column, vocabulary: list[str]) -> Column:
    """Return term counts in vocabulary order, computed by run-length encoding the sorted terms."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~get(sorted_terms, index - 1).eqNullSafe(get(sorted_terms, index))

        def build_entries(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, size(boundaries))
            return transform(
                ends,
                lambda end, i: struct(
                    get(sorted_terms, end - 1), end - get(boundaries, i)
                ),
            )

        return map_from_entries(
            _evaluate_once(
                F.filter(sequence(lit(0), size(sorted_terms)), is_boundary),
                build_entries,
            )
        )

    counts = _evaluate_once(
        sort_array(F.filter(terms, lambda term: term.isin(vocabulary))),
        run_length_encode,
    )
    return _evaluate_once(
        counts,
        lambda count_map: transform(
            lit(vocabulary), lambda term: coalesce(count_map[term], lit(0))
        ),
    )


def _template_overlap(counts: Column, template: Column) -> Column:
    """Compute the overlap between a passage's term counts and a template, as a struct that sorts best match first."""

    def add_product(acc: Column, entry: Column) -> Column:
        return acc + sqrt(get(counts, entry["slot"])) * entry["weight"]

    def summarize_overlap(shared_entries: Column) -> Column:
        return struct(
            (-F.round(aggregate(shared_entries, lit(0.0), add_product), 9)).alias(
                "minus_dot"
            ),
            template["license"].alias("license"),
            size(shared_entries).cast("bigint").alias("shared"),
            size(template["entries"]).cast("bigint").alias("template_terms"),
        )

    return _evaluate_once(
        F.filter(template["entries"], lambda entry: get(counts, entry["slot"]) > 0),
        summarize_overlap,
    )


def _pack_template_vectors(vectors: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Pack all `templates` into one row as sparse `entries` of vocabulary index (`slot`) and dot product `weight`."""
    term_index = (array_position(lit(vocabulary), col("term")) - 1).cast("int")
    entry = struct(
        term_index.alias("slot"), (col("idf") * col("unit_weight")).alias("weight")
    )
    sparse_vectors = vectors.groupBy("template", "license").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return sparse_vectors.agg(
        collect_list(struct("license", "entries")).alias("templates")
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[LicenseTemplate], licenses: int
) -> DataFrame:
    """Return one row per template and term, with the term's `idf` and L2-normalized TF-IDF `unit_weight`."""
    names, texts = (lit(list(column)) for column in zip(*templates))
    template_ids = spark.range(len(templates), numPartitions=1).select(
        col("id").cast("int").alias("template")
    )
    templates_df = template_ids.withColumns(
        {"license": get(names, "template"), "text": get(texts, "template")}
    )
    counts = (
        templates_df.withColumn("term", explode(_tokenize("text")))
        .groupBy("template", "license", "term")
        .count()
    )
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weight = sqrt("count") * col("idf")
    unit_weight = weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    weighted = counts.withColumn("idf", 1 + F.log((1 + licenses) / (1 + doc_freq)))
    return materialize(
        weighted.select(
            "template", "license", "term", "idf", unit_weight.alias("unit_weight")
        )
    )


def _detect_declared_licenses(
    texts: DataFrame, templates: Sequence[LicenseTemplate], min_score: float
) -> DataFrame:
    """Return the best match (`own`) for each `file` that declares a license or is a license file.

    Passages are deduplicated before scoring.
    """
    text = coalesce("text", lit(""))
    is_license_file = col("path").rlike(LICENSE_FILE)
    licenses = len({template.license for template in templates})
    vectors = _build_template_vectors(texts.sparkSession, templates, licenses)
    headers = _candidate_headers(text, vectors, licenses, min_score)
    passages = array_union(
        when(is_license_file, array(text)).otherwise(array()), headers
    )
    candidates = texts.select(
        "file", "path", posexplode(passages).alias("place", "passage")
    )
    is_legal_text = _contains_legal_terms(col("passage")) | (
        is_license_file & (col("place") == 0)
    )
    candidates = materialize(
        candidates.withColumns(
            {"passage_id": unhex(sha2("passage", 256)), "legal": is_legal_text}
        )
    )

    matches = _best_matches(
        candidates.select("passage_id", "passage").distinct(), vectors, licenses
    )
    joined = lookup_join(
        candidates.drop("passage"),
        matches.filter(col("score") >= min_score),
        ["passage_id"],
        "left",
    )
    has_min_overlap = col("shared") >= when(col("legal"), 1).otherwise(
        least("template_terms", lit(MIN_SHARED_TERMS))
    )
    score = when(has_min_overlap, col("score"))
    license_match = struct(
        (-zeroifnull(score * col("shared"))).alias("rank"),
        when(has_min_overlap, col("license")).otherwise(UNRECOGNIZED).alias("license"),
        "path",
        score.alias("score"),
    )
    declarations = joined.filter(has_min_overlap | is_license_file)
    return declarations.groupBy("file").agg(F.min(license_match).alias("own"))


def _candidate_headers(
    text: Column, vectors: DataFrame, licenses: int, min_score: float
) -> Column:
    """Extract passages from a text, pruning those that cannot reach `min_score` even after rounding.

    Each token adds its squared IDF to the squared norm. The in-vocabulary fraction of that sum is an upper bound on
    the squared cosine similarity.
    """
    min_cosine = max(min_score - 1e-6, 0)
    vocabulary = _collect_vocabulary(vectors)
    prefilter_terms = _select_prefilter_terms(vectors, min_cosine)
    squared_idf = _build_squared_idf_lookup(vectors)

    def update_margin(acc: Column, term: Column) -> Column:
        gain = (1 - min_cosine**2) * squared_idf(term)
        loss = (min_cosine * _out_of_vocabulary_idf(licenses)) ** 2
        return acc + when(term.isin(vocabulary), gain).otherwise(-loss)

    def is_candidate(terms: Column) -> Column:
        return (aggregate(terms, lit(0.0), update_margin) >= 0) & exists(
            terms, lambda term: term.isin(prefilter_terms)
        )

    return F.filter(
        _extract_passages(text, vocabulary),
        lambda passage: is_candidate(_tokenize(passage)),
    )


def _extract_passages(text: Column, vocabulary: list[str]) -> Column:
    """Extract the distinct passages that could be a header. An unterminated block extends to the end of the text."""
    blocks = [
        words(text, rf"(?s){re.escape(start)}.*?(?:{re.escape(end)}|\z)")
        for start, end in _BLOCK_DELIMITERS
    ]
    paragraphs = split(text, _BLANK_LINES)
    license_like = transform(
        paragraphs,
        lambda paragraph: when(
            _has_vocabulary_share(paragraph, vocabulary, _MIN_VOCABULARY_SHARE),
            paragraph,
        ),
    )
    merged = when(
        size(paragraphs) > 1, split(array_join(license_like, "\n", ""), _BLANK_LINES)
    ).otherwise(array())
    return array_distinct(
        concat(words(text, _COMMENT_BLOCK_OR_LINE), *blocks, paragraphs, merged)
    )


def _select_prefilter_terms(vectors: DataFrame, min_cosine: float) -> list[str]:
    """Select terms such that every passage reaching `min_cosine` contains at least one of them.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the shared terms. Each template
    can therefore omit terms whose combined norm is below `min_cosine`. Short, common terms are omitted first.
    """
    window = Window.partitionBy("template").orderBy(col("idf") * length("term"), "term")
    cumulative_norm = sqrt(F.sum(col("unit_weight") ** 2).over(window))
    return _collect_vocabulary(
        vectors.withColumn("reach", cumulative_norm).filter(col("reach") >= min_cosine)
    )


def _build_squared_idf_lookup(vectors: DataFrame) -> Callable[[Column], Column]:
    """Build a squared IDF lookup for in-vocabulary terms. Terms are grouped by IDF and checked most common first."""
    idf_groups = sorted(vectors.groupBy("idf").agg(collect_set("term")).collect())

    def get_squared_idf(term: Column) -> Column:
        return coalesce(
            *[when(term.isin(terms), idf**2) for idf, terms in idf_groups], lit(0.0)
        )

    return get_squared_idf


def _has_vocabulary_share(
    passage: Column, vocabulary: list[str], share: float
) -> Column:
    """Check whether the fraction of in-vocabulary tokens is at least `share`, tokenizing the passage only once."""

    def update_margin(acc: Column, term: Column) -> Column:
        return acc + when(term.isin(vocabulary), 1 - share).otherwise(-share)

    return aggregate(_tokenize(passage), lit(0.0), update_margin) >= 0


def _out_of_vocabulary_idf(licenses: int) -> float:
    return 1 + log(1 + licenses)


def _collect_vocabulary(vectors: DataFrame) -> list[str]:
    return sorted(vectors.agg(collect_set("term")).first()[0])


def _resolve_inherited_licenses(folders: DataFrame, declared: DataFrame) -> DataFrame:
    """Resolve the `inherited` license of each `folder` from the nearest license file in it or its ancestors."""
    license_files = declared.filter(col("own.path").rlike(LICENSE_FILE))
    folder_licenses = license_files.groupBy(
        _directory_components(col("own.path")).alias("ancestor")
    ).agg(F.min("own").alias("finding"))
    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folder_ancestors = folders.filter(col("folder").isNotNull()).select(
        "folder", explode(ancestors).alias("ancestor")
    )
    nearest = max_by("finding", size("ancestor"))
    return (
        lookup_join(folder_ancestors, folder_licenses, ["ancestor"])
        .groupBy("folder")
        .agg(nearest.alias("inherited"))
    )


def _directory_components(path: Column) -> Column:
    """Split a path into its directory names, ignoring leading or repeated slashes and `.` components."""
    parts = split(path, "/")
    return array_remove(array_remove(F.slice(parts, 1, size(parts) - 1), ""), ".")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every element of an array."""
    return get(transform(array(value), func), 0)


def _contains_legal_terms(passage: Column) -> Column:
    return lower(passage).rlike("|".join(LEGAL_TERMS))


def _tokenize(text: Column | str) -> Column:
    return words(replace(lower(text), lit("licenc"), lit("licens")), _TERM)
