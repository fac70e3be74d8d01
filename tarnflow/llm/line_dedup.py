"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are resolved first by digest, so boilerplate enters the similarity join only once. Full texts are not
shuffled: only digests, token prefixes, line numbers and the tokens of candidate lines are.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tarnflow.llm.frames import pack_rows, unpack_rows
from tarnflow.llm.set_join import BLOCK_POSTINGS, SetSimilarityJoin
from tarnflow.operators.documents import with_pushdown_barrier
from tarnflow.operators.joins import lookup_join
from tarnflow.scratch import eager_shuffle_cleanup

JACCARD_THRESHOLD = 0.8

_OTHER_WHITESPACE = "\t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Remove duplicate lines from each text, and add `n_lines` and `removed_lines` (sorted, 0-based line numbers).

    A line's tokens are its distinct lowercased words, split on ASCII whitespace. A line is removed if its Jaccard
    similarity with any earlier line, removed or not, is at least `threshold`. Lines are ordered by document id (nulls
    last), then by line number. Different texts with the same id are ordered by hash.

    Blank lines are always kept, and a null text stays null with zero lines. Rows with the same id and text are treated
    as one document and get the same result. Other columns are preserved unless an output column has the same name.
    Empty input returns no rows.
    """
    doc_id = col(id_column)
    text = col(text_column)
    doc_key = struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )
    texts = docs.select(doc_key.alias("doc"), text.alias("text"))

    candidate_lines = inline(
        transform("numbers", lambda line_no: struct(line_no, get("lines", line_no)))
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        similarity_join = SetSimilarityJoin(
            _extract_nonblank_lines(texts, posexplode(split("text", "\n"))),
            _tokens,
            threshold,
            block_postings,
        )
        near_duplicates = similarity_join.near_copies(
            _extract_nonblank_lines(
                _with_line_numbers(texts, similarity_join.suspects, "inner"),
                candidate_lines,
            ).distinct()
        )

    flagged = _with_line_numbers(
        pack_rows(docs, doc=doc_key, text=text),
        similarity_join.copies.union(near_duplicates),
        "left",
    )
    retained_line_numbers = array_except(
        sequence(lit(0), array_size("lines") - 1), "numbers"
    )
    deduplicated_text = array_join(
        transform(retained_line_numbers, lambda line_no: get("lines", line_no)), "\n"
    )
    updated_columns = {
        text_column: when(size("numbers") > 0, deduplicated_text).otherwise(col("text"))
    }
    return unpack_rows(
        flagged,
        **updated_columns,
        n_lines=zeroifnull(array_size("lines")),
        removed_lines=col("numbers")
    )


def _with_line_numbers(texts: DataFrame, line_keys: DataFrame, how: str) -> DataFrame:
    """Split texts into `lines` and join each document's sorted line `numbers` from `line_keys`."""
    doc_key = col("place").dropFields("line_no").alias("doc")
    line_numbers = line_keys.groupBy(doc_key).agg(
        sort_array(collect_set("place.line_no")).alias("numbers")
    )
    with_lines = with_pushdown_barrier(
        lookup_join(texts, line_numbers, ["doc"], how), lines=split("text", "\n")
    )
    return with_lines.withColumn("numbers", coalesce("numbers", array()))


def _extract_nonblank_lines(texts: DataFrame, numbered_lines: Column) -> DataFrame:
    """Return the key (`place`) and `text` of each nonblank line. A first-byte check skips the regex for most lines."""
    lines = texts.select("doc", numbered_lines.alias("line_no", "text"))
    text = col("text")
    return lines.filter((text >= "!") | text.rlike(r"\S")).select(
        struct("doc.*", "line_no").alias("place"), text
    )


def _tokens(text_column: str) -> Column:
    """Return a line's distinct tokens. Splitting on a literal character is several times faster than on a regex."""
    text = col(text_column)
    has_other_whitespace = reduce(or_, map(text.contains, _OTHER_WHITESPACE))
    text = when(
        has_other_whitespace,
        translate(text, _OTHER_WHITESPACE, " " * len(_OTHER_WHITESPACE)),
    ).otherwise(text)
    return array_except(split(lower(text), " "), array(lit("")))
