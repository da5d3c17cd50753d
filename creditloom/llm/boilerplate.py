"""Remove boilerplate lines shared across many sites, such as cookie notices and footers.

Detection uses only the distinct site count, so a line repeated on every page of a single site is not boilerplate.
Everything runs as Spark SQL functions, and lines are shuffled as 64-bit hashes until the texts are rewritten.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    split,
    when,
    xxhash64,
)

from creditloom.llm.texts import temp_column_name
from creditloom.runtime.workspace import materialize

MIN_SITES = 10

# An HLL sketch has 2 ** SKETCH_BITS registers. Estimates within this many standard errors of the threshold are recounted.
SKETCH_BITS = 10
_SKETCH_ERROR_MARGIN = 6

# DuckDB equivalent of running `remove_boilerplate` on `documents` with default settings.
BOILERPLATE_REMOVAL_SQL = rf"""
WITH lines AS (
    SELECT doc_id, source, line, position, trim(line, E' \t\r') AS content
    FROM (SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), widespread AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= {MIN_SITES}
), rewritten AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (widespread.content IS NULL), '') AS text,
           count(*) AS n_lines, count(widespread.content) AS n_removed
    FROM lines LEFT JOIN widespread ON lines.content = widespread.content GROUP BY doc_id
)
SELECT doc_id, source, rewritten.text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN rewritten USING (doc_id)
"""


def line_hash(line: Column) -> Column:
    """Hash a line, ignoring surrounding whitespace. Return null for blank lines, which are never boilerplate."""
    content = btrim(line, lit(" \t\r"))
    return when(content != "", xxhash64(content))


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the ``line_hash`` values that occur with at least ``min_sites`` distinct non-null ``site`` values.

    Each task builds a HyperLogLog sketch of sites per line and the aggregation merges them, so even a line on every page
    costs one bounded sketch per task. Only estimates close to the threshold are verified with an exact count.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    error_factor = math.exp(_SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits))
    occurrences = occurrences.select("line_hash", "site").dropna()
    sketches = occurrences.groupBy("line_hash").agg(
        hll_sketch_agg("site", sketch_bits).alias("sites")
    )
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sites").alias("n_sites")
    )
    candidates = materialize(
        estimates.filter(col("n_sites") >= math.floor(min_sites / error_factor))
    )

    above_margin = col("n_sites") > math.ceil(min_sites * error_factor)
    borderline = occurrences.distinct().join(
        candidates.filter(~above_margin), "line_hash", "left_semi"
    )
    confirmed = (
        borderline.groupBy("line_hash").count().filter(col("count") >= min_sites)
    )
    return (
        candidates.filter(above_margin)
        .select("line_hash")
        .union(confirmed.select("line_hash"))
    )


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each row's ``text``.

    ``site`` is a column name or an expression, such as a URL's host. Adds or overwrites ``n_lines`` (before removal) and
    ``n_removed``. Remaining lines keep their order and bytes. Null text stays null and has zero lines. Rows with a null
    site are cleaned but excluded from site counts. Duplicate rows are preserved, and no id column is required.

    A text made up entirely of boilerplate becomes empty. With ``spare_copies`` it is instead treated as a copy of a
    syndicated article and left unchanged, so that downstream deduplication can keep one copy.
    """
    key_col = temp_column_name()
    boilerplate_col = temp_column_name()
    kept_lines_col = temp_column_name()
    site = (col(site) if isinstance(site, str) else site).cast("string")
    lines = split("text", "\n")
    # Rows with the same join key share boilerplate hashes, which is harmless. Adding doc_id avoids skew on duplicate texts.
    keyed = docs.withColumn(
        key_col, xxhash64("text", *{"doc_id"}.intersection(docs.columns))
    )

    exploded = keyed.select(
        key_col, when(site.isNotNull(), xxhash64(site)).alias("site"), explode(lines)
    )
    hashed = exploded.select(key_col, "site", line_hash(col("col")).alias("line_hash"))
    occurrences = materialize(hashed)
    matches = occurrences.join(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits),
        "line_hash",
        "left_semi",
    )
    boilerplate_by_key = matches.groupBy(key_col).agg(
        collect_set("line_hash").alias(boilerplate_col)
    )

    def should_keep(line: Column) -> Column:
        return ~array_contains(boilerplate_col, line_hash(line)).eqNullSafe(True)

    cleaned = keyed.join(boilerplate_by_key, key_col, "left").withColumn(
        kept_lines_col, F.filter(lines, should_keep)
    )
    if spare_copies:
        has_content = exists(kept_lines_col, lambda line: line_hash(line).isNotNull())
        cleaned = cleaned.withColumn(
            kept_lines_col, when(has_content, col(kept_lines_col)).otherwise(lines)
        )
    n_lines, n_kept = (
        coalesce(array_size(array), lit(0)) for array in (lines, col(kept_lines_col))
    )
    output_cols = {
        "text": array_join(kept_lines_col, "\n"),
        "n_lines": n_lines,
        "n_removed": n_lines - n_kept,
    }
    return cleaned.withColumns(output_cols).drop(
        key_col, boilerplate_col, kept_lines_col
    )
