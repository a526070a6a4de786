"""Deduplicate sequences of lines across a corpus using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from propensa.llm.frames import columns_except, stage

# Composite document key. Its column order is the sort order used to pick the first occurrence.
_DOCUMENT_KEYS = ["unnumbered", "number", "text_hash"]
_FINGERPRINT_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove all lines in any window of ``window_size`` consecutive lines that occurred earlier.

    Text is split on line feeds, and windows are compared by 128-bit hash without normalization.
    Occurrences are ordered by ``doc_id``, then line position, and duplicates are detected on the
    original input. Windows containing only blank lines are never treated as duplicates.

    Returns every input row with its deduplicated ``text``, ``n_lines`` (the original count),
    ``n_removed`` and ``removed_lines`` (zero-based positions). Existing columns with these names are
    replaced and all others are preserved. Null text stays null and has zero lines, text shorter
    than a window is unchanged, and text with every line removed becomes empty. Null IDs sort last,
    ties on ID are broken by text hash, and rows with the same ID and hash are treated as one
    document. Empty input produces empty output.

    Duplicate detection shuffles only hashes. Each window's first occurrence is found with partial
    aggregation, and adaptive query execution handles join skew from very common windows.
    """
    if window_size < 1:
        raise ValueError(f"a window has at least one line, not {window_size}")
    keyed_df = docs.select(
        struct("*").alias("row"),
        isnull("doc_id").alias("unnumbered"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("number"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )
    lines = split(col("row.text").cast("string"), "\n").alias("lines")
    duplicates_df = _find_duplicate_lines(
        stage(_hash_line_windows(keyed_df.select(*_DOCUMENT_KEYS, lines), window_size)),
        window_size,
    )

    removed_positions = coalesce("removed", array().cast("array<int>")).alias("removed")
    joined_df = keyed_df.join(duplicates_df, _DOCUMENT_KEYS, "left").select(
        "row", lines, removed_positions
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    deduped_text = when(isnotnull("lines"), array_join(remaining_lines, "\n"))
    stats_columns = {
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "n_removed": array_size("removed").cast("long"),
        "removed_lines": col("removed"),
    }
    columns = {
        name: deduped_text if name.lower() == "text" else col("row")[name]
        for name in columns_except(docs, list(stats_columns))
    }
    return joined_df.select(
        *[expr.alias(name) for name, expr in (columns | stats_columns).items()]
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the document key, ``start`` position and fingerprint of each non-blank window."""
    num_windows = greatest(array_size("lines") - window_size + 1, lit(0))
    shifted_lines = [
        F.slice("lines", i + 1, num_windows).alias(f"line_{i}")
        for i in range(window_size)
    ]
    exploded_df = docs.select(
        *_DOCUMENT_KEYS, posexplode(arrays_zip(*shifted_lines)).alias("start", "run")
    )
    window_text = concat_ws(
        "\n", *[col("run")[f"line_{i}"] for i in range(window_size)]
    )
    hash_columns = [
        xxhash64(lit(name), window_text).alias(name) for name in _FINGERPRINT_COLUMNS
    ]
    return exploded_df.filter(window_text.rlike(r"\S")).select(
        *_DOCUMENT_KEYS, "start", *hash_columns
    )


def _find_duplicate_lines(windows_df: DataFrame, window_size: int) -> DataFrame:
    """Return the line positions to drop, as ``removed``, for each document with duplicate windows."""
    occurrence = struct(*_DOCUMENT_KEYS, "start")
    by_fingerprint = windows_df.groupBy(*_FINGERPRINT_COLUMNS)
    first_occurrences_df = by_fingerprint.agg(
        F.min(occurrence).alias("first"), count("*").alias("n")
    )
    repeated_hashes_df = stage(first_occurrences_df.filter("n > 1").drop("n"))
    duplicates_df = windows_df.join(repeated_hashes_df, _FINGERPRINT_COLUMNS).filter(
        occurrence > col("first")
    )
    return duplicates_df.groupBy(*_DOCUMENT_KEYS).agg(
        _merge_window_positions(collect_set("start"), window_size).alias("removed")
    )


def _merge_window_positions(starts: Column, window_size: int) -> Column:
    spans = transform(starts, lambda start: sequence(start, start + window_size - 1))
    return sort_array(array_distinct(flatten(spans)))
