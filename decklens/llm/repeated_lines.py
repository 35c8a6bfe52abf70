"""Deduplicate runs of lines across the corpus using a suffix array over line ids.

A line's id is a 64-bit hash of its exact text. A unique line cannot be part of a repeat, so only the sequences
between unique lines are indexed. Adjacent suffixes with a common prefix form an LCP interval, which lists every
occurrence of one run of lines. At each position, the longest run that also has an earlier occurrence is removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.lists import coalesce_to_empty
from decklens.llm.documents import (
    join_document_attributes,
    document_key,
    temp_column_name,
)
from decklens.llm.suffix_array import find_longest_previous_factors, build_suffix_array
from decklens.llm.tokens import WORD_PATTERN
from decklens.operators.scratch import Store, scratch_table, temporary_tables

# Matches once in each word that has a letter or a digit.
WORD_CONTENT_PATTERN = r"[\p{L}\p{N}][^\x20\x09-\x0D]*"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    min_words: int = 5,
    min_copies: int = 3,
) -> DataFrame:
    """Remove repeated runs of lines from `text`, and add or replace `removed_lines` and `longest_repeat`.

    A run of at least `min_lines` lines is removed if it also starts earlier, in the same or a preceding document,
    and is unlikely to be a coincidence: it has at least `min_chars` characters (counting one per line ending), at
    least `min_words` words, or a line that contains a word and occurs at least `min_copies` times in the corpus.
    Only words with a letter or digit count, so a blank line or lone bracket is removed only within a longer repeat.

    `removed_lines` holds zero-based line numbers, and `longest_repeat` is the line count of the longest removed
    run. Null text stays null, duplicate rows get the same result, and null ids sort last. Texts are never
    truncated for the search, other columns are preserved, and empty input gives empty output.
    """
    annotated = join_document_attributes(
        docs, _find_lines_to_remove(docs, min_chars, min_lines, min_words, min_copies)
    )
    return annotated.withColumns(
        {
            "text": _remove_lines(F.col("removed_lines")),
            "removed_lines": coalesce_to_empty("removed_lines"),
            "longest_repeat": F.coalesce("longest_repeat", F.lit(0)),
        }
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 50,
    min_lines: int = 1,
    min_words: int = 5,
    min_copies: int = 3,
) -> DataFrame:
    """Like `remove_repeated_lines`, but add no columns and drop rows where removing lines leaves no words."""
    removed_col = temp_column_name()
    repeats = _find_lines_to_remove(docs, min_chars, min_lines, min_words, min_copies)
    annotated = join_document_attributes(
        docs, repeats.select("doc", F.col("removed_lines").alias(removed_col))
    )
    deduplicated = annotated.withColumn("text", _remove_lines(F.col(removed_col)))
    return deduplicated.where(
        F.col(removed_col).isNull() | F.col("text").rlike(WORD_PATTERN)
    ).drop(removed_col)


def _find_lines_to_remove(
    docs: DataFrame, min_chars: int, min_lines: int, min_words: int, min_copies: int
) -> DataFrame:
    """Return `doc, removed_lines, longest_repeat` for each document with lines to remove."""
    with temporary_tables(docs.sparkSession) as store:
        lines = _find_repeated_lines(docs, min_chars, store)
        is_boilerplate = (F.col("words") > 0) & (F.col("count") >= min_copies)
        lines = lines.withColumn(
            "words", F.when(is_boilerplate, min_words).otherwise(F.col("words"))
        )
        lines = store(
            _build_line_sequences(lines, min_lines, chars=min_chars, words=min_words)
        )
        suffixes = store(
            build_suffix_array(lines.select("at", "symbol", "length", "end"), store)
        )
        run_length = F.when(F.col("repeated") >= F.col("shortest"), F.col("repeated"))
        max_run_end = F.max(F.col("at") + run_length).over(
            Window.partitionBy("doc").orderBy("at")
        )
        removed = (
            lines.join(find_longest_previous_factors(suffixes, store), "at")
            .withColumn("reach", max_run_end)
            .where("at < reach")
        )
        line_numbers = F.sort_array(F.collect_list("line_no")).alias("removed_lines")
        return scratch_table(
            removed.groupBy("doc").agg(
                line_numbers, F.max(run_length).alias("longest_repeat")
            )
        )


def _find_repeated_lines(docs: DataFrame, min_chars: int, store: Store) -> DataFrame:
    """Return the lines with `count > 1`. `at` follows corpus order and is consecutive within a document.

    `words` is not computed for lines that already meet the `min_chars` threshold.
    """

    def encode_line(line: Column) -> Column:
        n_chars = F.length(line) + 1
        n_words = F.when(
            n_chars < min_chars, F.regexp_count(line, F.lit(WORD_CONTENT_PATTERN))
        ).otherwise(0)
        return F.struct(
            F.xxhash64(line).alias("symbol"),
            n_chars.alias("chars"),
            n_words.alias("words"),
        )

    encoded_lines = F.transform(F.split("text", "\n"), encode_line)
    partitioned = (
        docs.select(document_key(), encoded_lines.alias("ids"))
        .dropDuplicates(["doc"])
        .repartitionByRange("doc")
    )
    lines = partitioned.sortWithinPartitions("doc").select(
        "doc", F.posexplode("ids").alias("line_no", "line")
    )
    lines = store(
        lines.select(
            "doc", "line_no", "line.*", F.monotonically_increasing_id().alias("at")
        )
    )
    return lines.join(
        store(lines.groupBy("symbol").count().where("count > 1")), "symbol"
    )


def _build_line_sequences(
    lines: DataFrame, min_lines: int, **thresholds: int
) -> DataFrame:
    """Group consecutive lines into sequences and compute `shortest`, the minimum removable run length from each line.

    A run is removable if its sum meets the threshold for any column in `thresholds`. `shortest` is null if the
    sequence ends before any threshold is met.
    """
    lines = lines.withColumn(
        "stretch",
        F.col("at") - F.row_number().over(Window.partitionBy("doc").orderBy("at")),
    )
    window = Window.partitionBy("doc", "stretch")
    size_cols = {
        "length": F.count("*").over(window),
        "end": F.max("at").over(window) + 1,
    }
    meets_threshold = F.lit(False)
    run_lengths = []
    for name, threshold in thresholds.items():
        total_col = f"all_{name}"
        offset_col = f"{name}_before"
        size_cols |= {
            total_col: F.sum(name).over(window),
            offset_col: F.sum(name).over(window.orderBy("at")) - F.col(name),
        }
        meets_threshold |= F.col(total_col) >= threshold
        last_position = (
            F.max("at").over(window.orderBy(offset_col).rangeBetween(0, threshold - 1))
            if threshold > 0
            else F.col("at")
        )
        run_length = F.greatest(last_position - F.col("at") + 1, F.lit(min_lines))
        run_lengths.append(
            F.when(F.col(total_col) - F.col(offset_col) >= threshold, run_length)
        )
    lines = lines.withColumns(size_cols).where(
        (F.col("length") >= min_lines) & meets_threshold
    )
    return lines.select(
        "doc",
        "line_no",
        "at",
        "symbol",
        "length",
        "end",
        F.least(*run_lengths).cast("int").alias("shortest"),
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size(line_numbers) > 0,
        F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0],
    ).otherwise(F.col("text"))
