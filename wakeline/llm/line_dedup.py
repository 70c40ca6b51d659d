"""Corpus-wide line deduplication by exact match and edit distance.

Uses only DataFrame functions. Exact duplicates are first reduced to their first occurrence, so even
a line that appears in a third of all documents enters the fuzzy join only once. The join itself runs
on hashes. Only lines that share a segment with another line are fetched and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm import edit_distance
from wakeline.llm.frames import (
    ROW_KEY,
    join_row_results,
    join_lookup,
    evaluate_once,
    row_key,
    store,
    unique_column_name,
    text_or_empty,
    with_joined_results,
)
from wakeline.operators.joins import salted_join

_LINE_KEY = [*ROW_KEY, "line_no"]
_INDEX_ENTRY_COLUMNS = ["id", "place", "length", "parities"]


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 1,
    min_fuzzy_chars: int = 24,
    tile_lines: int = 500,
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and add ``n_lines`` (the original count) and ``n_removed_lines``.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by line number. A line is removed if an earlier
    input line is identical, or is within ``max_edits`` character insertions, deletions and substitutions
    and both have at least ``min_fuzzy_chars`` characters. Blank lines are always kept. Other exact duplicates
    are removed regardless of length, unless ``min_chars`` is raised to exempt shorter lines.
    An empty text has no lines. Duplicate rows count as one document and get the same result.
    ``tile_lines`` is the target number of lines per task for a hot index key and does not affect the result.
    """
    if not 0 <= max_edits <= edit_distance.MAX_EDITS or min_fuzzy_chars <= max_edits:
        raise ValueError(
            f"max_edits must be from 0 to {edit_distance.MAX_EDITS}, and less than min_fuzzy_chars"
        )

    def is_removable(line: Column) -> Column:
        return (F.length(line) >= min_chars) & (btrim(line, lit(" \t\v\f\r")) != "")

    lines = docs.select(*row_key(), _split_lines(text_or_empty()).alias("lines"))
    lines = lines.select(*ROW_KEY, posexplode("lines").alias("line_no", "line")).where(
        is_removable(col("line"))
    )
    first_occurrences = store(
        _find_first_occurrences(lines, max_edits, min_fuzzy_chars), "first-lines"
    )
    candidates = _fetch_lines(docs, _find_lines_sharing_segment(first_occurrences))
    near_duplicates = _find_near_duplicate_lines(candidates, max_edits, tile_lines)
    retained_lines = (
        first_occurrences.join(near_duplicates, _LINE_KEY, "left_anti")
        .groupBy(*ROW_KEY)
        .agg(collect_list("line_no").alias("staying"))
    )

    lines_col = unique_column_name(docs, "lines")

    def build_output_columns(result: Column) -> dict[str, Column]:
        exempt_line_numbers = array_compact(
            transform(
                lines_col, lambda line, line_no: when(~is_removable(line), line_no)
            )
        )
        line_numbers = sort_array(
            concat(exempt_line_numbers, coalesce(result["staying"], array()))
        )
        return {
            "text": array_join(_select_lines(col(lines_col), line_numbers), "\n"),
            "n_lines": size(lines_col).cast("long"),
            "n_removed_lines": (size(lines_col) - size(line_numbers)).cast("long"),
        }

    docs_with_lines = docs.withColumn(lines_col, _split_lines(text_or_empty()))
    return with_joined_results(
        docs_with_lines, store(retained_lines, "staying-lines"), build_output_columns
    ).drop(lines_col)


def _split_lines(text: Column) -> Column:
    return when(text == "", array()).otherwise(split(text, "\n"))


def _select_lines(lines: Column, line_numbers: Column) -> Column:
    return evaluate_once(
        lines,
        lambda line_array: transform(line_numbers, lambda line_no: line_array[line_no]),
    )


def _line_probe_keys(max_edits: int) -> Column:
    """Build probe keys from the ``line`` and ``length`` columns that match every line within ``max_edits``."""
    line, length = col("line"), col("length")
    widths = edit_distance.probe_widths(length, max_edits)
    return flatten(
        transform(
            widths,
            lambda width: edit_distance.probe_keys(line, length, width, max_edits),
        )
    )


def _find_first_occurrences(
    lines: DataFrame, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the first position of each distinct line, with ``probes`` if it is long enough for fuzzy matching."""
    probes = when(col("length") >= min_fuzzy_chars, _line_probe_keys(max_edits))
    hashed_lines = lines.withColumn("length", F.length("line")).select(
        xxhash64("line").alias("digest"),
        xxhash64("length", "line").alias("digest_tag"),
        struct(*_LINE_KEY, probes.alias("probes")).alias("place"),
    )
    return (
        hashed_lines.groupBy("digest", "digest_tag")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )


def _find_lines_sharing_segment(first_occurrences: DataFrame) -> DataFrame:
    """Return the positions of lines that share a probe key. A line's probe keys include its own segments."""
    probe_keys = first_occurrences.select(*_LINE_KEY, explode("probes").alias("key"))
    shared_keys = probe_keys.groupBy("key").count().where("count > 1").select("key")
    return join_lookup(probe_keys, shared_keys, ["key"], "left_semi")


def _fetch_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Fetch the ``line`` and its ``length`` at each of the given positions."""
    line_numbers_by_doc = store(
        positions.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("line_no")),
        "wanted-lines",
    )
    texts = join_row_results(
        docs.select(*row_key(), "text"), line_numbers_by_doc
    ).dropDuplicates(ROW_KEY)
    lines_by_doc = texts.withColumn(
        "line", _select_lines(_split_lines(col("text")), col("line_no"))
    )
    lines = lines_by_doc.select(*ROW_KEY, inline(arrays_zip("line_no", "line")))
    return lines.select(
        struct(*_LINE_KEY).alias("place"), "line", F.length("line").alias("length")
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the positions of ``lines`` that are within ``max_edits`` of an earlier line."""
    encoded_lines = lines.withColumn("codes", edit_distance.code_points(col("line")))
    index_columns = {
        "alphabets": edit_distance.alphabet_partition_keys(col("codes"), max_edits),
        "parities": edit_distance.pair_parities(col("codes")),
        "id": monotonically_increasing_id(),
    }
    lines = store(
        encoded_lines.withColumns(index_columns).drop("codes"), "suspect-lines"
    )

    pairs = store(_find_candidate_pairs(lines, max_edits, tile_lines), "line-pairs")
    with_earlier_line = salted_join(
        pairs,
        lines.selectExpr("id AS earlier_id", "line AS earlier"),
        ["earlier_id"],
        "inner",
    )
    with_both_lines = salted_join(
        with_earlier_line,
        lines.select("id", "place", "line"),
        ["id"],
        "inner",
        sample_of=pairs,
    )
    code_points = struct(
        *(
            edit_distance.code_points(col(name)).alias(name)
            for name in ("line", "earlier")
        )
    )
    is_near_duplicate = evaluate_once(
        code_points,
        lambda pair: edit_distance.banded_distance(pair.line, pair.earlier, max_edits)
        >= 0,
    )
    return (
        store(
            with_both_lines.select("place.*", is_near_duplicate.alias("close")),
            "verified-lines",
        )
        .where("close")
        .distinct()
    )


def _find_candidate_pairs(
    lines: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return ``id`` and ``earlier_id`` of possible near duplicates that share a segment and an alphabet partition key.

    The alphabet key reduces skew when many variants of a line share the same segment. Any remaining
    hot keys are split into tiles that are probed by separate tasks.
    """

    def explode_join_keys(segments: Column) -> DataFrame:
        exploded = lines.withColumn("segment", explode(segments)).withColumn(
            "alphabet", explode("alphabets")
        )
        return exploded.select(
            *_INDEX_ENTRY_COLUMNS, xxhash64("segment", "alphabet").alias("key")
        )

    length = col("length")
    index = explode_join_keys(
        edit_distance.index_keys(
            col("line"),
            length,
            edit_distance.segment_width(length, max_edits),
            max_edits,
        )
    )
    hot_keys = (
        index.groupBy("key")
        .agg(ceil(count("*") / tile_lines).alias("tiles"))
        .where("tiles > 1")
    )
    hot_keys = store(hot_keys, "crowded-segments")
    num_tiles = coalesce("tiles", lit(1))

    index = salted_join(index, hot_keys, ["key"], "left").select(
        "key",
        pmod(xxhash64("id"), num_tiles).alias("tile"),
        struct(*_INDEX_ENTRY_COLUMNS).alias("earlier"),
    )
    probes = salted_join(
        explode_join_keys(_line_probe_keys(max_edits)), hot_keys, ["key"], "left"
    )
    probes = probes.withColumn(
        "tile", explode(sequence(lit(0).cast("long"), num_tiles - 1))
    )
    earlier = col("earlier")
    is_candidate = edit_distance.may_be_within_distance(
        col("parities"), earlier["parities"], length - earlier["length"], max_edits
    )
    pairs = probes.join(index, ["key", "tile"]).where(
        is_candidate & (earlier["place"] < col("place"))
    )
    return pairs.selectExpr("id", "earlier.id AS earlier_id").distinct()
