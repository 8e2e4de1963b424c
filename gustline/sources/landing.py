"""Read CSV files from a landing directory, validating each file's header separately.

Spark's CSV reader binds fields by position and either skips header validation or fails the whole
job on one mismatch. Reading raw lines allows per-file validation, while large files are still
split across tasks. Each record is a single line, terminated by LF or CRLF.

The text reader takes longer to open a small file than to read it. Most incoming files are small,
so those are read whole, then validated and tagged with lineage before being split into lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.csv_text import field_value, parse_header, split_fields
from gustline.operators.joins import skew_safe_join
from gustline.operators.sizing import get_bytes_setting
from gustline.sources.folders import SharedPath, materialize
from gustline.sources.listing import escape_glob_paths

_BYTE_ORDER_MARK = "\ufeff".encode()
_BYTE_ORDER_MARK_BYTES = len(_BYTE_ORDER_MARK)
_SMALL_BYTES = 1 << 20
# Files with any other extension may be compressed, and only the text reader decompresses them.
_UNCOMPRESSED_NAME_PATTERN = r"(?i)\.(?:csv|txt)\z"


@dataclass(frozen=True)
class LandedFiles:
    """File contents: `_uri` and `_text` for the `small` files, and `lines` for all the others."""

    small: DataFrame
    lines: DataFrame


def read_lines(landing: SharedPath) -> DataFrame:
    """Read the non-blank lines, each with its file's `_uri` and its input split (`_block`)."""
    return drop_blank_lines(_read_text_lines(landing, [str(landing)])).select(
        "_uri", "_block", "line"
    )


def read_files(landing: SharedPath, names: Sequence[str]) -> LandedFiles:
    """Read the named files or directories under `landing`. Lines include blanks and `_position`."""
    paths = escape_glob_paths(landing, names)
    is_small = _is_small(landing.spark)
    binary_df = landing.spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True
    ).filter(is_small)
    content = F.col("content")
    prefix = F.col("content").substr(1, _BYTE_ORDER_MARK_BYTES)
    without_bom = F.substr(content, F.lit(_BYTE_ORDER_MARK_BYTES + 1))
    text = (
        F.when(prefix == F.lit(_BYTE_ORDER_MARK), without_bom)
        .otherwise(content)
        .cast("string")
    )
    small_files = binary_df.select(
        F.col("_metadata.file_path").alias("_uri"), text.alias("_text")
    )
    return LandedFiles(
        small_files.filter("_text != ''"),
        with_position(_read_text_lines(landing, paths, ~is_small)),
    )


def read_file_lines(landing: SharedPath, name: str) -> DataFrame:
    """Read one file under `landing` like `read_lines`, but keep blank lines."""
    return _read_text_lines(landing, escape_glob_paths(landing, [name]))


def get_input_files(lines: DataFrame) -> DataFrame:
    """Return the `_uri` of every file that `read_lines` found, keeping the list in the JVM."""
    spark = lines.sparkSession
    jvm = lines.sparkSession._jvm
    files = lines._jdf.inputFiles()
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(files)
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("_uri")


def has_text(line: Column) -> Column:
    return line.rlike(r"\S")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(has_text(F.col("line")))


def with_position(lines: DataFrame) -> DataFrame:
    """Add a `_position` column that is consecutive within each block.

    Spark splits files into blocks based on the cores available at the time. Positions are stable
    once the lines are materialized, but match across scans only if the number of blocks is fixed.
    """
    return lines.withColumn("_position", F.monotonically_increasing_id())


def extract_header_lines(lines: DataFrame, *aggs: Column) -> DataFrame:
    """Return `_header_line`, `_header_position` and `aggs` per file of `with_position` output."""
    first_line = F.min(F.struct("_block", "_position", "line"))
    return lines.groupBy("_uri").agg(
        first_line["_position"].alias("_header_position"),
        first_line["line"].alias("_header_line"),
        *aggs,
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no`. Requires complete files with stable `with_position` positions.

    Each block is numbered independently, offset by the line counts of the preceding blocks.
    """
    line_count = F.count("*")
    preceding_count = (
        F.sum(line_count).over(Window.partitionBy("_uri").orderBy("_block"))
        - line_count
    )
    offsets = lines.groupBy("_uri", "_block").agg(
        (preceding_count - F.min("_position")).alias("_offset")
    )
    joined = skew_safe_join(lines, materialize(offsets), ["_uri", "_block"])
    return joined.withColumn("line_no", F.col("_position") + F.col("_offset") + 1).drop(
        "_offset"
    )


def scan_folder(landing: SharedPath, *aggs: Column) -> tuple[DataFrame, DataFrame]:
    """Return `read_lines` output with positions, and `extract_header_lines` with `_source_file`.

    A CR is part of a line terminator only when followed by an LF. For the rare files whose last
    byte is a CR, the CR is restored, which requires materializing their lines.
    """
    has_cr = (F.col("_return") & has_text(F.col("line"))).alias("has_return")
    last_has_cr = F.max(F.struct("_block", "_position", has_cr))["has_return"].alias(
        "_last_return"
    )
    all_lines = with_position(_read_text_lines(landing, [str(landing)]))
    files = materialize(
        _aggregate_file_totals(all_lines, landing, last_has_cr, *aggs).dropna(
            subset="_header_line"
        )
    )
    ends_with_cr = F.col("_last_return") & F.col("_open_end").isNotNull()
    lines = with_position(read_lines(landing))
    cr_files = files.filter(ends_with_cr).select("_uri")
    intact_files = files.filter(~ends_with_cr).drop("_last_return", "_open_end")
    if cr_files.isEmpty():
        return lines, intact_files

    cr_file_lines = materialize(skew_safe_join(lines, cr_files, ["_uri"], "left_semi"))
    sort_key = F.struct("_block", "_position")
    last_positions = cr_file_lines.groupBy("_uri").agg(F.max(sort_key).alias("_end"))
    line = F.concat("line", F.when(sort_key == F.col("_end"), "\r").otherwise(""))
    restored_lines = (
        skew_safe_join(cr_file_lines, last_positions, ["_uri"])
        .withColumn("line", line)
        .drop("_end")
    )
    restored_files = materialize(
        _with_source_file(extract_header_lines(restored_lines, *aggs), landing)
    )
    return skew_safe_join(lines, cr_files, ["_uri"], "left_anti").unionByName(
        restored_lines
    ), intact_files.unionByName(restored_files)


def collect_file_stats(files: LandedFiles, landing: SharedPath) -> DataFrame:
    """Return the header line, `_source_file` and `records` count of each file from `read_files`.

    `_open_end` is the position of the last line if it has no terminator. `_offsets` maps each
    `_block` to the offset that converts a position in that block to a line number.
    """
    return _with_source_file(
        _collect_large_file_stats(files.lines).unionByName(
            _collect_small_file_stats(files.small)
        ),
        landing,
    )


def _collect_small_file_stats(small_files: DataFrame) -> DataFrame:
    """Compute stats for small files, treating each as block 0 with 0-based positions."""
    text = F.col("_text")
    non_blank_count = F.col("filled")
    header_position = F.col("first")
    with_counts = small_files.select(
        "*",
        F.regexp_count(text, F.lit(r"\S[^\n]*+")).cast("long").alias("filled"),
        _count_newlines(F.regexp_extract(text, r"\A\s*+", 0)).alias("first"),
    )
    text_through_header = F.call_function(
        "substring_index", text, F.lit("\n"), (header_position + 1).cast("int")
    )
    header = _strip_trailing_cr(F.substring_index(text_through_header, "\n", -1))
    return with_counts.select(
        "_uri",
        F.when(non_blank_count > 0, header_position).alias("_header_position"),
        F.when(non_blank_count > 0, header).alias("_header_line"),
        F.when(~text.endswith("\n"), _count_newlines(text)).alias("_open_end"),
        F.greatest(non_blank_count - 1, F.lit(0)).alias("records"),
        F.create_map(F.lit(0), F.lit(1)).cast("map<long,long>").alias("_offsets"),
    )


def _collect_large_file_stats(lines: DataFrame) -> DataFrame:
    position = F.col("_position")
    cumulative_lines = F.sum(F.count("*")).over(
        Window.partitionBy("_uri").orderBy("_block")
    )
    block_stats = (
        lines.withColumn("_filled_at", F.when(has_text(F.col("line")), position))
        .groupBy("_uri", "_block")
        .agg(
            F.min("_filled_at").alias("first"),
            F.min_by("line", "_filled_at").alias("line"),
            F.count("_filled_at").alias("filled"),
            F.max(position).alias("last"),
            F.sum(_line_bytes()).alias("bytes"),
            _file_size().alias("_file_size"),
            (cumulative_lines - F.max(position)).alias("offset"),
        )
    )
    non_blank_block = F.when(F.col("first").isNotNull(), F.col("_block"))
    is_unterminated = _lacks_line_end(F.sum("bytes"), F.max("_file_size"))
    return block_stats.groupBy("_uri").agg(
        F.min_by("first", non_blank_block).alias("_header_position"),
        F.min_by("line", non_blank_block).alias("_header_line"),
        F.when(is_unterminated, F.max_by("last", "_block")).alias("_open_end"),
        F.greatest(F.sum("filled") - 1, F.lit(0)).alias("records"),
        F.map_from_entries(F.collect_list(F.struct("_block", "offset"))).alias(
            "_offsets"
        ),
    )


def compute_line_number() -> Column:
    """Return the 1-based line number. Requires the `_offsets` column from `join_file_stats`."""
    return F.col("_position") + F.col("_offsets")[F.col("_block")]


def join_file_stats(
    files: LandedFiles, file_stats: DataFrame, *keep_cols: str
) -> DataFrame:
    """Join the lines of `files` to `keep_cols` of `file_stats`, which must fit in a broadcast.

    A CR is part of a line terminator only when followed by an LF, so a file's final CR is restored.
    """
    broadcast_stats = F.broadcast(
        file_stats.select("_uri", "_header_position", "_open_end", *keep_cols)
    )
    large_file_lines = skew_safe_join(
        files.lines.drop("_file_size"), broadcast_stats, ["_uri"]
    )
    small_file_lines = _explode_lines(
        skew_safe_join(files.small, broadcast_stats, ["_uri"])
    )
    has_cr_at_eof = F.col("_return") & (F.col("_position") == F.col("_open_end"))
    line = F.when(has_cr_at_eof, F.concat("line", F.lit("\r"))).otherwise(F.col("line"))
    return large_file_lines.unionByName(small_file_lines).withColumn("line", line)


def split_records(lines: DataFrame, names: Sequence[str], *keep_cols: str) -> DataFrame:
    """Split each line into untrimmed string columns, passing `keep_cols` through.

    Missing and empty fields become null, and extra fields are ignored.
    """
    fields = [
        field_value(F.col("_fields"), i).alias(name) for i, name in enumerate(names)
    ]
    return lines.withColumn("_fields", split_fields(F.col("line"))).select(
        *fields, *keep_cols
    )


def read_records(landing: SharedPath, names: Sequence[str]) -> DataFrame:
    """Read the records of all files whose header matches `names`, without tracking progress.

    Positions are not stable between the validation scan and the read scan. The read scan therefore
    drops every line that equals the header, and the validation scan's count of those lines is used
    to restore the ones that were data records.
    """
    line = F.col("line")
    expected_header = ",".join(names)
    is_header_candidate = F.replace(line, F.lit('"')) == expected_header
    is_header = is_header_candidate & (parse_header(line) == F.lit(list(names)))
    header_count = F.count_if(is_header).cast("int").alias("_headers")
    lines, files = scan_folder(landing, header_count)
    valid_files = with_header_check(files, names).filter("status = 'ok'")
    header_counts = valid_files.select("_uri", "_source_file", "_headers")
    repeated_headers = F.explode(
        F.array_repeat(F.lit(expected_header), F.col("_headers") - 1)
    ).alias("line")
    data_lines = skew_safe_join(
        lines.filter(~is_header), header_counts, ["_uri"]
    ).select("line", "_source_file")
    records = data_lines.union(header_counts.select(repeated_headers, "_source_file"))
    return split_records(records, names, "_source_file")


def relative_path(uri: Column, landing: SharedPath) -> Column:
    """Convert a file URI reported by Spark to a path relative to the landing directory."""
    depth = len([part for part in landing.uri().split("/") if part])
    encoded_path = F.regexp_replace(uri, rf"\A(?:[^/]+/+){{{depth}}}", "")
    # A plus sign in a URI is literal, so escape it to stop url_decode turning it into a space.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def build_header_check(header: Column, expected_columns: Sequence[str]) -> list[Column]:
    """Compare a header by column name, returning `status`, `missing_columns`, `extra_columns`."""
    expected = F.lit(list(expected_columns)).cast("array<string>")
    status = (
        F.when(header.isNull(), "empty")
        .when(header == expected, "ok")
        .when(F.sort_array(header) == F.sort_array(expected), "reordered")
        .otherwise("changed")
    )

    def format_difference(names: Column, other_names: Column) -> Column:
        return F.concat_ws(
            ",", F.filter(names, lambda name: ~F.array_contains(other_names, name))
        )

    return [
        status.alias("status"),
        format_difference(expected, header).alias("missing_columns"),
        format_difference(header, expected).alias("extra_columns"),
    ]


def with_header_check(files: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Replace `_header_line` with the parsed `header` and the `build_header_check` columns."""
    with_header = files.withColumn("header", parse_header(F.col("_header_line"))).drop(
        "_header_line"
    )
    return with_header.select(
        "*", *build_header_check(F.col("header"), expected_columns)
    )


def _aggregate_file_totals(
    lines: DataFrame, landing: SharedPath, *aggs: Column
) -> DataFrame:
    """Compute each file's header and `_open_end`, as in `collect_file_stats`, plus any `aggs`."""
    first_line = F.min(
        F.when(F.col("_filled"), F.struct("_block", "_position", "line"))
    )
    last_position = F.max(F.struct("_block", "_position"))["_position"]
    files = (
        lines.withColumn("_filled", has_text(F.col("line")))
        .groupBy("_uri")
        .agg(
            first_line["_position"].alias("_header_position"),
            first_line["line"].alias("_header_line"),
            F.when(
                _lacks_line_end(F.sum(_line_bytes()), _file_size()), last_position
            ).alias("_open_end"),
            *aggs,
        )
    )
    return _with_source_file(files, landing)


def _line_bytes() -> Column:
    return F.octet_length("line") + F.col("_return").cast("int") + 1


def _file_size() -> Column:
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines by file.
    return F.collect_set("_file_size")[0]


def _lacks_line_end(line_bytes: Column, file_size: Column) -> Column:
    # `line_bytes` counts an LF for every line, so it is one too high if the last line has none.
    return (line_bytes - file_size).isin(1, 1 - _BYTE_ORDER_MARK_BYTES)


def _with_source_file(files: DataFrame, landing: SharedPath) -> DataFrame:
    return files.withColumn("_source_file", relative_path(F.col("_uri"), landing))


def _is_small(spark: SparkSession) -> Column:
    """Return a predicate for uncompressed files too small to be worth splitting across tasks."""
    max_bytes = min(
        _SMALL_BYTES, get_bytes_setting(spark, "spark.sql.files.maxPartitionBytes")
    )
    return (F.col("_metadata.file_size") <= max_bytes) & F.col(
        "_metadata.file_name"
    ).rlike(_UNCOMPRESSED_NAME_PATTERN)


def _count_newlines(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))).cast(
        "long"
    )


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _explode_lines(small_files: DataFrame) -> DataFrame:
    """Explode each file's `_text` into one row per line, matching the text reader's output."""
    text, value = F.col("_text"), F.col("_value")
    # Splitting would replace invalid UTF-8 bytes. Round-tripping through Latin-1 preserves them.
    bytewise_split = F.transform(
        F.split(F.decode(text.cast("binary"), "ISO-8859-1"), "\n"),
        lambda line: F.encode(line, "ISO-8859-1").cast("string"),
    )
    line_array = F.when(F.is_valid_utf8(text), F.split(text, "\n")).otherwise(
        bytewise_split
    )
    split_df = small_files.select("*", line_array.alias("_pieces"))
    line_count = F.size("_pieces") - text.endswith("\n").cast("int")
    other_cols = [name for name in small_files.columns if name != "_text"]
    lines = F.posexplode(F.slice("_pieces", 1, line_count)).alias("_position", "_value")
    return split_df.select(*other_cols, lines).select(
        *other_cols,
        F.lit(0).cast("long").alias("_block"),
        F.col("_position").cast("long"),
        value.endswith("\r").alias("_return"),
        _strip_trailing_cr(value).alias("line"),
    )


def _read_text_lines(
    landing: SharedPath, paths: list[str], file_filter: Column | None = None
) -> DataFrame:
    # The text reader strips the byte order mark automatically.
    text = landing.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    value = F.col("value")
    return (text if file_filter is None else text.filter(file_filter)).select(
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_file_size"),
        value.endswith("\r").alias("_return"),
        _strip_trailing_cr(value).alias("line"),
    )
