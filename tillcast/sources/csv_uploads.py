"""Read uploaded CSV files, resolving columns by header name.

Spark's CSV source applies one schema to all files by position and cannot report which file is
malformed. Uploads each have their own column order and are accepted or rejected individually, so
they are loaded as one row per file, with the content in ``csv_text``, and parsed with regexes.
Each file contains one split for one shop, with one line per day, and is read by a single task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.shaping import (
    join_with_commas,
    with_pushdown_barrier,
    first_matching_key,
    alias_columns,
)
from tillcast.schemas import DATA_COLUMNS, TIMESTAMP_NTZ
from tillcast.sources.filing import (
    Locations,
    Source,
    build_label_columns,
    list_input_files,
    sources,
)

# Headers required in every upload, in the same order as the DATA_COLUMNS they map to.
REQUIRED_HEADERS = (
    "date",
    "promo",
    "planned_ad_spend_pln",
    "orders",
    "visits",
    "revenue_pln",
)

_BYTE_ORDER_MARK = "\ufeff"
# Quoting can only begin at the start of a field; a lone carriage return is treated as literal text.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'
_WELL_FORMED_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'
)
_NEXT_RECORD_PATTERN = rf"\G(?:\A{_BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_WELL_FORMED_RECORD_PATTERN = (
    rf"\A{_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN})*+\z"
)
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'


def read_upload_folder(spark: SparkSession, locations: Locations) -> DataFrame:
    """Recursively read the CSV files at ``locations`` into an uploads table, one row per file.

    Shop and split are null unless given by the caller or inferred from the path. ``file_id`` is a
    hash of ``file_path``, and ``received_at`` is the modification time, or null for an empty file.
    """
    input_sources = sources(locations)
    return reduce(
        DataFrame.union,
        [
            _read_source(spark, source, len(input_sources) == 1)
            for source in input_sources
        ],
    )


def check_structure(uploads_df: DataFrame) -> DataFrame:
    """Validate the CSV structure of each upload without checking field values.

    ``status`` is the first of ``absent``, ``unreadable``, ``empty`` and ``missing_columns`` that
    applies, or ``ok``. The columns that identify the file are preserved.
    """
    is_readable = F.col("readable")
    data_row_count = F.size("records").cast("long") - 1
    status = first_matching_key(
        {
            "absent": F.col("records").isNull(),
            "unreadable": ~is_readable,
            "empty": data_row_count == 0,
            "missing_columns": F.size("absent_headers") > 0,
        },
        otherwise="ok",
    )
    extra_headers = F.filter("header", lambda name: ~name.isin(*REQUIRED_HEADERS))
    validation_cols = with_pushdown_barrier(
        status=status,
        data_rows=F.when(is_readable, data_row_count),
        missing_columns=F.when(is_readable, join_with_commas(F.col("absent_headers"))),
        extra_columns=F.when(is_readable, F.size(extra_headers)),
    )
    return _tokenize_uploads(uploads_df).select(
        *uploads_df.drop("csv_text").columns, validation_cols
    )


def read_records(
    uploads_df: DataFrame, passthrough_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse each data record into six string columns, for readable files with all required headers.

    Fields are unquoted and otherwise unchanged. Empty fields and missing trailing fields are null.
    """
    is_valid_file = F.col("readable") & (F.size("absent_headers") == 0)
    data_records = F.when(is_valid_file, F.slice("records", 2, F.size("records") - 1))
    header_positions = [
        F.array_position("header", name).cast("int") - 1 for name in REQUIRED_HEADERS
    ]
    field_cols = [
        F.get("record", F.col("positions")[index]).alias(name)
        for index, name in enumerate(DATA_COLUMNS)
    ]
    return (
        _tokenize_uploads(uploads_df)
        .withColumn("positions", F.array(*header_positions))
        .select(*passthrough_cols, "positions", F.explode(data_records).alias("record"))
        .select(*passthrough_cols, *field_cols)
        .withColumns(
            {name: _null_if_empty(_unquote_field(F.col(name))) for name in DATA_COLUMNS}
        )
    )


def _read_source(
    spark: SparkSession, source: Source, is_only_source: bool
) -> DataFrame:
    raw_df = source.reader(spark).text(source.path, wholetext=True)
    modified_at = F.to_utc_timestamp(
        "_metadata.file_modification_time", F.current_timezone()
    )
    contents_df = raw_df.select(
        "_metadata.file_path",
        modified_at.cast(TIMESTAMP_NTZ).alias("received_at"),
        F.col("value").alias("csv_text"),
    )
    files_df = list_input_files(raw_df)
    return files_df.join(contents_df.hint("merge"), "file_path", "left").select(
        F.xxhash64("file_path").alias("file_id"),
        *alias_columns(build_label_columns(source, files_df, is_only_source)),
        "received_at",
        "file_path",
        F.coalesce("csv_text", F.lit("")).alias("csv_text"),
    )


def _tokenize_uploads(uploads_df: DataFrame) -> DataFrame:
    """Add ``records`` (fields still quoted), ``header``, ``absent_headers`` and ``readable``."""
    lines = F.regexp_extract_all("csv_text", F.lit(_NEXT_RECORD_PATTERN), 1)
    # An unclosed quote consumes the rest of the file, so only the last record can have one.
    quotes_closed = F.try_element_at("lines", F.lit(-1)).rlike(
        _WELL_FORMED_RECORD_PATTERN
    )
    no_extra_fields = F.forall(
        "records", lambda record: F.size(record) <= F.size("header")
    )
    return (
        uploads_df.withColumn("lines", lines)
        .withColumn("records", F.transform("lines", _split_fields))
        .withColumn("header", F.transform(F.get("records", 0), _unquote_field))
        .withColumn(
            "absent_headers", F.array_except(F.lit(list(REQUIRED_HEADERS)), "header")
        )
        .withColumn(
            "readable", F.coalesce(quotes_closed & no_extra_fields, F.lit(False))
        )
    )


def _split_fields(line: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote_field(cell: Column) -> Column:
    inner_text = cell.substr(F.lit(2), F.length(cell) - 2)
    unescaped = F.concat(
        F.replace(
            F.regexp_extract(cell, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        ),
        F.regexp_extract(cell, _QUOTED_FIELD_PATTERN, 2),
    )
    unquoted = F.when(inner_text.contains('"'), unescaped).otherwise(inner_text)
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
