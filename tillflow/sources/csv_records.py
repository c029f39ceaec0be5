"""Reading landed CSV files held as one row per file (name, landing time and
full text) into records and typed staging rows.

The dialect: one optional leading byte-order mark (U+FEFF) is dropped;
records end with LF or CRLF; the first record is a header and is skipped
whatever its names; fields are comma-separated; a field that starts with a
double quote runs to the closing quote and may hold commas, line breaks and
doubled quotes (one quote each); an unclosed quote runs to the end of the
file. Fields bind by position: missing ones are null, extra ones ignored.

Splitting is done by regular expressions inside the JVM
(``regexp_extract_all``), one pass over each file to cut records and one per
record to cut fields, so parsing runs in Spark tasks next to the data with no
Python worker. Every file is parsed by the task that holds its row, and
files are independent, so parallelism grows with the number of files.

The patterns use possessive repetition only, which Java's regular-expression
engine runs iteratively, so no field or record is too long or too odd to
split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.numbers import text_to_decimal, text_to_int
from tillflow.functions.text import flatten_newlines

BYTE_ORDER_MARK = "﻿"

# A field as seen while cutting records: quoted (optionally closed, then any
# characters up to the next comma or line end) or unquoted (no comma, no line
# end; a carriage return not followed by a line feed is an ordinary character).
# Repetitions are possessive: nothing after them ever needs them to give back
# characters, and Java runs possessive loops without recursing per
# iteration, so a field of thousands of doubled quotes cannot exhaust a
# task's stack. Each run takes its ordinary characters first and enters a group
# only for the rare rest, which is the faster way to the same match.
_PLAIN_RUN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
QUOTED_RUN = r'"[^"]*+(?:""[^"]*+)*+'
RECORD_FIELD = rf"(?:{QUOTED_RUN}(?:\"{_PLAIN_RUN})?|{_PLAIN_RUN})"
# A record: fields separated by commas, ended by LF, CRLF or the end of the text.
RECORD_PATTERN = rf"({RECORD_FIELD}(?:,{RECORD_FIELD})*+)(?:\r?\n|\z)"
# A field inside one record's text, with the comma before it: quoted fields
# may hold line breaks. Records are matched with a comma put in front, so
# every match is non-empty and none is skipped after an empty first field.
FIELD_PATTERN = rf',({QUOTED_RUN}(?:"[^,]*+)?|[^,]*+)'
# A quoted field without its closing quote.
UNCLOSED_PATTERN = rf"^{QUOTED_RUN}$"
# Parts of a quoted field: the content between the quotes and what follows.
_QUOTED_PARTS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'

# Text that stands for null in landed files.
NULL_MARKERS = ["\\N", "NULL"]


def strip_byte_order_mark(body: Column) -> Column:
    return F.regexp_replace(body, "^" + BYTE_ORDER_MARK, "")


def split_records(drops: DataFrame) -> DataFrame:
    """One row per record of every file, header included.

    Columns: those of ``drops`` but the text (file_id, file_name,
    landed_at), record_no (0 for the header, then 1, 2, ...) and record (its raw text, quotes kept, line end removed).
    An empty file gives no rows."""
    # regexp_extract_all also reports the empty match at the end of the text;
    # it is not a record and is dropped.
    matches = F.regexp_extract_all(strip_byte_order_mark(F.col("body")), F.lit(RECORD_PATTERN), 1)
    records = F.slice(matches, 1, F.greatest(F.size(matches) - 1, F.lit(0)))
    carried = [c for c in drops.columns if c != "body"]
    return drops.select(
        *carried,
        F.posexplode(records).alias("record_no", "record"),
    ).withColumn("record_no", F.col("record_no").cast("int"))


def unquote(field: Column) -> Column:
    """The value of one raw field: enclosing quotes removed, doubled quotes undoubled."""
    inner = F.regexp_extract(field, _QUOTED_PARTS, 1)
    trail = F.regexp_extract(field, _QUOTED_PARTS, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), trail)).otherwise(field)


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``raw_fields`` (fields as written) and ``fields`` (their values)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD_PATTERN), 1)
    return records.withColumn("raw_fields", raw).withColumn("fields", F.transform("raw_fields", unquote))


def data_records(drops: DataFrame) -> DataFrame:
    """Records after the header with their fields."""
    return with_fields(split_records(drops).filter(F.col("record_no") >= 1))


def text_fields() -> list[Column]:
    """The ten staging columns as raw text, bound by position."""
    return [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(S.STAGING_COLUMNS)]


def read_csv_records(drops: DataFrame) -> DataFrame:
    """Per record: file_name, record_no and the ten fields as unconverted text."""
    return data_records(drops).select("file_name", "record_no", *text_fields())


def null_markers_to_null(col: Column) -> Column:
    """Text with the null markers (``\\N``, ``NULL``) read as null."""
    return F.when(col.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(col)


def type_fields(fields: DataFrame) -> DataFrame:
    """Convert the ten text columns of ``fields`` to the staging types.

    Text keeps its exact characters except that ``\\N`` and ``NULL`` mean null
    (empty text stays empty). Numbers ignore surrounding spaces; empty, null
    markers or malformed text give null; quantity rounds half up to an
    integer and money rounds half up to cents; values too large for their
    type give null."""
    typed = {
        S.CUSTOMER: null_markers_to_null(F.col(S.CUSTOMER)),
        S.PRODUCT: null_markers_to_null(F.col(S.PRODUCT)),
        S.QUANTITY: text_to_int(F.col(S.QUANTITY)),
        S.PRICE: text_to_decimal(F.col(S.PRICE), 10, 2),
        S.TIME: null_markers_to_null(F.col(S.TIME)),
        S.PAYMENT: null_markers_to_null(F.col(S.PAYMENT)),
        S.STORE: null_markers_to_null(F.col(S.STORE)),
        S.CATEGORY: null_markers_to_null(F.col(S.CATEGORY)),
        S.DISCOUNT: text_to_decimal(F.col(S.DISCOUNT), 5, 2),
        S.TOTAL: text_to_decimal(F.col(S.TOTAL), 10, 2),
    }
    others = [c for c in fields.columns if c not in typed]
    return fields.select(*others, *[typed[c].alias(c) for c in S.STAGING_COLUMNS])


def staging_rows(drops: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows of every record of every file, line feeds in store
    locations made spaces; ``keep`` names file or record columns to carry
    along (file_id, file_name, landed_at, record_no)."""
    return staging_of_records(data_records(drops), keep)


def staging_of_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows of records with their ``fields``."""
    typed = type_fields(records.select(*keep, *text_fields()))
    return typed.withColumn(S.STORE, flatten_newlines(F.col(S.STORE))).select(*keep, *S.STAGING_COLUMNS)


def malformed_problem(raw_fields: Column) -> Column:
    """``unclosed_quote`` when the record's last field is an unclosed quoted
    field, else ``too_few_fields`` or ``too_many_fields`` when it does not
    have ten fields, else null."""
    count = F.size(raw_fields)
    return (
        F.when(F.element_at(raw_fields, -1).rlike(UNCLOSED_PATTERN), F.lit("unclosed_quote"))
        .when(count < 10, F.lit("too_few_fields"))
        .when(count > 10, F.lit("too_many_fields"))
    )


def malformed_records(drops: DataFrame) -> DataFrame:
    """Records that end inside an unclosed quote or do not have ten fields.

    Columns: file_name, record_no, field_count, problem (``unclosed_quote``,
    ``too_few_fields`` or ``too_many_fields``)."""
    records = data_records(drops).withColumn("problem", malformed_problem(F.col("raw_fields")))
    return records.filter(F.col("problem").isNotNull()).select(
        "file_name", "record_no", F.size("raw_fields").cast("int").alias("field_count"), "problem"
    )


def read_landed_files(spark, folder: str) -> DataFrame:
    """Files under ``folder`` (any depth) as landed-file rows: file_id (a
    stable hash of the path), file_name (path below the folder), landed_at
    (modification time) and body (full text), ready for the functions above.

    Each file is read whole by one task; parallelism comes from the number of
    files. :func:`tillflow.sources.csv_lines.read_records` splits large ones."""
    path = F.col("_metadata.file_path")
    files = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        F.xxhash64(path).alias("file_id"),
        name_below(path, folder).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def name_below(path: Column, folder: str) -> Column:
    """The part of a file's path below ``folder``."""
    return F.regexp_replace(path, r"^.*?" + _quote(folder.rstrip("/") + "/"), "")


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in "/_" else c for c in text)
