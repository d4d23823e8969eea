"""Landing delivered CSV files into the raw layer, once per distinct content.

A delivery is one row holding a whole file (``file_name``, ``modified_at``, ``body``), as
the landing table keeps it or as Spark's ``binaryFile`` source reads a folder.  Bodies are
split into lines and parsed with built-in string functions, so parsing runs on executors
and a file's records spread over the cluster after the split.

Rules:

* Files are taken in order of ``modified_at``, then ``file_name``.
* The first line is a header and is ignored, whatever its spelling.
* Each further line is a record of 16 comma-separated fields; ``"`` quotes a field and
  ``""`` inside quotes is a quote.  An unquoted empty field is NULL, a quoted one ``''``.
  Lines end in LF, with an optional CR before it; a final empty line is not a record.
* Quotes may also enclose only part of a field (``"AB"C`` is ``ABC``).  A quote that is never
  closed makes the line unreadable, which is reported as a field count of 0.
* A file with any record of another field count lands nothing and is reported.
* A file whose MD5 equals that of a landed file (earlier, or in the ledger) is skipped,
  whatever its name; a changed body under an old name lands again.
* Landed records get consecutive raw ids after the current maximum, in file order, then
  line order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.schemas import RAW_FIELDS

# One CSV field after its leading comma: any sequence of quoted runs and unquoted runs without
# commas.  Lines get a comma in front, so every match consumes at least one character and
# empty fields, leading or trailing, are never skipped.  The possessive quantifiers keep the
# matcher from recursing, so a field may have any length.
CSV_FIELD = r',((?:"[^"]*+"|[^,"]++)*+)'
# Stand for opening and closing quotes while a field is unquoted; Unicode keeps both out of texts.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"
FIELD_COUNT = len(RAW_FIELDS)
DELIVERY = ["file_name", "modified_at"]
# Deliveries are applied in order of modification time, then name.
DELIVERY_ORDER = ["modified_at", "file_name"]


def split_lines(drops: DataFrame) -> DataFrame:
    """One row per line of every delivery: ``line_no`` counts from 1 (the header).

    A CR before the LF is dropped, and so is the empty piece after a final LF.  Deliveries are
    dealt over the tasks first, since a table may keep them all in one block.
    """
    tasks = int(drops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = F.split(F.col("body"), "\n")
    # What concerns the whole body is computed before the split into rows, once for each file and not for each line.
    bodies = drops.repartition(tasks, *DELIVERY).select(
        *DELIVERY, F.md5(F.col("body")).alias("file_hash"), lines.alias("_lines"), F.size(lines).alias("_n")
    )
    pieces = bodies.select(*DELIVERY, "file_hash", "_n", F.posexplode("_lines").alias("_pos", "_line"))
    return pieces.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("_line") == ""))).select(
        *DELIVERY,
        "file_hash",
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace(F.col("_line"), "\r\\z", "").alias("line"),
    )


def csv_tokens(line) -> "F.Column":
    """The raw field tokens of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def unquote(token) -> "F.Column":
    """A field's value: without its quotes and with ``""`` inside quotes as ``"``; an
    unquoted empty field is NULL."""
    marked = F.regexp_replace(token, '"([^"]*+)"', f"{_OPEN}$1{_CLOSE}")
    value = F.translate(F.replace(marked, F.lit(_CLOSE + _OPEN), F.lit('"')), _OPEN + _CLOSE, "")
    return F.when(F.contains(token, F.lit('"')), value).otherwise(F.nullif(token, F.lit("")))


def parsed_lines(drops: DataFrame) -> DataFrame:
    """Every line of every delivery with its field tokens and field count."""
    return with_tokens(split_lines(drops))


def with_tokens(lines: DataFrame) -> DataFrame:
    """Records (``line``) with their field tokens and field count (0 if a quote is never closed)."""
    lines = lines.withColumn("_tokens", csv_tokens(F.col("line")))
    # Each token follows a comma; what the tokens leave out begins with an unclosed quote.
    covered = F.length(F.array_join("_tokens", ",")) == F.length("line")
    return lines.withColumn("field_count", F.when(covered, F.size("_tokens")).otherwise(0).cast("int"))


def rejected_lines(drops: DataFrame) -> DataFrame:
    """Data lines (not the header) whose field count is not 16, for every delivery."""
    return (
        parsed_lines(drops)
        .where((F.col("line_no") > 1) & (F.col("field_count") != FIELD_COUNT))
        .select(*DELIVERY, "line_no", "field_count")
    )


def file_outcomes(drops: DataFrame, ledger_hashes: DataFrame | None, raw_mark: int) -> DataFrame:
    """One row per delivery: hash, record count, outcome and raw id range.

    ``outcome`` is ``landed``, ``skipped`` (content already landed) or ``rejected``
    (a record with another field count).  ``first_raw_id`` is the id before the file's
    first record and ``raw_mark`` the highest raw id after the file.

    The per-file counts are one aggregation over the lines; the ordering windows then run
    over the delivery list, one row per file.
    """
    lines = parsed_lines(drops)
    per_file = lines.groupBy(*DELIVERY, "file_hash").agg(
        F.count_if(F.col("line_no") > 1).alias("records"),
        F.count_if((F.col("line_no") > 1) & (F.col("field_count") != FIELD_COUNT)).alias("bad_lines"),
    )
    # a delivery with an empty body has no lines at all
    files = drops.select(*DELIVERY, F.md5(F.col("body")).alias("file_hash")).join(
        per_file, on=[*DELIVERY, "file_hash"], how="left"
    )
    return decide_outcomes(files.fillna(0, subset=["records", "bad_lines"]), ledger_hashes, raw_mark)


def decide_outcomes(files: DataFrame, ledger_hashes: DataFrame | None, raw_mark: int) -> DataFrame:
    """The outcome and raw id range of each delivery, from its ``file_hash``, ``records`` and ``bad_lines``."""
    if ledger_hashes is not None:
        known = ledger_hashes.select(F.col("file_hash").alias("_known")).distinct()
        files = files.join(known, files.file_hash == known._known, "left").withColumn(
            "_in_ledger", F.col("_known").isNotNull()
        ).drop("_known")
    else:
        files = files.withColumn("_in_ledger", F.lit(False))
    ok = (F.col("bad_lines") == 0).cast("int")
    earlier_same_hash = (
        Window.partitionBy("file_hash").orderBy(*DELIVERY_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    )
    files = files.withColumn("_earlier_ok", F.coalesce(F.sum(ok).over(earlier_same_hash), F.lit(0)))
    outcome = (
        F.when(F.col("bad_lines") > 0, "rejected")
        .when(F.col("_in_ledger") | (F.col("_earlier_ok") > 0), "skipped")
        .otherwise("landed")
    )
    files = files.withColumn("outcome", outcome)
    landed_rows = F.when(F.col("outcome") == "landed", F.col("records")).otherwise(F.lit(0))
    # the delivery list is one row per file, so this ordering window is small
    in_order = Window.orderBy(*DELIVERY_ORDER)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("rows_inserted", landed_rows.cast("bigint")).withColumn(
        "first_raw_id",
        (F.lit(raw_mark) + F.coalesce(F.sum(landed_rows).over(before), F.lit(0))).cast("bigint"),
    )
    files = files.withColumn("raw_mark", F.col("first_raw_id") + F.col("rows_inserted"))
    return files.select(
        *DELIVERY, "file_hash", "records", "bad_lines", "outcome", "rows_inserted", "first_raw_id", "raw_mark"
    )


def field_columns() -> list:
    """The 16 typed-as-text fields of a parsed line, from its ``_tokens``."""
    return [unquote(F.element_at(F.col("_tokens"), i + 1)).alias(name) for i, name in enumerate(RAW_FIELDS)]


def landed_records(drops: DataFrame, outcomes: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The raw rows of the landed files, numbered after each file's ``first_raw_id``."""
    landed = outcomes.where(F.col("outcome") == "landed").select(*DELIVERY, "first_raw_id")
    lines = parsed_lines(drops).where(F.col("line_no") > 1)
    joined = lines.join(landed, on=DELIVERY, how="inner")
    return joined.select(
        (F.col("first_raw_id") + F.col("line_no") - 1).alias("raw_id"),
        *field_columns(),
        F.lit(loaded_at).cast("timestamp_ntz").alias("raw_loaded_at"),
        F.col("file_name").alias("source_file"),
    )


def ledger_rows(outcomes: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """File ledger entries for the landed files: hash, name, record count, load time, and
    the delivery's time and the raw mark after it, which tell the later layers where each
    file's records end."""
    return outcomes.where(F.col("outcome") == "landed").select(
        "file_hash",
        "file_name",
        F.col("records").cast("bigint").alias("row_count"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
        "modified_at",
        "raw_mark",
    )
