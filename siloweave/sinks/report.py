"""Export report results as named CSV sheets in a timestamped directory."""

import re
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from siloweave.functions.text import quoted
from siloweave.storage import join_path, glob, create_file

# Name formats for report directories and unnamed sheets.
FOLDER_FORMAT = "output_%y%m%d_%H%M%S"
SHEET_FORMAT = "sheet{}"

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable, and spreadsheets are limited to about this many rows.
_MAX_ROWS_PER_FILE = 1_000_000
# A null in a single-column sheet would be a blank line, which is skipped. An empty placeholder
# column preserves the row.
_PLACEHOLDER_COL = "_blank"
# Leading characters that can make a spreadsheet interpret a string as a formula.
_FORMULA_PREFIX_CHARS = r"=+\-@\t\r"


def export_report(
    results: Sequence[DataFrame],
    output_dir: str,
    sheet_names: Sequence[str] | None = None,
    now: datetime | None = None,
    guard_formulas: bool = False,
    reversible: bool = True,
) -> dict[str, str]:
    """Write each result as a CSV sheet and return a mapping of sheet names to paths.

    Strings are written verbatim by default. CSV has no cell types, so ``guard_formulas`` prefixes
    formula-like strings with an apostrophe to prevent formula injection in spreadsheets. With
    ``reversible``, it also doubles a leading apostrophe so ``read_sheet`` can undo the escaping.
    """
    names = list(sheet_names or map(SHEET_FORMAT.format, range(len(results))))
    if not results or len(names) != len(results) or len(set(names)) != len(names):
        raise ValueError(
            "A report needs at least one result, and a different name for each."
        )
    if not all(re.fullmatch(r"[^\W_][\w .-]*", name) for name in names):
        raise ValueError(
            "A sheet name starts with a letter or digit and holds no path characters."
        )

    spark = results[0].sparkSession
    report_dir = join_path(output_dir, (now or datetime.now()).strftime(FOLDER_FORMAT))
    if glob(spark, report_dir):
        raise FileExistsError(f"The report {report_dir} exists already.")
    sheet_paths = {name: join_path(report_dir, name) for name in names}
    for df, path in zip(results, sheet_paths.values()):
        if guard_formulas:
            prefix_chars = _FORMULA_PREFIX_CHARS + ("'" if reversible else "")
            df = _replace_in_string_columns(df, rf"\A(?=[{prefix_chars}])", "'")
        if len(df.columns) == 1:
            df = df.withColumn(_PLACEHOLDER_COL, lit(None).cast("string"))
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE).csv(path)
    create_file(spark, join_path(report_dir, "_SUCCESS"))
    return sheet_paths


def read_sheet(
    spark: SparkSession, path: str, schema: StructType, guard_formulas: bool = False
) -> DataFrame:
    """Read an exported sheet and restore its original values."""
    if len(schema) == 1:
        schema = StructType([*schema, StructField(_PLACEHOLDER_COL, StringType())])
    # Spark parses ``nullValue`` as null even when quoted, so use a sentinel that appears in no
    # sheet. Unquoted empty fields are read as null regardless of the sentinel.
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    df = df.drop(_PLACEHOLDER_COL)
    return _replace_in_string_columns(df, r"\A'", "") if guard_formulas else df


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {c: regexp_replace(quoted(c), pattern, replacement) for c in string_cols}
    )
