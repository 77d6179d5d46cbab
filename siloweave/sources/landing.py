"""Read CSV log exports from a landing zone with one folder per installation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, substring_index, to_csv, when

from siloweave.schema import BIGINT, INSTALLATION_COL, TEXT, columns

# MySQL's sentinel value for an unset date.
ZERO_DATE = "0000-00-00 00:00:00"

_FIELDS = ("id", "user_id", "date", "action_id")
_LINE_SCHEMA = columns(
    id=BIGINT, user_id=BIGINT, date=TEXT, action_id=BIGINT, broken_line=TEXT
)


def read_log_folders(spark: SparkSession, root: str) -> DataFrame:
    """One row per line under ``root``, tagged by its folder: ``3`` or ``installation_id=3``.

    Empty fields and the zero date are null. ``broken_line`` is null unless the line cannot be
    loaded: it does not parse, has no id, or lies in a folder that names no installation.
    """
    raw_df = spark.read.csv(
        root,
        schema=_LINE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv*",
        header=True,
        columnNameOfCorruptRecord="broken_line",
    )
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    installation_id = substring_index(folder, "=", -1).try_cast("bigint")
    date = col("date").try_cast("timestamp_ntz")
    is_invalid_date = date.isNull() & (col("date") != ZERO_DATE)
    is_invalid = col("id").isNull() | installation_id.isNull() | is_invalid_date
    corrupt_record = coalesce("broken_line", when(is_invalid, to_csv(struct(*_FIELDS))))
    return raw_df.withColumns(
        {"date": date, "broken_line": corrupt_record, INSTALLATION_COL: installation_id}
    )
