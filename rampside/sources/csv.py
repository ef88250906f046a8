"""A CSV dialect that round-trips all values but does not distinguish empty strings from nulls."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable (each is read by a single task), so keep them small.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV files with a header. Call `.save(path)` on it to write them."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a CSV reader that fails if the header or a parsed value does not match `schema`."""
    strict = {"enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(**_CSV_OPTIONS, **strict, multiLine=True)
    )
