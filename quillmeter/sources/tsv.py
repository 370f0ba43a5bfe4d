"""Read and write headerless TSV files, the format used for published results.

Values are not quoted or escaped, so those containing a tab or line break are rejected.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillmeter.sources.files import require_safe_to_overwrite

# Spark CSV options that match Hive's delimited text format, with null written as \N.
TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "quote": "",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Supported storage formats, mapped to their Spark data source name and options.
FORMATS = {"parquet": ("parquet", {}), "tsv": ("csv", TSV_OPTIONS)}


def require_no_separators(text: Column, separators: str) -> Column:
    """Return `text` unchanged, raising at execution time if it contains any of `separators`."""
    has_separator = reduce(or_, map(text.contains, separators))
    message = F.concat(
        F.lit("a value holds a separator of its file: "), F.substring(text, 1, 200)
    )
    return F.when(has_separator, F.raise_error(message)).otherwise(text)


def validate_tsv_values(df: DataFrame) -> DataFrame:
    """Add an execution-time check that no string column contains a tab or line break."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: require_no_separators(F.col(name), "\t\n\r") for name in string_cols}
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Overwrite the directory `path` with `df` as TSV, preserving partitioning and row order."""
    writer = validate_tsv_values(df).write.options(**TSV_OPTIONS)
    writer.csv(require_safe_to_overwrite(df.sparkSession, path), mode="overwrite")


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_tsv`, failing on any line that doesn't match the schema."""
    return spark.read.schema(schema).options(**TSV_OPTIONS, mode="FAILFAST").csv(path)
