"""Column expressions for parsing file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback document name for lines whose source file is unknown.
UNKNOWN_DOCUMENT = "documento_desconocido"


def document_name(path: Column | str) -> Column:
    """Return a file's base name. Same-named files in different directories map to one document."""
    return F.coalesce(F.substring_index(path, "/", -1), F.lit(UNKNOWN_DOCUMENT))


def is_hidden(file_name: Column) -> Column:
    """Check whether a base name denotes a hidden or metadata file."""
    return file_name.startswith("_") | file_name.startswith(".")


def top_level_folder(path: Column | str) -> Column:
    """Return the top-level directory of a relative path, or null if it has none."""
    return F.when(F.contains(path, F.lit("/")), F.substring_index(path, "/", 1))
