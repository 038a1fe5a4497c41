"""Export-file names: the desk and the export day they carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_IN_NAME = "([0-9]{8})[.][A-Za-z0-9]+$"


def file_day(export_file: str | Column = "export_file") -> Column:
    """The YYYYMMDD date in an export file name (null when absent or invalid)."""
    c = F.col(export_file) if isinstance(export_file, str) else export_file
    digits = F.regexp_extract(c, _DAY_IN_NAME, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def file_order_key(export_file: str | Column = "export_file") -> Column:
    """A string that sorts files by the date in their name, then by name."""
    c = F.col(export_file) if isinstance(export_file, str) else export_file
    day = F.coalesce(F.date_format(file_day(c), "yyyyMMdd"), F.lit("00000000"))
    return F.concat(day, F.lit("|"), c)

