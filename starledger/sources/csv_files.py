"""Headed CSV files that keep every value: nulls, empty text, NaN, white space, quotes and line breaks.

A null is an empty field, an empty text a pair of quotes. Values with a comma, quote or line break
are quoted, and quotes inside them doubled, so other programs read these files as well. Only the
header decides which column is which. As a quoted text may hold line breaks, Spark reads each file in
one task; a large extract should come as a folder of several files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
WRITING = {**FORMAT, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a headed CSV file or folder as text, under its header's name.

    Spark compares quoted fields with the text that stands for null too. That text is made anew for
    each read, so none in the data equals it, and an empty text stays one. All files of a folder
    must have the same header; another one fails the read.
    """
    return spark.read.options(**FORMAT, multiLine=True, nullValue=uuid.uuid4().hex, enforceSchema=False).csv(path)
