"""Text functions.

Whitespace trimming runs in the JVM with a regular expression that covers every character
Python's ``str.isspace`` accepts (Unicode white space plus the four information separators
U+001C..U+001F). Accent removal needs NFKD decomposition, which Spark SQL lacks, so it is a
vectorised Pandas UDF; callers apply it to distinct labels of dimension tables, never to fact rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Leading or trailing runs of Python whitespace, in Java regex syntax.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def trim_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces included)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def normalize_key(col: Column | str) -> Column:
    """Lower-case and trim a text key."""
    return trim_unicode(F.lower(F.col(col) if isinstance(col, str) else col))


def code_prefix(col: Column | str, n: int) -> Column:
    """The first ``n`` characters of a hierarchical code."""
    return F.substring(F.col(col) if isinstance(col, str) else col, 1, n)


# Every combining mark lies in one of these ranges; translating to None deletes a character.
_MARKS = {code: None for span in (range(0x300, 0x20000), range(0xE0100, 0xE01F0)) for code in span
          if unicodedata.category(chr(code)) == "Mn"}


def _without_marks(labels: pd.Series) -> pd.Series:
    return labels.str.normalize("NFKD").str.translate(_MARKS)


@pandas_udf(T.StringType())
def strip_accents(labels: pd.Series) -> pd.Series:
    """NFKD-decompose and drop combining marks; case kept, NULL stays NULL ('ação' -> 'acao')."""
    return _without_marks(labels)


@pandas_udf(T.StringType())
def _clean_label_udf(labels: pd.Series) -> pd.Series:
    return _without_marks(labels.str.strip())


def clean_label(col: Column | str) -> Column:
    """Trim Unicode whitespace, then remove accents."""
    return _clean_label_udf(F.col(col) if isinstance(col, str) else col)
