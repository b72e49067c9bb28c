"""Text cleaning: HTML to plain text and the remote-work flag."""

from __future__ import annotations

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.keys import ColumnLike, _col

# Whitespace as Python's str.isspace sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"
_TAG = r"<[^>]+>"


# Ship this module's UDF to executors by value, so workers need no copy of
# the package on their path; the function itself only needs html and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _decode_entities(values: pd.Series) -> pd.Series:
    """Decode every HTML character reference (named, decimal, hex) once."""
    return values.map(html.unescape, na_action="ignore")


def html_to_text(c: ColumnLike) -> Column:
    """HTML to plain text: decode character references once, then replace each
    ``<...>`` tag with a space, collapse Unicode whitespace and trim.

    Script and style contents stay as text; NULL or blank input gives "".
    Only values holding a ``&`` cross into Python for decoding; tag removal and
    whitespace handling stay in the JVM.
    """
    value = _col(c)
    needs_decoding = F.when(F.instr(value, "&") > 0, value)
    decoded = F.coalesce(_decode_entities(needs_decoding), value)
    untagged = F.regexp_replace(decoded, _TAG, " ")
    collapsed = F.regexp_replace(untagged, _WHITESPACE_RUN, " ")
    return F.coalesce(F.trim(collapsed), F.lit(""))


def remote_flag(*columns: ColumnLike) -> Column:
    """True when any column contains "remote" in any case; never NULL.

    "Not remote" is true: the flag looks for the word, not its meaning.
    """
    flags = [F.coalesce(F.lower(_col(c)).contains("remote"), F.lit(False)) for c in columns]
    result = flags[0]
    for flag in flags[1:]:
        result = result | flag
    return result


REMOTE_FLAG_SQL = """
SELECT location, coalesce(contains(lower(location), 'remote'), false) AS looks_remote FROM bronze_postings
"""
