"""Column functions: keys, timestamps, text and strict JSON accessors.

Every function returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation. The one exception is HTML entity decoding,
which Spark has no built-in for; it runs as an Arrow-batched pandas UDF.
"""

from hirelake.functions.keys import company_key, content_hash, match_key, posting_id
from hirelake.functions.text import html_to_text, remote_flag
from hirelake.functions.timestamps import (
    epoch_millis_text,
    epoch_seconds_text,
    feed_timestamp_text,
    lenient_timestamp,
    utc_date,
    utc_instant,
)

__all__ = [
    "company_key",
    "content_hash",
    "epoch_millis_text",
    "epoch_seconds_text",
    "feed_timestamp_text",
    "html_to_text",
    "lenient_timestamp",
    "match_key",
    "posting_id",
    "remote_flag",
    "utc_date",
    "utc_instant",
]
