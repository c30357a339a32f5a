"""Creation-date parsing.

Dates arrive as ISO-8601 text.  A valid value is ``YYYY-MM-DDTHH:MM`` with
optional ``:SS`` and fraction, then ``Z`` or ``+HH:MM``/``-HH:MM``.  Invalid
text gives null instead of failing the job.  The calendar year is read from
the text itself, so it is the year in the record's own offset: a question
posted at 23:30 on 31 December in New York belongs to that year even though
it is already January in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted shape; the parser below then rejects impossible days and hours.
ISO_OFFSET_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
    r"(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})$"
)
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"
# Digits of a fraction beyond the nanoseconds, which the parser does not take.
BELOW_NANOSECONDS = r"(\.[0-9]{9})[0-9]+"


def parse_created_at(c: Column | str) -> Column:
    """The instant a creation text denotes, or null when it is not valid."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(col, BELOW_NANOSECONDS, "$1")
    return F.when(
        col.rlike(ISO_OFFSET_SHAPE), F.try_to_timestamp(text, F.lit(ISO_OFFSET_FORMAT))
    )


def local_year(c: Column | str) -> Column:
    """Calendar year in the text's own offset; null when the text is not valid."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(parse_created_at(col).isNotNull(), F.substring(col, 1, 4).cast("int"))


def with_created_at(df: DataFrame, col: str = "creation_date") -> DataFrame:
    """Add ``created_at`` (timestamp) and ``year`` (int) parsed from ``col``."""
    return df.withColumns({"created_at": parse_created_at(col), "year": local_year(col)})
