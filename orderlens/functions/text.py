"""Text expressions for names, labels and outlet strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind: spaces, tabs, no-break spaces.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def clean_name(name: Column) -> Column:
    """Lower-case, strip white space at both ends, then delete double quotes and apostrophes.

    Stripping runs before quote removal, so a space that sat inside quotes survives.
    """
    return F.translate(F.regexp_replace(F.lower(name), _EDGE_SPACE, ""), "\"'", "")


def piece(text: Column, index: int, sep: str = ", ") -> Column:
    """The ``index``-th piece of ``text`` split on the literal ``sep``; NULL when absent."""
    return F.get(F.split(text, F.lit(_quote_regex(sep))), index)


def _quote_regex(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != " " else c for c in sep)


def null_reason_list(named_columns: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the columns that are NULL, in the given order."""
    return F.concat_ws(",", *[F.when(c.isNull(), F.lit(n)) for n, c in named_columns])
