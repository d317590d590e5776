"""CSV line splitting as native Column expressions.

Fields are comma-separated and optionally quoted with a double quote; a
doubled quote inside a quoted field stands for one. An unquoted empty field
is null, a quoted empty field is the empty string. One trailing carriage
return is dropped. A line that does not follow these rules (for example a
quote inside an unquoted field) splits to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"(?:[^"]|"")*+"|[^,"]*+'
_LINE = rf"^(?:,(?:{_FIELD}))+\z"
_EACH = rf",({_FIELD})"


def _unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return (F.when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(f == "", F.lit(None).cast("string"))
            .otherwise(f))


def split_csv_line(line) -> Column:
    """array<string> of the line's fields, or null for a malformed line.

    Every field is matched with its leading comma (the line is prefixed with
    one), so empty fields are never skipped.
    """
    c = F.col(line) if isinstance(line, str) else line
    prefixed = F.concat(F.lit(","), F.regexp_replace(c, r"\r\z", ""))
    raw = F.regexp_extract_all(prefixed, F.lit(_EACH), 1)
    return F.when(prefixed.rlike(_LINE), F.transform(raw, _unquote))
