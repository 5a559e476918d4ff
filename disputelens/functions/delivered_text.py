"""Delivered text as fields and typed values, without changing or guessing any value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The only way each type may be written; anything else is unreadable.
FORMS = {
    T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    T.TimestampType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z",
    T.BooleanType: r"^(true|false)\z",
    T.DecimalType: r"^-?[0-9]+([.][0-9]{1,2})?\z",
}
# One field after its comma: plain text and quoted parts, the last of which may lack its end.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``; null unless it is written exactly in that type's form."""
    form = FORMS.get(type(kind))
    return F.when(text.rlike(form), text.try_cast(kind)) if form else text.try_cast(kind)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of strings, an empty field as an empty string.

    Commas separate fields.  Inside double quotes they are text, and two quotes
    mean one.  Backslashes and spaces are text.
    """
    def unquoted(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.rlike(r'(?s)^".*"\z') & (F.length(field) > 1), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    # Most lines have no quotes at all.
    return F.when(F.contains(line, F.lit('"')), F.transform(raw, unquoted)).otherwise(F.split(line, ",", -1))
