"""JSON text as semi-structured values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(text: Column) -> tuple[Column, Column]:
    """The semi-structured value of a JSON text, and whether the whole text is one JSON value.

    Spark's parser stops after the first value.  So the text is put into an array before an end mark,
    which must come out as the second element.  The mark is a hash of the text, which the text itself
    can't supply.
    """
    mark = F.sha2(text, 256)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    valid = F.coalesce(F.try_variant_get(framed, "$[1]", "string") == mark, F.lit(False))
    return F.when(valid, F.try_variant_get(framed, "$[0]", "variant")), valid
