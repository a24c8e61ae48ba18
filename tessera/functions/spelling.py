"""Column expressions that write equal text one way."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that Unicode calls white space: tabs, line breaks and no-break spaces too.
WHITE_SPACE = r"\p{IsWhite_Space}+"
MONTH_TEXT = r"^([0-9]{4})[-/]([0-9]{1,2})\z"


def single_spaced(text: Column | str) -> Column:
    """Each run of white space as one space, none at the ends; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(text, WHITE_SPACE, " ")), F.lit(""))


def upper_text(text: Column | str) -> Column:
    return F.upper(single_spaced(text))


def lower_text(text: Column | str) -> Column:
    return F.lower(single_spaced(text))


def month_text(text: Column | str) -> Column:
    """``yyyy-MM`` of a month such as ``2019-7`` or ``2019/07``; NULL for anything else."""
    spaced = single_spaced(text)
    number = F.regexp_extract(spaced, MONTH_TEXT, 2).try_cast("int")
    return F.when(number.between(1, 12), F.concat_ws("-", F.substring(spaced, 1, 4), F.lpad(number.cast("string"), 2, "0")))
