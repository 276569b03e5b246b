"""Text expressions shared by the operators that run on SQL functions alone."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are.

    Texts of ASCII characters alone take the faster general function, which agrees there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
