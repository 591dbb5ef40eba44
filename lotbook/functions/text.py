"""Text keys used to compare people and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def recipient_key(email) -> Column:
    """An email trimmed of surrounding white space and lower-cased."""
    return F.lower(strip_ws(email))


def address_key(postal_code, house_number, addition) -> Column:
    """``POSTALCODE|number|addition``: postal code without any blanks and upper-cased,
    house number trimmed, addition trimmed and lower-cased (missing as '')."""
    pc = F.upper(F.regexp_replace(_col(postal_code), r"\s+", ""))
    return F.concat_ws("|", pc, strip_ws(house_number),
                       F.coalesce(F.lower(strip_ws(addition)), F.lit("")))
