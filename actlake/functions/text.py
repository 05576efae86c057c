"""Text normalisation and argument checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space stripped around brand names (Java's Character.isWhitespace
# plus the no-break spaces), matched as a regular-expression character class.
WHITE_SPACE_CLASS = r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def brand_key(brand: Column | str) -> Column:
    """Brand text trimmed of surrounding white space and lower-cased; NULL when empty."""
    b = F.col(brand) if isinstance(brand, str) else brand
    key = F.lower(strip_white(b))
    return F.when(F.length(key) > 0, key)


PERIOD_PATTERN = r"[0-9]{4}-(0[1-9]|1[0-2])"


def is_valid_period(period: Column | str) -> Column:
    """True when the text is exactly 'yyyy-MM' with ASCII digits and a month 01-12."""
    p = F.col(period) if isinstance(period, str) else period
    return F.coalesce(p.rlike(rf"\A{PERIOD_PATTERN}\z"), F.lit(False))
