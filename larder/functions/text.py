"""Text column expressions: trimming, case, phones and emails.

Everything here is a ``Column -> Column`` built from Spark SQL functions, so it
runs inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email shape: word characters (Unicode), dots or hyphens, '@', domain, dot, suffix.
EMAIL_PATTERN = r"^[\w.-]+@[\w.-]+\.\w+"
EMAIL_PATTERN_RE2 = r"[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+"  # the same for engines whose \w is ASCII only
# Russian mobile number in international form: '+7' and ten digits.
PHONE_PATTERN = r"^\+7\d{10}"


def col_of(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove all leading and trailing white space (Unicode), tabs and line breaks too."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def empty_to_null(c) -> Column:
    """Empty text becomes NULL."""
    c = col_of(c)
    return F.when(c != "", c)


def full_match(c, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (``\\w`` is Unicode); NULL stays NULL."""
    return col_of(c).rlike(f"(?U)(?:{pattern})\\z")


def prefix_match(c, pattern: str) -> Column:
    """True when ``pattern`` matches at the start of the value's text."""
    return col_of(c).cast("string").rlike(f"(?U)^(?:{pattern.lstrip('^')})")


def is_valid_email(c) -> Column:
    """Email rule, never NULL: NULL fails; the value is not trimmed first."""
    return F.coalesce(full_match(c, EMAIL_PATTERN), F.lit(False))


def is_valid_phone(c, pattern: str = PHONE_PATTERN) -> Column:
    """Phone rule, never NULL: the whole value matches ``pattern``; NULL fails."""
    return F.coalesce(full_match(c, pattern), F.lit(False))


def digits_only(c) -> Column:
    """Keep only ASCII digits; an empty result becomes NULL."""
    return empty_to_null(F.regexp_replace(col_of(c), r"[^0-9]", ""))


def clean_phone(c, country_code: str = "7", trunk: str = "8") -> Column:
    """Normalise a phone number to '+<country><number>'.

    Digits only; an 11-digit number starting with the trunk prefix has it
    replaced by the country code; a number not starting with the country code
    gets it in front. No digits (or NULL) gives NULL.
    """
    d = digits_only(c)
    d = F.when((F.length(d) == 11) & d.startswith(trunk),
               F.concat(F.lit(country_code), F.substr(d, F.lit(2)))).otherwise(d)
    d = F.when(d.startswith(country_code), d).otherwise(F.concat(F.lit(country_code), d))
    return F.concat(F.lit("+"), d)


def title_case(c) -> Column:
    """Title case as word-processing tools do it: a letter following a letter is
    lower-cased, any other letter upper-cased ('on-vale' -> 'On-Vale')."""
    c = col_of(c)
    chars = F.split(c, "")
    cased = F.transform(
        chars,
        lambda ch, i: F.when((i > 0) & F.get(chars, i - 1).rlike(r"^\p{L}$"), F.lower(ch))
        .otherwise(F.upper(ch)))
    return F.when(c.isNull(), None).otherwise(F.array_join(cased, ""))


def capitalize(c) -> Column:
    """First character upper case, the rest lower case."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def join_names(*cols, sep: str = " ") -> Column:
    """Join text parts with ``sep``, skipping NULL parts; all NULL gives NULL."""
    cs = [col_of(c) for c in cols]
    any_present = F.coalesce(*cs).isNotNull() if len(cs) > 1 else cs[0].isNotNull()
    return F.when(any_present, F.concat_ws(sep, *cs))


def email_key(c) -> Column:
    """Trimmed, lower-cased email used as a matching key; empty gives NULL."""
    return empty_to_null(F.lower(strip_ws(c)))


def email_domain(c) -> Column:
    """Text after the last '@' of the trimmed, lower-cased email; NULL when absent."""
    e = F.lower(strip_ws(c))
    return F.when(e.contains("@"), empty_to_null(F.substring_index(e, "@", -1)))
