"""Unicode-aware whitespace and case normalization."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

# All Unicode whitespace characters. Spark's built-in trim removes only the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: trimming a character set costs 4x as much as checking for visible ASCII at both ends.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"[{WHITESPACE}]+", " ")


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return _convert_first_char(upper, text)


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters: ``mid-term`` becomes ``Mid-Term``.

    The first letter takes its title-case form, which is ``Ss`` for ``ß`` and ``ǅ`` for ``ǆ``.
    Spark's ``initcap`` supports those forms, but treats only spaces as word boundaries.
    """
    segments = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(
        transform(segments, lambda segment: _convert_first_char(initcap, segment)), ""
    )


def _convert_first_char(
    case_fn: Callable[[Column], Column], text: Column | str
) -> Column:
    first_char = substring(text, 1, 1)
    # Lowercase the whole string, since the form of a Greek sigma depends on whether it ends a word.
    rest = substr(lower(text), length(lower(first_char)) + 1)
    return concat(case_fn(first_char), rest)
