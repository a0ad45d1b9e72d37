"""Company names, description keys and optional text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.rules import legal_form_pattern

# White space as Python's str.split() sees it: Unicode white space plus the
# four ASCII information separators.  (?U) makes \s Unicode-aware in Java.
_SPACE = r"[\s\x1c-\x1f]"
_SPACE_RUN = r"(?U)" + _SPACE + "+"


def collapse_space(c: Column) -> Column:
    """Split on white space and join with single spaces (outer space removed)."""
    return F.trim(F.regexp_replace(c, _SPACE_RUN, " "))


# Every character Python's str.strip() removes: ASCII white space, the four
# information separators and the Unicode space characters.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: Column) -> Column:
    """Remove white space from both ends, leaving inner text untouched."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def _strip_trailing_punct(c: Column) -> Column:
    return F.regexp_replace(c, r"[,. ]+$", "")


def _fix_word_case(w: Column) -> Column:
    # A short word whose cased letters are all upper case (and that has one)
    # is kept as an acronym; any other word is capitalised.
    is_acronym = (w == F.upper(w)) & (w != F.lower(w)) & (F.length(w) <= 4)
    capitalised = F.concat(F.upper(w.substr(1, 1)), F.lower(w.substr(2, 1 << 30)))
    return F.when(is_acronym, w).otherwise(capitalised)


def standardize_company(c: Column) -> Column:
    """Standard display name of a company; null stays null.

    Collapse white space and strip trailing commas, dots and spaces; delete
    legal-form words anywhere in the name; strip again; then keep short
    all-capital words and capitalise the others.
    """
    step1 = _strip_trailing_punct(collapse_space(c))
    step2 = F.regexp_replace(step1, "(?iU)" + legal_form_pattern(), "")
    step3 = _strip_trailing_punct(F.regexp_replace(step2, r"^ +", ""))
    words = F.split(step3, " +")
    return F.array_join(F.transform(words, _fix_word_case), " ")


def description_key(c: Column) -> Column:
    """Match key of a description: lower case, only a-z, 0-9 and single spaces.

    Every run of characters outside a-z and 0-9 (white space included)
    becomes one space, which equals replacing the other characters by
    spaces and then collapsing white space, in a single pass.
    """
    return F.coalesce(F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " ")), F.lit(""))


def fill_optional_text(c: Column) -> Column:
    """Strip white space from both ends; a missing value becomes ''."""
    return F.coalesce(strip_space(c), F.lit(""))
