"""Category spellings to the six canonical categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.functions.text import collapse_space, strip_space
from riskflow.rules import CATEGORY_ALIASES


def clean_category_text(c: Column) -> Column:
    """Lower case, '_' and '-' as spaces, white space collapsed; '' becomes null."""
    cleaned = collapse_space(F.regexp_replace(F.lower(strip_space(c)), r"[_-]", " "))
    return F.when(cleaned != "", cleaned)


def _exact(cleaned: Column) -> Column:
    alias_map = F.create_map(*[F.lit(x) for pair in CATEGORY_ALIASES for x in pair])
    return F.try_element_at(alias_map, cleaned)


def _overlap(cleaned: Column) -> Column:
    out = None
    for alias, canon in CATEGORY_ALIASES:
        lit_alias = F.lit(alias)
        cond = F.contains(cleaned, lit_alias) | F.contains(lit_alias, cleaned)
        out = F.when(cond, F.lit(canon)) if out is None else out.when(cond, F.lit(canon))
    return out


def canonical_category(c: Column) -> Column:
    """Canonical category of a raw spelling, or null when nothing matches.

    The cleaned value is looked up among the aliases; failing that, the first
    alias in list order that contains the value or is contained in it decides.
    For large inputs, project ``clean_category_text`` as a column first and
    pass that column to ``canonical_from_clean``, so the cleaning runs once.
    """
    return canonical_from_clean(clean_category_text(c))


def canonical_from_clean(cleaned: Column) -> Column:
    """Canonical category of an already cleaned value."""
    return F.coalesce(_exact(cleaned), _overlap(cleaned))


def category_match_kind(cleaned: Column) -> Column:
    """'exact', 'substring' or 'none': which rule resolved a cleaned value."""
    return (
        F.when(_exact(cleaned).isNotNull(), F.lit("exact"))
        .when(_overlap(cleaned).isNotNull(), F.lit("substring"))
        .otherwise(F.lit("none"))
    )
