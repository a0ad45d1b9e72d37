"""Country aliases to full names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.functions.text import collapse_space, strip_space
from riskflow.rules import COUNTRY_ALIASES


def _title_case(c: Column) -> Column:
    # In every run of letters the first becomes upper case and the rest lower
    # case; runs of other characters (spaces, '-', "'") are kept as they are.
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(runs, lambda r: F.concat(F.upper(r.substr(1, 1)), F.lower(r.substr(2, 1 << 30))))
    return F.array_join(fixed, "")


def canonical_country(c: Column) -> Column:
    """Full country name for an alias; any other value trimmed and title-cased.

    Null and '' give ''.
    """
    alias_map = F.create_map(*[F.lit(x) for pair in COUNTRY_ALIASES for x in pair])
    key = F.lower(collapse_space(c))
    mapped = F.try_element_at(alias_map, key)
    return F.coalesce(mapped, _title_case(strip_space(c)), F.lit(""))
