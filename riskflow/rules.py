"""Business rules as data: aliases, date shapes, bands and defaults.

The values here define what the engine accepts and how it scores; they are
kept together so that a data team can review them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six canonical categories, each with its accepted spellings.  The order
# matters: after an exact match fails, the first alias (in this order) that
# contains the cleaned value, or is contained in it, decides the category.
CATEGORY_ALIASES: tuple[tuple[str, str], ...] = (
    ("cybersecurity", "cybersecurity"),
    ("cyber security", "cybersecurity"),
    ("cyber-security", "cybersecurity"),
    ("cyber_security", "cybersecurity"),
    ("cyber", "cybersecurity"),
    ("supply_chain", "supply_chain"),
    ("supply-chain", "supply_chain"),
    ("supply chain", "supply_chain"),
    ("financial", "financial"),
    ("financial_distress", "financial"),
    ("financial distress", "financial"),
    ("finance", "financial"),
    ("leadership", "leadership"),
    ("leadership_change", "leadership"),
    ("leadership change", "leadership"),
    ("management", "leadership"),
    ("fraud_reputation", "fraud_reputation"),
    ("fraud", "fraud_reputation"),
    ("reputation", "fraud_reputation"),
    ("fraud/reputation", "fraud_reputation"),
    ("legal_regulatory", "legal_regulatory"),
    ("regulatory", "legal_regulatory"),
    ("legal", "legal_regulatory"),
    ("legal/regulatory", "legal_regulatory"),
)

# Country spellings (lower-cased, white space collapsed) and their full names.
COUNTRY_ALIASES: tuple[tuple[str, str], ...] = (
    ("usa", "United States"),
    ("u.s.a.", "United States"),
    ("united states", "United States"),
    ("uk", "United Kingdom"),
    ("united kingdom", "United Kingdom"),
    ("uae", "United Arab Emirates"),
    ("united arab emirates", "United Arab Emirates"),
    ("india", "India"),
    ("aus", "Australia"),
    ("australia", "Australia"),
    ("singapore", "Singapore"),
    ("germany", "Germany"),
    ("japan", "Japan"),
)

# Legal forms removed from company names, matched as whole words in any case.
# A form may be written with a dot after it; between its words, white space is
# optional ("") or needed (" ").
LEGAL_FORMS: tuple[tuple[tuple[str, ...], str, bool], ...] = (
    # words, between them, dots allowed
    (("pvt", "ltd"), "", True),
    (("ltd",), "", True),
    (("inc",), "", True),
    (("corp",), "", True),
    (("plc",), "", True),
    (("co",), "", True),
    (("corporation",), "", False),
    (("private", "limited"), " ", False),
    (("limited",), "", False),
)


def legal_form_pattern() -> str:
    """Regular expression for any legal form as whole words."""
    forms = [({"": r"\s*", " ": r"\s+"}[gap]).join(w + r"\.?" * dots for w in words) for words, gap, dots in LEGAL_FORMS]
    return rf"\b(?:{'|'.join(forms)})\b"


# English month names, full and abbreviated, January first.
MONTH_NAMES: tuple[str, ...] = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS: tuple[str, ...] = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

# Header of the CSV drop files, in the published column order.
RAW_FIELDS: tuple[str, ...] = (
    "event_id", "company_name", "category", "severity", "confidence",
    "published_at", "country", "source", "description",
)

# Rejection messages, in the order the checks run.
MSG_COMPANY_BLANK = "Company name is required and cannot be blank"
MSG_CATEGORY_MISSING = "Category is missing or invalid type"
MSG_CATEGORY_UNKNOWN = "Unknown category variant: '{}'"
MSG_SEVERITY_MISSING = "Severity is missing"
MSG_SEVERITY_INVALID = "Invalid severity value: '{}'"
MSG_CONFIDENCE_MISSING = "Confidence is missing"
MSG_CONFIDENCE_INVALID = "Invalid confidence value: '{}'"
MSG_DATE_MISSING = "Missing or invalid date type"
MSG_DATE_UNSUPPORTED = "Unsupported date format: '{}'"

DEFAULT_AS_OF = "2026-07-24"


@dataclass(frozen=True)
class ScoringRules:
    """Parameters of event and company scoring."""

    # age in days -> weight: age <= fresh_days gives 1.0, <= recent_days 0.8, else 0.6
    fresh_days: int = 7
    recent_days: int = 30
    fresh_weight: str = "1.0"
    recent_weight: str = "0.8"
    old_weight: str = "0.6"
    score_cap: int = 100
    top_k: int = 10
    top_categories: int = 3
    # risk bands on the rounded company score, in hundredths
    medium_from_cents: int = 4000
    high_from_cents: int = 7000


@dataclass(frozen=True)
class FeedRules:
    """Parameters of the paged feed."""

    healthy_status: int = 200
    max_attempts: int = 3
    usable_status: int = 200


@dataclass(frozen=True)
class Rules:
    scoring: ScoringRules = field(default_factory=ScoringRules)
    feed: FeedRules = field(default_factory=FeedRules)
    # Apply a timestamp's UTC offset instead of dropping it.
    convert_offsets: bool = False
    # Profile names that differ only in case ('ACME', 'Acme') as one company.
    merge_name_case: bool = False


DEFAULT_RULES = Rules()
