"""Parameters of the cube build, with the defaults of the employment cube."""

from __future__ import annotations

from dataclasses import dataclass, field

# Taxonomy name written on every payload row.
TAXONOMY = "ssyk2012"

# Member texts of the age variable that are excluded from every release.
EXCLUDED_AGE_TEXTS = ("65-69 years",)

# Occupation codes meaning "not stated", dropped after consolidation (compared raw).
EXCLUDED_CODES = ("0002", "0000")

# Display order of the configured age bands; other bands follow alphabetically.
AGE_ORDER = (
    "16-24",
    "25-29",
    "30-34",
    "35-39",
    "40-44",
    "45-49",
    "50-54",
    "55-59",
    "60-64",
)

# Terms looked up, lower-cased and by substring, in each release's variable texts.
DIMENSION_TERMS = ("occupation", "year", "age")

# Variable code that marks the occupation variable even when its code lacks the word.
OCCUPATION_VAR_CODE = "Yrke2012"

# Label workbook: sheet name to hierarchy level.
LABEL_SHEETS = (("1-digit", 1), ("2-digit", 2), ("3-digit", 3), ("4-digit", 4))


@dataclass(frozen=True)
class CubeConfig:
    """Column-independent parameters shared by the cube operators."""

    taxonomy: str = TAXONOMY
    code_width: int = 4
    excluded_age_texts: tuple[str, ...] = EXCLUDED_AGE_TEXTS
    excluded_codes: tuple[str, ...] = EXCLUDED_CODES
    age_order: tuple[str, ...] = AGE_ORDER
    dimension_terms: tuple[str, ...] = DIMENSION_TERMS
    occupation_var_code: str = OCCUPATION_VAR_CODE
    label_sheets: tuple[tuple[str, int], ...] = LABEL_SHEETS
    header_row: int = 3
    palette_size: int = 10
    late_lag_seconds: int = 86_400
    year_min: int | None = None
    year_max: int | None = None
    levels: tuple[int, ...] = field(default=(1, 2, 3, 4))


DEFAULT_CONFIG = CubeConfig()
