"""Column expressions: the scalar functions of the cube, all JVM-side."""

from cubeline.functions.scalars import (
    clean_text,
    display_label,
    pad_code,
    parse_measure,
    parse_year,
    strip_text,
)

__all__ = ["clean_text", "display_label", "pad_code", "parse_measure", "parse_year", "strip_text"]
