"""The English label workbook, landed as one row per spreadsheet cell.

Sheets '1-digit' to '4-digit' hold the labels of codes of that length. Row 3
is the header: the code column is the first whose header mentions 'SSYK',
the name column the first that mentions 'Name'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.functions.scalars import strip_text


class LabelSheetError(ValueError):
    """A label sheet lacks its code or name column."""


def _sheet_level(config: CubeConfig):
    mapping = F.create_map(*[x for sheet, level in config.label_sheets for x in (F.lit(sheet), F.lit(level))])
    return mapping[F.col("sheet")]


def header_columns(sheet_cells: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """(sheet, level, code_col, name_col) of each label sheet, failing when one is missing.

    The result has one row per configured sheet, so checking it on the
    driver is bounded by the configuration, not by the data.
    """
    header = F.when(F.col("row_idx") == config.header_row, strip_text("text"))
    found = (
        sheet_cells.withColumn("level", _sheet_level(config))
        .where(F.col("level").isNotNull())
        .groupBy("sheet", "level")
        .agg(
            F.min(F.when(header.contains("SSYK"), F.col("col_idx"))).alias("code_col"),
            F.min(F.when(header.contains("Name"), F.col("col_idx"))).alias("name_col"),
        )
    )
    rows = {r["sheet"]: r for r in found.collect()}
    for sheet, _level in config.label_sheets:
        r = rows.get(sheet)
        if r is None or r["code_col"] is None or r["name_col"] is None:
            raise LabelSheetError(f"label sheet {sheet!r} has no 'SSYK' code column or no 'Name' column")
    return found


def label_sheet_scan(sheet_cells: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per data row of each label sheet: its raw code and name texts."""
    headers = header_columns(sheet_cells, config)
    data = sheet_cells.where(F.col("row_idx") > config.header_row).join(
        F.broadcast(headers), "sheet", "inner"
    )
    return data.groupBy("sheet", "level", "row_idx").agg(
        F.max(F.when(F.col("col_idx") == F.col("code_col"), F.col("text"))).alias("code_text"),
        F.max(F.when(F.col("col_idx") == F.col("name_col"), F.col("text"))).alias("name_text"),
    ).select("sheet", F.col("level").cast("int").alias("level"), "row_idx", "code_text", "name_text")


def clean_label_rows(rows: DataFrame) -> DataFrame:
    """Drop rows without a code; strip and pad codes to the level's width; strip names.

    A null or blank name becomes a null label.
    """
    label = strip_text("name_text")
    code = strip_text("code_text")
    padded = F.when(F.length(code) < F.col("level"), F.lpad(code, F.col("level"), F.lit("0"))).otherwise(code)
    return rows.where(F.col("code_text").isNotNull()).select(
        "sheet", "level", "row_idx", padded.alias("code"),
        F.when(label != "", label).alias("label"),
    )


def union_label_sheets(clean_rows: DataFrame) -> DataFrame:
    """Labelled rows of all label sheets, each under its level; repeats are kept."""
    return clean_rows.where(F.col("label").isNotNull()).select("level", "code", "label", "sheet", "row_idx")


def unique_labels(labels: DataFrame) -> DataFrame:
    """One label per (level, code); a repeated (level, code) fails the job instead of fanning out rows."""
    grouped = labels.groupBy("level", "code").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("label"))
    repeated = F.raise_error(F.concat(F.lit("repeated label for level "), F.col("level").cast("string"),
                                      F.lit(" code "), F.coalesce(F.col("code"), F.lit("null"))))
    # as a filter the check also runs when the label itself isn't read
    checked = grouped.where(F.when(F.col("n") > 1, repeated.cast("boolean")).otherwise(F.lit(True)))
    return checked.select(F.col("level").cast("int").alias("level"), "code", "label")


def build_level_labels(sheet_cells: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """The label workbook as one English label per (level, code)."""
    rows = clean_label_rows(label_sheet_scan(sheet_cells, config))
    return unique_labels(union_label_sheets(rows))


