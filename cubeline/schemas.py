"""Explicit schemas of the landed tables and of the tables the cube produces.

Inputs are always read with these schemas, never inferred, so a drifted file
fails at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RELEASES = _schema(
    ("source_table", S), ("priority", L), ("table_title", S), ("first_year", I),
    ("last_year", I), ("published_at", TS), ("status", S), ("language", S),
)
CUBE_VARIABLES = _schema(
    ("source_table", S), ("var_pos", I), ("var_code", S), ("var_text", S),
    ("codes", T.ArrayType(S)), ("texts", T.ArrayType(S)),
)
RESPONSES = _schema(
    ("response_id", L), ("source_table", S), ("region_code", S), ("page", I),
    ("requested_at", TS), ("http_status", I), ("error", S),
)
LANDED_CELLS = _schema(
    ("response_id", L), ("cell_pos", I), ("source_table", S), ("region_code", S),
    ("key", T.ArrayType(S)), ("values", T.ArrayType(S)), ("landed_at", TS),
)
SHEET_CELLS = _schema(("sheet", S), ("row_idx", I), ("col_idx", I), ("text", S))
REGIONS = _schema(("region_code", S), ("region_name", S), ("county_code", S), ("population", L))
SELECTIONS = _schema(
    ("selection_id", L), ("session_id", S), ("made_at", TS), ("region_code", S),
    ("level", S), ("year_min", I), ("year_max", I), ("labels", T.ArrayType(S)),
)

INPUTS = {
    "releases": RELEASES,
    "cube_variables": CUBE_VARIABLES,
    "responses": RESPONSES,
    "landed_cells": LANDED_CELLS,
    "sheet_cells": SHEET_CELLS,
    "regions": REGIONS,
    "selections": SELECTIONS,
}

CONSOLIDATED = _schema(
    ("region_code", S), ("code_4", S), ("occupation", S), ("age", S), ("year", S),
    ("value", D), ("source_table", S),
)
FACTS = _schema(
    ("region_code", S), ("year", I), ("age", S), ("code4", S), ("label4", S), ("code3", S),
    ("label3", S), ("code2", S), ("label2", S), ("code1", S), ("label1", S), ("employment", D),
)
PAYLOAD = _schema(
    ("region_code", S), ("taxonomy", S), ("level", I), ("code", S), ("label", S), ("year", I),
    ("n_children", L), ("age", S), ("employment", D), ("employment_total", D),
)
PAYLOAD_COLUMNS = [f.name for f in PAYLOAD.fields]
