"""Reference SQL stating what the queries return, written for DuckDB.

Each constant is one self-contained statement over the landed tables,
registered as views under their own names. They are written as plain
per-level group-bys, windows and joins, a different form from the Spark
plans, and serve as independent checks of those plans.
"""

from __future__ import annotations

from cubeline.functions.scalars import NUMBER_PATTERN, WHITESPACE

_WS = "'" + WHITESPACE.replace("'", "''") + "'"


def _num(expr: str) -> str:
    s = f"trim({expr}, {_WS})"
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN[1:-1]}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _year(expr: str) -> str:
    d = _num(expr)
    return (f"(CASE WHEN {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({d} AS INTEGER) END)")


def _pad(expr: str, width: str) -> str:
    return f"(CASE WHEN length({expr}) < {width} THEN lpad({expr}, {width}, '0') ELSE {expr} END)"


_CELLS = """
cells AS (
  SELECT DISTINCT ON (response_id, cell_pos)
         response_id, cell_pos, source_table, region_code,
         key[1] AS code_4, key[2] AS age, key[3] AS year,
         "values"[1] AS value,
         CAST(coalesce(len(key), 0) AS INTEGER) AS key_len,
         CAST(greatest(coalesce(len(key), 0) - 3, 0) AS INTEGER) AS extra_key_parts,
         CAST(coalesce(len("values"), 0) AS INTEGER) AS n_values,
         landed_at
  FROM landed_cells
)"""

_DIMS = """
terms AS (SELECT * FROM (VALUES ('occupation'), ('year'), ('age')) AS t(term)),
dims AS (
  SELECT source_table, term, var_pos, var_code, var_text FROM (
    SELECT v.source_table, t.term, v.var_pos, v.var_code, v.var_text,
           row_number() OVER (PARTITION BY v.source_table, t.term ORDER BY v.var_pos) AS rn
    FROM cube_variables v JOIN terms t ON contains(lower(v.var_text), t.term)
  ) WHERE rn = 1
),
occ_var AS (
  SELECT source_table, codes, texts FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY var_pos) AS rn
    FROM cube_variables
    WHERE var_code = 'Yrke2012' OR contains(lower(var_code), 'occupation')
  ) WHERE rn = 1
),
members AS (
  SELECT source_table, code, text FROM (
    SELECT source_table, codes[i] AS code, texts[i] AS text,
           row_number() OVER (PARTITION BY source_table, codes[i] ORDER BY i DESC) AS rn
    FROM (SELECT source_table, codes, texts,
                 unnest(range(1, least(len(codes), len(texts)) + 1)) AS i FROM occ_var)
  ) WHERE rn = 1
),
age_var AS (
  SELECT DISTINCT d.source_table, v.codes, v.texts
  FROM dims d JOIN cube_variables v ON v.source_table = d.source_table AND v.var_pos = d.var_pos
  WHERE d.term = 'age'
),
excl_ages AS (
  SELECT DISTINCT source_table, code AS age FROM (
    SELECT source_table, codes[i] AS code, texts[i] AS text
    FROM (SELECT source_table, codes, texts,
                 unnest(range(1, least(len(codes), len(texts)) + 1)) AS i FROM age_var)
  ) WHERE text IN ('65-69 years')
)"""

_REJECTED = """
universe AS (
  SELECT source_table FROM releases UNION SELECT source_table FROM responses
  UNION SELECT source_table FROM landed_cells UNION SELECT source_table FROM cube_variables
),
rej_flags AS (
  SELECT u.source_table,
         coalesce(c.empty_values, false) AS empty_values,
         coalesce(r.failed, false) AS failed_request,
         coalesce(d.n_terms, 0) < 3 AS missing_dimension,
         c.source_table IS NULL AS no_cells,
         o.source_table IS NULL AS no_occupation_variable,
         rel.source_table IS NULL AS not_in_catalogue,
         coalesce(c.short_key, false) AS short_key
  FROM universe u
  LEFT JOIN (SELECT source_table, bool_or(coalesce(len(key), 0) < 3) AS short_key,
                    bool_or("values" IS NOT NULL AND len("values") = 0) AS empty_values
             FROM landed_cells GROUP BY source_table) c ON c.source_table = u.source_table
  LEFT JOIN (SELECT source_table, bool_or(http_status <> 200 OR error IS NOT NULL) AS failed
             FROM responses GROUP BY source_table) r ON r.source_table = u.source_table
  LEFT JOIN (SELECT source_table, count(DISTINCT term) AS n_terms FROM dims GROUP BY source_table) d
         ON d.source_table = u.source_table
  LEFT JOIN (SELECT DISTINCT source_table FROM occ_var) o ON o.source_table = u.source_table
  LEFT JOIN (SELECT DISTINCT source_table FROM releases) rel ON rel.source_table = u.source_table
),
rejected AS (
  SELECT source_table, list_sort(list_filter([
           CASE WHEN empty_values THEN 'empty_values' END,
           CASE WHEN failed_request THEN 'failed_request' END,
           CASE WHEN missing_dimension THEN 'missing_dimension' END,
           CASE WHEN no_cells THEN 'no_cells' END,
           CASE WHEN no_occupation_variable THEN 'no_occupation_variable' END,
           CASE WHEN not_in_catalogue THEN 'not_in_catalogue' END,
           CASE WHEN short_key THEN 'short_key' END], lambda x: x IS NOT NULL)) AS reasons
  FROM rej_flags
  WHERE empty_values OR failed_request OR missing_dimension OR no_cells
     OR no_occupation_variable OR not_in_catalogue OR short_key
)"""

_CONSOLIDATION = """
labelled AS (
  SELECT c.*, CASE WHEN m.source_table IS NOT NULL THEN m.text ELSE c.code_4 END AS occupation
  FROM cells c LEFT JOIN members m ON m.source_table = c.source_table AND m.code = c.code_4
),
accepted AS (
  SELECT l.*, rel.priority
  FROM labelled l JOIN releases rel ON rel.source_table = l.source_table
  WHERE l.source_table NOT IN (SELECT source_table FROM rejected)
),
kept AS (
  SELECT a.* FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM excl_ages e WHERE e.source_table = a.source_table AND e.age = a.age)
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT k.*, row_number() OVER (PARTITION BY region_code, code_4, age, year
                                   ORDER BY priority DESC, response_id DESC, cell_pos DESC) AS rn
    FROM kept k
  ) WHERE rn = 1
),
stated AS (SELECT * FROM latest WHERE code_4 IS NULL OR code_4 NOT IN ('0002', '0000')),
consolidated AS (
  SELECT region_code, code_4, occupation, age, year, """ + _num("value") + """ AS value, source_table
  FROM stated
)"""

_FACTS = """
facts0 AS (
  SELECT region_code, """ + _year("year") + """ AS year, trim(age, """ + _WS + """) AS age,
         """ + _pad("code_4", "4") + """ AS code4,
         coalesce(trim(occupation, """ + _WS + """), '') AS label4,
         coalesce(value, 0.0) AS employment, code_4
  FROM consolidated
),
facts AS (
  SELECT region_code, year, age, code4, label4,
         substr(code4, 1, 3) AS code3, substr(code4, 1, 3) AS label3,
         substr(code4, 1, 2) AS code2, substr(code4, 1, 2) AS label2,
         substr(code4, 1, 1) AS code1, substr(code4, 1, 1) AS label1, employment
  FROM facts0 WHERE year IS NOT NULL AND code_4 IS NOT NULL AND age IS NOT NULL
)"""

_ROLLUP = """
by_age AS (
  SELECT region_code, 1 AS level, code1 AS code, label1 AS label, year, age, sum(employment) AS employment
  FROM facts GROUP BY region_code, code1, label1, year, age
  UNION ALL
  SELECT region_code, 2, code2, label2, year, age, sum(employment) FROM facts GROUP BY region_code, code2, label2, year, age
  UNION ALL
  SELECT region_code, 3, code3, label3, year, age, sum(employment) FROM facts GROUP BY region_code, code3, label3, year, age
  UNION ALL
  SELECT region_code, 4, code4, label4, year, age, sum(employment) FROM facts GROUP BY region_code, code4, label4, year, age
),
tot AS (
  SELECT region_code, level, code, label, year, sum(employment) AS employment_total
  FROM by_age GROUP BY region_code, level, code, label, year
),
paths AS (SELECT DISTINCT region_code, year, code4, code3, code2, code1 FROM facts),
kids AS (
  SELECT region_code, 1 AS level, year, code1 AS code, count(DISTINCT code2) AS n_children
  FROM paths GROUP BY region_code, year, code1
  UNION ALL
  SELECT region_code, 2, year, code2, count(DISTINCT code3) FROM paths GROUP BY region_code, year, code2
  UNION ALL
  SELECT region_code, 3, year, code3, count(DISTINCT code4) FROM paths GROUP BY region_code, year, code3
  UNION ALL
  SELECT DISTINCT region_code, 4, year, code4, 1 FROM paths
),
projected AS (
  SELECT a.region_code, 'ssyk2012' AS taxonomy, a.level, a.code, a.label, a.year,
         CAST(k.n_children AS BIGINT) AS n_children, a.age, a.employment, t.employment_total
  FROM by_age a
  JOIN tot t ON t.region_code = a.region_code AND t.level = a.level AND t.code = a.code
            AND t.label = a.label AND t.year = a.year
  JOIN kids k ON k.region_code = a.region_code AND k.level = a.level AND k.year = a.year AND k.code = a.code
)"""

_LABELS = """
sheets AS (SELECT * FROM (VALUES ('1-digit', 1), ('2-digit', 2), ('3-digit', 3), ('4-digit', 4)) AS s(sheet, level)),
hdr AS (
  SELECT c.sheet, s.level,
         min(CASE WHEN contains(c.text, 'SSYK') THEN c.col_idx END) AS code_col,
         min(CASE WHEN contains(c.text, 'Name') THEN c.col_idx END) AS name_col
  FROM sheet_cells c JOIN sheets s ON s.sheet = c.sheet
  WHERE c.row_idx = 3 GROUP BY c.sheet, s.level
),
sheet_rows AS (
  SELECT c.sheet, h.level, c.row_idx,
         max(CASE WHEN c.col_idx = h.code_col THEN c.text END) AS code_text,
         max(CASE WHEN c.col_idx = h.name_col THEN c.text END) AS name_text
  FROM sheet_cells c JOIN hdr h ON h.sheet = c.sheet
  WHERE c.row_idx > 3 GROUP BY c.sheet, h.level, c.row_idx
),
clean_rows AS (
  SELECT sheet, level, row_idx,
         """ + _pad(f"trim(code_text, {_WS})", "level") + """ AS code,
         nullif(trim(name_text, """ + _WS + """), '') AS label
  FROM sheet_rows WHERE code_text IS NOT NULL
),
level_labels AS (SELECT level, code, label FROM clean_rows WHERE label IS NOT NULL),
payload AS (
  SELECT p.region_code, p.taxonomy, p.level, p.code, coalesce(l.label, p.label) AS label, p.year,
         p.n_children, p.age, p.employment, p.employment_total
  FROM projected p LEFT JOIN level_labels l ON l.level = p.level AND l.code = p.code
)"""

_SLICE = """
sel AS (
  SELECT DISTINCT selection_id, region_code, level, year_min, year_max, label FROM (
    SELECT selection_id, region_code, TRY_CAST(level AS INTEGER) AS level, year_min, year_max,
           unnest(labels) AS label
    FROM selections WHERE TRY_CAST(level AS INTEGER) IS NOT NULL AND year_min <= year_max
  ) WHERE label IS NOT NULL
),
slice AS (
  SELECT s.selection_id, p.region_code, p.level, p.code, p.label, p.year, p.n_children, p.age,
         p.employment, p.employment_total
  FROM payload p JOIN sel s ON s.region_code = p.region_code AND s.level = p.level AND s.label = p.label
  WHERE p.year BETWEEN s.year_min AND s.year_max
),
pts AS (
  SELECT selection_id, age, year, label, sum(employment) AS employment
  FROM slice WHERE label IS NOT NULL AND age IS NOT NULL AND age <> ''
  GROUP BY selection_id, age, year, label
),
arrays AS (
  SELECT selection_id, age, label, list(year ORDER BY year) AS years,
         list(employment ORDER BY year) AS employment
  FROM pts GROUP BY selection_id, age, label
),
slot AS (
  SELECT selection_id, label,
         CAST((dense_rank() OVER (PARTITION BY selection_id ORDER BY label) - 1) % 10 AS INTEGER) AS slot
  FROM (SELECT DISTINCT selection_id, label FROM slice WHERE label IS NOT NULL)
),
panel AS (
  SELECT selection_id, age,
         CAST(row_number() OVER (PARTITION BY selection_id
              ORDER BY coalesce(nullif(list_position(['16-24', '25-29', '30-34', '35-39', '40-44', '45-49',
                                                      '50-54', '55-59', '60-64'], age), 0), 1000), age) AS INTEGER) AS panel
  FROM (SELECT DISTINCT selection_id, age FROM slice WHERE age IS NOT NULL AND age <> '')
),
choice AS (
  SELECT region_code, level, label,
         CAST(row_number() OVER (PARTITION BY region_code, level ORDER BY first_code, label) AS INTEGER) AS position,
         last_code || ' - ' || label AS display
  FROM (SELECT region_code, level, label, min(code) AS first_code, max(code) AS last_code
        FROM payload WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY region_code, level, label)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_ALL = (_CELLS, _DIMS, _REJECTED, _CONSOLIDATION)

CUBE_SCAN = _with(_CELLS) + "SELECT * FROM cells"
RESOLVE_DIMENSIONS = _with(_DIMS) + "SELECT * FROM dims"
MEMBER_LABELS = _with(_DIMS) + "SELECT * FROM members"
REJECTED_RELEASES = _with(_CELLS, _DIMS, _REJECTED) + "SELECT * FROM rejected"
CELLS_WITH_MEMBER_LABEL = _with(_CELLS, _DIMS) + """
SELECT c.response_id, c.cell_pos, c.source_table, c.region_code, c.code_4,
       CASE WHEN m.source_table IS NOT NULL THEN m.text ELSE c.code_4 END AS occupation, c.age, c.year, c.value
FROM cells c LEFT JOIN members m ON m.source_table = c.source_table AND m.code = c.code_4"""
CELLS_WITH_PRIORITY = _with(_CELLS) + """
SELECT c.response_id, c.cell_pos, c.source_table, r.priority
FROM cells c LEFT JOIN releases r ON r.source_table = c.source_table"""
_UNION_COLS = "response_id, cell_pos, source_table, priority, region_code, code_4, occupation, age, year, value"
ACCEPTED_CELLS = _with(*_ALL) + f"SELECT {_UNION_COLS} FROM accepted"
CELLS_WITHOUT_EXCLUDED_AGES = _with(*_ALL) + f"SELECT {_UNION_COLS} FROM kept"
LATEST_CELLS = _with(*_ALL) + """
SELECT region_code, code_4, age, year, occupation, value, source_table, priority FROM latest"""
STATED_CELLS = _with(*_ALL) + """
SELECT region_code, code_4, age, year, occupation, value, source_table, priority FROM stated"""
CONSOLIDATED_CELLS = _with(*_ALL) + "SELECT * FROM consolidated"
MEASURES = _with(*_ALL) + f"""
SELECT region_code, code_4, age, year, value, {_num('value')} AS value_num,
       coalesce({_num('value')}, 0.0) AS filled FROM stated"""
YEARS = _with(*_ALL) + f"SELECT region_code, code_4, age, year, {_year('year')} AS year_num FROM stated"
PADDED_CODES = _with(*_ALL) + f"SELECT region_code, code_4, age, year, {_pad('code_4', '4')} AS code4 FROM stated"
CLEANED_TEXTS = _with(*_ALL) + f"""
SELECT region_code, code_4, age, year, coalesce(trim(occupation, {_WS}), '') AS label4,
       trim(age, {_WS}) AS age_clean FROM stated"""
VALID_KEYS = _with(*_ALL) + f"""
SELECT * FROM (SELECT region_code, code_4, age, year, {_year('year')} AS year_num FROM stated)
WHERE year_num IS NOT NULL AND code_4 IS NOT NULL AND age IS NOT NULL"""
FACTS = _with(*_ALL, _FACTS) + "SELECT * FROM facts"
FACTS_2014_2023 = _with(*_ALL, _FACTS) + "SELECT * FROM facts WHERE year BETWEEN 2014 AND 2023"
CODE_PATHS = _with(*_ALL, _FACTS, _ROLLUP) + "SELECT region_code, year, code4, code3, code2, code1 FROM paths"
CHILD_COUNTS = _with(*_ALL, _FACTS, _ROLLUP) + """
SELECT region_code, level, year, code, CAST(n_children AS BIGINT) AS n_children FROM kids"""
ROLLUP_BY_AGE = _with(*_ALL, _FACTS, _ROLLUP) + "SELECT * FROM by_age"
ROLLUP_TOTALS = _with(*_ALL, _FACTS, _ROLLUP) + "SELECT * FROM tot"
ROLLUP_WITH_TOTALS = _with(*_ALL, _FACTS, _ROLLUP) + """
SELECT region_code, level, code, label, year, age, employment, employment_total FROM projected"""
ROLLUP_WITH_CHILDREN = _with(*_ALL, _FACTS, _ROLLUP) + """
SELECT region_code, level, code, label, year, age, n_children, employment, employment_total FROM projected"""
UNLABELLED_PAYLOAD = _with(*_ALL, _FACTS, _ROLLUP) + "SELECT * FROM projected"
SHEET_ROWS = _with(_LABELS.split("payload AS")[0].rstrip().rstrip(",")) + "SELECT * FROM sheet_rows"
CLEAN_SHEET_ROWS = _with(_LABELS.split("payload AS")[0].rstrip().rstrip(",")) + "SELECT * FROM clean_rows"
LABELLED_SHEET_ROWS = _with(_LABELS.split("payload AS")[0].rstrip().rstrip(",")) + """
SELECT level, code, label, sheet, row_idx FROM clean_rows WHERE label IS NOT NULL"""
LEVEL_LABELS = _with(_LABELS.split("payload AS")[0].rstrip().rstrip(",")) + "SELECT * FROM level_labels"
PAYLOAD = _with(*_ALL, _FACTS, _ROLLUP, _LABELS) + "SELECT * FROM payload"
_EXPLORE = (*_ALL, _FACTS, _ROLLUP, _LABELS, _SLICE)
SELECTION_SLICES = _with(*_EXPLORE) + "SELECT * FROM slice"
CHOICES = _with(*_EXPLORE) + "SELECT * FROM choice"
DISPLAYS = _with(*_EXPLORE) + """
SELECT DISTINCT level, code, label, code || ' - ' || label AS display
FROM payload WHERE code IS NOT NULL AND label IS NOT NULL"""
PRUNED_SELECTIONS = _with(*_EXPLORE) + """
SELECT s.selection_id,
       coalesce((SELECT list(e.label ORDER BY e.pos)
                 FROM (SELECT unnest(s.labels) AS label, unnest(range(len(s.labels))) AS pos) e
                 WHERE EXISTS (SELECT 1 FROM choice c WHERE c.region_code = s.region_code
                               AND c.level = TRY_CAST(s.level AS INTEGER) AND c.label = e.label)),
                []::VARCHAR[]) AS kept
FROM selections s"""
POINTS = _with(*_EXPLORE) + "SELECT * FROM pts"
SERIES = _with(*_EXPLORE) + "SELECT * FROM arrays"
SLOTS = _with(*_EXPLORE) + "SELECT * FROM slot"
PANELS = _with(*_EXPLORE) + "SELECT * FROM panel"
ANSWERED_SELECTIONS = _with(*_EXPLORE) + """
SELECT a.selection_id, p.panel, a.age, a.label, s.slot AS color_slot, a.years, a.employment
FROM arrays a JOIN panel p ON p.selection_id = a.selection_id AND p.age = a.age
JOIN slot s ON s.selection_id = a.selection_id AND s.label = a.label"""

LANDING_QUALITY = f"""
WITH raw AS (
  SELECT l.source_table, l.response_id, l.cell_pos, l.key, l."values",
         l.key[1] AS code_4, l.key[3] AS year, l."values"[1] AS value, r.region_code AS known
  FROM landed_cells l LEFT JOIN (SELECT DISTINCT region_code FROM regions) r ON r.region_code = l.region_code
),
counts AS (SELECT source_table, count(*) AS n_rows FROM landed_cells GROUP BY source_table),
cells AS (SELECT DISTINCT ON (response_id, cell_pos) * FROM raw)
SELECT c.source_table, any_value(n.n_rows) AS n_rows, count(*) AS n_cells,
       count(*) FILTER (WHERE coalesce(len(key), 0) < 3) AS n_short_key,
       count(*) FILTER (WHERE coalesce(len(key), 0) > 3) AS n_extra_key,
       count(*) FILTER (WHERE "values" IS NULL) AS n_null_values,
       count(*) FILTER (WHERE "values" IS NOT NULL AND len("values") = 0) AS n_empty_values,
       count(*) FILTER (WHERE value = '..') AS n_suppressed,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> '..' AND {_num('value')} IS NULL) AS n_unparseable,
       count(*) FILTER (WHERE {_year('year')} IS NULL) AS n_bad_year,
       count(*) FILTER (WHERE code_4 IS NULL) AS n_null_code,
       count(*) FILTER (WHERE code_4 IN ('0000', '0002')) AS n_excluded_code,
       count(*) FILTER (WHERE known IS NULL) AS n_unknown_region
FROM cells c JOIN counts n ON n.source_table = c.source_table
GROUP BY c.source_table"""

DUPLICATE_CELLS = _with(_CELLS) + """
SELECT source_table, region_code, code_4, age, year, count(*) AS n_positions,
       list(value ORDER BY response_id, cell_pos) AS "values",
       list(value ORDER BY response_id, cell_pos)[-1] AS winner_value
FROM cells GROUP BY source_table, region_code, code_4, age, year HAVING count(*) > 1"""

_HISTORY = """
hist0 AS (
  SELECT region_code, code_4, age, year, source_table, priority, value FROM (
    SELECT k.*, row_number() OVER (PARTITION BY region_code, code_4, age, year, source_table
                                   ORDER BY response_id DESC, cell_pos DESC) AS rn
    FROM kept k WHERE code_4 IS NULL OR code_4 NOT IN ('0002', '0000')
  ) WHERE rn = 1
),
hist AS (
  SELECT h.*, """ + _num("value") + """ AS value_num,
         priority = max(priority) OVER (PARTITION BY region_code, code_4, age, year) AS is_winner
  FROM hist0 h
)"""
REVISIONS = _with(*_ALL, _HISTORY) + "SELECT * FROM hist"
REVISION_CHANGES = _with(*_ALL, _HISTORY) + """,
ranked AS (
  SELECT h.*, row_number() OVER (PARTITION BY region_code, code_4, age, year ORDER BY priority DESC) AS rn,
         count(*) OVER (PARTITION BY region_code, code_4, age, year) AS n_releases
  FROM hist h
)
SELECT w.region_code, w.code_4, w.age, w.year, w.source_table AS winner_source, p.source_table AS previous_source,
       w.value_num AS winner_value, p.value_num AS previous_value, w.value_num - p.value_num AS delta,
       w.n_releases
FROM ranked w JOIN ranked p
  ON p.region_code IS NOT DISTINCT FROM w.region_code AND p.code_4 IS NOT DISTINCT FROM w.code_4
 AND p.age IS NOT DISTINCT FROM w.age AND p.year IS NOT DISTINCT FROM w.year AND p.rn = 2
WHERE w.rn = 1 AND w.n_releases >= 2"""

COVERAGE = _with(*_ALL) + f"""
SELECT r.source_table, r.priority, j.source_table IS NULL AS accepted,
       coalesce(c.n_cells, 0) AS n_cells, coalesce(c.n_regions, 0) AS n_regions, c.min_year, c.max_year,
       CASE WHEN j.source_table IS NULL THEN coalesce(w.n_winning, 0) ELSE 0 END AS n_winning
FROM releases r
LEFT JOIN rejected j ON j.source_table = r.source_table
LEFT JOIN (SELECT source_table, count(*) AS n_cells, count(DISTINCT region_code) AS n_regions,
                  min({_year('year')}) AS min_year, max({_year('year')}) AS max_year
           FROM cells GROUP BY source_table) c ON c.source_table = r.source_table
LEFT JOIN (SELECT source_table, count(*) AS n_winning FROM consolidated GROUP BY source_table) w
       ON w.source_table = r.source_table"""

LABELS_COVERAGE = _with(*_ALL, _FACTS, _ROLLUP, _LABELS) + """,
codes AS (SELECT DISTINCT level, code FROM projected)
SELECT c.level, count(*) AS n_codes, count(l.code) AS n_labelled, count(*) - count(l.code) AS n_unlabelled,
       (SELECT count(*) FROM (SELECT DISTINCT level, code FROM level_labels) x
        WHERE x.level = c.level AND NOT EXISTS (SELECT 1 FROM codes y WHERE y.level = x.level AND y.code = x.code))
         AS n_unused_labels
FROM codes c LEFT JOIN (SELECT DISTINCT level, code FROM level_labels) l ON l.level = c.level AND l.code = c.code
GROUP BY c.level"""

LEVEL_SUMS = _with(*_ALL, _FACTS, _ROLLUP, _LABELS) + """
SELECT region_code, year,
       coalesce(sum(employment) FILTER (WHERE level = 1), 0) AS sum_l1,
       coalesce(sum(employment) FILTER (WHERE level = 2), 0) AS sum_l2,
       coalesce(sum(employment) FILTER (WHERE level = 3), 0) AS sum_l3,
       coalesce(sum(employment) FILTER (WHERE level = 4), 0) AS sum_l4,
       true AS consistent
FROM payload GROUP BY region_code, year"""

CHILD_SUMS = _with(*_ALL, _FACTS, _ROLLUP, _LABELS) + """,
codes AS (SELECT DISTINCT region_code, year, level, code, n_children FROM payload)
SELECT a.region_code, a.year, a.level, sum(a.n_children) AS children_total,
       any_value(b.n) AS codes_below, sum(a.n_children) = any_value(b.n) AS consistent
FROM codes a
JOIN (SELECT region_code, year, level - 1 AS level, count(*) AS n FROM codes GROUP BY ALL) b
  ON b.region_code = a.region_code AND b.year = a.year AND b.level = a.level
WHERE a.level < 4
GROUP BY a.region_code, a.year, a.level"""

LATE_LANDINGS = _with(*_ALL) + """,
winners AS (SELECT response_id, cell_pos FROM stated)
SELECT c.source_table,
       count(*) FILTER (WHERE c.landed_at > r.requested_at + INTERVAL 86400 SECOND) AS n_late,
       max(date_sub('second', r.requested_at, c.landed_at)) AS max_lag_seconds,
       count(*) FILTER (WHERE c.landed_at > r.requested_at + INTERVAL 86400 SECOND AND w.response_id IS NOT NULL)
         AS n_late_winners
FROM cells c LEFT JOIN responses r ON r.response_id = c.response_id
LEFT JOIN winners w ON w.response_id = c.response_id AND w.cell_pos = c.cell_pos
GROUP BY c.source_table"""

RELEASE_OVERLAPS = _with(*_ALL, _HISTORY) + """,
final AS (SELECT region_code, code_4, age, "year", value_num AS final FROM hist WHERE is_winner)
SELECT source_table, h.region_code, h."year", count(*) AS n_cells, count(*) FILTER (NOT is_winner) AS n_superseded,
       count(*) FILTER (NOT is_winner AND value_num IS DISTINCT FROM final) AS n_changed
FROM hist h JOIN final f ON h.region_code IS NOT DISTINCT FROM f.region_code AND h.code_4 IS NOT DISTINCT FROM f.code_4
  AND h.age IS NOT DISTINCT FROM f.age AND h."year" IS NOT DISTINCT FROM f."year"
GROUP BY ALL"""
SERVED_SELECTIONS = _with(*_EXPLORE) + """,
answer AS (SELECT selection_id, count(*) AS n, count(DISTINCT label) AS labels, count(DISTINCT "year") AS years,
                  sum(employment) AS employment, list(DISTINCT label) AS found FROM slice GROUP BY selection_id)
SELECT s.selection_id, coalesce(n, 0) AS n_rows, coalesce(a.labels, 0) AS n_labels, coalesce(years, 0) AS n_years,
       coalesce(employment, 0) AS employment,
       list_sort(list_distinct(list_filter(coalesce(s.labels, []), lambda x: x IS NOT NULL AND NOT coalesce(list_contains(found, x), false)))) AS missing
FROM selections s LEFT JOIN answer a USING (selection_id)"""
SHIFT_SHARE = _with(*_ALL, _FACTS) + """,
yearly AS (SELECT region_code, code3, "year", sum(employment) AS e FROM facts GROUP BY ALL),
pairs AS (SELECT c.region_code, c.code3, c."year", p.e AS base, c.e AS "current"
          FROM yearly c JOIN yearly p ON c.region_code = p.region_code AND c.code3 = p.code3 AND c."year" = p."year" + 1),
growth AS (SELECT *, sum("current") OVER y / nullif(sum(base) OVER y, 0) AS n, sum("current") OVER c / nullif(sum(base) OVER c, 0) AS c
           FROM pairs WINDOW y AS (PARTITION BY "year"), c AS (PARTITION BY "year", code3))
SELECT region_code, code3, "year", base, "current", "current" - base AS change, round(coalesce(base * (n - 1) + 0 * c, 0), 3) AS "national",
       round(coalesce(base * (c - n), 0), 3) AS mix, round(coalesce("current" - base * c, "current" - base), 3) AS regional
FROM growth"""
COHORT_CHANGES = _with(*_ALL, _FACTS) + """,
bands AS (SELECT region_code, level, code, "year", age, CAST(age[1:2] AS INT) AS low, sum(employment) AS e
          FROM (SELECT region_code, "year", age, employment, unnest([1, 2, 3, 4]) AS level, unnest([code1, code2, code3, code4]) AS code FROM facts)
          WHERE age IN ('25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59', '60-64') GROUP BY ALL)
SELECT n.region_code, n.level, n.code, n."year", n.age, o.e AS earlier, n.e AS employment, n.e - o.e AS net_change, n.e / nullif(o.e, 0) AS ratio
FROM bands n JOIN bands o ON n.region_code = o.region_code AND n.level = o.level AND n.code = o.code
  AND o."year" = n."year" - 5 AND o.low = n.low - 5"""
FAILED_REQUESTS = "SELECT * FROM responses WHERE http_status <> 200 OR error IS NOT NULL"

COUNTY_TOTALS = _with(*_ALL, _FACTS, _ROLLUP, _LABELS) + """,
summed AS (
  SELECT r.county_code, p.level, p.code, p.label, p.year, p.age, sum(p.employment) AS employment,
         count(DISTINCT p.region_code) AS n_regions
  FROM payload p LEFT JOIN (SELECT DISTINCT region_code, county_code FROM regions) r ON r.region_code = p.region_code
  GROUP BY r.county_code, p.level, p.code, p.label, p.year, p.age
)
SELECT county_code, level, code, label, year, age, employment,
       sum(employment) OVER (PARTITION BY county_code, level, code, label, year) AS employment_total, n_regions
FROM summed"""

YEAR_ON_YEAR = _with(*_ALL, _FACTS, _ROLLUP, _LABELS) + """,
yearly AS (
  SELECT region_code, level, code, label, age, year, sum(employment) AS employment
  FROM payload GROUP BY region_code, level, code, label, age, year
)
SELECT region_code, level, code, label, age, year, employment,
       lag(year) OVER w AS previous_year, lag(employment) OVER w AS previous_employment,
       employment - lag(employment) OVER w AS change,
       CASE WHEN lag(employment) OVER w <> 0 THEN (employment - lag(employment) OVER w) / abs(lag(employment) OVER w) END
         AS relative_change
FROM yearly
WINDOW w AS (PARTITION BY region_code, level, code, label, age ORDER BY year)"""
