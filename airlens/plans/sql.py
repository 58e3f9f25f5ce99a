"""DuckDB text of the clean views, shared by the reference SQL of the jobs.

Each job module keeps, beside its code, SQL that states its result over the
stored tables (registered as views under their table names). The tests run
that SQL on DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from airlens.schema import PLACE_COLUMNS, READINGS, READINGS_TABLE_COLUMNS, SCORING_COLUMNS


def _clean_select(columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, dtype in columns:
        if dtype == "double":
            parts.append(f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}")
        elif name in PLACE_COLUMNS:
            t = f"regexp_replace({name}, '^\\s+|\\s+$', '', 'g')"
            parts.append(f"upper(substr({t}, 1, 1)) || lower(substr({t}, 2)) AS {name}")
        else:
            parts.append(name)
    return ",\n    ".join(parts)


CLEAN_READINGS = (
    "clean AS (\n  SELECT DISTINCT ON (id)\n    "
    + _clean_select(READINGS_TABLE_COLUMNS)
    + "\n  FROM readings\n)"
)

CLEAN_SCORING = (
    "clean_scoring AS (\n  SELECT DISTINCT ON (id)\n    "
    + _clean_select(SCORING_COLUMNS)
    + "\n  FROM scoring_rows\n)"
)

TRAINING = "training AS (SELECT * FROM clean WHERE pm2_5 IS NOT NULL)"

READINGS_LIST = ", ".join(READINGS)
READINGS_AND_TARGET_LIST = ", ".join(READINGS + ["pm2_5"])

DAY_NAME = "dayname(date)"

SEASON_BAND = (
    "CASE WHEN month IN (12, 1, 2) THEN 'high' "
    "WHEN month IN (6, 7, 8, 9, 10, 11) THEN 'medium' ELSE 'low' END"
)

# Fences of the target over the training rows, as one row (lo, hi).
TARGET_FENCES = (
    "fence AS (\n  SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM (\n"
    "    SELECT quantile_cont(pm2_5, 0.25) AS q1, quantile_cont(pm2_5, 0.75) AS q3 FROM training))"
)

FLAGGED = (
    "flagged AS (\n  SELECT t.*, CASE WHEN t.pm2_5 < f.lo OR t.pm2_5 > f.hi THEN 1 ELSE 0 END AS is_outlier\n"
    "  FROM training t, fence f)"
)

CALENDAR = (
    "calendar AS (\n  SELECT DISTINCT h.name AS holiday_name, h.description AS holiday_desc,\n"
    "    h.country.name AS holiday_country,\n"
    "    CAST(regexp_extract(h.date.iso, '^[^ :T]*', 0) AS DATE) AS holiday_date,\n"
    "    h.type[1] AS holiday_type, h.type AS holiday_types, h.locations AS holiday_loc\n"
    "  FROM (SELECT unnest(response.holidays) AS h FROM holiday_responses))"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
