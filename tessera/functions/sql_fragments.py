"""DuckDB SQL fragments that restate the column rules of ``parsing``.

They are used to write independent oracle queries that state, in plain SQL,
what each job must return. Each fragment is a template over a column
expression; ``sql_round2`` rounds half away from zero on the shortest decimal
form of a double, which is how Spark rounds doubles.
"""

from __future__ import annotations


def sql_round2(x: str) -> str:
    return f"CAST(ROUND(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


def sql_month_number(m: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({m}, '[0-9]{{4}}-[0-9]{{1,2}}') "
        f"AND TRY_CAST(split_part({m}, '-', 2) AS INTEGER) BETWEEN 1 AND 12 "
        f"THEN TRY_CAST(split_part({m}, '-', 2) AS INTEGER) END"
    )


def sql_month_year(m: str) -> str:
    return f"CASE WHEN ({sql_month_number(m)}) IS NOT NULL THEN TRY_CAST(substr({m}, 1, 4) AS INTEGER) END"


def sql_quarter(month_num: str) -> str:
    return f"CAST(FLOOR((({month_num}) + 2) / 3) AS INTEGER)"


def sql_lease_years(t: str) -> str:
    return f"COALESCE(TRY_CAST(regexp_extract({t}, '([0-9]+)\\s*years?', 1) AS INTEGER), 0)"


def sql_lease_months_part(t: str) -> str:
    return f"COALESCE(TRY_CAST(regexp_extract({t}, '([0-9]+)\\s*months?', 1) AS INTEGER), 0)"


def sql_remaining_lease_months(t: str) -> str:
    return f"({sql_lease_years(t)} * 12 + {sql_lease_months_part(t)})"


def _sql_int_piece(p: str) -> str:
    return f"CASE WHEN regexp_full_match({p}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({p}) AS INTEGER) END"


def sql_storey_avg(s: str) -> str:
    lower = _sql_int_piece(f"string_split({s}, ' TO ')[1]")
    upper = _sql_int_piece(f"string_split({s}, ' TO ')[2]")
    return f"CAST((({lower}) + ({upper})) / 2.0 AS DOUBLE)"


def sql_price_per_sqm(price: str, area: str) -> str:
    return f"CASE WHEN {area} <> 0 THEN {price} / {area} END"


def sql_area_group(a: str) -> str:
    return (
        f"CASE WHEN {a} < 70 THEN '< 70 sqm' WHEN {a} < 80 THEN '70-79 sqm' "
        f"WHEN {a} < 90 THEN '80-89 sqm' ELSE '>= 90 sqm' END"
    )


def sql_floor_group(s: str) -> str:
    return (
        f"CASE WHEN {s} IN ('01 TO 03', '04 TO 06') THEN 'Low Floor' "
        f"WHEN {s} IN ('07 TO 09', '10 TO 12') THEN 'Mid Floor' ELSE 'High Floor' END"
    )


def sql_lease_status(t: str) -> str:
    head = f"split_part({t}, ' ', 1)"
    years = f"(CASE WHEN regexp_full_match({head}, '[+-]?[0-9]+') THEN TRY_CAST({head} AS INTEGER) END)"
    return (
        f"CASE WHEN {years} >= 90 THEN '1. Rat moi (>= 90 nam)' "
        f"WHEN {years} >= 70 THEN '2. Trung binh (70 - 89 nam)' "
        f"WHEN {years} >= 50 THEN '3. Cu (50 - 69 nam)' ELSE '4. Rat cu (< 50 nam)' END"
    )


SQL_SALES = "sales AS (SELECT DISTINCT * FROM resale_raw)"
