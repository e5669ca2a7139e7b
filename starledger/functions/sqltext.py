"""The cleansing rules written as DuckDB SQL expressions.

These build the cross-check SQL that tests run in DuckDB to check the Spark
queries independently. Each helper takes and returns SQL expression text.
Money uses integer cents, so sums and half-up rounded means are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def values(items: Iterable[str]) -> str:
    return ", ".join(quote(v) for v in items)


def not_nan(x: str) -> str:
    """NaN as null."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def round_half_up(x: str, scale: int) -> str:
    """Round the value's shortest decimal text half-up, as Spark rounds doubles."""
    return f"round(try_cast(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), {scale})::DOUBLE"


def proper_case(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower(trim({x})), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def in_domain(x: str, items: Iterable[str], default: str | None = None) -> str:
    other = "NULL" if default is None else quote(default)
    return f"(CASE WHEN {x} IN ({values(items)}) THEN {x} ELSE {other} END)"


def matching(x: str, pattern: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {quote(pattern)}) THEN {x} END)"


def iso_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d')::DATE END)")


def date_or_label(x: str, label: str = "unknown") -> str:
    parsed = (f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
              f"THEN try_cast(trim({x}) AS DATE) END)")
    return f"(CASE WHEN {x} IS NULL THEN {quote(label)} ELSE strftime({parsed}, '%Y-%m-%d') END)"


def business_code(prefix: str, key: str) -> str:
    text = f"CAST({key} AS VARCHAR)"
    return f"({quote(prefix)} || CASE WHEN length({text}) >= 6 THEN {text} ELSE lpad({text}, 6, '0') END)"


def lookup(x: str, mapping: Mapping[str, str], default: str | None) -> str:
    whens = " ".join(f"WHEN {x} = {quote(k)} THEN {quote(v)}" for k, v in mapping.items())
    other = "NULL" if default is None else quote(default)
    return f"(CASE {whens} ELSE {other} END)"


def cents(x: str) -> str:
    """A two-decimal value as integer cents."""
    return f"CAST(round({x} * 100) AS BIGINT)"


def total(x: str) -> str:
    """Exact sum of two-decimal values, as a double."""
    return f"(sum({cents(x)}) / 100.0)"


def mean_r2(x: str) -> str:
    """Mean of non-negative two-decimal values, rounded half-up to two places."""
    c, n = f"sum({cents(x)})", f"count({x})"
    return f"(CASE WHEN {n} > 0 THEN ((2 * {c} + {n}) // (2 * {n})) / 100.0 END)"


def mean(x: str) -> str:
    return f"(sum({cents(x)}) / 100.0 / count({x}))"
