"""Cleansing rules for raw extract columns.

Every rule takes column names or Columns and returns a Column, so a table's
rules compose into a single projection that Catalyst collapses and runs in
whole-stage generated code. Cleansing repairs values and never removes a
row. A null input makes a comparison unknown, so null takes the rule's
default unless the rule says otherwise. NaN is treated as null by the
numeric rules. Rounding is half-up, as Spark's ``round`` does.

Rules are ANSI-safe: casts use ``try_cast`` and parsing uses ``try_*``
functions, so malformed text yields null in both ANSI and legacy modes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    """A Column for a name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def full_pattern(pattern: str) -> str:
    """Anchor a regular expression so it must match the whole value.

    ``\\z`` is used instead of ``$`` because Java's ``$`` also matches
    before a final line break.
    """
    return f"^(?:{pattern})\\z"


def as_double(c: ColumnOrName) -> Column:
    """The value as a double, with NaN and infinities turned into null."""
    value = col(c).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def rounded(c: Column, scale: int | None) -> Column:
    return c if scale is None else F.round(c, scale)


def cast_key(c: ColumnOrName, dtype: str = "int") -> Column:
    """A key in the given integer type; text or overflow becomes null."""
    return col(c).try_cast(dtype)


def business_code(key: ColumnOrName, prefix: str, width: int = 6) -> Column:
    """Prefix plus the key left-padded with zeros to at least ``width`` digits.

    Longer keys are kept whole rather than cut, so codes never collide.
    A null key gives a null code.
    """
    text = col(key).cast("string")
    padded = F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))
    return F.concat(F.lit(prefix), padded)


def proper_case(c: ColumnOrName) -> Column:
    """Trim spaces, capitalise each space-separated word, lower the rest."""
    return F.initcap(F.trim(col(c)))


def upper_case(c: ColumnOrName) -> Column:
    """Trim spaces, then upper-case."""
    return F.upper(F.trim(col(c)))


def strip(c: ColumnOrName) -> Column:
    """Trim spaces only."""
    return F.trim(col(c))


def normalize_address(c: ColumnOrName) -> Column:
    """Trim spaces, upper-case, then collapse every white-space run to one space."""
    return F.regexp_replace(upper_case(c), r"\s+", " ")


def join_names(*parts: ColumnOrName) -> Column:
    """Join with one space, skipping nulls; empty text is kept."""
    return F.concat_ws(" ", *[col(p) for p in parts])


def in_domain(c: ColumnOrName, values: Iterable[str], default: str | None = None) -> Column:
    """Keep a listed value (exact match: case and spaces count), else the default."""
    c = col(c)
    kept = F.when(c.isin(list(values)), c)
    return kept if default is None else kept.otherwise(F.lit(default))


def matching(c: ColumnOrName, pattern: str) -> Column:
    """Keep a value that fully matches the pattern, else null."""
    c = col(c)
    return F.when(c.rlike(full_pattern(pattern)), c)


def fill_null(c: ColumnOrName, default) -> Column:
    """Replace null with a constant."""
    return F.coalesce(col(c), F.lit(default))


def amount_or_zero(c: ColumnOrName, scale: int | None = 2) -> Column:
    """Round; null (and NaN) becomes 0.0; negatives are kept."""
    return F.coalesce(rounded(as_double(c), scale), F.lit(0.0))


def non_negative(c: ColumnOrName, scale: int | None = 2) -> Column:
    """Keep and round values of at least 0, otherwise (null too) 0.0."""
    v = as_double(c)
    return F.when(v >= 0, rounded(v, scale)).otherwise(F.lit(0.0))


def positive_or_null(c: ColumnOrName, scale: int | None = 2) -> Column:
    """Keep and round values above 0, otherwise null."""
    v = as_double(c)
    return F.when(v > 0, rounded(v, scale))


def in_range(c: ColumnOrName, lo: float, hi: float, default: float, scale: int | None = 2) -> Column:
    """Inclusive test on the unrounded value; outliers take the default, they are not clamped."""
    v = as_double(c)
    return F.when(v.between(lo, hi), rounded(v, scale)).otherwise(F.lit(float(default)))


def bounded_by(c: ColumnOrName, upper: ColumnOrName, scale: int | None = 2) -> Column:
    """Keep values within [0, upper]; anything else (null too) takes ``upper``."""
    v = as_double(c)
    upper = col(upper)
    return F.when(v.between(F.lit(0.0), upper), rounded(v, scale)).otherwise(upper)


def literal_map(mapping: Mapping) -> Column:
    """A map literal from a Python mapping."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Expand codes; unmapped values and null are unchanged."""
    c = col(c)
    return F.coalesce(F.try_element_at(literal_map(mapping), c), c)


def lookup(key: ColumnOrName, mapping: Mapping, default) -> Column:
    """Derive a value from another column, with a constant fallback."""
    return F.coalesce(F.try_element_at(literal_map(mapping), col(key)), F.lit(default))


def invert_groups(groups: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Turn {label: [member, ...]} into {member: label}."""
    return {member: label for label, members in groups.items() for member in members}


def override_by(c: ColumnOrName, key: ColumnOrName, mapping: Mapping) -> Column:
    """Overwrite the value when another column is in the mapping; otherwise keep it."""
    return F.coalesce(F.try_element_at(literal_map(mapping), col(key)), col(c))


def ensure_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Add the prefix unless the value already starts with it (case-sensitive); null stays null."""
    c = col(c)
    return F.when(c.startswith(prefix), c).otherwise(F.concat(F.lit(prefix), c))


ISO_DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
LOOSE_DATE_TEXT = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def parse_iso_date(c: ColumnOrName) -> Column:
    """Text exactly of the form yyyy-MM-dd naming a real date becomes that date, else null."""
    c = col(c)
    return F.when(c.rlike(full_pattern(ISO_DATE_TEXT)), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_iso_date(c: ColumnOrName) -> Column:
    """True for text exactly of the form yyyy-MM-dd naming a real Gregorian date."""
    return parse_iso_date(c).isNotNull()


def date_or_label(c: ColumnOrName, label: str = "unknown") -> Column:
    """Null becomes the label; text naming a real date (spaces around ignored) becomes
    that date as yyyy-MM-dd text; any other text becomes null."""
    c = col(c)
    text = F.trim(c)
    as_date = F.when(text.rlike(full_pattern(LOOSE_DATE_TEXT)), text.try_cast("date"))
    return F.when(c.isNull(), F.lit(label)).otherwise(as_date.cast("string"))


def yes_no(c: ColumnOrName) -> Column:
    """True becomes 'Y', false 'N', anything else null."""
    b = col(c).try_cast("boolean")
    return F.when(b, F.lit("Y")).when(~b, F.lit("N"))


def band_below(c: ColumnOrName, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """First band whose upper cut the value is below; the last label takes the rest (null too)."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("band_below needs one more label than cuts")
    c = col(c)
    expr = F.when(c < cuts[0], F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(c < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_at_least(c: ColumnOrName, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """First band whose lower cut the value reaches, scanning cuts in descending order;
    the last label takes the rest (null too)."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("band_at_least needs one more label than cuts")
    c = col(c)
    expr = F.when(c >= cuts[0], F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(c >= cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def flag(predicate: Column) -> Column:
    """'Y' when the predicate is true, 'N' when it is false or unknown."""
    return F.when(predicate, F.lit("Y")).otherwise(F.lit("N"))


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Unrounded a / b; null when b is zero or either side is null."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))
