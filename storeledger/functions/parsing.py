"""Column expressions that turn exported text into typed values.

Every parser is tolerant: a value that does not follow the rule becomes NULL
instead of failing the job, so one bad field never stops a load. All of them
are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted as "yes" by the protection-eligibility flag, after
# trimming and upper-casing.
TRUTHY_FLAGS = ("YES", "Y", "1", "TRUE")

# Date layouts tried in order: hire dates in the employee export and sale
# dates in the POS export.
HIRE_DATE_FORMATS = ("yyyy-M-d", "d-M-yyyy")
SALE_DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy")

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Removes outer spaces only; tabs and carriage returns stay."""
    return F.trim(_col(c))


def normalized(c: Column | str) -> Column:
    """Outer spaces removed and upper-cased; inner spaces and NULL stay."""
    return F.upper(trimmed(c))


def parse_int(c: Column | str) -> Column:
    """Optional sign and digits within 32 bits, outer spaces ignored; else NULL.

    '12.0', '1e2', blanks and values outside the int range are NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """A plain or scientific number rounded half away from zero to `scale` places.

    Unparsable text and values too large for the type are NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast(f"decimal({precision},{scale})"))


# Shape each date layout needs before it is worth trying: a layout is only
# attempted on text that starts the way it must, which keeps the parser off
# its slow failure path for the other layout.
_LAYOUT_SHAPE = {"yyyy-M-d": r"^[0-9]{4}-", "d-M-yyyy": r"^[0-9]{1,2}-", "d/M/yyyy": r"^[0-9]{1,2}/"}


def parse_date(c: Column | str, formats: tuple[str, ...]) -> Column:
    """The first layout that reads the trimmed text wins; invalid dates are NULL."""
    t = trimmed(c)
    tries = []
    for f in formats:
        shape = _LAYOUT_SHAPE.get(f)
        parsed = F.try_to_date(t, f)
        tries.append(F.when(t.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*tries)


def strip_carriage_returns(c: Column | str) -> Column:
    """Outer spaces, then every carriage return removed."""
    return F.regexp_replace(trimmed(c), "\r", "")


def yes_no_flag(c: Column | str) -> Column:
    """'YES' when the normalised text is a truthy form, otherwise 'NO' (NULL too)."""
    return F.when(normalized(c).isin(*TRUTHY_FLAGS), F.lit("YES")).otherwise(F.lit("NO"))


def repaired_department(c: Column | str) -> Column:
    """Normalised department with the two known misspelling families repaired."""
    n = normalized(c)
    return (
        F.when(n.contains("APLL"), F.lit("APPLIANCES"))
        .when(n.contains("MOBL"), F.lit("MOBILE"))
        .otherwise(n)
    )


def store_name(c: Column | str) -> Column:
    """Physical store from the sales line: CRs and outer spaces removed; empty is NULL."""
    s = F.trim(F.regexp_replace(_col(c), "\r", ""))
    return F.when(s != "", s)


def manager_ref(c: Column | str) -> Column:
    """Manager id text (CRs and outer spaces removed) read as a 32-bit integer."""
    return parse_int(F.regexp_replace(_col(c), "\r", ""))


def is_missing_text(c: Column | str) -> Column:
    """NULL, or empty once outer spaces are removed."""
    return _col(c).isNull() | (trimmed(c) == "")
