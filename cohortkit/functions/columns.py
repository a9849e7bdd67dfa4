"""Column expressions used across the analyses. All are native Spark expressions.

They mirror the small vector helpers of an R analysis (trimming and upper-casing
codes, ``parse_number``, rounded ages, factor labels, p-value formatting) but
evaluate inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\u000b"))


def clean_code(c: str | Column) -> Column:
    """Diagnosis code in canonical case: trimmed and upper-cased. Null stays null."""
    return F.upper(strip_ws(c))


# Canonical diagnosis code: a capital letter, two digits, optionally a dot and one digit.
CANONICAL_CODE = r"^[A-Z][0-9]{2}(\.[0-9])?\z"


def code_fault(c: str | Column) -> Column:
    """Kind of fault of a stored code: null when canonical, else space/case/no_dot/other."""
    c = _col(c)
    return (F.when(c.rlike(CANONICAL_CODE), F.lit(None).cast("string"))
            .when(c.rlike(r"^\s|\s$"), F.lit("space"))
            .when(F.upper(c).rlike(CANONICAL_CODE), F.lit("case"))
            .when(c.rlike(r"^[A-Za-z][0-9]{3}\z"), F.lit("no_dot"))
            .otherwise(F.lit("other")))


def parse_number(c: str | Column) -> Column:
    """First number in a text, like R's ``parse_number``: sign kept, commas and spaces ignored.

    Returns a double, or null when the text holds no number (``NA``, empty, null).
    """
    s = F.regexp_replace(_col(c), r"[,\s]", "")
    num = F.regexp_extract(s, r"-?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?", 0)
    return F.when(num == "", F.lit(None).cast("double")).otherwise(num.try_cast("double"))


def age_at(event: str | Column, dob: str | Column, method: str = "round") -> Column:
    """Age in whole years: days from ``dob`` to ``event`` over 365.25.

    ``method="round"`` rounds half to even (a whole number of days never lands on a tie);
    ``method="floor"`` gives completed years.
    """
    years = F.datediff(_col(event), _col(dob)) / F.lit(365.25)
    if method == "floor":
        return F.floor(years).cast("int")
    return F.bround(years, 0).cast("int")


def label_levels(c: str | Column, labels: dict) -> Column:
    """Map codes to labels (e.g. 0 -> 'Male'); values outside the map give null."""
    m = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.try_element_at(m, _col(c))


SEX_LABELS = {0: "Male", 1: "Female"}


def inverse_logit(c: str | Column) -> Column:
    """Log-odds to probability."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))


def format_p_value(c: str | Column) -> Column:
    """p rounded half to even to 3 places as text without trailing zeros; '<0.001' when 0."""
    r = F.bround(_col(c), 3)
    text = F.regexp_replace(F.format_number(r, 3).cast("string"), r"\.?0+$", "")
    return (F.when(_col(c).isNull(), F.lit(None).cast("string"))
            .when(r == 0, F.lit("<0.001"))
            .otherwise(F.regexp_replace(text, ",", "")))


def whole_number_text(c: str | Column) -> Column:
    """Number as text, whole numbers without decimals (1.0 -> '1', 2.5 -> '2.5')."""
    c = _col(c)
    return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))
