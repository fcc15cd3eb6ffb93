"""Column expressions that clean export text: missing markers, white space, numbers.

Every function returns a ``Column`` made of built-in Spark expressions, so cleaning
runs inside whole-stage code generation with no Python UDF. Given a column name,
a function writes its expression as SQL text and parses it in one call, which
keeps building the 53-column cleaning plans cheap on the driver; given a
``Column``, it composes the same expression with the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipshape.schema import MISSING_TOKENS

# Unicode white space: tab to carriage return, space, next line, no-break space,
# ogham space, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CODES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODES)

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_TOKENS_SQL = ", ".join("'" + t.replace("'", "\\'") + "'" for t in MISSING_TOKENS)
_WS_SQL = "'" + "".join(f"\\u{c:04X}" for c in WHITE_SPACE_CODES) + "'"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- SQL text builders (argument: a SQL expression) -------------------------------------

def missing_sql(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS_SQL}))"


def present_sql(x: str) -> str:
    return f"(CASE WHEN {missing_sql(x)} THEN NULL ELSE {x} END)"


def trim_sql(x: str) -> str:
    return f"btrim({x}, {_WS_SQL})"


def decimal_sql(x: str) -> str:
    # The decimal cast accepts exactly the numbers of NUMBER_PATTERN and nothing else.
    return f"try_cast({trim_sql(present_sql(x))} AS DECIMAL(38,18))"


def integer_sql(x: str, type_name: str = "BIGINT") -> str:
    return f"try_cast({decimal_sql(x)} AS {type_name})"


def money_sql(x: str) -> str:
    return f"try_cast(round({decimal_sql(x)}, 2) AS DECIMAL(18,2))"


def double_sql(x: str) -> str:
    t = trim_sql(present_sql(x))
    return f"(CASE WHEN {t} RLIKE '{NUMBER_PATTERN}' THEN try_cast({t} AS DOUBLE) END)"


def product_key_sql(x: str) -> str:
    t = trim_sql(present_sql(x))
    return f"(CASE WHEN {t} <> '' AND {t} <> 'nan' THEN {t} END)"


# -- Column functions --------------------------------------------------------------------

def is_missing(c: Column | str) -> Column:
    """True when the field is null or exactly one of the missing-value markers."""
    if isinstance(c, str):
        return F.expr(missing_sql(ident(c)))
    return c.isNull() | c.isin(MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The field text, or null when it is missing."""
    if isinstance(c, str):
        return F.expr(present_sql(ident(c)))
    return F.when(~is_missing(c), c)


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tab and no-break space included)."""
    if isinstance(c, str):
        return F.expr(trim_sql(ident(c)))
    return F.btrim(c, F.lit(WHITE_SPACE))


def product_key(c: Column | str) -> Column:
    """Trimmed product name, or null when missing, empty or the text 'nan'."""
    if isinstance(c, str):
        return F.expr(product_key_sql(ident(c)))
    t = trim_space(present(c))
    return F.when(t.isNotNull() & (t != "") & (t != "nan"), t)


def read_decimal(c: Column | str) -> Column:
    """Exact decimal value of a number field; null when missing or unreadable."""
    if isinstance(c, str):
        return F.expr(decimal_sql(ident(c)))
    return trim_space(present(c)).try_cast("decimal(38,18)")


def read_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Number truncated toward zero; null when missing, unreadable or out of range."""
    if isinstance(c, str):
        return F.expr(integer_sql(ident(c), type_name.upper()))
    return read_decimal(c).try_cast(type_name)


def read_money(c: Column | str) -> Column:
    """Number rounded to cents, halves away from zero, as DECIMAL(18,2)."""
    if isinstance(c, str):
        return F.expr(money_sql(ident(c)))
    return F.round(read_decimal(c), 2).try_cast("decimal(18,2)")


def read_double(c: Column | str) -> Column:
    """Number as a double; null when missing or unreadable."""
    if isinstance(c, str):
        return F.expr(double_sql(ident(c)))
    t = trim_space(present(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
