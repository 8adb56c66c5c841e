"""Render linear and quadratic models as SQL expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coilyard.operators.linear import Design

# Decimal places shown for coefficients below each magnitude threshold; larger coefficients show one.
DISPLAY_DECIMALS = (
    (1e-6, 10),
    (1e-5, 9),
    (1e-4, 7),
    (1e-3, 6),
    (1e-2, 5),
    (0.1, 4),
    (10.0, 3),
    (1000.0, 2),
)

# SQL dialects escape or substitute these characters differently, so they are emitted as chr(code).
NON_PORTABLE_CHARS = "'\\$\0"


def exact_number(value: Column) -> Column:
    """Format a double at full precision, with an exponent so that SQL parses it as a double rather than a decimal."""
    text = value.cast("string")
    return F.when(text.contains("E"), text).otherwise(F.concat(text, F.lit("E0")))


def display_number(value: Column) -> Column:
    decimals = F.coalesce(
        *(
            F.when(F.abs(value) < threshold, places)
            for threshold, places in DISPLAY_DECIMALS
        ),
        F.lit(1)
    )
    return F.printf(F.concat(F.lit("%."), decimals.cast("string"), F.lit("f")), value)


def quote_sql_string(text: Column) -> Column:
    """Quote arbitrary text as a string expression that is portable between Spark and standard SQL."""
    escaped_chars = F.transform(
        F.regexp_extract_all(text, F.lit("(?s)."), 0),
        lambda char: F.when(
            char.isin(*NON_PORTABLE_CHARS),
            F.format_string("' || chr(%d) || '", F.ascii(char)),
        ).otherwise(char),
    )
    return F.format_string("'%s'", F.array_join(escaped_chars, ""))


def build_sql_formula(
    design: Design, format_number: Callable[[Column], Column] = exact_number
) -> Column:
    """Build the SQL prediction formula for each row of a model table. Unseen levels contribute zero."""
    products = F.transform(
        F.filter("terms", lambda term: term.level.isNull()),
        lambda term: F.format_string(
            "(%s) * %s",
            format_number(term.coefficient),
            F.array_join(term.factors, " * "),
        ),
    )

    def build_case_expression(col_name: str) -> Column:
        when_clauses = F.transform(
            F.filter(
                "terms",
                lambda term: term.level.isNotNull() & (term.factors[0] == col_name),
            ),
            lambda term: F.format_string(
                "WHEN %s THEN %s",
                quote_sql_string(term.level),
                format_number(term.coefficient),
            ),
        )
        return F.format_string(
            "(CASE %s %s ELSE 0 END)", F.lit(col_name), F.array_join(when_clauses, " ")
        )

    return F.concat_ws(
        " + ",
        format_number(F.col("intercept")),
        products,
        *map(build_case_expression, design.categories)
    )
