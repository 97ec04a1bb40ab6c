"""Column expressions for building and decoding URLs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(value: Column) -> Column:
    """Format a finite double as the shortest decimal string that round-trips, with a fraction and no exponent.

    Casting to string formats 0.0004 as ``4.0E-4``, which is unsuitable for a coordinate in a request.
    """
    abs_value = F.abs(value)
    digits_15, digits_16, digits_17 = (
        F.format_string(f"%.{precision - 1}e", abs_value) for precision in (15, 16, 17)
    )
    scientific = (
        F.when(digits_15.try_cast("double") == abs_value, digits_15)
        .when(digits_16.try_cast("double") == abs_value, digits_16)
        .otherwise(digits_17)
    )
    # Transforming a one-element array binds the expression to a lambda variable, so it is evaluated only once.
    unsigned = F.transform(F.array(scientific), _expand_scientific_notation)[0]
    return F.concat(F.when(value < 0, "-").otherwise(""), unsigned)


def _expand_scientific_notation(scientific: Column) -> Column:
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    significant_digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    digits = F.concat(
        F.repeat(F.lit("0"), -exponent),
        significant_digits,
        F.repeat(F.lit("0"), exponent),
    )
    integer_length = F.greatest(exponent, F.lit(0)) + 1
    padded = F.concat(
        F.left(digits, integer_length), F.lit("."), F.substr(digits, integer_length + 1)
    )
    return F.regexp_replace(padded, r"(?<!\.)0+\z", "")


def build_url(endpoint: str, query_params: Mapping[str, Column]) -> Column:
    """Append URL-encoded query parameters to the endpoint, in the order given."""
    pairs = [
        F.concat(F.lit(f"{name}="), F.url_encode(value))
        for name, value in query_params.items()
    ]
    return F.concat(F.lit(f"{endpoint}?"), F.concat_ws("&", *pairs))


def percent_decode(path: Column) -> Column:
    """Decode ``%XX`` escapes in a path without converting plus signs to spaces."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
