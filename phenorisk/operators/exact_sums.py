"""Exact, order-independent sums and means of finite doubles, based on their printed decimal representation.

No decimal type spans the range of a double, so each value is stored as an integer number of units in a *band* (a
power of one million), and Spark sums each band separately. A *total* maps a group's bands to their summed units and
has at most about 100 entries. Only the final division rounds. Measurements all fall in the millionths band and are
divided as longs. Other totals use multi-precision division with the same rounding rule.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_prepend,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    log10,
    lpad,
    map_from_entries,
    map_keys,
    pmod,
    rint,
    sequence,
    signum,
    size,
    split_part,
    struct,
    substr,
    substring_index,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from phenorisk.functions.binding import let
from phenorisk.operators.partitions import repartition_by_key

_LIMB_DIGITS = 6
_LIMB_BASE = 10**_LIMB_DIGITS
_MILLIONTHS_BAND = -1

# Maximum number of digits after the leading digit of a printed double.
_EXTRA_DIGITS = 18
_UNITS = "decimal(25,0)"
_UNIT_SUMS = "decimal(38,0)"

# Extra bands above absorb carries; extra bands below give the quotient more precision than a double has.
_BANDS_ABOVE, _BANDS_BELOW = 7, 6


def _decompose_value(value: Column) -> tuple[Column, Column]:
    millionths = rint(value * _LIMB_BASE)
    value_str = value.cast("string")
    # A decimal of up to 15 digits that round-trips to the same double equals its printed representation.
    fits_millionths = (F.abs(millionths) < 1e15) & (millionths / _LIMB_BASE == value)
    band = floor((floor(log10(F.abs(value))) - _EXTRA_DIGITS) / _LIMB_DIGITS).cast(
        "int"
    )
    exponent = zeroifnull(split_part(value_str, lit("E"), lit(2)).try_cast("int"))
    shifted = concat(
        substring_index(value_str, "E", 1), lit("E"), exponent - _LIMB_DIGITS * band
    )
    units = when(fits_millionths, millionths.cast("long").cast(_UNITS)).otherwise(
        shifted.cast(_UNITS)
    )
    return when(fits_millionths, _MILLIONTHS_BAND).otherwise(band), units


def compute_exact_totals(
    df: DataFrame,
    keys: Sequence[str],
    subkeys: Sequence[str],
    value: Column,
    weight: Column | int = 1,
    count: int = 0,
) -> DataFrame:
    """Count ``rows`` and non-null ``values`` per group, and sum ``value`` times an integer ``weight`` into ``total``.

    Rows are grouped by ``keys`` and the low-cardinality ``subkeys``. The result is partitioned by ``keys``, so it can
    be pivoted without another shuffle. If given, the row ``count`` is used to size the partitions.
    """
    band, units = _decompose_value(value)
    per_band = df.groupBy(*keys, *subkeys, band.alias("band")).agg(
        F.count("*").alias("rows"),
        F.count(value).alias("values"),
        F.sum(units * weight).alias("units"),
    )
    entries = collect_list(when(col("band").isNotNull(), struct("band", "units")))
    return (
        repartition_by_key(per_band.repartition(*keys), count, *keys)
        .groupBy(*keys, *subkeys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("values").alias("values"),
            map_from_entries(entries).alias("total"),
        )
    )


def divide_total(
    total: Column,
    divisor: Column,
    decimals: int | None = None,
    halves_to_even: bool = False,
) -> Column:
    """Divide a total by a positive integer ``divisor``, returning a double, or null for an empty total.

    If ``decimals`` (at most 5) is set, round the exact quotient first: half away from zero, or optionally half to even.
    """
    millionths = try_element_at(total, lit(_MILLIONTHS_BAND))
    use_fast_path = (size(total) == 1) & (F.abs(millionths) < 2**53)
    fast_result = _divide_millionths(
        millionths.cast("long"), divisor, decimals, halves_to_even
    )
    return when(use_fast_path, fast_result).when(
        size(total) > 0, _divide_limbs(total, divisor, decimals, halves_to_even)
    )


def aggregate_exact(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Sequence[Column]],
    means: Mapping[str, Column],
    decimals: int | None = None,
    count: int = 0,
) -> DataFrame:
    """Group by ``keys`` and compute the named ``sums`` (of one or more terms per row) and ``means``.

    If groups have only a few rows each, pass the total row ``count`` to get bounded partitions from a single shuffle.
    """
    terms = [
        *((name, term) for name, row_terms in sums.items() for term in row_terms),
        *means.items(),
    ]
    term_structs = (
        struct(lit(name).alias("name"), term.cast("double").alias("term"))
        for name, term in terms
    )
    term_count = count * len(terms)
    unpivoted = repartition_by_key(df, term_count, *keys).select(
        *keys, inline(array(*term_structs))
    )
    totals = compute_exact_totals(
        unpivoted, keys, ["name"], col("term"), count=term_count
    )
    divisor = when(col("name").isin(list(means)), col("values")).otherwise(1)
    results = totals.withColumn(
        "result", divide_total(col("total"), divisor, decimals)
    ).groupBy(*keys)
    return results.agg(
        *(
            F.max(when(col("name") == name, col("result"))).alias(name)
            for name in [*sums, *means]
        )
    )


def _rounding_offset(divisor: Column, decimals: int) -> Column:
    """Return the offset, in millionths, to add to a dividend so that truncating the quotient rounds half up."""
    return divisor.cast("long") * (10 ** (_LIMB_DIGITS - decimals) // 2)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _divide_millionths(
    millionths: Column, divisor: Column, decimals: int | None, halves_to_even: bool
) -> Column:
    if decimals is None:
        return millionths / (divisor * float(_LIMB_BASE))
    offset = _rounding_offset(divisor, decimals)
    dividend = F.abs(millionths) + offset
    quotient = _integer_divide(dividend, 2 * offset)
    if halves_to_even:
        quotient -= (dividend % (4 * offset) == 2 * offset).cast("long")
    return signum(millionths).cast("long") * quotient / 10**decimals


def _divide_limbs(
    total: Column, divisor: Column, decimals: int | None, halves_to_even: bool
) -> Column:
    min_band = least(array_min(map_keys(total)), lit(_MILLIONTHS_BAND)) - _BANDS_BELOW
    max_band = (
        greatest(array_max(map_keys(total)), lit(_MILLIONTHS_BAND)) + _BANDS_ABOVE
    )
    integer_digits = _LIMB_DIGITS * (max_band + 1)

    def propagate_carries(sign: Column, offset: Column) -> Column:
        """Convert the total to base-10^6 ``limbs``, highest first. The final ``carry`` is -1 for a negative total."""

        def add_band(acc: Column, band: Column) -> Column:
            units = sign * zeroifnull(try_element_at(total, band)) + when(
                band == _MILLIONTHS_BAND, offset
            ).otherwise(0)
            band_sum = acc["carry"] + units
            limbs = array_prepend(acc["limbs"], pmod(band_sum, _LIMB_BASE).cast("long"))
            return struct(
                floor(band_sum / _LIMB_BASE).cast(_UNIT_SUMS).alias("carry"),
                limbs.alias("limbs"),
            )

        initial = expr(
            f"struct(0::{_UNIT_SUMS} AS carry, array()::array<long> AS limbs)"
        )
        return aggregate(sequence(min_band, max_band), initial, add_band)

    def divide_limb(acc: Column, limb: Column) -> Column:
        dividend = acc["rest"] * _LIMB_BASE + limb
        digits = concat(
            acc["digits"],
            lpad(_integer_divide(dividend, divisor).cast("string"), _LIMB_DIGITS, "0"),
        )
        return struct((dividend % divisor).alias("rest"), digits.alias("digits"))

    def to_double(digits: Column) -> Column:
        if decimals is not None:
            end = integer_digits + decimals
            last = substr(digits, end, lit(1))
            is_tie = ~substr(digits, end + 1).rlike("[1-9]")
            last = (
                when(is_tie, translate(last, "13579", "02468")).otherwise(last)
                if halves_to_even
                else last
            )
            digits = concat(left(digits, end - 1), last)
        return concat(lit("0."), digits, lit("E"), integer_digits).cast("double")

    def compute_quotient(sign: Column) -> Column:
        limbs = propagate_carries(
            sign, lit(0) if decimals is None else _rounding_offset(divisor, decimals)
        )["limbs"]
        initial = expr("struct(0L AS rest, '' AS digits)")
        # Adding 0.0 normalises -0.0 to 0.0.
        return (
            sign
            * aggregate(
                limbs, initial, divide_limb, lambda acc: to_double(acc["digits"])
            )
            + 0.0
        )

    return let(
        2 * propagate_carries(lit(1), lit(0))["carry"].cast("int") + 1, compute_quotient
    )
