"""Money arithmetic. Totals are exact decimals, so they do not depend on how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.builders import column_function

MONEY_TYPE = "decimal(38,8)"


def money_sum(
    amount: str = "amount", *, times: str = "1", where: str = "true"
) -> Column:
    """Sum a double expression exactly as `MONEY_TYPE`, returning 0 if there are no values.

    The arguments are SQL expressions: `times` is an integer weight and `where` is a row filter.
    Per-row decimal arithmetic would dominate the runtime of most reports, so billions, whole cents and
    millionths of a cent are summed as integers and only the totals are converted to decimals. Only amounts
    of a billion or more, which double arithmetic cannot split exactly, are cast to decimal per row.
    """
    cents_sql = f"({amount}) * 100"
    decimal_sql = f"CAST({amount} AS DECIMAL(33,6))"

    def build_sum_sql(small_amount_sql: str, large_amount_sql: str) -> str:
        component = f"IF(abs({amount}) < 1e9, bigint({small_amount_sql}), bigint({large_amount_sql}))"
        return f"coalesce(sum(IF({where}, {component} * ({times}), 0)), 0)"

    billions = build_sum_sql("0", f"{decimal_sql} DIV 1000000000")
    whole_cents = build_sum_sql(
        f"rint({cents_sql})", f"{decimal_sql} % 1000000000 * 100"
    )
    millionths = build_sum_sql(
        f"rint(({cents_sql} - rint({cents_sql})) * 1e6)",
        f"{decimal_sql} % 0.01 * 100000000",
    )
    return F.expr(
        f"CAST({billions} * 1000000000BD AS DECIMAL(28,0)) + {whole_cents} * 0.01BD + {millionths} * 0.00000001BD"
    )


def money_total(
    amount: str = "amount", *, times: str = "1", where: str = "true"
) -> Column:
    """Return `money_sum` cast to double, for totals that are not aggregated further.

    Models also use it for non-monetary values, because a plain floating-point sum is non-deterministic.
    """
    return money_sum(amount, times=times, where=where).cast("double")


@column_function
def round_money(value: Column) -> Column:
    """Round to cents using half-to-even on the scaled double, which differs from both `round` and `bround`."""
    return F.rint(value.cast("double") * 100) / 100


@column_function
def comparable(total: Column) -> Column:
    """Round a total to four decimal places, the precision used to detect ties in rankings."""
    return F.round(total, 4)


@column_function
def cents(amount: Column) -> Column:
    """Convert an amount to the nearest whole number of cents, as a double to avoid overflow."""
    return F.round(amount * 100)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
