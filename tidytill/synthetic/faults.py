"""Fault injection: corrupt clean values at known rates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.draws import DEFAULT_SEED, KeyedRandom
from tidytill.operators.rows import number_duplicates


@dataclass(frozen=True)
class Fault:
    """A corruption applied to `column` with probability `rate`. Sets the value to null by default."""

    column: str
    rate: float
    damage: Callable[[Column], Column | None] = lambda value: None


# Data quality issues in order exports: null rates and three equally likely date formats.
ORDER_FAULTS = (Fault("amount", 0.06), Fault("customer_id", 0.02))
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM-dd-yyyy")


def inject_faults(
    df: DataFrame, rng: KeyedRandom, faults: Sequence[Fault]
) -> DataFrame:
    """Inject faults, sampling each independently per row. If several affect one value, the first listed applies."""
    corrupted_columns: dict[str, Column] = {}
    for index, fault in reversed(list(enumerate(faults))):
        value = F.col(fault.column)
        is_sampled = rng.uniform(f"fault {index} of {fault.column}") < fault.rate
        corrupted_columns[fault.column] = F.when(
            is_sampled, fault.damage(value)
        ).otherwise(corrupted_columns.get(fault.column, value))
    return df.withColumns(corrupted_columns)


def format_mixed_dates(date_col: Column | str, rng: KeyedRandom) -> Column:
    """Format each date using a pattern chosen at random from `ORDER_DATE_FORMATS`."""
    return rng.choice(
        "date format",
        [F.date_format(date_col, pattern) for pattern in ORDER_DATE_FORMATS],
    )


def corrupt_orders(orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return orders with corrupted columns alongside the ground truth values.

    Duplicate rows are corrupted independently, so the fault rates hold even if most rows are duplicates.
    """
    ground_truth_columns = ("order_id", "customer_id", "amount", "order_date")
    rng = KeyedRandom(["truth", "copy_no"], seed)
    numbered_orders = number_duplicates(
        orders.select(*ground_truth_columns)
    ).withColumn("truth", F.struct(*ground_truth_columns))
    return inject_faults(numbered_orders, rng, ORDER_FAULTS).select(
        "truth.*",
        F.col("customer_id").alias("dirty_customer_id"),
        F.col("amount").alias("dirty_amount"),
        format_mixed_dates("order_date", rng).alias("dirty_date"),
    )
