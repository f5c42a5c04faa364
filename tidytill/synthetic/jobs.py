"""Jobs that derive test data with the size and skew of the real tables."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.functions.draws import DEFAULT_SEED
from tidytill.operators.rows import missing_to_null
from tidytill.shop import Shop
from tidytill.synthetic import generators
from tidytill.synthetic.faults import corrupt_orders


def inject_order_faults(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject faults into the clean orders to test cleaning rules against ground truth.

    Each order has corrupted values alongside the originals: 6% of amounts and 2% of customer ids are set to null,
    and dates are written in three formats. The output is deterministic for a given seed.
    """
    return corrupt_orders(Shop(spark, data_dir).orders, seed)


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a shareable synthetic customer export with the real ids but no real personal data.

    Common faults are injected at known rates: duplicate ids, missing and malformed emails, missing and
    whitespace-padded regions, and two date formats.
    """
    ids = (
        Shop(spark, data_dir).customer_records.select("customer_id").dropna().distinct()
    )
    return generators.generate_customers(ids, seed)


def generate_orders(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a shareable synthetic order export with the real ids and skew but no real purchases.

    Each order is one to five units of a catalogue product, with mixed date formats and status spellings and
    some null amounts and customer ids. The result can be joined to the output of `generate_customers`.
    """
    shop = Shop(spark, data_dir)
    return generators.generate_orders(
        missing_to_null(shop.raw_orders), shop.catalog, seed
    )
