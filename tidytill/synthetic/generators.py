"""Generators of synthetic raw tables. Each takes a table of keys, either real or from `generate_sequential_ids`."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.functions.draws import DEFAULT_SEED, KeyedRandom
from tidytill.functions.money import round_money
from tidytill.operators.joins import lookup_join
from tidytill.operators.ranking import rank_rows
from tidytill.operators.rows import number_duplicates
from tidytill.schemas import RAW_CUSTOMERS, RAW_ORDERS
from tidytill.sources.folders import exists
from tidytill.sources.tables import checkpoint_with_size
from tidytill.sources.text_files import csv_path, csv_sink
from tidytill.synthetic.faults import (
    ORDER_FAULTS,
    Fault,
    format_mixed_dates,
    inject_faults,
)

_SYLLABLES = (
    "ba",
    "dor",
    "el",
    "fin",
    "ga",
    "hul",
    "is",
    "jo",
    "kem",
    "lu",
    "mor",
    "na",
    "pri",
    "sol",
    "tan",
    "vi",
)
_EMAIL_DOMAINS = ("post.example", "inbox.example", "letters.example", "office.example")
_REGIONS = ("Coast", "Highlands", "Lakes", "Plains", "Valley")
_PRODUCT_CATEGORIES = {
    "Kettle": "Kitchen",
    "Lamp": "Home",
    "Rake": "Garden",
    "Tent": "Outdoors",
    "Drill": "Tools",
    "Kite": "Toys",
}

# Status spellings found in order exports, sampled uniformly.
_RAW_STATUS_VALUES = (
    "completed",
    "Completed",
    "complete",
    "Complete",
    "done",
    "pending",
    "PENDING",
    "cancelled",
    "CANCELLED",
    "canceled",
    "refunded",
    "Refunded",
)

# Value ranges and fault rates for the generated customer and order exports.
_SIGNUP_DATE_RANGE = (date(2021, 1, 1), date(2024, 12, 31))
_ORDER_DATE_RANGE = (date(2023, 1, 1), date(2025, 12, 31))
_MAX_QUANTITY = 5
DUPLICATE_CUSTOMER_RATE = 15 / 80
MONTH_NAME_FORMAT_RATE = 0.15
MISSING_ORDER_KEY_RATE = 0.01
CUSTOMER_FAULTS = (
    Fault("email", 0.08),
    Fault("email", 0.06, lambda email: F.replace(email, F.lit("@"))),
    Fault("email", 0.04, lambda email: F.replace(email, F.lit(".example"))),
    Fault("region", 1 / 8),
    Fault("region", 2 / 7, lambda region: F.concat(F.lit("  "), region, F.lit(" "))),
)


def _format_id(prefix: str, index: Column) -> Column:
    return F.format_string(f"{prefix}%010d", index + 1)


def _generate_word(rng: KeyedRandom, label: str) -> Column:
    return F.initcap(
        F.concat(
            *(rng.choice(f"{label} {position}", _SYLLABLES) for position in range(3))
        )
    )


def generate_sequential_ids(
    spark: SparkSession, count: int, prefix: str, column: str
) -> DataFrame:
    """Generate `count` ids, each consisting of `prefix` and a sequence number."""
    return spark.range(count).select(_format_id(prefix, F.col("id")).alias(column))


def generate_products(ids: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a catalogue row with a unique name for each `product_id`."""
    rng = KeyedRandom(["product_id"], seed)
    product_type = rng.choice("kind", list(_PRODUCT_CATEGORIES))
    return ids.select(
        "product_id",
        F.concat_ws(
            " ", _generate_word(rng, "brand"), product_type, "product_id"
        ).alias("product_name"),
        rng.choice("kind", list(_PRODUCT_CATEGORIES.values())).alias("category"),
        round_money(F.floor(F.pow(F.lit(200), rng.uniform("price")) * 5) + 0.99).alias(
            "unit_price"
        ),
    )


def generate_customers(ids: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a dirty record for each distinct `customer_id`, plus some duplicates with another signup date."""
    rng = KeyedRandom(["customer_id"], seed)
    name = F.concat_ws(
        " ", _generate_word(rng, "given name"), _generate_word(rng, "family name")
    )
    customers = ids.withColumns(
        {"name": name, "region": rng.choice("region", _REGIONS)}
    ).withColumn(
        "email",
        F.concat(
            F.translate(F.lower("name"), " ", "."),
            F.lit("@"),
            rng.choice("host", _EMAIL_DOMAINS),
        ),
    )
    signup_date = rng.day("signup", *_SIGNUP_DATE_RANGE)
    uses_month_name = rng.uniform("signup format") < MONTH_NAME_FORMAT_RATE
    has_duplicate = rng.uniform("repeat") < DUPLICATE_CUSTOMER_RATE
    signup_dates = F.array(
        F.when(uses_month_name, F.date_format(signup_date, "dd-MMM-yyyy")).otherwise(
            signup_date.cast("string")
        ),
        F.when(
            has_duplicate, rng.day("second signup", *_ORDER_DATE_RANGE).cast("string")
        ),
    )
    records = inject_faults(customers, rng, CUSTOMER_FAULTS).withColumn(
        "signup_date", F.explode(signup_dates)
    )
    return records.filter("signup_date IS NOT NULL").select(*RAW_CUSTOMERS.names)


def generate_orders(
    keys: DataFrame, catalog: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A dirty order for each row of (order_id, customer_id): a few units of a catalogue product at list price."""
    valid_products = catalog.filter("product_name IS NOT NULL AND unit_price > 0")
    product_lookup = checkpoint_with_size(
        rank_rows(valid_products, ["product_id"], "slot").withColumnRenamed(
            "product_name", "product"
        )
    )
    rng = KeyedRandom(["order_id", "customer_id", "copy_no"], seed)
    product_index = rng.below("product", product_lookup.rows.count()) + 1
    product_assignments = number_duplicates(
        keys.select("order_id", "customer_id")
    ).withColumn("slot", product_index)
    orders = lookup_join(product_assignments, product_lookup, ["slot"]).withColumns(
        {
            "amount": round_money(
                F.col("unit_price") * (rng.below("quantity", _MAX_QUANTITY) + 1)
            ),
            "order_date": format_mixed_dates(rng.day("day", *_ORDER_DATE_RANGE), rng),
            "status": rng.choice("status", _RAW_STATUS_VALUES),
        }
    )
    return inject_faults(orders, rng, ORDER_FAULTS).select(*RAW_ORDERS.names)


def write_sample_data(
    spark: SparkSession,
    raw_dir: str,
    num_customers: int,
    num_orders: int,
    num_products: int,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write `customers.csv`, `orders.csv` and `products.csv` of a made-up shop.

    Some keyless orders are added. Fails if one of the files exists, because that might be real data.
    """
    for name in ("customers", "orders", "products"):
        if exists(spark, csv_path(raw_dir, name)):
            raise FileExistsError(f"{csv_path(raw_dir, name)} already exists")
    catalog = generate_products(
        generate_sequential_ids(spark, num_products, "P", "product_id"), seed
    )
    customer_id = _format_id(
        "C", KeyedRandom(["order_id"], seed).below("customer", num_customers)
    )
    order_keys = generate_sequential_ids(spark, num_orders, "O", "order_id").withColumn(
        "customer_id", customer_id
    )
    null_key_exprs = [f"string(NULL) AS {key}" for key in order_keys.columns]
    null_keys = spark.range(round(num_orders * MISSING_ORDER_KEY_RATE)).selectExpr(
        *null_key_exprs
    )
    csv_sink(catalog, raw_dir, "products")
    csv_sink(
        generate_customers(
            generate_sequential_ids(spark, num_customers, "C", "customer_id"), seed
        ),
        raw_dir,
        "customers",
    )
    csv_sink(
        generate_orders(order_keys.unionByName(null_keys), catalog, seed),
        raw_dir,
        "orders",
    )
