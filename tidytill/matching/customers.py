"""Customer entity resolution. Uses all customer records, including superseded ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.emails import address_key, mailbox_key, validate_email
from tidytill.functions.money import money_total
from tidytill.functions.names import name_in_order, name_sorted
from tidytill.functions.text import fold_text
from tidytill.operators.components import connected_components, link_by_shared_key
from tidytill.operators.fuzzy import generate_deletion_keys
from tidytill.operators.joins import lookup_join
from tidytill.operators.rows import first_per_key
from tidytill.operators.summaries import union_by_name
from tidytill.reports.selection import COMPLETED
from tidytill.sources.tables import checkpoint_with_size, stage

# An address or mailbox is only evidence of identity if one name accounts for at least this share of its records.
_MIN_OWNER_SHARE = 0.1


def suggest_customers(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Suggest a `matched_id` for each id that has orders but no customer record.

    A match differs only in case or padding, and is null if there is none. Ties are broken by least
    padding, then by smallest id.
    """
    known_ids = records.select("customer_id").dropna()
    unmatched = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS num_rows"),
            money_total(where=COMPLETED).alias("completed_revenue"),
        )
        .join(known_ids.distinct(), "customer_id", "anti")
    )
    normalized_id = fold_text("customer_id").alias("folded_id")
    candidates = known_ids.select(
        normalized_id, F.col("customer_id").alias("matched_id")
    )
    matches = first_per_key(
        candidates, ["folded_id"], [F.length("matched_id"), "matched_id"]
    )
    return (
        unmatched.select("*", normalized_id)
        .join(matches, "folded_id", "left")
        .drop("folded_id")
    )


def build_identity_groups(records: DataFrame) -> DataFrame:
    """Group ids connected by shared valid emails, returning each id with its group's smallest id and size."""
    emails = stage(
        records.filter("customer_id IS NOT NULL")
        .select("customer_id", "email")
        .distinct()
    )
    groups = connected_components(
        link_by_shared_key(
            emails.filter(validate_email("email")), "customer_id", "email"
        )
    )
    return (
        emails.select("customer_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(root, customer_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def _filter_personal_emails(variants: DataFrame, key: str) -> DataFrame:
    """Drop rows whose address or mailbox is generic, meaning no name reaches `_MIN_OWNER_SHARE` of its rows."""
    top_shares = (
        variants.groupBy(key, "sorted")
        .count()
        .groupBy(key)
        .agg(F.expr("max(count) / sum(count) AS share"))
    )
    return lookup_join(
        variants,
        checkpoint_with_size(
            top_shares.filter(f"share < {_MIN_OWNER_SHARE}").select(key)
        ),
        [key],
        "anti",
    )


def _name_email_variants(records: DataFrame) -> DataFrame:
    """Return the distinct name and email keys for each id, excluding placeholder addresses."""
    keys = {
        "in_order": name_in_order("name"),
        "sorted": name_sorted("name"),
        "address": address_key("email"),
        "mailbox": mailbox_key("email"),
    }
    keyed = records.dropna(subset=["customer_id", "name", "email"]).withColumns(keys)
    variants = stage(keyed.select("customer_id", *keys).distinct()).filter(
        "sorted != '' AND address != ''"
    )
    return _filter_personal_emails(variants, "address")


def _build_blocking_keys(
    variants: DataFrame, rule_name: str, block_expr: str, *fuzzy_cols: str
) -> DataFrame:
    """Build keys shared by ids with an equal SQL `block_expr` and a `fuzzy_cols` value within one typo."""
    blocked = variants.filter(f"{block_expr} != ''").selectExpr(
        "customer_id", f"md5({block_expr}) AS block", *fuzzy_cols
    )
    blocks = blocked.groupBy("block").agg(
        F.expr("min(customer_id) != max(customer_id) AS is_shared")
    )
    candidates = lookup_join(
        blocked, checkpoint_with_size(blocks.filter("is_shared")), ["block"], "inner"
    )
    texts = candidates.select(
        "customer_id", "block", F.explode(F.array(*fuzzy_cols)).alias("text")
    )
    deletion_keys = generate_deletion_keys(texts, "text", "variant").withColumn(
        "evidence", F.lit(rule_name)
    )
    return deletion_keys.selectExpr(
        "customer_id",
        "evidence",
        "md5(concat_ws(' ', evidence, block, variant)) AS clue",
    )


def find_similar_customers(records: DataFrame) -> DataFrame:
    """Return (customer_id, person_id, num_ids, evidence) for ids that likely belong to the same person.

    Two ids are linked when both name and email match, allowing a typo in one of them:

    - 'same_address': the same address, ignoring punctuation, a missing '@' or a missing domain suffix;
    - 'same_mailbox': the same local part at another provider, unless it is just the customer's name or
      is generic, like 'info';
    - 'mistyped_address': the same name, and addresses with the same digits that differ by one letter.

    Neither field is enough alone, since different people share names and households share addresses.
    Links are transitive, so an id with an old and a new address merges both clusters. Matching uses
    equal blocking keys, which avoids pairwise record comparisons.
    """
    variants = _name_email_variants(records)
    distinctive_mailboxes = _filter_personal_emails(variants, "mailbox").filter(
        "NOT contains(in_order, mailbox)"
    )
    blocking_keys = [
        _build_blocking_keys(variants, "same_address", "address", "in_order", "sorted"),
        _build_blocking_keys(
            distinctive_mailboxes, "same_mailbox", "mailbox", "in_order", "sorted"
        ),
        _build_blocking_keys(
            variants,
            "mistyped_address",
            r"concat(sorted, regexp_replace(address, '[^0-9]', ''))",
            "address",
        ),
    ]
    edges = stage(
        link_by_shared_key(stage(union_by_name(blocking_keys)), "customer_id", "clue")
        .drop("clue")
        .distinct()
    )
    evidence_rank = (
        "CASE evidence WHEN 'same_address' THEN 1 WHEN 'same_mailbox' THEN 2 ELSE 3 END"
    )
    evidence = (
        edges.selectExpr("explode(array(node, root)) AS node", "evidence")
        .groupBy("node")
        .agg(F.expr(f"min_by(evidence, {evidence_rank}) AS evidence"))
    )
    return (
        connected_components(edges)
        .join(evidence, "node")
        .selectExpr(
            "node AS customer_id", "root AS person_id", "size AS num_ids", "evidence"
        )
    )
