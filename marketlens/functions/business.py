"""The marketplace's business rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from marketlens import rules
from marketlens.functions.expressions import sql_literal, sql_literal_list


def is_completed(status: str) -> Column:
    """Return whether an order counts towards revenue, or null if the status is null."""
    return expr(f"{status} IN ({sql_literal_list(rules.COMPLETED_STATUSES)})")


def state_to_region(state: str) -> Column:
    """Map an exact state code to its region. Null and unmatched codes map to the unknown region."""
    when_clauses = " ".join(
        f"WHEN {state} IN ({sql_literal_list(states)}) THEN {sql_literal(region)}"
        for region, states in rules.REGION_STATES.items()
    )
    return expr(f"CASE {when_clauses} ELSE {sql_literal(rules.UNKNOWN_REGION)} END")


def pad_zip(prefix: str) -> Column:
    """Left-pad a postal prefix with zeros to five characters, truncating longer codes."""
    return expr(f"lpad(string({prefix}), {rules.ZIP_PREFIX_LENGTH}, '0')")


def surrogate_key(*key_columns: str) -> Column:
    """Build a deterministic surrogate key: the MD5 of the key columns joined by hyphens.

    Nulls are replaced with a placeholder, so (a, null) and (null, a) get different keys.
    """
    concat_args = ", ".join(
        f"coalesce(string({column}), '<null>')" for column in key_columns
    )
    return expr(f"md5(concat_ws('-', {concat_args}))")


def score_label(score: str) -> Column:
    """Map a review score to its label, or null if the score is out of range."""
    when_clauses = " ".join(
        f"WHEN {value} THEN {sql_literal(label)}"
        for value, label in rules.SCORE_LABELS.items()
    )
    return expr(f"CASE {score} {when_clauses} END")


def is_repeat_buyer(completed_orders: str) -> Column:
    """Return whether the completed order count meets the repeat buyer threshold."""
    return expr(f"{completed_orders} >= {rules.REPEAT_BUYER_ORDERS}")
