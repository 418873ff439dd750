"""Fact rows for metric aggregation, with the order's purchase date and the slice's dimensions.

Revenue is at item grain, while delivery and reviews are at order grain. All joins between the two
grains live in this module, so that no metric double-counts orders with multiple items.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from marketlens import rules
from marketlens.functions.calendar import timestamp_in_period, to_local_date, weekday
from marketlens.functions.expressions import sql_literal, aliased_columns
from marketlens.metrics.cut import Cut
from marketlens.models.enrich import IS_INTRA_STATE
from marketlens.models.marts import Marts
from marketlens.operators.ranking import rank
from marketlens.session import materialize

# Dimensions that can vary between the items of an order, mapped to their source item columns.
ITEM_DIMENSIONS = {
    "category": "product_category_name",
    "department": "product_department",
    "product_id": "product_id",
    "seller_id": "seller_id",
    "seller_state": "seller_state",
    "seller_region": "seller_region",
    "is_intra_state": "seller_state",
}

# Dimensions derived from an order column. Any order fact column can also be used as a dimension.
ORDER_DIMENSIONS = {
    "region": "customer_region",
    "day_of_week": "purchased_at",
    "delivery": "is_late",
    "is_intra_state": "customer_state",
}

ITEM_TOTALS = {
    "items": "count(*)",
    "gmv": "sum(gmv_amount)",
    "freight": "sum(freight_amount)",
    "tov": "sum(tov_amount)",
}
LINE_TOTALS = {name: f"coalesce(sum({name}), 0)" for name in ITEM_TOTALS}


def required_item_columns(cut: Cut) -> list[str]:
    """Return the item columns needed to derive the slice's dimensions."""
    return sorted({ITEM_DIMENSIONS[name] for name in cut.by if name in ITEM_DIMENSIONS})


def orders(marts: Marts, cut: Cut, *columns: str) -> DataFrame:
    """Return orders of any status with ``columns``, ``purchase_date`` and the slice's dimensions.

    When sliced by an item dimension, an order has one row per distinct value among its items,
    with the totals of the matching items.
    """
    order_columns = _required_order_columns(cut, columns)
    if required_item_columns(cut):
        return _aggregate_order_lines(
            _item_rows(marts, cut), marts, cut, order_columns, carried=[]
        )
    return labelled(_order_rows(marts, cut, order_columns), cut)


def order_lines_by_grouping(
    marts: Marts,
    groupings: Sequence[Sequence[str]],
    order_data: DataFrame,
    *columns: str,
) -> DataFrame:
    """Join orders to ``order_data`` and their lines, repeating the rows for each grouping set.

    A line aggregates the items of an order that share all item dimension values. A single task
    processes all lines of an order, so those dimensions should have low cardinality. ``grouping``
    is the index of the grouping set, and ``by_<dimension>`` is null unless the set includes that
    dimension. ``is_first`` flags one line for each row that ``orders`` would return for the set.
    """
    finest_slice = Cut().and_by(*(name for by in groupings for name in by))
    grouped_items = _item_rows(marts, finest_slice).groupBy(
        "order_id", *required_item_columns(finest_slice)
    )
    orders_df = _order_rows(
        marts, finest_slice, _required_order_columns(finest_slice, columns)
    )

    def is_first_line(by: Sequence[str]) -> Column:
        # As in ``orders``, duplicate order rows count separately unless grouped by is_intra_state.
        dedup_keys = (
            _required_order_columns(Cut(by), columns)
            if "is_intra_state" in by
            else ["copy"]
        )
        return rank("copy", ["order_id", *dedup_keys, *by]) == 1

    def is_grouped_by_any(*names: str) -> Column:
        return col("grouping").isin(
            [i for i, by in enumerate(groupings) if set(by) & set(names)]
        )

    return (
        orders_df.join(order_data, "order_id", "left")
        .withColumn("copy", monotonically_increasing_id())
        .join(grouped_items.agg(*aliased_columns(**ITEM_TOTALS)), "order_id", "left")
        .transform(labelled, finest_slice)
        .withColumn("firsts", array(*map(is_first_line, groupings)))
        .select("*", posexplode("firsts").alias("grouping", "is_first"))
        .filter(col("items").isNotNull() | ~is_grouped_by_any(*ITEM_DIMENSIONS))
        .withColumns(
            {
                f"by_{name}": when(is_grouped_by_any(name), col(name))
                for name in finest_slice.by
            }
        )
        .drop("copy", "firsts")
    )


def completed_orders(marts: Marts, cut: Cut, *columns: str) -> DataFrame:
    """Filter ``orders`` to completed orders, which count towards revenue."""
    return orders(marts, cut, "is_completed", *columns).filter("is_completed")


def sold_items(marts: Marts, cut: Cut, *columns: str) -> DataFrame:
    """Return items of completed orders with the order's ``columns``, date and slice dimensions."""
    order_columns = _required_order_columns(cut, ("is_completed", *columns))
    return _join_orders_if_needed(
        _item_rows(marts, cut), marts, cut, order_columns
    ).filter("is_completed")


def sold_lines(marts: Marts, cut: Cut, *columns: str) -> DataFrame:
    """Aggregate the items of completed orders by order and the slice's item dimensions."""
    order_columns = _required_order_columns(cut, ("is_completed", *columns))
    items = _item_rows(marts, cut)
    carried = order_columns if has_order_columns(items, cut, *order_columns) else []
    return _aggregate_order_lines(items, marts, cut, order_columns, carried).filter(
        "is_completed"
    )


def sold_lines_with_order_data(
    marts: Marts, cut: Cut, order_data: DataFrame, *columns: str, **totals: str
) -> DataFrame:
    """Like ``sold_lines``, but add the columns of ``order_data`` and extra item ``totals``.

    Order-level data is joined first, so the items are joined only once. Spark can split a skewed
    order in that join because the following aggregation uses a key that needs a new shuffle anyway.
    """
    order_columns = _required_order_columns(cut, ("is_completed", *columns))
    completed = _order_rows(marts, cut, order_columns).filter("is_completed")
    enriched_orders = materialize(completed.join(order_data, "order_id", "left"))
    items = labelled(
        _item_rows(marts, cut).drop(*order_columns).join(enriched_orders, "order_id"),
        cut,
    )
    group_keys = dict.fromkeys(
        [*enriched_orders.drop("order_id").columns, "purchase_date", *cut.by]
    )
    order_key = col("order_id").cast("binary").alias("order_key")
    return items.groupBy(order_key, *group_keys).agg(
        *aliased_columns(**ITEM_TOTALS, **totals)
    )


def filter_to_completed_orders(
    marts: Marts, cut: Cut, rows: DataFrame, *keys: str, **totals: str
) -> DataFrame:
    """Filter fact ``rows`` to completed orders and add the purchase date and slice dimensions.

    If ``totals`` are given, the rows are first aggregated by order and ``keys``. Orders are joined
    only if the fact alone cannot provide everything the slice needs.
    """
    order_columns = _required_order_columns(cut, ("is_completed",))
    carried = (
        order_columns
        if has_order_columns(rows, cut, *order_columns)
        and not required_item_columns(cut)
        else []
    )
    if totals:
        rows = rows.groupBy("order_id", *keys, *carried).agg(*aliased_columns(**totals))
    if carried:
        return labelled(rows, cut).filter("is_completed")
    return rows.drop(*order_columns).join(completed_orders(marts, cut), "order_id")


def has_order_columns(rows: DataFrame, cut: Cut, *columns: str) -> bool:
    """Check whether ``rows`` already has the given order ``columns`` and those the slice needs."""
    return set(_required_order_columns(cut, columns)) <= set(rows.columns)


def _aggregate_order_lines(
    items: DataFrame,
    marts: Marts,
    cut: Cut,
    order_columns: list[str],
    carried: list[str],
) -> DataFrame:
    """Aggregate items before joining orders, so even a very large order joins as a few rows."""
    lines = items.groupBy("order_id", *required_item_columns(cut), *carried).agg(
        *aliased_columns(**ITEM_TOTALS)
    )
    lines = _join_orders_if_needed(lines, marts, cut, order_columns)
    if "is_intra_state" in cut.by:
        # Re-aggregate, since multiple seller states can map to the same is_intra_state value.
        group_keys = dict.fromkeys(
            ["order_id", "purchase_date", *order_columns, *cut.by]
        )
        lines = lines.groupBy(*group_keys).agg(*aliased_columns(**LINE_TOTALS))
    return lines


def _required_order_columns(cut: Cut, columns: tuple[str, ...]) -> list[str]:
    source_columns = (
        ORDER_DIMENSIONS.get(name, name)
        for name in cut.by
        if name in ORDER_DIMENSIONS or name not in ITEM_DIMENSIONS
    )
    return sorted({"purchased_at", *columns, *source_columns} - {"order_id"})


def _order_rows(marts: Marts, cut: Cut, columns: list[str]) -> DataFrame:
    return marts.orders(columns, cut.period).select("order_id", *columns)


def _item_rows(marts: Marts, cut: Cut) -> DataFrame:
    """Return the slice's items, treating unknown products as uncategorized."""
    items = marts.items(required_item_columns(cut), cut.period)
    if "category" in cut.by:
        items = items.fillna({"product_category_name": rules.UNCATEGORIZED})
    if "department" in cut.by:
        uncategorized_department = (
            marts.departments()
            .filter(
                f"product_category_name_english = {sql_literal(rules.UNCATEGORIZED)}"
            )
            .select("product_department")
            .scalar()
        )
        department = coalesce(
            "product_department", uncategorized_department, lit(rules.OTHER_DEPARTMENT)
        )
        items = items.withColumn("product_department", department)
    return items


def _join_orders_if_needed(
    rows: DataFrame, marts: Marts, cut: Cut, order_columns: list[str]
) -> DataFrame:
    """Join orders unless the rows come from a stored fact that has all the required columns."""
    if not has_order_columns(rows, cut, *order_columns):
        rows = rows.drop(*order_columns).join(
            _order_rows(marts, cut, order_columns), "order_id"
        )
    return labelled(rows, cut)


def labelled(rows: DataFrame, cut: Cut) -> DataFrame:
    """Derive the date and slice dimensions from the rows' order columns and filter by period."""
    dimension_exprs = {
        "region": f"coalesce(customer_region, {sql_literal(rules.UNKNOWN_REGION)})",
        "delivery": "nvl2(is_late, if(is_late, 'late', 'on_time'), 'not_evaluated')",
        "is_intra_state": IS_INTRA_STATE,
        "category": "product_category_name",
        "department": "product_department",
    }
    derived_columns = {
        name: expr(dimension_exprs[name]) for name in cut.by if name in dimension_exprs
    }
    rows = rows.withColumns(
        {"purchase_date": to_local_date("purchased_at"), **derived_columns}
    )
    if "day_of_week" in cut.by:
        rows = rows.withColumn("day_of_week", weekday("purchase_date"))
    return (
        rows.filter(timestamp_in_period("purchased_at", cut.period))
        if cut.period
        else rows
    )
