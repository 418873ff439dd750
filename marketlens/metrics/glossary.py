"""Look up the sixteen core metrics by business name and compute any subset as one table."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketlens.functions.expressions import aliased_columns
from marketlens.metrics import customers, delivery, orders, revenue, reviews, sellers
from marketlens.metrics.combined import order_metrics
from marketlens.metrics.cut import Cut
from marketlens.models.marts import Marts


class GlossaryTerm(NamedTuple):
    """A business metric, defined as one output ``column`` of a ``metric`` function.

    ``counts`` is a SQL expression for the number of underlying records, and ``is_total`` marks
    metrics that default to 0 when there are none.
    """

    metric: Callable[[Marts, Cut], DataFrame]
    column: str
    counts: str
    is_total: bool = False


_top_decile_concentration = partial(sellers.seller_concentration, top_pcts=[10])

GLOSSARY = {
    "gmv": GlossaryTerm(revenue.sales, "gmv", "items", is_total=True),
    "tov": GlossaryTerm(revenue.sales, "tov", "items", is_total=True),
    "aov": GlossaryTerm(revenue.order_value, "aov", "items"),
    "completed_orders": GlossaryTerm(
        orders.order_counts, "completed_orders", "completed_orders", True
    ),
    "cancellation_rate": GlossaryTerm(
        orders.order_counts, "cancellation_rate", "completed_orders + canceled_orders"
    ),
    "on_time_rate": GlossaryTerm(
        delivery.delivery_performance, "on_time_rate", "evaluated_orders"
    ),
    "mean_delivery_days": GlossaryTerm(
        delivery.delivery_performance, "mean_delivery_days", "timed_orders"
    ),
    "mean_handoff_days": GlossaryTerm(
        delivery.delivery_performance, "mean_handoff_days", "handed_off_orders"
    ),
    "csat": GlossaryTerm(reviews.satisfaction, "csat", "reviews"),
    "dissatisfaction_rate": GlossaryTerm(
        reviews.satisfaction, "dissatisfaction_rate", "reviews"
    ),
    "repeat_rate": GlossaryTerm(
        customers.acquired_customers, "repeat_rate", "customers"
    ),
    "freight_ratio": GlossaryTerm(revenue.sales, "freight_ratio", "items"),
    "review_coverage": GlossaryTerm(order_metrics, "coverage", "completed_orders"),
    "active_sellers": GlossaryTerm(
        sellers.active_sellers, "active_sellers", "active_sellers", True
    ),
    "top_seller_share": GlossaryTerm(
        _top_decile_concentration, "share", "active_sellers"
    ),
    "new_customers": GlossaryTerm(
        customers.acquired_customers, "customers", "customers", is_total=True
    ),
}

_ORDER_METRIC_COMPONENTS = {
    revenue.sales,
    revenue.order_value,
    orders.order_counts,
    delivery.delivery_performance,
    reviews.satisfaction,
    order_metrics,
}


def compute_metrics(marts: Marts, names: Sequence[str], cut: Cut) -> DataFrame:
    """Return one column per named metric and one row per group where any of them has data.

    Where a metric has no data, totals are 0 and other metrics are null. If several kinds of order
    metrics are requested, they are computed in a single pass.
    """
    if unknown := [name for name in names if name not in GLOSSARY]:
        raise ValueError(f"unknown metrics {unknown}; choose from {list(GLOSSARY)}")
    terms = {name: GLOSSARY[name] for name in names}
    combinable = {term.metric for term in terms.values()} & _ORDER_METRIC_COMPONENTS
    terms_by_metric = defaultdict(dict)
    for name, term in terms.items():
        use_single_pass = term.metric in combinable and len(combinable) > 1
        terms_by_metric[order_metrics if use_single_pass else term.metric][name] = term

    metric_dfs = (
        metric(marts, cut)
        .filter(" OR ".join(f"{term.counts} > 0" for term in metric_terms.values()))
        .select(
            *cut.keys,
            *aliased_columns(
                **{name: term.column for name, term in metric_terms.items()}
            ),
        )
        for metric, metric_terms in terms_by_metric.items()
    )
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    agg_exprs = {
        name: f"coalesce(max({name}), 0)" if term.is_total else f"max({name})"
        for name, term in terms.items()
    }
    return unioned_df.groupBy(*cut.keys).agg(*aliased_columns(**agg_exprs))
