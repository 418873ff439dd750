from collections import Counter

from marketlens.metrics.combined import order_metrics, order_subtotals
from marketlens.metrics.cut import Cut
from marketlens.metrics.subtotals import SummarisedMarts
from marketlens.models.catalog import FACTS
from marketlens.plans.answer_key import add_shared_subtotals
from marketlens.plans.build import store_marts
from marketlens.sources.tables import SourceFolder
from tests.builders import clean_marketplace, item, order, seller
from tests.support import assert_same_records, collect_records


def test_shared_subtotals_read_each_fact_table_at_most_once(spark, messy_warehouse):
    read_counts = Counter()

    class ReadCountingMarts(SummarisedMarts):
        def _read(self, name, period=None):
            read_counts[name] += 1
            return super()._read(name, period)

    add_shared_subtotals(spark, ReadCountingMarts(spark, messy_warehouse))
    assert max(read_counts[name] for name in FACTS) == 1


def test_subtotals_match_fact_tables_for_mixed_empty_and_duplicate_orders(
    spark, source_with, target
):
    tables = clean_marketplace()
    tables["raw_orders"] += [
        tables["raw_orders"][0],
        order("no items"),
        order("undated", None),
    ]
    tables["raw_sellers"] += [seller("s2", "RJ"), seller("s3", "BA")]
    tables["raw_order_items"] += [
        item("o1", 20, 2, product="p1", seller="s2"),
        item("o1", None, 3, product="unknown", seller="s3"),
        item("undated"),
        item("no order"),
    ]
    marts = SummarisedMarts(spark, target)
    store_marts(
        spark,
        SourceFolder(spark, source_with(**tables)),
        marts,
        [*FACTS, "dim_products"],
    )
    groupings = [["region"], ["category"], ["is_intra_state"], ["seller_state"]]
    fact_results = [
        collect_records(order_metrics(marts, Cut(cols))) for cols in groupings
    ]

    marts.subtotals += order_subtotals(marts, *groupings)
    for cols, expected in zip(groupings, fact_results):
        rollup_df = order_metrics(marts, Cut(cols))
        assert rollup_df.inputFiles() == []
        assert_same_records(collect_records(rollup_df), expected)
