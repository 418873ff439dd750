"""Access to the eight marts, whether they are stored or derived from the sources on demand."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from marketlens.functions.calendar import date_in_period, to_local_date
from marketlens.models import enrich
from marketlens.models.catalog import FACTS, MARTS
from marketlens.models.dates import dim_dates
from marketlens.models.staging import REVIEW_KEY, build_staging_model
from marketlens.period import Period
from marketlens.sources.storage import (
    current_version,
    exists,
    read_table,
    replace_table,
)
from marketlens.sources.tables import SourceFolder, Tables

DEPARTMENTS_TABLE = "category_departments"

# Stored facts are partitioned by local purchase month. The column is not in any mart's schema.
_PARTITION_COLUMN = "purchase_month"
# Columns stored for use by metrics but not exposed to analysts.
_INTERNAL_COLUMNS = {"fct_order_items": ("shipping_limit_at",)}


class Marts(ABC):
    """Interface for reading the star schema.

    ``table`` returns a full mart. The other accessors are for metrics, which need only part of a
    fact table: they return at least its measures and the attributes named in ``columns``, and may
    filter out rows purchased outside ``period``.
    """

    # The warehouse folder, or None if the marts are not stored.
    folder: str | None = None

    def names(self) -> list[str]:
        """Return the names of the available marts."""
        return list(MARTS)

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return all rows of a mart with exactly its documented columns."""

    @abstractmethod
    def orders(
        self, columns: Collection[str] = (), period: Period | None = None
    ) -> DataFrame:
        """Return orders with status flags and delivery measures."""

    @abstractmethod
    def items(
        self, columns: Collection[str] = (), period: Period | None = None
    ) -> DataFrame:
        """Return order items with their amounts."""

    @abstractmethod
    def payments(self, period: Period | None = None) -> DataFrame:
        """Return payment records."""

    @abstractmethod
    def reviews(self, period: Period | None = None) -> DataFrame:
        """Return one row per review and order, with sentiment flags."""

    @abstractmethod
    def review_keys(self, period: Period | None = None) -> DataFrame:
        """Return all ``(review_id, order_id)`` pairs, possibly with duplicates."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return products with their weight and size."""

    @abstractmethod
    def departments(self) -> DataFrame:
        """Return the lookup table mapping English category names to departments."""


class DerivedMarts(Marts):
    """Marts computed from the source tables.

    Spark does not eliminate a left join whose columns are unused, so the accessors join a lookup
    table only when one of its columns is requested. Marts in ``built`` are reused, not recomputed.
    """

    def __init__(
        self, spark: SparkSession, sources: Tables, built: Tables | None = None
    ) -> None:
        self._spark = spark
        self._sources = sources
        self._built = {} if built is None else built

    def table(self, name: str) -> DataFrame:
        if name in self._built:
            return self._built[name]
        return self.enriched(name).selectExpr(*MARTS[name].columns)

    def for_storage(self, name: str) -> DataFrame:
        """Return a mart including the internal columns that metrics need."""
        df = self.enriched(name, rescan=True)
        return df.selectExpr(*MARTS[name].columns, *_INTERNAL_COLUMNS.get(name, ()))

    def orders(
        self, columns: Collection[str] = (), period: Period | None = None
    ) -> DataFrame:
        orders = self._staged("stg_orders")
        if set(columns).isdisjoint(enrich.CUSTOMER_COLUMNS):
            return enrich.add_order_measures(orders)
        return enrich.orders_enriched(orders, self._staged("stg_customers"))

    def items(
        self, columns: Collection[str] = (), period: Period | None = None
    ) -> DataFrame:
        items = enrich.item_amounts(self._staged("stg_order_items"))
        if set(columns).intersection(enrich.SELLER_COLUMNS):
            sellers = self.table("dim_sellers")
            items = enrich.look_up(items, sellers, "seller_id", *enrich.SELLER_COLUMNS)
        if "product_department" in columns:
            products = self.table("dim_products")
            items = enrich.look_up(
                items, products, "product_id", *enrich.PRODUCT_COLUMNS
            )
        elif "product_category_name" in columns:
            products = enrich.translate_product_categories(self._staged("stg_products"))
            items = enrich.look_up(
                items, products, "product_id", "product_category_name"
            )
        return items

    def payments(self, period: Period | None = None) -> DataFrame:
        return self._staged("stg_order_payments")

    def reviews(self, period: Period | None = None) -> DataFrame:
        return enrich.review_sentiment(self._staged("stg_order_reviews"))

    def review_keys(self, period: Period | None = None) -> DataFrame:
        return self._staged("stg_order_reviews").select(*REVIEW_KEY)

    def products(self) -> DataFrame:
        return self._sources["raw_products"]

    def departments(self) -> DataFrame:
        return self._sources[DEPARTMENTS_TABLE]

    def enriched(self, name: str, rescan: bool = False) -> DataFrame:
        """Build a mart with all columns of its upstream models."""
        get_staged = self._staged
        match name:
            case "fct_orders":
                return enrich.orders_enriched(
                    get_staged("stg_orders"), get_staged("stg_customers")
                )
            case "fct_order_items":
                parents = map(self.table, ("fct_orders", "dim_products", "dim_sellers"))
                return enrich.order_items_enriched(
                    get_staged("stg_order_items"), *parents
                )
            case "fct_order_payments":
                return enrich.payments_enriched(
                    get_staged("stg_order_payments"), get_staged("stg_orders")
                )
            case "fct_order_reviews":
                reviews = get_staged("stg_order_reviews")
                return enrich.reviews_deduped(
                    reviews, get_staged("stg_orders"), rescan=rescan
                )
            case "dim_customers":
                return enrich.unique_customers(
                    get_staged("stg_customers"), get_staged("stg_orders"), rescan
                )
            case "dim_products":
                return enrich.products_categorized(
                    get_staged("stg_products"), self.departments()
                )
            case "dim_sellers":
                return enrich.sellers_with_region(get_staged("stg_sellers"))
            case "dim_dates":
                return dim_dates(self._spark)
        raise KeyError(f"unknown mart {name!r}; choose from {list(MARTS)}")

    def _staged(self, model_name: str) -> DataFrame:
        return build_staging_model(self._sources, model_name)


class StoredMarts(Marts):
    """Marts in a warehouse folder. Each is pinned to the version that was current on first read."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a warehouse table and return the stored result.

        A fact table is written directly by the tasks of its last join. Repartitioning by month
        would produce fewer files, but add a shuffle when the rows are widest.
        """
        path = f"{self.folder}/{name}"
        if name in FACTS:
            with_month = df.withColumn(
                _PARTITION_COLUMN, trunc(to_local_date("purchased_at"), "month")
            )
            self._opened[name] = replace_table(
                with_month, path, _PARTITION_COLUMN, rebalance=False
            )
        else:
            self._opened[name] = replace_table(df, path)
        return self.table(name)

    def names(self) -> list[str]:
        return [
            name
            for name in MARTS
            if current_version(self._spark, f"{self.folder}/{name}")
        ]

    def table(self, name: str) -> DataFrame:
        return self._read(name).drop(*_INTERNAL_COLUMNS.get(name, ()))

    def orders(
        self, columns: Collection[str] = (), period: Period | None = None
    ) -> DataFrame:
        return self._read("fct_orders", period)

    def items(
        self, columns: Collection[str] = (), period: Period | None = None
    ) -> DataFrame:
        return self._read("fct_order_items", period)

    def payments(self, period: Period | None = None) -> DataFrame:
        return self._read("fct_order_payments", period)

    def reviews(self, period: Period | None = None) -> DataFrame:
        return self._read("fct_order_reviews", period)

    def review_keys(self, period: Period | None = None) -> DataFrame:
        return self.reviews(period).select(*REVIEW_KEY)

    def products(self) -> DataFrame:
        return self._read("dim_products")

    def departments(self) -> DataFrame:
        return self._read(DEPARTMENTS_TABLE)

    def _read(self, name: str, period: Period | None = None) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, f"{self.folder}/{name}")
        df = self._opened[name]
        if period:
            partition_range = Period(period.start.replace(day=1), period.end)
            df = df.filter(date_in_period(_PARTITION_COLUMN, partition_range))
        return df.drop(_PARTITION_COLUMN)


# A report's input: a warehouse folder, a folder of source tables, or a Marts instance.
Source = str | Marts


def open_marts(spark: SparkSession, source: Source) -> Marts:
    """Open the stored marts of a warehouse folder, or derive marts from a source folder."""
    if isinstance(source, Marts):
        return source
    if any(exists(spark, f"{source}/{name}") for name in MARTS):
        return StoredMarts(spark, source)
    return DerivedMarts(spark, SourceFolder(spark, source))
