"""Exact top-k maximum inner product search over vectors sorted by norm.

The pruning follows Teflioudi, Gemulla and Mykytiuk (SIGMOD 2015) and Li et al. (SIGMOD 2017):

- Items are bucketed into bands by descending norm. Once the product of the norms falls below a
  query's k-th best score, no later item can enter its top k, so the query skips later bands.
- Vectors are rotated onto the items' singular vectors, which concentrates their energy in the
  leading dimensions. The partial inner product over those, plus the product of the residual norms,
  bounds the score by the Cauchy-Schwarz inequality. Only unpruned pairs are scored exactly.

Each task processes one band and one block of queries, and returns at most ``k`` items per query.
Identical vectors are spread across bands by id, so duplicates cannot create a hot key.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from marketlens.llm.arrays import (
    pack_lists,
    pack_struct,
    positions_in_groups,
    concat_ranges,
    offsets_to_row_ids,
    unpack_lists,
)
from marketlens.llm.frames import Batches, sum_partition_vectors
from marketlens.operators.ranking import running_totals, top_k
from marketlens.session import materialize

_QUERIES_PER_STEP = 256
_FIRST_ITEMS_PER_STEP = 64
_MOST_ITEMS_PER_STEP = 2048
_PAIRS_PER_STEP = 2**13
# Relative tolerance added to norms and upper bounds, far larger than any rounding error.
_BOUND_EPSILON = 1e-9


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return coalesce(all_finite, lit(False))


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    head_energy: float = 0.9,
    values_per_block: int = 2**20,
) -> DataFrame:
    """Return up to ``k`` top items per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by
    ascending id. Integer vectors get exact integer scores, and raise ``OverflowError`` if those
    could overflow. Shorter vectors are zero-padded. Rows without an id or a finite vector are
    dropped. Neither items nor queries are deduplicated, and an empty input gives an empty result.

    ``head_energy`` is the fraction of the items' squared norm covered by the partial inner
    products, and ``values_per_block`` is the number of vector components per band or block. Both
    affect performance only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dtypes = (df.schema["embedding"].dataType.elementType for df in (queries, items))
    element_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )
    queries = materialize(
        _filter_valid_vectors(queries, element_type).withColumn(
            "query", monotonically_increasing_id()
        )
    )
    items = materialize(
        running_totals(
            _filter_valid_vectors(items, element_type),
            [],
            [desc("length"), asc("vec_id")],
            items="1",
        )
    )
    (n_queries, query_dim, max_query_norm), (_, item_dim, max_item_norm) = (
        df.selectExpr(
            "count(*)", "nvl(max(size(embedding)), 0)", "nvl(max(length), 0)"
        ).first()
        for df in (queries, items)
    )
    if element_type == "long" and max_query_norm * max_item_norm >= 2**63:
        raise OverflowError(
            "the scores may not fit into 64 bits; pass the vectors as doubles"
        )

    dim = max(query_dim, item_dim, 1)
    rows_per_block = max(values_per_block // dim, 1)
    n_blocks = max(math.ceil(n_queries / rows_per_block), 1)
    items = items.withColumn("band", expr(f"(running_items - 1) DIV {rows_per_block}"))
    band_max_norms = (
        items.groupBy("band").agg(F.max("length").alias("length")).toArrow()["length"]
    )
    scanner = _BandScan(
        k,
        exclude_own_id,
        *_compute_svd_basis(items, dim, head_energy),
        np.sort(band_max_norms.to_numpy()),
    )
    replicated_items = items.select("vec_id", "embedding", "length", "band").withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1).cast("long")))
    )

    def search_bands(active_queries: DataFrame, band_filter: Column) -> DataFrame:
        schema = f"query long, floor double, reach long, best array<struct<id long, score {element_type}>>"
        blocks = active_queries.withColumn(
            "block", pmod(xxhash64("query"), lit(n_blocks))
        )
        keys = ("block", "band")
        cogrouped = blocks.groupBy(*keys).cogroup(
            replicated_items.filter(band_filter).groupBy(*keys)
        )
        return cogrouped.applyInArrow(
            lambda block, band: scanner.search(block, band), schema
        )

    initial_queries = queries.selectExpr("*", "0L AS band", "double('-inf') AS floor")
    first_pass = materialize(search_bands(initial_queries, col("band") == 0))
    [max_bands] = first_pass.agg(F.max("reach")).first()
    pending_queries = (
        first_pass.filter("reach > 1")
        .select("query", "floor", "reach")
        .join(queries, "query")
    )
    second_pass = search_bands(
        pending_queries.selectExpr("*", "explode(sequence(1, reach - 1)) AS band"),
        col("band").between(1, (max_bands or 0) - 1),
    )
    candidates = first_pass.union(second_pass).selectExpr("query", "inline(best)")
    return (
        top_k(candidates, k, "score DESC, id", ["query"])
        .join(queries.select("query", "vec_id"), "query")
        .selectExpr("vec_id AS query_id", "int(rank) AS rank", "id AS vec_id", "score")
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    return df.filter(
        col("vec_id").isNotNull() & is_finite_vector("embedding")
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS embedding",
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS length",
    )


def _compute_svd_basis(
    items: DataFrame, dim: int, energy_fraction: float
) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors and how many of them cover ``energy_fraction``."""

    def compute_gram_matrix(batches: Batches) -> np.ndarray:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_matrix(batch["embedding"], dim).astype(np.float64)
            gram += vectors.T @ vectors
        return gram.ravel()

    gram = sum_partition_vectors(
        items.select("embedding"), compute_gram_matrix, dim * dim, "float64"
    )
    basis, energies, _ = np.linalg.svd(gram.reshape(dim, dim))
    return (
        basis,
        int(np.searchsorted(np.cumsum(energies), energy_fraction * energies.sum())) + 1,
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values, offsets = unpack_lists(vectors)
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[offsets_to_row_ids(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix


@dataclass(frozen=True)
class _Vectors:
    """The original vectors and a reduced form whose inner products upper-bound the exact scores."""

    ids: np.ndarray
    lengths: np.ndarray
    exact: np.ndarray
    bounding: np.ndarray


@dataclass(frozen=True)
class _BandScan:
    """Searches one band for one block of queries. ``band_lengths`` must be sorted ascending."""

    k: int
    exclude_own_id: bool
    basis: np.ndarray
    head: int
    band_lengths: np.ndarray

    def search(self, block: pa.Table, band: pa.Table) -> pa.Table:
        """Return each query's top items that meet its score threshold (``best``), the updated
        threshold (``floor``), and the number of bands whose maximum norm could meet it (``reach``).
        """
        items = self._rotate(
            band.sort_by([("length", "descending"), ("vec_id", "ascending")])
        )
        starts = range(0, max(len(block), 1), _QUERIES_PER_STEP)
        return pa.concat_tables(
            self._scan(block.slice(start, _QUERIES_PER_STEP), items) for start in starts
        )

    def _rotate(self, table: pa.Table) -> _Vectors:
        exact = _to_matrix(table["embedding"].combine_chunks(), len(self.basis))
        norms = table["length"].to_numpy()
        rotated = exact @ self.basis
        residual_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        bounding = np.column_stack(
            [rotated[:, : self.head], residual_norms, norms * _BOUND_EPSILON**0.5]
        )
        return _Vectors(
            table["vec_id"].to_numpy(), norms * (1 + _BOUND_EPSILON), exact, bounding
        )

    def _scan(self, block: pa.Table, items: _Vectors) -> pa.Table:
        queries = self._rotate(block)
        thresholds = block["floor"].to_numpy().copy()
        query_idx, item_idx = np.empty((2, 0), np.int64)
        scores = np.empty(0, items.exact.dtype)
        start, step = 0, _FIRST_ITEMS_PER_STEP
        while start < len(items.ids):
            active_idx = np.flatnonzero(
                queries.lengths * items.lengths[start] >= thresholds
            )
            if not len(active_idx):
                break
            upper_bounds = (
                queries.bounding[active_idx] @ items.bounding[start : start + step].T
            )
            rows, columns = np.nonzero(upper_bounds >= thresholds[active_idx, None])
            pairs = np.stack([active_idx[rows], start + columns])
            if self.exclude_own_id:
                pairs = pairs[:, queries.ids[pairs[0]] != items.ids[pairs[1]]]
            chunks = np.array_split(
                pairs, 1 + pairs.shape[1] // _PAIRS_PER_STEP, axis=1
            )
            exact_scores = [
                np.einsum("ij,ij->i", queries.exact[q], items.exact[i])
                for q, i in chunks
            ]

            query_idx, item_idx = np.concatenate([[query_idx, item_idx], pairs], axis=1)
            scores = np.concatenate([scores, *exact_scores])
            eligible = np.flatnonzero(scores >= thresholds[query_idx])
            order = eligible[
                np.lexsort(
                    (
                        items.ids[item_idx[eligible]],
                        -scores[eligible],
                        query_idx[eligible],
                    )
                )
            ]
            ranks = positions_in_groups(query_idx[order])
            kth_idx = order[ranks == self.k - 1]
            top_idx = order[ranks < self.k]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            query_idx = query_idx[top_idx]
            item_idx = item_idx[top_idx]
            scores = scores[top_idx]
            start = start + step
            step = min(2 * step, _MOST_ITEMS_PER_STEP)

        min_item_norms = np.divide(
            thresholds, queries.lengths, out=np.zeros(len(block)), where=thresholds > 0
        )
        top_items = pack_struct(id=items.ids[item_idx], score=scores)
        return pa.table(
            {
                "query": block["query"],
                "floor": thresholds,
                "reach": len(self.band_lengths)
                - np.searchsorted(self.band_lengths, min_item_norms),
                "best": pack_lists(
                    top_items, np.searchsorted(query_idx, np.arange(len(block) + 1))
                ),
            }
        )
