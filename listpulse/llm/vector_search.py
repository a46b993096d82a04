"""Exact top-k inner product search using vector-approximation files (VA-files).

See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods
in High-Dimensional Spaces" (1998). Each vector component is quantised to a cell. A search first scans
only the cells, which give a lower and an upper bound on each vector's score. Using the negated score as
the distance, it then reads exact vectors in ascending order of their lower distance bound, and stops as
soon as no remaining candidate can beat the kth result.

Vectors are hash-partitioned into files of bounded size, and queries into blocks. Each task searches one
file for one query block and emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from listpulse.operators.skew import salted_join, get_shuffle_partitions
from listpulse.workspace import cleaning_up, materialize

_APPROXIMATION_FILE_SCHEMA = "width int, part long, parts long, ids binary, cells binary, lows binary, highs binary, vectors binary"
_SCAN_PAIRS = 1 << 20


class Neighbours(NamedTuple):
    """Top results for one query, by descending score. ``read`` is the number of exact vectors scored."""

    ids: np.ndarray
    scores: np.ndarray
    read: int


@dataclass(frozen=True)
class ApproximationFile:
    """A block of vectors with the quantisation cell of each component.

    Attributes:
        ids: vector ids in ascending order.
        cells: cell index per vector and dimension.
        lows, highs: minimum and maximum value per cell and dimension.
        vectors: the exact vectors, as 64-bit integers or doubles.
    """

    ids: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, cell_bits: int
    ) -> ApproximationFile:
        """Quantise each dimension into ``2 ** cell_bits`` cells of approximately equal frequency."""
        order = np.argsort(ids, kind="stable")
        num_cells = 2**cell_bits
        values = vectors[order].astype(np.float64)
        lows = np.sort(values, axis=0)[np.arange(num_cells) * len(ids) // num_cells]
        cells = np.empty(values.shape, np.uint8)
        highs = lows.copy()
        for dimension, column in enumerate(values.T):
            cells[:, dimension] = (
                np.searchsorted(lows[:, dimension], column, "right") - 1
            )
            np.maximum.at(highs[:, dimension], cells[:, dimension], column)
        return cls(ids[order], cells, lows, highs, vectors[order])

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[Neighbours]:
        """Yield the top k vectors for each query, excluding vectors with the query's own id."""
        lows, highs = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.lows, self.highs)
        )
        centres = lows / 2 + highs / 2
        # Pad the radii for floating-point rounding error, so the bounds always hold.
        radii = highs / 2 - lows / 2 + 1e-9 * np.maximum(np.abs(lows), np.abs(highs))
        for chunk in np.array_split(
            np.arange(len(queries)), 1 + len(queries) * len(self.ids) // _SCAN_PAIRS
        ):
            estimates = queries[chunk] @ centres.T
            margins = np.abs(queries[chunk].astype(np.float64)) @ radii.T
            for i, estimate, margin in zip(
                chunk.tolist(), estimates, margins, strict=True
            ):
                rows = np.flatnonzero(self.ids != query_ids[i])
                yield self._refine(
                    queries[i],
                    rows,
                    (estimate - margin)[rows],
                    (estimate + margin)[rows],
                    k,
                )

    def _refine(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> Neighbours:
        """Score ``rows`` by descending upper bound, in growing batches, until the rest can be pruned."""
        threshold = np.partition(lower_bounds, -k)[-k] if len(rows) > k else -np.inf
        candidates = np.flatnonzero(upper_bounds >= threshold)
        candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
        top_rows = rows[:0]
        scores = np.empty(0, self.vectors.dtype)
        num_read = 0
        while num_read < len(candidates) and (
            len(top_rows) < k or upper_bounds[candidates[num_read]] >= scores[-1]
        ):
            batch_rows = rows[candidates[num_read : num_read + max(k, num_read)]]
            top_rows = np.concatenate([top_rows, batch_rows])
            scores = np.concatenate(
                [scores, (self.vectors[batch_rows] * query).sum(axis=1)]
            )
            top_k = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[top_k]
            scores = scores[top_k]
            num_read = num_read + len(batch_rows)
        return Neighbours(self.ids[top_rows], scores, num_read)


@dataclass(frozen=True)
class VectorIndex:
    """An index of approximation files, one per row, materialized in the shared directory.

    Rows with a null id, a null vector, or a null, NaN or infinite component are dropped. Rows are
    deduplicated on id and vector, and other columns are ignored.

    Attributes:
        files: the materialized approximation files.
        score_type: ``long`` for integer vectors, whose scores are exact if they fit in 64 bits, else ``double``.
    """

    files: DataFrame
    score_type: str

    @classmethod
    @cleaning_up(keep_last=True)
    def build(
        cls, vectors: DataFrame, cell_bits: int = 6, file_values: int = 1 << 19
    ) -> VectorIndex:
        """Build an index from ``vec_id`` and ``embedding``, with about ``file_values`` components per file."""
        if not 1 <= cell_bits <= 8:
            raise ValueError("cell_bits must lie between 1 and 8")
        score_type = "long" if _is_integral(vectors) else "double"
        files = _partition_into_blocks(vectors, score_type, file_values).mapInArrow(
            partial(_build_files, cell_bits), _APPROXIMATION_FILE_SCHEMA
        )
        return cls(materialize(files, "approximations"), score_type)

    def search(
        self, queries: DataFrame, k: int, block_values: int = 1 << 17
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top k inner products of each query.

        Queries have the same columns as the indexed vectors. Each query is compared with all vectors of
        the same dimension, except those with its own id; if there are fewer than k, all are returned.
        Ties are broken by ascending ``vec_id``. The result is empty if there are no queries or no vectors.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if self.score_type == "long" and not _is_integral(queries):
            raise TypeError("An index of integer vectors takes only integer queries")
        blocks = materialize(
            _partition_into_blocks(queries, self.score_type, block_values), "queries"
        )
        tile_key = ["width", "file", "block"]
        file_tiles = _repeated(self.files, blocks, "file", "block").repartition(
            get_shuffle_partitions(queries), *tile_key
        )
        query_tiles = _repeated(blocks, self.files, "block", "file").repartition(
            get_shuffle_partitions(queries), *tile_key
        )
        candidates = file_tiles.join(query_tiles.hint("merge"), tile_key).mapInArrow(
            partial(_search_tiles, k),
            f"query_id long, vec_id long, score {self.score_type}",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _partition_into_blocks(
    vectors: DataFrame, value_type: str, block_values: int
) -> DataFrame:
    """Hash-partition the valid vectors of each ``width`` into ``parts`` blocks, and collect each block's ``rows``."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid_vectors = (
        vectors.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast(f"array<{value_type}>"),
        )
        .filter(F.isnotnull("vec_id") & is_finite)
        .select(
            F.size("embedding").alias("width"),
            F.struct("vec_id", "embedding").alias("row"),
        )
    )
    valid_vectors = materialize(valid_vectors, "vectors")
    num_blocks = F.ceil(F.count("*") * F.greatest("width", F.lit(1)) / block_values)
    return (
        salted_join(
            valid_vectors,
            valid_vectors.groupBy("width").agg(num_blocks.alias("parts")),
            "width",
            salt="row",
        )
        .groupBy("width", F.pmod(F.xxhash64("row"), "parts").alias("part"), "parts")
        .agg(F.collect_set("row").alias("rows"))
    )


def _repeated(
    blocks: DataFrame, other_blocks: DataFrame, index_col: str, other_index_col: str
) -> DataFrame:
    """Replicate each block once for every block in ``other_blocks`` with the same width."""
    block_counts = other_blocks.select("width", "parts").distinct()
    joined = salted_join(
        blocks.drop("parts"), block_counts, "width", salt="part"
    ).withColumnRenamed("part", index_col)
    return joined.withColumn(
        other_index_col, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).drop("parts")


def _rows_to_matrix(rows: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = rows.flatten()
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), width)


def _build_files(
    cell_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        va_file = ApproximationFile.build(
            *_rows_to_matrix(block["rows"].flatten(), block["width"][0].as_py()),
            cell_bits,
        )
        binary_columns = {
            name: [array.tobytes()] for name, array in vars(va_file).items()
        }
        yield pa.record_batch(
            {name: block[name] for name in ("width", "part", "parts")} | binary_columns
        )


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        query_ids, queries = _rows_to_matrix(
            tile["rows"].flatten(), tile["width"][0].as_py()
        )
        ids, scores, _ = zip(
            *_deserialise_file(tile, queries.dtype).search(query_ids, queries, k),
            strict=True,
        )
        yield pa.record_batch(
            {
                "query_id": query_ids.repeat(
                    [len(neighbour_ids) for neighbour_ids in ids]
                ),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )


def _deserialise_file(row: pa.RecordBatch, value_type: np.dtype) -> ApproximationFile:
    ids = np.frombuffer(row["ids"][0].as_py(), np.int64)
    width = row["width"][0].as_py()

    def read_matrix(name: str, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(row[name][0].as_py(), dtype).reshape(
            -1 if width else len(ids), width
        )

    lows = read_matrix("lows", np.float64)
    highs = read_matrix("highs", np.float64)
    return ApproximationFile(
        ids,
        read_matrix("cells", np.uint8),
        lows,
        highs,
        read_matrix("vectors", value_type),
    )
