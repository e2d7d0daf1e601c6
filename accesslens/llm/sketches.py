"""Count-min sketches built per partition and merged by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.hashing import mix, text_slices

SKETCH_ROWS = 2
_SEGMENT_BYTES = 1 << 17


def sketch_cells(hashes: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mix(hashes, 10 + row) & np.uint64(width - 1)).astype(np.int64) + row * width


class CountMin:
    """A count-min sketch whose counters stop at two, kept as two bit planes."""

    def __init__(self, bits: int):
        self.width = (1 << bits) // SKETCH_ROWS
        self.planes = np.zeros((2, (1 << bits) // 8), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for row in range(SKETCH_ROWS):
            cells, times = np.unique(sketch_cells(hashes, row, self.width), return_counts=True)
            byte, bit = cells >> 3, (1 << (cells & 7)).astype(np.uint8)
            again = (times > 1) | (self.planes[0][byte] & bit > 0)
            np.bitwise_or.at(self.planes[1], byte[again], bit[again])
            np.bitwise_or.at(self.planes[0], byte, bit)

    def segments(self):
        """Compressed pieces of both planes; pieces without any count are left out."""
        for k, at in enumerate(range(0, self.planes.shape[1], _SEGMENT_BYTES)):
            piece = self.planes[:, at:at + _SEGMENT_BYTES]
            if piece[0].any():
                yield k, pa.compress(piece.tobytes(), "zstd", asbytes=True)


def merge_segments(pieces: list[bytes], size: int) -> np.ndarray:
    """Both planes of a piece, counts added up over partitions."""
    once = twice = np.zeros(size, np.uint8)
    for piece in pieces:
        a, b = np.frombuffer(pa.decompress(piece, 2 * size, "zstd"), np.uint8).reshape(2, size)
        once, twice = once | a, twice | b | (once & a)
    return np.stack([once, twice])


def merged_plane(rows: DataFrame, hashes: Callable[[pa.Array], np.ndarray], sketch_bits: int, times: int) -> np.ndarray:
    """Bits of the cells that the hashes of a one-column table reach at least ``times`` (1 or 2) times.

    It has ``2**(sketch_bits - 3)`` bytes whatever the input, so it can be broadcast.
    """
    size = min(_SEGMENT_BYTES, (1 << sketch_bits) // 8)

    def count(batches: Iterator[pa.RecordBatch]):
        sketch = CountMin(sketch_bits)
        for batch in batches:
            for part in text_slices(batch, "text") if batch.schema.names == ["text"] else [batch]:
                sketch.add(hashes(part.column(0)))
        for k, piece in sketch.segments():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "piece": pa.array([piece], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        plane = merge_segments(table["piece"].to_pylist(), size)[times - 1]
        return pa.table({"segment": table["segment"][:1], "piece": pa.array([plane.tobytes()], pa.binary())})

    merged = (rows.mapInArrow(count, "segment int, piece binary")
              .groupBy("segment").applyInArrow(merge, "segment int, piece binary"))
    plane = np.zeros((1 << sketch_bits) // 8, np.uint8)
    for segment, piece in merged.collect():
        plane[segment * size:(segment + 1) * size] = np.frombuffer(piece, np.uint8)
    return plane


def in_plane(plane: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether all cells of each hash are set."""
    found = np.ones(len(hashes), bool)
    for row in range(SKETCH_ROWS):
        cells = sketch_cells(hashes, row, 8 * len(plane) // SKETCH_ROWS)
        found &= (plane[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
    return found


def hashed_ids(column: pa.Array) -> np.ndarray:
    return mix(column.fill_null(0).to_numpy().astype(np.int64).view(np.uint64))


def id_plane(ids: DataFrame, sketch_bits: int = 26) -> Broadcast:
    """A sketch of the one-column table ``ids`` for :func:`in_plane` and :func:`hashed_ids`.

    Its size is fixed, so it can be used where a large table is read, before a join moves rows.
    """
    return ids.sparkSession.sparkContext.broadcast(merged_plane(ids, hashed_ids, sketch_bits, 1))


def may_be_in(plane: Broadcast, id_col: str) -> Column:
    """Whether the id of a row may be in a sketch of ids; null counts as 0."""
    @F.pandas_udf("boolean")
    def maybe(values: pd.Series) -> pd.Series:
        return pd.Series(in_plane(plane.value, hashed_ids(pa.Array.from_pandas(values))))

    return maybe(F.coalesce(F.col(id_col).cast("long"), F.lit(0)))


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id is in ``ids(id_col)``; only rows that may be in it are joined."""
    known = may_be_in(id_plane(ids.select(id_col)), id_col)
    return docs.where(~known).union(docs.where(known).join(ids, id_col, "left_anti").select([f"`{c}`" for c in docs.columns]))


def without_repeated_rows(docs: DataFrame, id_col: str, text_col: str, sketch_bits: int = 26) -> DataFrame:
    """One row of ``docs`` per id and text, null being an id too; only rows whose id may repeat are moved."""
    ids = docs.select(F.col(id_col).cast("long"))
    again = may_be_in(docs.sparkSession.sparkContext.broadcast(merged_plane(ids, hashed_ids, sketch_bits, 2)), id_col)
    return docs.where(~again).union(docs.where(again).dropDuplicates([id_col, text_col]))
