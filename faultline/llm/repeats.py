"""Passages that stand earlier in the corpus: the part shared by both removers.

Every window of a text has one anchor that depends on the window's content only,
so equal windows have equal anchors at equal offsets.  Neighbouring windows with
the same anchor form a segment.  Segments are grouped by anchor:

* a segment whose whole content also stands earlier is repeated as a whole;
* a segment that is the first of its content, among other contents around the
  same anchor, may share some of its windows.  Only these are compared window by
  window.

Copies met within one batch are settled before the shuffle, so a passage that
many documents share does not crowd its anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.staging import row_digest, staged
from faultline.llm.textarrays import TextBlock, mixed, text_blocks

#: Per segment of a block: row of the block, anchor, content, first and last window start in the row.
Segments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns id (integer), row (digest of id and text) and text (null: empty)."""
    return docs.select(F.col(id_col).cast("long").alias("id"), row_digest(id_col, text_col).alias("row"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def segment_starts(anchors: np.ndarray, rows: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where a new anchor, a new row or a gap begins in a list of windows."""
    opens = np.ones(len(windows), bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]) | (windows[1:] != windows[:-1] + 1)
    return np.flatnonzero(opens)


def _settled_in_batch(ids: np.ndarray, order: np.ndarray, anchor: np.ndarray, content: np.ndarray,
                      other_texts_only: bool) -> np.ndarray:
    """Segments whose content stands earlier in the same batch."""
    _, first, group = np.unique(mixed(anchor * np.uint64(3) + content), return_index=True, return_inverse=True)
    place = np.argsort(order, kind="stable") if len(order) and (np.diff(order) < 0).any() else None
    if place is not None:
        first = np.full(len(first), len(order), np.int64)
        rank = np.empty(len(order), np.int64)
        rank[place] = np.arange(len(order))
        np.minimum.at(first, group, rank)
        first = place[first]
    return ids > ids[first[group]] if other_texts_only else order > order[first[group]]


def repeated_segments(rows: DataFrame, segments: Callable[[TextBlock], Segments],
                      other_texts_only: bool) -> DataFrame:
    """Staged rows (anchor, id, row, low, high, repeated) of all segments to remove or to compare.

    ``other_texts_only`` counts a passage as earlier only in texts of smaller ids;
    else an earlier start in the same text counts too.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in text_blocks(batch.column("text")):
                at, *rest = segments(block)
                found.append((at + block.first, *rest))
            if not found:
                continue
            at, anchor, content, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
            ids = batch.column("id").fill_null(-(1 << 63)).to_numpy()
            digests = batch.column("row").to_numpy()
            order = np.lexsort((digests, ids))
            place = np.zeros(len(ids), np.int64)
            changed = (np.diff(ids[order]) != 0) | (np.diff(digests[order]) != 0)
            place[order] = np.concatenate([[0], np.cumsum(changed)])[:len(ids)]
            known = _settled_in_batch(ids[at], place[at] << 32 | low, anchor, content, other_texts_only)
            lone = mixed(digests[at].view(np.uint64) + low.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(known, lone, anchor).view(np.int64)), pa.array(content.view(np.int64)),
                 batch.column("id").take(pa.array(at)), pa.array(digests[at]), pa.array(low.astype(np.int32)),
                 pa.array(high.astype(np.int32)), pa.array(known)],
                ["anchor", "content", "id", "row", "low", "high", "known"])

    found = rows.mapInArrow(find, "anchor long, content long, id long, row long, low int, high int, known boolean")
    place: Column = F.col("id") if other_texts_only else F.struct("id", "row", "low")
    around, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    found = (found.withColumn("least", F.min("content").over(around))
             .withColumn("most", F.max("content").over(around))
             .withColumn("repeated", F.col("known") | F.coalesce(place > F.min(place).over(same), F.lit(False))))
    return staged(found.where("repeated or least <> most")
                  .select("anchor", "id", "row", "low", "high", "repeated"), "segments")


def repeated_windows(windows: DataFrame, other_texts_only: bool) -> DataFrame:
    """Rows (row, low, high) of the windows (window, id, row, low) that stand earlier."""
    place: Column = F.col("id") if other_texts_only else F.struct("id", "row", "low")
    return (windows.withColumn("repeated", place > F.min(place).over(Window.partitionBy("window")))
            .where("repeated").select("row", "low", F.col("low").alias("high")))


def packed_spans(spans: DataFrame) -> DataFrame:
    """Per row the list of its (low, high) spans, each packed in one number."""
    return spans.groupBy("row").agg(
        F.collect_list(F.shiftleft(F.col("low").cast("long"), 32) + F.col("high")).alias("spans"))


def covered(spans: np.ndarray | None, window: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window that starts within one of the packed spans."""
    change = np.zeros(size + 1, np.int64)
    if spans is not None and len(spans):
        np.add.at(change, spans >> 32, 1)
        np.add.at(change, np.minimum((spans & 0xFFFFFFFF) + window, size), -1)
    return np.cumsum(change[:-1]) > 0
