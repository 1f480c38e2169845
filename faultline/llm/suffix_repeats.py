"""Removal of repeated byte strings with a Burrows-Wheeler transform.

Strings of a minimum length that stand earlier in the corpus are removed.  The
texts around one anchor (see ``repeats``) are joined and Burrows-Wheeler
transformed.  A breadth-first search then widens intervals of the transform:
from the suffixes that agree on some number of bytes, one step backward through
the transform gives those that agree on more.  Common prefixes so come up by
increasing length, and the search stops at the minimum length.  What then still
shares an interval is a repeated string.

A step joined with itself goes back twice as many bytes, so the intervals widen
by powers of two up to the minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.repeats import Segments, covered, identified, packed_spans, repeated_segments, segment_starts
from faultline.llm.repeats import repeated_windows
from faultline.llm.sortedgroups import sorted_groups
from faultline.llm.staging import staged
from faultline.llm.textarrays import TextBlock, mixed, range_hashes, spread_bytes, text_blocks

LENGTH = 100
ANCHOR_BYTES = 32
CROWD = 4096

_JOINED_BYTES = 60_000  # places then take 16 bits, four to a key


def byte_segments(block: TextBlock, length: int = LENGTH) -> Segments:
    """The segments of a block's texts, in bytes: the anchor is a window's least 32-byte string."""
    spread = spread_bytes(block.data)
    size, ends = len(spread), block.bounds[1:]
    sizes = np.maximum(np.diff(block.bounds) - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + block.bounds[row]
    grams, step = spread, 1
    while step < ANCHOR_BYTES:
        grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + (grams[step:] ^ grams[step:] >> np.uint64(31))
        step *= 2
    grams = mixed(grams)
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    reach, step = length - ANCHOR_BYTES + 1, 1
    while 2 * step <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if reach > step:
        least = np.minimum(least[:step - reach], least[reach - step:])
    chosen = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64) if len(starts) else starts
    opens = segment_starts(chosen, row, starts)
    begin, end = starts[opens], starts[np.append(opens[1:], len(starts)) - 1] if len(starts) else starts
    if not len(begin) or size < length or not len(ends):
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none.astype(np.uint64), none, none
    anchor = chosen[opens]
    content = range_hashes(spread, begin, end + length)
    return (row[opens], grams[anchor], mixed(content + (anchor - begin).astype(np.uint64)),
            begin - block.bounds[row[opens]], end - block.bounds[row[opens]])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """All suffixes in order; ``symbols`` are at most 256 and end with the only 0.

    Suffixes are sorted by their first symbols; those that still share a place are
    sorted again by the places of the parts that follow each other.  As many
    places are joined in one key as fit it.
    """
    size, known = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(known, symbols.dtype)]).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for step in range(known):
        keys = (keys << np.uint64(9)) | padded[step:step + size]
    bits = size.bit_length()
    joined = 64 // bits
    order, place = np.empty(size, np.int64), np.empty(size, np.uint64)
    slots = suffixes = np.arange(size)
    while len(slots):
        resorted = np.argsort(keys)
        suffixes, keys = suffixes[resorted], keys[resorted]
        order[slots] = suffixes
        opens = np.concatenate([[True], keys[1:] != keys[:-1]])
        place[suffixes] = slots[opens][np.cumsum(opens) - 1]
        shared = ~(opens & np.append(opens[1:], True))
        slots, suffixes = slots[shared], suffixes[shared]
        keys = place[suffixes]
        for part in range(1, joined):  # what lies past the end follows the end mark, which decides
            keys = keys << np.uint64(bits) | place[np.minimum(suffixes + part * known, size - 1)]
        known *= joined
    return order


def repeated_intervals(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and for each the interval of its first ``length`` bytes."""
    symbols = np.append(data.astype(np.uint16) + 1, 0).astype(np.uint16)
    order = suffix_order(symbols)
    transform = symbols[order - 1]
    back = np.argsort(transform, kind="stable").astype(np.int32)  # to the suffix without its first byte
    first = transform[back]
    edges = np.concatenate([[True], first[1:] != first[:-1]])

    def widened(front: np.ndarray, jump: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Edges between suffixes that differ in the front part or in the rest after the jump."""
        interval = np.cumsum(rest, dtype=np.int32)[jump]
        return front | np.concatenate([[True], interval[1:] != interval[:-1]])

    found, stride = None, 1
    while stride <= length:  # prefixes of 1, 2, 4, ... bytes, joined to the wanted length
        if length & stride:
            found = edges if found is None else widened(edges, back, found)
        if 2 * stride <= length:
            edges, back = widened(edges, back, edges), back[back]
        stride *= 2
    return order, np.cumsum(found) - 1


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, the starts of strings that also start in an earlier one or earlier in it."""
    sizes = np.array([len(x) for x in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    order, interval = repeated_intervals(data, length)
    ends = np.repeat(np.cumsum(sizes), sizes)
    inside = order[1:]  # the end mark comes first
    whole = (np.arange(len(data)) + length <= ends)[inside]
    order, interval = inside[whole], interval[1:][whole]
    least = np.full(len(data) + 1, len(data), np.int64)
    np.minimum.at(least, interval, order)
    later = np.zeros(len(data), bool)
    later[order[order > least[interval]]] = True
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return [np.flatnonzero(later[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _around_anchors(rows: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """The bytes (anchor, id, row, low, data) of the given segments."""
    wanted = segments.groupBy("row").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("parts")
            parts = lists.flatten()
            at = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            low, high = (parts.field(name).to_numpy() for name in ("low", "high"))
            texts = [x.as_py().encode() for x in batch.column("text")]
            data = [texts[row][a:b + length] for row, a, b in zip(at.tolist(), low.tolist(), high.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [parts.field("anchor"), batch.column("id").take(pa.array(at)), batch.column("row").take(pa.array(at)),
                 parts.field("low"), pa.array(data, pa.binary())], ["anchor", "id", "row", "low", "data"])

    return (rows.join(wanted, "row").select("id", "row", "text", "parts")
            .mapInArrow(cut, "anchor long, id long, row long, low int, data binary"))


def _repeated_around_anchors(parts: DataFrame, length: int) -> DataFrame:
    """Rows (row, low, high) of the repeated windows; groups are joined up to a block's size."""
    dealt = parts.repartition("anchor").sortWithinPartitions("anchor", "id", "row", "low")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for group in sorted_groups(batches, ["anchor"]):
            held.append(group)
            if sum(x.column("data").nbytes for x in held) >= _JOINED_BYTES:
                yield compare(pa.concat_tables(held))
                held = []
        if held:
            yield compare(pa.concat_tables(held))

    def compare(table: pa.Table) -> pa.RecordBatch:
        starts = repeated_starts(table.column("data").to_pylist(), length)
        base, rows = table.column("low").to_numpy(), table.column("row").to_numpy()
        rows = np.repeat(rows, [len(x) for x in starts])
        at = np.concatenate([x + low for x, low in zip(starts, base.tolist(), strict=True)]).astype(np.int32)
        breaks = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(rows) != 0)])[:len(at)])
        last = np.append(breaks[1:], len(at)) - 1 if len(at) else breaks
        return pa.RecordBatch.from_arrays([pa.array(rows[breaks]), pa.array(at[breaks]), pa.array(at[last])],
                                          ["row", "low", "high"])

    return dealt.mapInArrow(search, "row long, low int, high int")


def _windows(parts: DataFrame, length: int) -> DataFrame:
    """Every window (window, id, row, low) of the given bytes, by its hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = part.column("data").to_pylist()
                counts = np.array([len(x) - length + 1 for x in texts])
                at = np.repeat(np.arange(len(texts)), counts)
                inner = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = np.repeat(np.cumsum(counts + length - 1) - counts - length + 1, counts) + inner
                found = range_hashes(spread_bytes(np.frombuffer(b"".join(texts), np.uint8)), begin, begin + length)
                low = part.column("low").to_numpy()[at] + inner
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), part.column("id").take(pa.array(at)),
                     part.column("row").take(pa.array(at)), pa.array(low.astype(np.int32))],
                    ["window", "id", "row", "low"])

    return parts.mapInArrow(read, "window long, id long, row long, low int")


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of a smaller id, or earlier in the same one;
    repeats are judged on the texts as given.  Returns per row of ``docs`` the
    id, ``n_bytes``, ``n_removed``, ``n_spans`` (the removed runs) and ``kept``
    (the other bytes).  Null texts are empty.  Documents without an id come
    first.  Anchors with more than ``CROWD`` different surroundings are compared
    by window hashes, which spread over all tasks.
    """
    rows = identified(docs, id_col, text_col)
    segments = repeated_segments(rows, lambda block: byte_segments(block, length), other_texts_only=False)
    apart = segments.where("not repeated").select("anchor", "id", "row", "low", "high")
    crowds = staged(apart.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowds")
    parts = _around_anchors(rows, apart.join(crowds, "anchor", "left_anti"), length)
    found = segments.where("repeated").select("row", "low", "high") \
        .unionByName(_repeated_around_anchors(parts, length))
    if crowds.take(1):
        crowded = _around_anchors(rows, apart.join(crowds, "anchor", "left_semi"), length)
        found = found.unionByName(repeated_windows(_windows(crowded, length), other_texts_only=False))
    spans = staged(found, "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                removed, runs, kept = [], [], []
                for row, (a, b) in enumerate(zip(block.bounds[:-1], block.bounds[1:], strict=True), block.first):
                    spans, data = batch.column("spans")[row], block.data[a:b]
                    if spans.is_valid:
                        gone = covered(spans.values.to_numpy(), length, b - a)
                        removed.append(int(gone.sum()))
                        runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                        data = data[~gone]
                    else:
                        removed.append(0)
                        runs.append(0)
                    kept.append(data.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, len(kept)), pa.array(np.diff(block.bounds)),
                     pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(packed_spans(spans), "row", "left").select("id", "text", "spans")
            .mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))
