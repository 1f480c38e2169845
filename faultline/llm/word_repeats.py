"""Removal of long word passages that stand in earlier documents, by recompression.

Words are renamed in rounds: first each run of one symbol gets a name made of the
symbol and its length, then each pair of a left and a right symbol gets a name
made of both.  A hash of the symbol says whether it is left or right, so names
are the same everywhere without a shared dictionary, and equal passages get equal
symbols in their interior.  For each symbol the words that its forming depended
on are known; a window's anchor is the smallest symbol that depends on the
window's own words only.  Windows that share no such symbol with another text
cannot be repeated; the others are verified on their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.repeats import (Segments, covered, identified, packed_spans, repeated_segments,
                                   repeated_windows, segment_starts)
from faultline.llm.staging import staged
from faultline.llm.textarrays import TextBlock, mixed, range_hashes, text_blocks, words_of

WINDOW_WORDS = 50
ROUNDS = 2

_NAME = np.uint64(0xA24BAED4963EE407)


def _around(low: np.ndarray, high: np.ndarray, row: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that a symbol and both its neighbours depend on; past a text's end if it has none."""
    before, after = bounds[row] - 1, bounds[row + 1] + 1
    same = row[1:] == row[:-1]
    before[1:] = np.where(same, low[:-1], before[1:])
    after[:-1] = np.where(same, high[1:], after[:-1])
    return np.minimum(before, low), np.maximum(after, high)


def recompressed(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols after some rounds: name, first and last word (exclusive) it depends on."""
    name, row = words, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    low, high = np.arange(len(words)), np.arange(1, len(words) + 1)
    for number in range(rounds):
        wide_low, wide_high = _around(low, high, row, bounds)
        first = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (row[1:] != row[:-1])])[:len(name)])
        last = np.append(first[1:], len(name)) - 1
        length = (last - first + 1).astype(np.uint64)
        name = np.where(length > 1, mixed(name[first] * _NAME + length), name[first])
        low, high, row = wide_low[first], wide_high[last], row[first]

        right = mixed(name + np.uint64(number)) >> np.uint64(63) > 0
        joins = np.append(~right[:-1] & right[1:] & (row[1:] == row[:-1]), False)[:len(name)]
        taken = np.concatenate([[False], joins[:-1]])[:len(name)]
        wide_low, wide_high = _around(low, high, row, bounds)
        following = np.minimum(np.arange(len(name)) + 1, max(len(name) - 1, 0))
        name = np.where(joins, mixed(name * _NAME + mixed(name[following])), name)[~taken]
        low, high = (np.where(joins, low, wide_low)[~taken],
                     np.where(joins, high[following], wide_high)[~taken])
        row = row[~taken]
    return name, low, high


def word_segments(block: TextBlock, window: int = WINDOW_WORDS) -> Segments:
    """The segments of a block's texts, in words."""
    words, _, _, bounds = words_of(block, lower=False)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(words)) + window <= bounds[row + 1])
    name, low, high = recompressed(words, bounds)
    order = mixed(name)
    tables = [order & np.uint64(0xFFFFFFFF00000000) | np.arange(len(name), dtype=np.uint64)]
    while 2 << len(tables) - 1 <= window:
        step = 1 << len(tables) - 1
        least = tables[-1].copy()
        least[:-step] = np.minimum(least[:-step], least[step:])
        tables.append(least)
    first, last = np.searchsorted(low, starts), np.searchsorted(high, starts + window, "right")
    some = last > first
    depth = np.log2(np.maximum(last - first, 1)).astype(np.int64)
    stacked = np.stack(tables) if len(name) else np.zeros((len(tables), 1), np.uint64)
    chosen = np.minimum(stacked[depth, np.minimum(first, len(stacked[0]) - 1)],
                        stacked[depth, np.maximum(last - (1 << depth), 0)]) & np.uint64(0xFFFFFFFF)
    chosen = np.where(some, chosen.astype(np.int64), -1 - starts)  # no symbol: the window stands for itself
    opens = segment_starts(chosen, row[starts], starts)
    begin, end = starts[opens], starts[np.append(opens[1:], len(starts)) - 1] if len(starts) else starts
    content = range_hashes(words, begin, end + window)
    anchor = chosen[opens]
    symbol = anchor >= 0
    names = np.where(symbol, order[anchor * symbol] if len(order) else 0, content)
    offset = np.where(symbol, (low[anchor * symbol] if len(low) else 0) - begin, 0)
    return (row[begin], names, mixed(content + offset.astype(np.uint64)),
            begin - bounds[row[begin]], end - bounds[row[begin]])


def _text_windows(rows: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """Every window (window, id, row, low) of the given segments, by a hash of its words."""
    wanted = packed_spans(segments)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, _, _, bounds = words_of(block, lower=False)
                at, starts = [], []
                for row in range(block.first, block.last):
                    spans = batch.column("spans")[row].values.to_numpy()
                    low, high = spans >> 32, spans & 0xFFFFFFFF
                    size = high - low + 1
                    own = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
                    starts.append(np.unique(own) + bounds[row - block.first])
                    at.append(np.full(len(starts[-1]), row))
                at, starts = np.concatenate(at), np.concatenate(starts)
                found = range_hashes(words, starts, starts + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column("id").take(pa.array(at)),
                     batch.column("row").take(pa.array(at)),
                     pa.array((starts - bounds[at - block.first]).astype(np.int32))], ["window", "id", "row", "low"])

    return (rows.join(wanted, "row").select("id", "row", "text", "spans")
            .mapInArrow(read, "window long, id long, row long, low int"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a run of ``window`` words that also stands in a document of a smaller id.

    Words lie between ASCII white space and are compared unchanged; repeats are
    judged on the texts as given.  Returns per row of ``docs`` the id,
    ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by spaces).
    Null and empty texts have no words; documents without an id neither lose
    words nor count as earlier.
    """
    rows = identified(docs, id_col, text_col)
    segments = repeated_segments(rows, lambda block: word_segments(block, window), other_texts_only=True)
    apart = _text_windows(rows, segments.where("not repeated"), window)
    spans = staged(segments.where("repeated").select("row", "low", "high")
                   .unionByName(repeated_windows(apart, other_texts_only=True)), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = text.as_py().encode().split()
                gone = covered(spans.values.to_numpy() if spans.is_valid else None, window, len(words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(word for word, out in zip(words, gone.tolist(), strict=True) if not out)
                            if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return (rows.join(packed_spans(spans), "row", "left").select("id", "text", "spans")
            .mapInArrow(remove, "id long, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))
