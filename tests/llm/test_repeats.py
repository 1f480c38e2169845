"""Removal of repeated passages and strings against plain searches."""

import random

from faultline.llm.suffix_repeats import _repeated_around_anchors, _windows, remove_repeated_strings, repeated_starts
from faultline.llm.repeats import repeated_windows
from faultline.llm.word_repeats import remove_repeated_passages


def _in_order(rows):
    """Distinct (id, text), those without an id first."""
    return sorted({(row[0], row[1] or "") for row in rows}, key=lambda x: (x[0] is not None, x[0] or 0))


def test_repeated_starts_match_a_plain_search():
    pick = random.Random(1)
    for _ in range(200):
        length = pick.choice([1, 3, 7, 20, 25])
        texts = [bytes(pick.choice(b"ab") for _ in range(pick.randint(length, 60))) for _ in range(pick.randint(1, 5))]
        seen, expected = set(), []
        for text in [*texts, texts[0]]:
            expected.append([])
            for at in range(len(text) - length + 1):
                if text[at:at + length] in seen:
                    expected[-1].append(at)
                seen.add(text[at:at + length])
        assert [x.tolist() for x in repeated_starts([*texts, texts[0]], length)] == expected


def test_strings_match_a_plain_search(odd_docs, odd_rows, no_docs):
    found = {(x.doc_id, x.n_bytes, x.n_removed, bytes(x.kept)) for x in remove_repeated_strings(odd_docs).collect()}
    seen, expected = set(), set()
    for number, text in _in_order(odd_rows):
        data, gone = text.encode(), set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        expected.add((number, len(data), len(gone), bytes(x for at, x in enumerate(data) if at not in gone)))
    assert found == expected
    assert remove_repeated_strings(no_docs).count() == 0


def test_crowded_anchors_give_the_same_windows(spark):
    pick = random.Random(2)
    base = bytes(pick.choice(b"abcdef") for _ in range(140))
    parts = [(1, number, number, 3, base[:pick.randint(100, 140)]) for number in range(50)]
    table = spark.createDataFrame(parts, "anchor long, id long, row long, low int, data binary")
    spans = {(x.row, at) for x in _repeated_around_anchors(table, 100).collect() for at in range(x.low, x.high + 1)}
    assert spans == {(x.row, x.low) for x in repeated_windows(_windows(table, 100), other_texts_only=False).collect()}


def test_passages_match_a_plain_search(odd_docs, odd_rows, no_docs):
    found = {(x.doc_id, x.n_words, x.n_removed, x.kept) for x in remove_repeated_passages(odd_docs).collect()}
    first, expected = {}, set()
    for number, text in _in_order(odd_rows):
        words, gone = text.encode().split(), set()
        for at in range(len(words) - 49) if number is not None else ():
            if first.setdefault(tuple(words[at:at + 50]), number) < number:
                gone.update(range(at, at + 50))
        kept = b" ".join(x for at, x in enumerate(words) if at not in gone).decode()
        expected.add((number, len(words), len(gone), kept))
    assert found == expected
    assert remove_repeated_passages(no_docs).count() == 0
