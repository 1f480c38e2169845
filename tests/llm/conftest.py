"""Small made-up documents with odd rows, shared by the corpus tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, id long, score double"


def _rows():
    pick = random.Random(5)
    words = {"en": "the and of river stone walks under bright morning light".split(),
             "de": "der und die fluss stein geht unter hellem morgen licht".split()}
    rows = []
    for number in range(60):
        lang = "de" if number % 3 == 0 else "en"
        text = " ".join(pick.choice(words[lang]) + pick.choice(["", ",", "", "s"])
                        for _ in range(pick.choice([5, 80, 200])))
        rows.append([number, text, lang, f"s{number % 4}"])
    rows[10][1] = rows[3][1]
    rows[11][1] = rows[3][1].replace("light", "fire", 1) + " end"
    rows[12][1] = " ".join(rows[5][1].split()[:60] + rows[8][1].split()[-70:])
    rows[10][2] = rows[11][2] = rows[3][2]  # copied texts keep their language
    rows[12][2] = rows[5][2]
    rows[13][1] = "la " * 300
    rows[14][1] = "Été, ÉTÉ: " * 40 + rows[3][1].upper()
    odd = [[60, None, None, None], [61, "", "en", "s0"], [62, " \n\t", "en", "s1"], [63, "12 34 !!", None, "s1"],
           [64, "x", "de", "s2"], [None, rows[4][1], "en", "s2"], [65, rows[6][1], None, None], rows[7]]
    return [(*row, "own", 7, 0.5) for row in rows + odd]


@pytest.fixture(scope="session")
def odd_rows():
    return _rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
