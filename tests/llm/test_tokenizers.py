"""Byte-level BPE and token alignment against the tokenizers' own libraries."""

import os
import random

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm import byte_bpe, token_alignment

SIGNS = ["a", "b", " ", "  ", "\n", "\t", "é", "'s", "'", "1", "　", "\x1c", "\x85", "​", "▁", "字", "😀", ".", " a",
         "\xa0", "\r", "́", "²", "<0x0A>", "<s>", "<|endoftext|>", " the"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def mixed_texts():
    pick = random.Random(9)
    texts = ["".join(pick.choice(SIGNS) for _ in range(pick.randrange(14))) for _ in range(400)]
    return [*texts, None, "", " ", "word " * 3000, "-" * 3000, texts[0]]


@pytest.fixture(scope="module")
def mixed_docs(spark, mixed_texts):
    rows = [(at, text, 1, "x") for at, text in enumerate(mixed_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, tokens string").repartition(3)


def test_byte_tokens_match_the_library_and_decode_to_the_text(folder, mixed_docs, mixed_texts):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path) as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(mixed_docs, path)
    found = {x.doc_id: x for x in byte_bpe.decode_tokens(encoded, path).collect()}
    assert len(found) == len(mixed_texts)
    for at, text in enumerate(mixed_texts):
        assert found[at].tokens == library.encode_ordinary(text or "")
        assert found[at].decoded == (text or "")
    assert byte_bpe.encode_texts(mixed_docs.limit(0), path).count() == 0


def test_long_pieces_release_their_tokens_early(folder, monkeypatch):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken")) as file:
        coder = byte_bpe.MergeTransducer(byte_bpe.read_ranks(file.read()))
    pick = random.Random(4)
    pieces = ["".join(pick.choice(signs) for _ in range(900)).encode() for signs in ("a", "ab", "theinga", "éñ漢字か")]
    whole = [coder.encode(x) for x in pieces]
    for lookahead in (1, 3, 64):
        monkeypatch.setattr(byte_bpe, "_LOOKAHEAD", lookahead)
        assert [coder.encode(x) for x in pieces] == whole
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=coder.ranks, special_tokens={})
    assert whole == [library.encode_ordinary(x.decode()) for x in pieces]


def test_tokens_decode_alike_however_they_are_cut():
    pick = random.Random(2)
    texts = {at: bytes(pick.choice([97, 0xC3, 0xA9, 0xE5, 0xAD, 0x97, 0xF0, 0x9F, 0x98, 0x80]) for _ in range(pick.randint(1, 3)))
             for at in range(60)}
    decoder = byte_bpe.TokenDecoder(texts)
    for _ in range(500):
        ids = [pick.randrange(60) for _ in range(8)]
        cut = pick.randrange(9)
        assert decoder.push(ids[:cut]) + decoder.push(ids[cut:]) + decoder.close() \
            == b"".join(texts[x] for x in ids).decode(errors="replace")


def test_parts_of_long_texts_keep_their_tokens():
    text = "ab  cd\n ef " * 50
    assert "".join(byte_bpe.text_parts(text, 7)) == text
    whole = byte_bpe._PIECES.findall(text)
    assert [x for part in byte_bpe.text_parts(text, 7) for x in byte_bpe._PIECES.findall(part)] == whole


def test_token_that_merges_never_build():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"ab": 3, b"bcc": 4}
    coder = byte_bpe.MergeTransducer(ranks)
    assert [coder.encode(x) for x in (b"abc", b"bcc", b"abcc", b"")] == [[3, 2], [4], [3, 2, 2], []]


def _expected(texts, one, one_bytes, other, other_bytes):
    """Groups and links of each text by comparing all tokens with all others."""
    rows, holders = [], {}
    for at, text in enumerate(texts):
        first = one.encode(f" {text or ''}", add_special_tokens=False).ids
        second = other.encode(text or "")
        whole = f" {text}".encode()
        if not text or b"".join(one_bytes[x] for x in first) != whole or b"".join(other_bytes[x] for x in second) != whole:
            rows.append(None)
            continue
        spans = []
        for ids, known in ((first, one_bytes), (second, other_bytes)):
            end, own = 0, []
            for x in ids:
                own.append((end, end + len(known[x]), x))
                end += len(known[x])
            spans.append(own)
        links = [(a, b) for s, e, a in spans[0] for u, v, b in spans[1] if s < v and u < e] if len(whole) < 5000 else None
        cuts = sorted({x[1] for x in spans[0]} & {x[1] for x in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(x) for s, e, x in own if start <= s and e <= cut) for own in spans))
            start = cut
        rows.append((len(first), len(second), groups, links))
        for pair in set(links):
            holders.setdefault(pair, set()).add(at)
    best = {}
    for (a, b), held in holders.items():
        best[a] = max(best.get(a, 0), len(held))
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (row[0], row[1], len(row[2]), len(row[3]), sum(len(holders[x]) == best[x[0]] for x in row[3]),
             sum(len(holders[x]) for x in row[3]), ";".join(row[2])) for row in rows]


def test_alignment_matches_all_pairs(folder, mixed_docs, mixed_texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_TOKENS", 500)
    paths = [os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    short = [x if x is None or len(x) < 2000 else "word " * 50 + "x" for x in mixed_texts]
    docs = mixed_docs.withColumn("text", F.when(F.length("text") >= 2000, F.lit("word " * 50 + "x")).otherwise(F.col("text")))
    with open(paths[0], encoding="utf-8") as one, open(paths[1], "rb") as other:
        pair = token_alignment.TokenizerPair(one.read(), other.read())
    library = Tokenizer.from_file(paths[0])
    library.encode_special_tokens = True
    expected = _expected(short, library, pair.bytes_of[0], sentencepiece.SentencePieceProcessor(model_file=paths[1]),
                         pair.bytes_of[1])
    found = {x[0]: tuple(x[1:]) for x in token_alignment.align_tokenizers(docs, *paths).collect()}
    assert [found[at] for at in range(len(short))] == expected
    assert sum(x[0] > 0 for x in expected) > 100
    assert token_alignment.align_tokenizers(mixed_docs.limit(0), *paths).count() == 0
