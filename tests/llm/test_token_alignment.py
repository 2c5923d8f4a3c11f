"""Token alignment against a plain comparison of byte ranges, on texts made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fjordcast.llm import token_alignment
from fjordcast.llm.bpe import byte_alphabet, tokenizer_file

TEXTS = [
    (1, "Unbelievably long words, and short ones"), (2, "Unbelievably long words, and short ones"), (3, None), (4, ""), (5, " "),
    (6, "  two  spaces\n\tand\x00 odd  signs — café 漢字 \U0001f600"), (7, "a mark ▁ that reads like a space"),
    (8, "<|endoftext|> <s> </s> <0x41> <unk>"), (9, "anticonstitutionnellement" * 400), (None, "no id, short words"), (1, "the id again"),
]
SCHEMA = "doc_id long, text string, groups int, chunk string"


def token_ranges(text):
    """(id, first byte, end) of both tokenizers' tokens; none if they don't spell the text."""
    first, second = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_proto=token_alignment.piece_model("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    alphabet = byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    ranges = []
    for tokens in (a, b):
        if not text or b"".join(t for _, t in tokens) != (" " + text).encode():
            return [], []
        at, own = 0, []
        for i, t in tokens:
            own.append((i, at, at + len(t)))
            at += len(t)
        ranges.append(own)
    return tuple(ranges)


def plain(texts):
    linked = []
    for _, text in texts:
        a, b = token_ranges(text or "")
        linked.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
    counts = Counter(pair for links in linked for pair in links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    rows = []
    for (doc, text), links in zip(texts, linked):
        a, b = token_ranges(text or "")
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b)) for low, high in zip([0, *ends], ends)
        ]
        best = sum(counts[p] == most[p[1]] for p in links)
        rows.append((doc, len(a), len(b), len(groups), len(links), best, sum(counts[p] for p in links), ";".join(groups)))
    return sorted(rows, key=repr)


def test_links_and_counts_equal_plain_ranges(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in TEXTS], SCHEMA).repartition(3)
    files = tokenizer_file("byte_bpe_50k.json"), token_alignment.piece_model("piece_bpe_32k.model")
    got = token_alignment.align_tokens(docs, *files)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(TEXTS)
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_windows_that_share_a_hash_stay_apart():
    ids, start, length = np.array([5, 6, 5, 6, 5, 7]), np.array([0, 2, 4]), np.array([2, 2, 2])
    first, kind = token_alignment.distinct(np.zeros(3, np.uint64), [(ids, start, length)])
    assert first.tolist() == [0, 2] and kind.tolist() == [0, 0, 1]
