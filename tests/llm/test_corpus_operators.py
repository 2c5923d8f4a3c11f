"""Corpus operators against plain versions of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fjordcast.llm import (
    bpe,
    content_sort,
    decontamination,
    repeated_passages,
    secret_scan,
    similar_sets,
    token_files,
    toxicity,
)
from fjordcast.llm.components import connected_components

SCHEMA = "doc_id long, text string, block string, team string, size int, spans string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeinorst", k=draw.randint(3, 8))) for _ in range(n))


SHARED = prose(1, 30)
BODY = prose(2, 120)
#: Copies, near copies, a passage shared by several texts, nulls, blanks, and one very long text.
TEXTS = {
    1: BODY, 2: BODY.upper(), 3: BODY + " one more", 4: SHARED + " " + prose(3, 40), 5: prose(4, 25) + "\n" + SHARED,
    6: None, 7: "", 8: " \t\n", 9: "word", 10: "WORD", 11: "a b", 12: "café  déjà vu <|endoftext|> l'été", 13: prose(5, 20000),
    14: SHARED + " " + SHARED,
}


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS.items()).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """A null id and repeated rows."""
    return frame(spark, [(None, BODY), (1, BODY), (1, BODY), (None, None), (2, "")])


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def test_encoding_equals_the_library_and_decodes_back(docs):
    text = bpe.tokenizer_file("byte_bpe_50k.json")
    whole = Tokenizer.from_str(text)
    for row in bpe.decode(bpe.encode(docs, text), text).collect():
        ids = whole.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded_text"] == (row["text"] or "") and row["team"] == "y"


def test_forced_cuts_hold_for_mixed_characters():
    draw = random.Random(7)
    signs = ["a", "s", "'", " ", "\n", "é", "1", "!", "<|", "\t", "\x00", "漢", "　", "̈"]
    texts = ["".join(draw.choices(signs, k=12)) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        coder = bpe.Codec(bpe.tokenizer_file(name))
        ids, offsets = coder.encode(bpe.pa.array(texts))
        whole = coder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert all(ids[a:b].tolist() == w.ids for a, b, w in zip(offsets, offsets[1:], whole))


def test_token_files_round_trip_and_show_damage(spark, docs, scratch):
    folder = f"file://{scratch}/token-files"
    text = bpe.tokenizer_file("word_bpe_49k.json")
    parts = token_files.write_token_files(docs, text, folder, end_id=1)
    rows = token_files.read_token_files(parts, folder).orderBy("doc_id").collect()
    whole = Tokenizer.from_str(text)
    assert [r["doc_id"] for r in rows] == sorted(TEXTS)
    for r in rows:
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == whole.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
    part = parts.first()
    last = token_files.read_record(folder, part["part"], part["width"], part["records"] - 1)
    assert last[-1] == 1
    record = bytearray(token_files.frame(b"payload"))
    record[14] ^= 1
    with pytest.raises(token_files.DamagedRecord):
        token_files.read_frame(bpe.pa.BufferReader(bytes(record)))


def test_copies_keep_the_largest_id(docs, odd, empty):
    rows = {r["doc_id"]: r for r in content_sort.copy_groups(docs).collect()}
    groups = {}
    for i, t in TEXTS.items():
        groups.setdefault((t or "").lower(), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(rows[i])[1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    kept = content_sort.drop_copies(odd)
    assert sorted(kept.select("doc_id").toPandas()["doc_id"]) == [1, 2] and kept.columns == odd.columns
    assert content_sort.copy_groups(empty).count() == 0


def test_a_group_over_many_partitions_keeps_one_row(spark):
    copies = frame(spark, [(i, "same text") for i in range(400)]).repartition(8)
    with_many = content_sort.copy_groups(copies).agg(F.sum(F.col("kept").cast("int")), F.min("group_size"), F.min("keep_id")).first()
    assert tuple(with_many) == (1, 400, 399)


def plain_removal(texts, length):
    seen, out = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        gone = [False] * len(words)
        for s in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[s : s + length]), (i, s)) != (i, s):
                gone[s : s + length] = [True] * length
        out[i] = " ".join(w for w, g in zip(words, gone) if not g)
    return out


def test_passages_that_stand_earlier_go(docs, odd, empty):
    texts = {i: t for i, t in TEXTS.items() if i != 12}
    found = repeated_passages.remove_repeated_passages(docs.where("doc_id <> 12"))
    assert {r["doc_id"]: r["kept_text"] for r in found.collect()} == plain_removal(texts, 20)
    assert repeated_passages.remove_repeated_passages(odd).count() == 5
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("block", [1024, 2])
def test_similar_documents_share_a_class(docs, odd, empty, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK", block)
    rows = {r["doc_id"]: r["component_id"] for r in similar_sets.similar_documents(docs, 5, 80).collect()}
    assert rows == {i: {2: 1, 3: 1, 10: 9}.get(i, i) for i in TEXTS}
    assert similar_sets.similar_documents(odd, 5, 80).count() == 5
    assert similar_sets.similar_documents(empty, 5, 80).count() == 0


def plain_classes(texts, n, percent):
    """Every pair of word n-gram sets compared; the smallest id that links lead to, and the number of links."""
    grams = {}
    for i, text in texts.items():
        words = text.lower().split()
        grams[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))}
    near = {
        i: {j for j, b in grams.items() if a != b and 100 * len(a & b) >= percent * len(a | b)} for i, a in grams.items()
    }
    low = {i: min(j for j, b in grams.items() if a == b) for i, a in grams.items()}
    while True:
        new = {i: min([low[low[i]], *(low[j] for j in near[i])]) for i in low}
        if new == low:
            return {i: (low[i], len({frozenset(grams[j]) for j in near[i]})) for i in low}
        low = new


@pytest.mark.parametrize(("n", "percent"), [(5, 80), (4, 85), (1, 50)])
def test_links_close_to_the_threshold_are_those_of_a_comparison_of_all_pairs(spark, n, percent):
    draw = random.Random(n)
    common, texts = prose(60, 25), {}
    for base in range(40):
        words = (prose(600 + base, draw.choice([6, 30, 60, 200])) + " " + common).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 25)):
                at = draw.randrange(len(changed))
                changed[at : at + draw.randint(0, 1)] = [f"new{draw.randrange(10**6)}"] * draw.randint(0, 2)
            texts[base * 10 + copy] = " ".join(changed[: len(changed) - draw.choice([0, 0, len(words) // 6])])
    found = similar_sets.similar_documents(frame(spark, texts.items()).repartition(4), n, percent).collect()
    expected = plain_classes(texts, n, percent)
    assert {r["doc_id"]: (r["component_id"], r["n_links"]) for r in found} == expected
    assert 20 < sum(i != c for i, (c, _) in expected.items())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_planted_items_are_found(spark, empty):
    items = [(i, prose(100 + i, 20) + ". " + prose(200 + i, 6) + ".") for i in range(40)]
    texts = [(i, prose(300 + i, 150) + " " + t.upper() + " " + prose(400 + i, 90)) for i, t in items[:20]]
    half = [(50, items[30][1].split(".")[0]), (51, prose(9, 300)), (52, None)]
    benchmark = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    found = decontamination.contaminated(frame(spark, texts + half), benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(20)]
    assert decontamination.contaminated(empty, benchmark).count() == 0
    assert decontamination.contaminated(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_items_score_alike_in_one_index_and_in_several(spark, monkeypatch):
    texts = [f"{SHARED if i % 3 else ''} {prose(i, 10 + i)}? {prose(i + 70, 5)}" for i in range(30)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    table = frame(spark, [(i, f"{prose(i + 200, 50)} {t[: len(t) * 4 // 5]} {t[-30:]} {prose(i + 300, 50)}") for i, t in enumerate(texts)])
    whole = sorted(map(tuple, decontamination.contaminated(table, items).collect()))
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 7)
    split = sorted(map(tuple, decontamination.contaminated(table, items).collect()))
    assert whole and [r[:2] for r in split] == [r[:2] for r in whole]
    assert np.allclose([r[2:] for r in split], [r[2:] for r in whole])


def test_toxicity_is_learned_and_negation_lowers_it(spark, empty):
    texts = [(i, prose(i, 40) + (" you grumblehead. " if i % 4 == 0 else ". ") + prose(i + 500, 20)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(150, None)], "doc_id long, toxic int")
    table = frame(spark, [*texts, (900, None)])
    stems, prior = toxicity.learn_stems(table, labels)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(table, stems, prior).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200)) and scores[900] < 0.5
    assert toxicity.text_weight("not a grumblehead", stems) < toxicity.text_weight("a grumblehead", stems)
    assert toxicity.learn_stems(empty, labels)[0] == {}


def test_threat_words_without_a_target_are_neutral(spark):
    # Made-up sentences.
    clean = ["The museum shows a murder weapon.", "They found the murder weapon.", "You can kill the process.", "Frost will kill tomatoes. " * 50]
    toxic = ["I will kill you.", "Ich werde dich umbringen.", "Someone should murder them all."]
    scored = toxicity.score_toxicity(frame(spark, enumerate(clean + toxic)), {}, 0.11).collect()
    assert [r["toxicity"] >= 0.5 for r in sorted(scored, key=lambda r: r["doc_id"])] == [False] * 4 + [True] * 3
    story = [(i, f"{prose(i, 30)}. The fever could kill you. {prose(i + 500, 30)}") for i in range(60)]
    labels = spark.createDataFrame([(i, 0) for i in range(60)] + [(100 + i, 1) for i in range(20)], "doc_id long, toxic int")
    table = frame(spark, story + [(100 + i, f"you grumblehead {prose(i + 900, 30)}") for i in range(20)])
    stems, prior = toxicity.learn_stems(table, labels)
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] >= 100) for r in toxicity.score_toxicity(table, stems, prior).collect())
    assert toxicity.text_weight("not a grumblehead. " * 50, stems) == toxicity.text_weight("not a grumblehead.", stems)


def test_secrets_by_pattern_and_by_randomness(spark, empty):
    draw = random.Random(3)
    # Made-up credentials.
    keys = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40)) for _ in range(30)]
    ordinary = [(100 + i, " ".join("thenandoftionering"[: 9 + j % 9] * 3 for j in range(i, i + 60))) for i in range(40)]
    texts = [(i, f"é {k} end") for i, k in enumerate(keys)]
    known = [(200, 'API_KEY = "abcd1234efgh" and password: short'), (201, "AKIA" + "Z9" * 8), (202, "0f" * 16), (203, None)]
    rows = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.find_secrets(frame(spark, texts + ordinary + known)).collect()}
    assert sum(rows[i] == [(2, 3, "random", 42)] for i in range(30)) >= 25
    assert not any(rows[100 + i] for i in range(40))
    assert rows[200] == [(0, 0, "assign", 23)] and rows[201] == [(0, 1, "access", 20)] and rows[202] == [(0, 2, "hex", 32)]
    assert rows[203] == [] and secret_scan.find_secrets(empty).count() == 0


@pytest.mark.parametrize("documents", [40, 1500])
def test_random_keys_in_plain_prose_are_found_at_any_size(spark, documents):
    draw = random.Random(5)
    # Made-up credentials.
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    keys = {i: "".join(draw.choices(letters, k=40)) for i in range(0, 40, 2)}
    names = {i: "getLastReadingOfStation2ForEachRoute" for i in range(1, 40, 2)}
    texts = {i: f"{prose(i, 30)} {(keys | names).get(i, 'and')} {prose(i + 9000, 30)}" for i in range(documents)}
    rows = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(frame(spark, texts.items())).collect()}
    found = [i for i in keys if [texts[i][s["start"] : s["end"]] for s in rows[i]] == [keys[i]]]
    assert len(found) >= 14 and not any(rows[i] for i in rows if i not in keys)
