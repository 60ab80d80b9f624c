"""Document operators against brute-force versions, on small tables and on odd rows."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from loomnet.llm import contamination, fingerprints, language_id, line_dedup, passages, quality, sentencepieces, suffix_arrays
from loomnet.sources.tables import read_table

# Invented rows: nulls, blanks, ties, repeated lines, long words and unusual characters.
BASE = " ".join(f"w{i}" for i in range(60))
TEXTS = [None, "", " \n\t ", "one", "One", BASE, BASE, BASE.replace("w30", "q"), f"{BASE}\n{BASE}", "a b c\na b c", "x" * 5000, "日本 é 👍🏽\r\n", "ab " * 400]


def rows(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(params=["made", "odd", "empty"])
def docs(request, spark, odd):
    made = spark.createDataFrame([(i, t, "note") for i, t in enumerate(TEXTS)], "doc_id long, text string, places string")
    return {"made": made, "odd": read_table(spark, odd, "documents"), "empty": made.limit(0)}[request.param]


def test_passages(docs):
    words = {k: (t or "").encode().split() for k, t in rows(docs).items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    assert got.keys() == words.keys()
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert got[k]["kept_text"] == b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert (got[k]["n_words"], got[k]["n_removed"]) == (len(w), len(gone))


def test_earlier_strings(docs):
    seen, got = set(), {r["doc_id"]: r for r in suffix_arrays.remove_earlier_strings(docs).collect()}
    for k, text in sorted(rows(docs).items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            part = hashlib.md5(data[i : i + 100]).digest()
            gone[i : i + 100] |= part in seen
            seen.add(part)
        assert bytes(got[k]["kept_bytes"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert got[k]["n_spans"] == (np.diff(np.append(0, gone.astype(int))) == 1).sum()


def test_lines(docs):
    seen, got = defaultdict(set), rows(line_dedup.remove_repeated_lines(docs))
    for k, text in sorted(rows(docs).items()):
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(x for x in line.lower().split(" ") if x)
            near = set().union(*(seen[w] for w in words))
            if not any(5 * len(s & words) >= 4 * len(s | words) for s in near):
                kept.append(line)
            for w in words:
                seen[w].add(words)
        assert got[k] == (None if text is None else "\n".join(kept))


def test_lines_with_changed_words(spark):
    """Lines made up for the test: edited copies of each other, on both sides of the threshold."""
    line = "one two three four five six seven eight nine ten eleven twelve"
    made = [line, line.replace("six", "6"), line.replace("six", "6").replace("two", "2").replace("ten", "10")]
    rng = np.random.default_rng(3)
    for _ in range(400):
        words = made[rng.integers(len(made))].split() if rng.random() < 0.7 else [f"w{i}" for i in rng.zipf(1.3, rng.integers(1, 40))]
        for _ in range(rng.integers(4)):
            words[rng.integers(len(words))] = f"x{rng.integers(300)}"
        made.append(" ".join(words))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string")
    got = rows(line_dedup.remove_repeated_lines(docs))
    assert (got[0], got[1], got[2]) == (made[0], "", made[2])
    test_lines(docs)


def test_a_line_is_compared_with_one_similar_line_only(spark, monkeypatch):
    """Twenty lines made up for the test that all resemble each other: 190 pairs, of which 19 settle all later lines."""
    lines = [(i, 0, [*range(20), 100 + i]) for i in range(20)]
    firsts = spark.createDataFrame(lines, "doc_id long, line_no int, words array<int>")
    pairs = spark.createDataFrame([((a, 0), (b, 0), 2) for b in range(20) for a in range(b)],
                                  "earlier struct<doc_id: long, line_no: int>, later struct<doc_id: long, line_no: int>, apart int")
    compared, verified = [], line_dedup.verified
    monkeypatch.setattr(line_dedup, "verified", lambda pairs, words: compared.append(pairs.count()) or verified(pairs, words))
    found = line_dedup.alike(pairs, firsts).collect()
    assert sorted(tuple(r) for r in found) == [(i, 0) for i in range(1, 20)]
    assert sum(compared) == 19


def test_ranges_of_a_task_send_one_row_for_each_group_of_owners():
    rng = np.random.default_rng(5)
    hashes, owner = rng.integers(0, 2**63, 400).astype(np.uint64), np.arange(400)
    packed = [b for shift in (0, 1000) for b in fingerprints._pack(16, (hashes, owner + shift, np.full(400, 7, np.int32)), "any")]
    in_order = pa.Table.from_batches(packed).sort_by("range").to_batches(max_chunksize=3)
    found = pa.Table.from_batches(fingerprints._settle_all(iter(in_order), 4, "any"))
    assert sorted(found["part"].to_pylist()) == [0, 1, 2, 3]
    assert sorted(fingerprints.unpack(found["owners"], np.int64)) == [*range(400), *range(1000, 1400)]
    assert (fingerprints.unpack(found["places"], np.int32) == 7).all()


def test_pieces_equal_the_library(docs):
    path = sentencepieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in sentencepieces.encode_documents(docs, path).collect():
        assert r["piece_ids"] == library.encode(r["text"] or "")
        assert r["decoded"] == library.decode(r["piece_ids"])


def test_space_marks_in_a_text_count_as_spaces(spark):
    path = sentencepieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(1)
    texts = ["plain", "a▁  b", "▁", *("".join(rng.choice(["a", "the", "▁", " ", "\n", "é", "▂"], 12)) for _ in range(200))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: (r["piece_ids"], r["decoded"]) for r in sentencepieces.encode_documents(docs, path, check_every=1000).collect()}
    assert got == {i: (ids, library.decode(ids)) for i, ids in enumerate(map(library.encode, texts))}


def test_every_unit_is_compared_with_the_library():
    own = sentencepieces.Vocabulary(sentencepieces.default_model())
    text = np.frombuffer(b"some words", np.uint8)
    own.char_ids[ord("w")] = own.char_ids[ord("v")]
    with pytest.raises(ValueError, match="as the library does"):
        own.encode(text, np.array([0, len(text)]))


def test_reordered_item_is_found(spark):
    words = [f"t{i}" for i in range(40)]
    item = " ".join(words)
    texts = [f"x y {item} z", " ".join([*words[20:], "gap", *words[:20]]), " ".join(words[:15]), "nothing here", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["n_tiles"] for r in contamination.contaminated(docs, items).collect()}
    assert got == {(0, 7): 1, (1, 7): 2}
    assert contamination.contaminated(docs, items.limit(0)).count() == 0


def test_tiles_equal_plain_greedy_tiling():
    def plain(a, b, least):
        used_a, used_b, found = [False] * len(a), [False] * len(b), []
        while True:
            best = (0, 0, 0)
            for i in range(len(a)):
                for j in range(len(b)):
                    n = 0
                    while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and not used_a[i + n] and not used_b[j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < least:
                return sum(found)
            used_a[i : i + n] = used_b[j : j + n] = [True] * n
            found.append(n)

    rng = np.random.default_rng(8)
    for _ in range(60):
        a = rng.integers(0, 4, rng.integers(3, 25)).astype(np.uint64)
        b = np.r_[rng.integers(0, 4, 8).astype(np.uint64), a[len(a) // 2 :], rng.integers(0, 4, 3).astype(np.uint64), a[: len(a) // 2]]
        assert sum(t[2] for t in contamination.tiles(a, b, 3)) == plain(a.tolist(), b.tolist(), 3)


def test_many_empty_texts_are_classified_in_small_slices(spark):
    docs = spark.createDataFrame([(i, None if i % 2 else "") for i in range(5000)], "doc_id long, text string").coalesce(1)
    rows = np.eye(2, language_id.FEATURES, dtype=np.float32)
    model = language_id.LanguageModel(np.array(["en", "fr"], object), rows, language_id.FAMILIES)
    assert language_id.identify_languages(docs, model).filter("lang_pred = 'und' and score = 0").count() == 5000


def test_line_dedup_keeps_columns_with_the_names_it_uses(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 5), (2, "a b\nc", "y", 6)], "doc_id long, text string, kept string, kept_id int")
    got = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["kept"], r["kept_id"]) for r in got] == [("a b", "x", 5), ("c", "y", 6)]


def test_languages_held_out(spark, sf01, odd):
    for folder in (sf01, odd):
        got = language_id.document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id")
        known = got.filter("held_out and lang is not null and text is not null")
        assert known.filter("lang = lang_pred").count() >= 0.95 * known.count()
        assert got.filter("text is null and lang_pred <> 'und' or not score between 0 and 1").count() == 0


def test_quality_keeps_good(spark, sf01):
    kept = quality.quality_sample(spark, sf01).select("doc_id", F.lit(1).alias("kept"))
    share = {r["quality"]: r["share"] for r in read_table(spark, sf01, "labels").join(kept, "doc_id", "left").groupBy("quality").agg(
        F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[1] >= 0.97 and share[0] <= 0.2
    docs = read_table(spark, sf01, "documents")
    assert quality.select_quality(docs, read_table(spark, sf01, "labels").limit(0)).count() == docs.count()
