"""The text operators against brute force, on small rows with nulls, ties and odd texts.

All texts, names, numbers and addresses here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (
    fingerprints, licenses, mixing, near_duplicates, packing, personal_data, quality, substrings, token_files)
from quarry.llm.tokens import tokenizer_file
from quarry.sources.storage import scratch_path

VOCABULARY = ["the", "of", "and", "Été", "river", "stone,", "light.", "over", "was", "seen", "moved", "again", "slowly", "north", "a", "in"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    prose = lambda n: " ".join(rnd.choice(VOCABULARY) + rnd.choice(["", "", str(rnd.randint(0, 99))]) for _ in range(n))
    base, passage = prose(120), prose(60)
    near = [base.replace(base.split()[k], "changed", 1) for k in (3, 40, 80)]
    return [None, "", " \n\t ", "one", base, base, *near, prose(30) + "\n" + passage + ".\n" + prose(20),
            passage + ".\n" + prose(50), prose(3000), "x" * 5000, "line of text\n" * 30, *(prose(n) for n in range(1, 40, 3))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = [None, "", "b", "a"]
    # Columns named like results must not disturb the operators.
    rows = [(i, t, sources[i % 4], "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size int").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, texts):
    found = {r["doc_id"]: r for r in docs.select("doc_id", quality.judge(F.col("text")).alias("q")).select("doc_id", "q.*").collect()}
    for i, text in enumerate(texts):
        w, places = words(text), {}
        for k in range(len(w) - 4):
            places.setdefault(tuple(w[k:k + 5]), []).append(k)
        covered = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
    assert quality.reject_junk(docs).columns == docs.columns


def test_quality_tells_prose_from_noise(spark):
    prose = "The river was seen in the north of the town, and a boat that moved over it was slow to turn. " \
            "It is said by many that this was the first of them to go on with the work for the people in the valley. "
    noise = " ".join(f"{w}###" for w in prose.split())
    judged = spark.createDataFrame([(prose,), (noise,)], "text string").select(quality.judge(F.col("text"))["kept"]).collect()
    assert [r[0] for r in judged] == [True, False]


def test_other_scripts_are_not_noise(spark):
    russian = "Река была видна на севере города, и лодка, которая шла по ней, медленно повернула. Многие говорят, что это был первый из тех, кто вернулся. "
    greek = "Το ποτάμι φαινόταν στα βόρεια της πόλης, και μια βάρκα που περνούσε από εκεί γύρισε αργά. Πολλοί λένε ότι αυτός ήταν ο πρώτος από όσους γύρισαν. "
    chinese = "河流在城市的北边， 一条小船慢慢地转弯。 很多人说， 这是第一个。 早上他们离开了家， 看着安静的水面。 太阳升起来了， 老人讲了山路的故事， 还有冬天的雪。 大家坐下来吃饭， 孩子们谈到学校， 新书昨天到了。 "
    other = " ".join(f"{i}. {t}" for i, t in enumerate((russian, greek)))
    texts = [russian, greek, chinese + "".join(chr(0x4E00 + 37 * i) for i in range(120)), other]
    noisy = [" ".join(f"{w}###" for w in t.split()) for t in texts[:2]]
    judged = spark.createDataFrame([(t,) for t in texts + noisy], "text string").select(quality.judge(F.col("text"))["kept"]).collect()
    assert [r[0] for r in judged] == [True] * 4 + [False] * 2


def test_long_secrets_are_found(spark):
    secret = "a1B2" * 60
    df = spark.createDataFrame([(f"the api token = {secret} is here", 0)], "text string, n_chars long")
    assert secret[:40] not in personal_data.redact(df).first()["text"]


def test_license_labels_and_suppression(spark):
    df = spark.createDataFrame([("Licensed under the terms of the GNU General Public License, version 3. CC BY-NC, cc/by/nc",), ("",), (None,)], "text string")
    full, empty, null = licenses.scan(df, ["text"]).collect()
    assert (full["n_base"], full["first_word"], full["last_word"], full["base_labels"], full["labels"]) == (2, 12, 15, "cc-by-nc", "cc-by-nc,gpl-3")
    assert [n["label"] for n in full["notices"]] == ["gpl-3", "cc-by-nc", "cc-by-nc"]
    assert (empty["n_words"], null["n_words"], null["labels"], null["score"]) == (0, 0, "", 0.0)


def test_license_bodies_and_short_names(spark):
    cases = {
        "Released under the GNU GPL version 3.": "gpl-3", "It is GPLv3 software": "gpl-3", "under LGPL 2.1": "lgpl-2.1", "GPL": "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of it": "gpl-2",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "3-clause BSD": "bsd-3", "Apache 2.0 Licence": "apache-2", "MPL 2.0": "mpl-2", "see creativecommons.org/licenses/by-sa/4.0": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa", "a simple example, indeed": "",
    }
    rows = licenses.scan(spark.createDataFrame([(text,) for text in cases], "text string"), ["text"]).collect()
    assert {r["text"]: r["labels"] for r in rows} == cases


def test_mix_meets_targets(spark):
    sizes = spark.createDataFrame([(i, ["a", "b", None][i % 3 if i % 2 else 0], i % 700) for i in range(3000)], "doc_id long, source string, size long")
    rows = mixing.mix(sizes).collect()
    assert len(rows) == 3000 and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(map(str, mixing.mix(sizes.repartition(7)).collect())) == sorted(map(str, rows))


def test_mix_in_order_has_sources_spread_evenly(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "word " * 256) for i in range(400)], "doc_id long, source string, text string")
    rows = mixing.mixed_documents(docs, slot="place").orderBy("place").collect()
    assert len(rows) == mixing.mixed_documents(docs).count() and len({r["place"] for r in rows}) == len(rows)
    share = sum(r["source"] == "a" for r in rows) / len(rows)
    for start in range(0, len(rows) - 50, 50):
        assert sum(r["source"] == "a" for r in rows[start:start + 50]) == pytest.approx(50 * share, abs=3)


def reshared_targets(sizes):
    """Targets by handing what is above a source's limit to the others until none is above."""
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left, open_weight = total - sum(2 * sizes[s] for s in full), sum(w for s, w in weights.items() if s not in full)
        above = {s for s in sizes if s not in full and left * weights[s] / open_weight > 2 * sizes[s]}
        if not above:
            return {s: 2 * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        full |= above


def test_small_sources_get_their_targets(spark):
    # One source with most words, a thousand small ones, and some with a single word or none.
    rows = [(i, "big", 400) for i in range(300)] + [(1000 + i, f"s{i // 3}", 40) for i in range(3000)]
    rows += [(5000, "one", 1), (5001, None, 3), (5002, "none", 0)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    sizes, taken = {}, {}
    for r in found:
        sizes[r["source"]], taken[r["source"]] = sizes.get(r["source"], 0) + r["size"], taken.get(r["source"], 0) + r["taken"]
        assert r["taken"] <= 2 * r["size"]
    targets = reshared_targets(sizes)
    assert {r["source"]: r["target"] for r in found} == pytest.approx(targets)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a", "some words here", 7, 8)], "doc_id long, source string, text string, copies int, _copies int")
    rows = mixing.mixed_documents(docs).collect()
    assert {tuple(r) for r in rows} == {(1, "a", "some words here", 7, 8)} and len(rows) in (1, 2)


def test_mix_of_nothing(spark, docs):
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_fingerprints_estimate_common_shingles(docs, texts):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    shingles = lambda t: {tuple(words(t)[k:k + 5]) for k in range(len(words(t)) - 4)} or {tuple(words(t))}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        assert rows[i]["near_edited"] == pytest.approx(len(a & b) / len(a | b), abs=0.2)
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] and rows[4]["near_next"] == 1.0


def test_repeated_strings_are_removed_exactly(docs, texts):
    first, rows = {}, {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = True
        assert bytes(rows[i]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert rows[i]["n_removed"] == gone.sum()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = [x.lower() if x.isascii() else x for x in words(text)]
        sets.append({*zip(w, w[1:])} or {tuple(w)} - {()})
    part = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(part))
    assert near_duplicates.one_of_each(docs).count() == len(set(part))


def test_large_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 40)
    rnd = random.Random(12)
    base, sets = [f"w{i}" for i in range(60)], {}
    for i in range(300):  # some copies are only like other copies, not like the text they come from
        text = list(base) if i % 3 else sets[i - 1][0][:] if i else list(base)
        for _ in range(rnd.randint(0, 5)):
            text[rnd.randrange(60)] = f"new{rnd.randint(0, 40)}"
        sets[i] = text, {*zip(text, text[1:])}
    part = list(range(300))
    for i in sets:
        for j in range(i):
            a, b = sets[i][1], sets[j][1]
            if part[i] != part[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, (text, _) in sets.items()], "doc_id long, text string")
    assert 5 < len(set(part)) < 200
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(part))


def test_needed_texts_are_found_without_shuffling_any(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    ids = spark.range(0, 3000, 7).select(F.col("id").alias("doc_id"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many ids
    try:
        found = near_duplicates.rows_of(docs, ids)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = {r["doc_id"]: r["text"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert all(rows[i] == str(i) for i in range(0, 3000, 7))
    assert len(rows) < 440  # 429 are needed


def test_pipeline_keeps_edited_versions(spark):
    text = [f"w{i}" for i in range(100)]
    edited = [f"new{i}" if i in (10, 30, 50, 70, 90) else w for i, w in enumerate(text)]
    docs = spark.createDataFrame([(0, " ".join(text)), (1, " ".join(edited)), (2, " ".join(text[1:]))], "doc_id long, text string")
    ids = lambda rows: sorted(r["doc_id"] for r in rows.collect())
    assert ids(corpus_pipeline.near_duplicate_removal(spark, docs, "")) == [0, 1]
    assert ids(near_duplicates.one_of_each(docs)) == [0]


def test_linked_lists_compare_each_pair_once(spark):
    lists = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (2, 4), (2, 5), (2, 6)], "value long, doc_id long")
    compared = []

    def confirm(pairs):
        compared.extend((r["a"], r["b"]) for r in pairs.collect())
        return pairs.where("a = 6 and b = 4")

    found = {r["id"]: r["component"] for r in near_duplicates.link(lists, confirm).collect()}
    assert found == {4: 4, 6: 4}
    assert sorted(compared) == [(2, 1), (4, 3), (5, 3), (5, 4), (6, 3), (6, 4), (6, 5)]


def test_packing_is_gapless_and_tight(docs):
    rows = packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json")).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(r["length"] for r in rows) / 2048 + 2


def test_packed_sequences_hold_every_token(spark, docs, texts):
    encode = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).encode
    found = {}
    for row in corpus_pipeline.sequence_packing(spark, docs, "").collect():
        assert len(row["ids"]) == sum(p["length"] for p in row["pieces"]) <= 2048
        for p in row["pieces"]:
            found[p["doc_id"], p["start"]] = row["ids"][p["offset"]:p["offset"] + p["length"]]
    for i, text in enumerate(texts):
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        assert [t for key in sorted(found) if key[0] == i for t in found[key]] == ids
    rows = packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert {(r["doc_id"], r["start"]): r["ids"] for r in rows} == found


def test_strict_personal_data_as_plain_patterns():
    rnd = random.Random(1)
    for _ in range(3000):
        text = "".join(rnd.choice("a.@1925 -+().%") for _ in range(rnd.randint(0, 40)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[:2] for s in personal_data.strict_spans(text) if s[2] == "email"] == emails


def test_selected_candidates_on_unseen_examples():
    trees, thresholds = personal_data.selector()
    x, y, kinds = personal_data.examples(600, seed=77)
    right = [(personal_data.probability(trees, row) >= thresholds[kind]) == bool(label) for row, label, kind in zip(x, y, kinds)]
    assert np.mean(right) > 0.9


def test_redaction(spark):
    df = spark.createDataFrame([("write to ann@mail.example.org now", 5), (None, 0)], "text string, n_chars long")
    assert [tuple(r) for r in personal_data.redact(df).collect()] == [("write to [email] now", 20), (None, None)]


def test_token_files_round_trip(spark, docs, texts):
    path = scratch_path(spark, "token-files-test")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    encode, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode, 0
    for i, r in enumerate(token_files.read_token_files(spark, path).orderBy("doc_id").collect()):
        ids = np.array([*encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
