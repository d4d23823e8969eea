"""The corpus operators on small built tables with odd rows, against brute force where that is possible."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystar.llm import decontamination, language_id, licenses, packing, quality, token_counts
from paystar.llm import top_products, toxicity

SCHEMA = "doc_id long, text string, lang string, score double, component_id long"


def _words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(4)) for _ in range(count))


def _edited(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = "edited"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = _words(1, 100)
    near = [base, base, _edited(base, [5]), _edited(base, [5, 60]), _edited(base, [10, 30, 50, 70, 90])]
    return [None, "", " \n", "one", "one", "one two", *near, _words(2, 8), _words(2, 9), _words(3, 3000), "12 !! ---"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", 0.5, 7) for i, t in enumerate(texts)], SCHEMA)


def _sets(texts):
    for text in texts:
        words = (text or "").lower().split()
        yield {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    """The number of shingles and the smallest linked position of each text, by comparing all pairs."""
    sets = list(_sets(texts))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_packing_is_whole_and_gapless(docs, texts):
    tokenizer = packing.default_tokenizer()
    rows = packing.pack_documents(docs, tokenizer).collect()
    ids = packing.TokenIds(tokenizer)
    lengths = {k: len(ids.encode(text or "")) // 4 + 1 for k, text in enumerate(texts)}
    filled: dict[int, list] = {}
    for row in rows:
        lengths[row["doc_id"]] -= row["length"]
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert set(lengths.values()) == {0}
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE


def test_ids_equal_those_of_the_tokenizer():
    ids = packing.TokenIds(packing.default_tokenizer())
    for text in ("one <|endoftext|> two", "<|endoftext|>", "ünïcode  words\n\n12'll", "a" * 100, "日本語 text", ""):
        assert ids.of(text) == np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert ids.of("<|endoftext|>") == np.array([50256], "<u4").tobytes()


def test_contaminated_texts_are_found_also_with_other_numbers(spark):
    item = "a farmer has 12 sheep and buys 30 more sheep then sells 12 of them at the market how many are left"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    changed = item.replace("12", "75").replace("30", "41")
    uneven = item.replace("has 12", "has 75")  # one number of the item would stand for two
    rows = [(1, f"{_words(4, 30)} {item} {_words(5, 30)}"), (2, changed), (3, uneven), (4, _words(6, 50)), (5, None), (6, "")]
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2]


def test_contamination_by_items_of_numbers_and_short_items(spark):
    items = [
        "Convert 5 km 200 m, 3 km 50 m and 7 km 10 m into miles",
        "What number comes next in the series 2, 4, 8, 16, 32, 64, 128",
        "Which river flows through the old town",
        "Name the ten largest lakes of this continent by area",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    other = items[0].replace("5 km 200", "6 km 300").replace("7 km 10", "8 km 20")
    uneven = items[0].replace("3 km", "3 ft")
    # Each item at three places, since none may depend on where in the text it begins.
    rows = [(10 * k + n, " ".join(["so"] * n + [item, "then"])) for k, item in enumerate([*items, other, uneven]) for n in range(3)]
    rows += [(90, "7 8 9 10 11 12 13 14 15 16 17 18"), (91, "Which river flows through the new town")]
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    want = {(10 * k + n, item) for k, item in enumerate([0, 1, 2, 3, 0]) for n in range(3)}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(k, [float(x) for x in draw.normal(size=4)]) for k in range(300)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan"), 1.0, 0.0, 0.0]), (303, vectors[0][1])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = top_products.top_products(top_products.whole_vectors(rows), F.col("vec_id") % 100 == 0)
    whole = {k: np.floor(np.array(v) * 1024).astype(int) for k, v in [*vectors, odd[3]]}
    want = set()
    for q in (0, 100, 200):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:10]
        want |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_licenses_by_sentence(spark):
    rows = [
        (1, "Hello there.\nLicensed under the Apache License, Version 2.0."),
        (2, "Our license to sing. Released under the MIT License"),
        (3, "This Program is free software; either version 3 of the License, or at your option any later version."),
        (4, "The license was lost."),
        (5, None),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["licenses"] for r in found.collect()} == {1: ["Apache-2.0"], 2: ["MIT"], 3: ["GPL-3.0-or-later"]}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""
APACHE = """# Copyright 2020 Somebody
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GNU = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation{} either version {} of the License, or
 * (at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
CC0 = """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide."""
CC_BY = "This work is licensed under a Creative Commons Attribution 4.0 International License."


def _licenses(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(rows).collect()}
    return [found.get(k) for k in range(len(texts))]


def test_wrapped_and_quoted_license_texts(spark):
    assert _licenses(spark, [MIT, MIT.replace("\n", "\r\n"), BSD]) == [["MIT"], ["MIT"], ["BSD-3-Clause"]]


def test_official_license_headers(spark):
    gnu = [("", ";", "2"), ("", ",", "3"), ("Lesser ", ";", "2.1"), ("Lesser ", ",", "3"), ("Affero ", ",", "3")]
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
    found = _licenses(spark, [APACHE, ISC, MPL, CC0, CC_BY, *(GNU.format(*parts) for parts in gnu)])
    assert found == [["Apache-2.0"], ["ISC"], ["MPL-2.0"], ["CC0-1.0"], ["CC-BY-4.0"], *([f"{x}-or-later"] for x in names)]


def test_token_counts_equal_brute_force():
    scores = {"▁": -2.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.5, "▁ab": -6.5, "ba": -3.5}

    def best(word):
        ways = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(ways[s][0] + scores[word[s:end]], -ways[s][1] - 1) for s in range(end) if word[s:end] in scores]
            score, count = max(options, key=lambda way: way[0])
            ways.append((score, -count))
        return ways[-1][1]

    words = ["ab", "aba", "abab", "b", "bbaab"]
    counts = token_counts.WordCounts(scores)
    assert counts.count([" ".join(words), ""]) == ([5, 0], [sum(best("▁" + word) for word in words), 0])


def test_classifiers_score_every_row(spark, docs, data_root):
    good, bad = [_words(k, 40) for k in range(30)], [_words(k, 40).upper() + " !!" for k in range(30, 60)]
    model = quality.train(good, bad)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model, ["doc_id"]).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert scores[6] > 0.5 and scores[0] == scores[1] == scores[2]

    rude = [_edited(text, [3, 20]).replace("edited", "nasty") for text in good]
    network = toxicity.train(rude, good, steps=120)
    rows = spark.createDataFrame([(1, _words(99, 60) + " nasty " + _words(98, 9)), (2, _words(97, 60)), (3, None)], "doc_id long, text string")
    toxic = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(rows, network, ["doc_id"]).collect()}
    assert toxic[1] > toxic[2] and toxic[3] == 0


def test_languages(spark, docs):
    known = [(k, text, lang) for k in range(20) for text, lang in ((f"the house and the tree {k}", "en"), ("das Haus und der Baum", "de"))]
    references = language_id.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    rows = spark.createDataFrame([(1, "the tree"), (2, "DER BAUM"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(rows, references, ["doc_id"]).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_only_undetermined_texts_are_dropped(spark, tmp_path):
    known = [(k, text, lang) for k in range(20) for text, lang in (("aa bb", "en"), ("aa cc", "de"))]
    rows = spark.createDataFrame([*known, (20, "aa", "en"), (21, "12 !", "en"), (22, None, "en")], "doc_id long, text string, lang string")
    kept = language_id.keep_identified(spark, rows, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == set(range(21))


@pytest.mark.parametrize("job", [language_id.documents_by_language, quality.document_quality, toxicity.document_toxicity])
def test_jobs_judge_every_document(spark, sf0001, job):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert job(spark, sf0001).select("doc_id").distinct().count() == documents.count()
