"""Secrets, exact copies, licences, languages and benchmark passages against plain Python."""

import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from complaintlake.llm import decontamination, exact_dedup, jobs, language_id, licenses


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab"), (None, None), (2, "c")], "doc_id long, text string")
    got = sorted(map(str, (tuple(r)[:4] for r in exact_dedup.exact_duplicates(docs).collect())))
    assert got == sorted(map(str, [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True), (2, 2, 1, True)]))


def test_license_lines(spark):
    texts = [
        "words\nReleased under the MIT license\nmore",
        "licensed  under the APACHE license, version 2.0!",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a licence of no known kind, version 3.",
        "\n".join(dict(licenses.TEMPLATES[:1])["MIT"].split(". ")),
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.line, r.license) for r in licenses.licenses(docs).collect()}
    assert got == {(0, 2, "MIT"), (1, 1, "Apache-2.0"), (2, 1, "CC-BY-NC-4.0"), (4, 0, "MIT")}


def test_licenses_within_lines_and_over_several(spark):
    mit = textwrap.fill(dict(licenses.TEMPLATES[:1])["MIT"], 70)
    long = dict(licenses.LONG_TEXTS)
    code = "\n".join(f"value_{i} = compute({i}, other_{i})" for i in range(200))
    texts = [
        "/*\n" + textwrap.indent(mit, " * ") + "\n */\n" + code,
        'x\n\n  Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file',
        "Code licensed under the MIT License.",
        "some words\nThis work is licensed under the GNU General\nPublic License, version 3, and more words",
        *(f"{code}\n{text}\n{code}" for text in long.values()),
        code,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.license) for r in licenses.licenses(docs).collect())
    firsts = [(4 + i, 201 + len(t) - len(t.lstrip("\n")), name) for i, (name, t) in enumerate(long.items())]
    assert got[:4] == [(0, 2, "MIT"), (1, 3, "Apache-2.0"), (2, 1, "MIT"), (3, 2, "GPL-3.0-only")]
    assert set(firsts) <= set(got) and {(i, name) for i, _, name in got[4:]} == {(i, name) for i, _, name in firsts}


def test_a_similar_text_has_a_telling_word():
    known = [licenses.template_pairs(body) for _, body in licenses.TEMPLATES]
    words = licenses.telling_words(known, licenses.LEAST_DICE)
    rng = random.Random(5)
    for (_, body), pairs in zip(licenses.TEMPLATES, known):
        for _ in range(200):
            gone = set(rng.sample(words, rng.randrange(len(words) + 1)))
            text = " ".join(w for w in body.lower().replace(",", " ").replace(".", " ").split() if not any(g in w for g in gone))
            own = licenses.template_pairs(text)
            dice = 2 * len(set(own) & set(pairs)) / max(1, len(own) + len(pairs))
            assert dice < licenses.LEAST_DICE or any(w in text for w in words)


def test_folded_weights_equal_the_kernel():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.choice(list(b"abcd" if i % 2 else b"wxyz"), 50)) for i in range(40)]
    offsets = np.cumsum([0, *map(len, texts)])
    present = language_id.presence(np.frombuffer(b"".join(texts), np.uint8), offsets)
    model = language_id.fit(present, [str(i % 2) for i in range(40)])
    assert (model.scores(present).argmax(1) == np.arange(40) % 2).all()
    grams = lambda t: {t[i : i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)}
    want = len(grams(texts[0]) & grams(texts[2]))
    assert abs(int((present[0] & present[2]).sum()) - want) <= 2  # hashed slots may collide


def test_languages_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, root).join(truth, "doc_id").filter("held_out and lang is not null and lang_pred <> 'und'")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def edits(a, b):
    row = [0] * (len(b) + 1)  # a match may begin anywhere in b
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(200):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(1, 80)))
        b = "".join(rng.choice("abc") for _ in range(rng.randint(0, 90)))
        assert decontamination.best_match(a, b)[0] == edits(a, b)


def test_changed_passages_are_found(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 9)))
    items = [(i, " ".join(word() for _ in range(40))) for i in range(20)]
    docs, want = [(-1, None), (-2, "")], {}
    for i, text in items:
        for changes in (0, 3, len(text) // 18, len(text) // 6):
            passage = list(text.upper() if changes == 3 else text)
            for at in rng.sample(range(len(passage)), changes):
                passage[at] = "#"
            body = " ".join(word() for _ in range(50)) + "\n " + "".join(passage) + "\t" + " ".join(word() for _ in range(50))
            docs.append((len(docs), body))
            distance = edits(text, decontamination.normalised(body))
            if distance <= len(text) // 18:
                want[len(docs) - 1, i] = distance
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.leaks(docs, spark.createDataFrame([*items, (99, None), (98, "short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.distance for r in found.collect()} == want and len(want) >= 60


def test_language_of_few_texts_with_many_copies(spark):
    german = ["der hund und die katze schlafen", "wir gehen heute nicht mehr aus dem haus", "das wetter ist schön und warm"]
    english = spark.range(3000).selectExpr("concat('the dog and the cat number ', id, ' are asleep in their house') text", "'en' lang")
    copies = spark.createDataFrame([(t, "de") for t in german], "text string, lang string").crossJoin(spark.range(5000)).drop("id")
    assert language_id.train(english.unionByName(copies)).languages == ("de", "en")


def test_short_benchmark_items_match_as_whole_words(spark):
    texts = ["the answer is Forty-Two.", "forty-twofold", "say forty-two", "forty-tw0", "x" * 2_000_000 + " forty-two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Forty-two"), (2, ""), (3, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in decontamination.leaks(docs, items).collect()}
    assert got == {(0, 1, 0), (2, 1, 0), (4, 1, 0)}
