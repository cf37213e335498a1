"""Learned text operators on held-out rows, and chat formatting as an exact round trip."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cyclestar.llm import toxicity
from cyclestar.llm.chat import format_conversations, read_turns, unescape
from cyclestar.llm.languages import identify_languages, learn_languages
from cyclestar.llm.licences import find_licences, learn_licences, terms
from cyclestar.llm.toxicity import learn_toxicity, score_toxicity

#: Invented languages: each has syllables of its own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["éo", "ñar", "que", "ión"]}


def text(rng: random.Random, language: str, size: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(size))


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    known = [(text(rng, name, 80), name) for name in SYLLABLES for _ in range(20)] + [(None, "aa"), ("kalo", None)]
    model = learn_languages(spark.createDataFrame(known, "text string, lang string"))
    rows = [(n, text(rng, name, size), name) for n, (name, size) in
            enumerate((name, size) for name in SYLLABLES for size in (2, 10, 500))]
    mixed = text(rng, "aa", 120) + " " + text(rng, "bb", 60)
    rows += [(100, mixed, "aa"), (101, None, "und"), (102, "", "und"), (103, "12 - 34", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string")
    expected = {row[0]: row[2] for row in rows}
    found = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert {doc: row.language for doc, row in found.items()} == expected
    assert found[100].languages == ["aa", "bb"] and 0.6 < found[100].language_share < 0.75
    assert found[101].language_share == 0 and found[101].languages == []
    nothing = learn_languages(docs.limit(0).withColumn("lang", F.lit("aa")))
    assert identify_languages(docs, nothing).where("language <> 'und'").count() == 0


def test_text_in_many_languages(spark, monkeypatch):
    rng = random.Random(6)
    for name, syllables in {"dd": ["wro", "szy", "cki"], "ee": ["hhu", "qqa", "xxi"], "ff": ["бор", "жен", "лия"]}.items():
        monkeypatch.setitem(SYLLABLES, name, syllables)
    known = [(text(rng, name, 80), name) for name in SYLLABLES for _ in range(20)]
    model = learn_languages(spark.createDataFrame(known, "text string, lang string"))
    mixed = [(" ".join(text(rng, name, 100) for name in list(SYLLABLES)[:size]), size) for size in range(1, 7)]
    for row in identify_languages(spark.createDataFrame(mixed, "text string, size int"), model).collect():
        assert sorted(row.languages) == list(SYLLABLES)[:row.size]
        assert abs(row.language_share - 1 / row.size) < 0.05


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    bad = ["vorg", "grakk", "zzut"]  # made-up insults

    def sample(toxic: int) -> str:
        parts = text(rng, rng.choice(list(SYLLABLES)), 150).split()
        return " ".join(parts + rng.choices(bad, k=6) * toxic)
    labelled = [(sample(n % 5 == 0), int(n % 5 == 0)) for n in range(500)] + [(None, 0), ("x", None)]
    model = learn_toxicity(spark.createDataFrame(labelled, "text string, toxic int"))
    rows = [(n, sample(n % 2), n % 2) for n in range(200)] + [(300, None, 0), (301, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ratio int")
    for row in score_toxicity(docs, model).collect():
        assert 0 <= row.toxicity <= 1 and (row.toxicity >= 0.3) == bool(rows[min(row.doc_id, 200)][2])
    empty = learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert {row.toxicity for row in score_toxicity(docs, empty).collect()} == {0.0}


def test_toxic_phrase_of_ordinary_words(spark, monkeypatch):
    rng = random.Random(3)

    def sample(toxic: int) -> str:
        # A made-up phrase: ordinary texts hold its words as often, but apart.
        added = ["green lamp"] * 4 if toxic else ["green", "lamp"] * 4
        return " ".join(word for extra in added for word in (extra, text(rng, "aa", 48 // len(added))))
    labelled = spark.createDataFrame([(sample(n % 2), n % 2) for n in range(400)], "text string, toxic int")
    docs = spark.createDataFrame([(n, sample(n % 2)) for n in range(100)], "doc_id long, text string")
    model = learn_toxicity(labelled)
    found = {row.doc_id: row.toxicity for row in score_toxicity(docs, model).collect()}
    assert all((score >= 0.5) == bool(doc % 2) for doc, score in found.items())
    monkeypatch.setattr(toxicity, "BROADCAST_BYTES", 0)
    joined = {row.doc_id: row.toxicity for row in score_toxicity(docs, model).collect()}
    assert joined.keys() == found.keys() and all(abs(joined[doc] - found[doc]) < 1e-9 for doc in found)


def test_licence_notices(spark):
    rng = random.Random(4)
    notices = {1: ("Licensed under the Apache License, Version 2.0.", "apache"), 3: ("Released under the MIT License.", "mit"),
               5: ("This work is licensed under the GNU General Public License, version 3.", "gpl")}
    rows = [(n, "\n".join([text(rng, "aa", 20), notices.get(n, ("under the tree",))[0], text(rng, "bb", 9)]))
            for n in range(40)] + [(50, None), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_licences(docs, learn_licences(docs)).where("confirmed").collect()
    assert {(row.doc_id, row.paragraph, row.family) for row in found} == {
        (doc, 1, family) for doc, (_, family) in notices.items()}


def test_terms_find_the_words_of_a_text_once(spark, capsys):
    texts = spark.createDataFrame([("The MIT, the MIT",), ("One",), ("",), (None,)], "text string")
    found = texts.select(terms("text").alias("terms"))
    assert [row[0] for row in found.collect()] == [["the", "mit", "the mit", "mit the"], ["one"], [], None]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_licences_are_learned_from_every_paragraph(spark):
    texts = ["\n".join(["Use of this software under the tree" if n < 150 else "with one apple in the river"] * 80)
             for n in range(300)]
    models = [learn_licences(spark.createDataFrame(list(enumerate(order)), "doc_id long, text string"))
              for order in (texts, texts[::-1])]
    one, other = (dict(zip(model.vocabulary.vocabulary, model.regression.coefficientMatrix.toArray().T))
                  for model in models)
    assert all(abs(one[word] - other[word]).max() < 1e-3 for word in one)


def test_wrapped_licence_notices(spark):
    rng = random.Random(8)
    # File headers as projects wrap them; the last one names a licence made up for the test.
    headers = {"gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""", "isc": """ * Permission to use, copy, modify, and distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies.""", "epl": """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0
 * which is available at https://www.eclipse.org/legal/epl-2.0/""", None: "Licensed under the Qorv License."}
    rows = [(n, text(rng, "aa", 20) + ".\n" + header) for n, header in enumerate(headers.values())]
    rows += [(n, text(rng, "bb", 30) + ".\n" + text(rng, "aa", 30)) for n in range(10, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_licences(docs, learn_licences(docs)).where("confirmed").collect()
    assert {(row.doc_id, row.paragraph, row.family) for row in found} == {(0, 1, "gpl"), (1, 1, "isc"), (2, 1, "epl")}
    assert find_licences(docs.limit(0), learn_licences(docs.limit(0))).count() == 0


def test_chat_windows_read_back(spark):
    rng = random.Random(5)
    marks = ["<turn user>", "</turn>", "\\", "\\b", "\\e", "<", ">", "</turn", "é", " ", "\n", "word"]
    rows = []
    for conv in range(30):
        for turn in range(rng.randint(1, 25)):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", None, "a>b"])
            rows.append((conv, turn, role, rng.choice([None, "", "".join(rng.choices(marks, k=rng.randint(1, 60)))])))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = read_turns(format_conversations(turns, window_tokens=60)).withColumn("learned", F.transform(
        "loss_spans", lambda span: unescape(F.substring("text", span["start"], span["length"])))).collect()
    assert len(windows) > 30
    for conv in range(30):
        own = [(role or "", said or "") for number, _, role, said in rows if number == conv]
        mine = sorted((row for row in windows if row.conv_id == conv), key=lambda row: row.window)
        assert [tuple(turn) for row in mine for turn in row.turns] == own
        assert [said for row in mine for said in row.learned] == [said for role, said in own if role == "assistant"]
    assert format_conversations(turns.limit(0)).count() == 0


def test_chat_windows_keep_the_budget(spark):
    rng = random.Random(7)
    sizes = [[rng.choice((3, 40, 90, 130)) for _ in range(30)] for _ in range(12)]
    rows = [(conv, turn, "system" if turn == 0 else ("assistant", "user")[turn % 2], "word " * size)
            for conv, own in enumerate(sizes) for turn, size in enumerate(own)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = read_turns(format_conversations(turns, window_tokens=100)).collect()
    for row in windows:
        # A turn counts one token more than it has words.
        tokens = row.text.count("word") + row.text.count("</turn>")
        own = sum(len(text.split()) + 1 for _, text in row.turns)
        assert tokens <= 100 or (len(row.turns) == 1 and tokens == own)
        system = sizes[row.conv_id][0] + 1
        assert row.window == 1 or row.text.startswith("<turn system>") == (own + system <= 100)
    assert any(row.repeated == 3 for row in windows)
