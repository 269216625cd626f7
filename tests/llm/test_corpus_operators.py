"""The text-corpus operators against brute force, round trips and the tokenizers library, on small made-up rows."""

import math
import os
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quayside.llm import bpe, components, decontaminate, licences, lm, passages, pii, quality, repeats, simhash, toxicity

DOCS = "doc_id long, text string, n_words string"  # with a column that clashes with computed ones


def docs(spark, texts, first=1):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, first)], DOCS)


def sentences(rng, words, n=8):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) + ("." if i % n == n - 1 else "") for i in range(words))


ODD_TEXTS = [None, "", "   \n\t", "word", "\0", "é" * 3000, "a" * 200_000, "tab\tand  spaces\n\n end ", "🎉 ok"]


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "a<|endoftext|>b  <|endoftext|>", "don't  it's x\x1cy", sentences(random.Random(1), 500),
             "".join(map(chr, range(0x3000)))]
    rows = bpe.encode_texts(docs(spark, texts), path, decoded="n_words").orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.n_words == known.decode(ids, skip_special_tokens=False)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(pairs, nodes):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    base = sentences(rng, 400).split()
    texts = [*ODD_TEXTS, *[sentences(rng, 60) for _ in range(20)]]
    for i in range(30):
        edited = list(base)
        edited[rng.randrange(400)] = f"edit{i}"
        texts.append(" ".join(edited))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = grouped(near, prints)
    for row in simhash.near_duplicates(docs(spark, texts), shingle=3, distance=3).collect():
        assert row.fingerprint == f"{prints[row.doc_id]:016x}"
        assert row.component_id == expected[row.doc_id]
    assert len(set(expected.values())) < len(texts) - 10


@pytest.mark.parametrize("size", [50, 6000])
def test_links_inside_an_index_entry(size):
    values = np.random.default_rng(3).choice(1 << (12 if size < 100 else 20), size, replace=False).astype(np.int64)
    left, right = simhash._spanning(values, 3, 24)
    assert np.all(np.bitwise_count(values[left] ^ values[right]) <= 3) and len(left) < size
    if size < 100:
        near = [(a, b) for a in range(size) for b in range(a) if int(values[a] ^ values[b]).bit_count() <= 3]
        assert grouped(near, range(size)) == grouped(list(zip(left.tolist(), right.tolist())), range(size))


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201)]
    out = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    found = {r.node: r.component for r in out} | {0: 0, 100: 100, 200: 200}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert components.connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_repeated_bytes_equal_brute_force(spark):
    rng = random.Random(4)
    shared, period = sentences(rng, 60), "again and " * 60
    texts = [*ODD_TEXTS[:-3], "b" * 500, shared, sentences(rng, 30) + shared + sentences(rng, 30), period, "x" + shared[5:] + period,
             sentences(rng, 20) + shared[:130] + "é" + shared[130:], shared]
    seen, expected = set(), {}
    for i, text in enumerate(texts, 1):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        expected[i] = (len(data), int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    for row in repeats.remove_repeats(docs(spark, texts)).collect():
        assert (row.n_bytes, sum(s.end - s.start for s in row.removed), bytes(row.kept)) == expected[row.doc_id]


def test_different_bytes_beside_a_shared_passage_stay(spark):
    # the content numbers of these two texts' first runs are equal in their lower 32 bits
    shared = f" {'a' * 33}This notice stands at the foot of every page of the site.{'z' * 33} "
    rows = repeats.remove_repeats(docs(spark, [f"040853{shared}513938", f"200453{shared}382546"])).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == {1: f"040853{shared}513938".encode(), 2: b"2004382546"}


def test_leaks_are_found_in_edited_copies(spark):
    rng = random.Random(5)
    items = [sentences(rng, 40) for _ in range(12)]
    edited = items[1].split()
    edited[11] = "changed"
    texts = [*ODD_TEXTS, sentences(rng, 100) + " " + items[0].upper() + " " + sentences(rng, 50), " ".join(edited), sentences(rng, 300)]
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    n = len(ODD_TEXTS)
    for block in (4_000_000, 500):  # one block of items, and several
        out = decontaminate.find_leaks(docs(spark, texts), bench, block=block).collect()
        assert {(r.doc_id, r.item_id) for r in out} == {(n + 1, 0), (n + 2, 1)}
    assert decontaminate.find_leaks(docs(spark, texts), bench.where("item_id > 97")).count() == 0


def test_leaks_are_found_wherever_the_edits_are(spark):
    rng = random.Random(14)
    items = [sentences(rng, n) for n in (40, 40, 40, 10)]
    def with_words_after(text, every):
        return " ".join(w + (" inserted" if i % every == every - 1 else "") for i, w in enumerate(text.split()))
    late = items[2].split()  # the only three words in a row are the last ones
    late = " ".join(w + (" inserted" if i % 5 in (1, 3) and i < 36 else "") for i, w in enumerate(late))
    texts = [f"{sentences(rng, 60)} {x} {sentences(rng, 60)}" for x in (
        with_words_after(items[0], 6), with_words_after(items[1], 3), late, with_words_after(items[3], 3))]
    out = decontaminate.find_leaks(docs(spark, texts), spark.createDataFrame([*enumerate(items, 1)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in out.collect()} == {(i, i) for i in range(1, 5)}


def test_repeated_words_equal_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 60))]
        where = {}
        for i in range(len(words) - 7):
            where.setdefault(tuple(words[i:i + 8]), []).append(i)
        covered = {j for at in where.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        found = quality.statistics([" ".join(words)])
        assert found["n_repeat_words"][0] == len(covered) and found["n_words"][0] == len(words)


def test_quality_trees_keep_their_direction(spark):
    rng = np.random.default_rng(7)
    x = rng.random((2000, 2))
    trees = quality.fit_trees(x, (x[:, 0] + 0.3 * rng.random(2000) > 0.7).astype(float), [1, 0])
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert np.all(np.diff(trees.score(line)) >= -1e-12) and trees.score(line)[-1] > trees.score(line)[0]
    good, poor = [sentences(random.Random(i), 80) for i in range(40)], [sentences(random.Random(i), 80).replace(" ", "### ") for i in range(40)]
    table = docs(spark, good + poor)
    labels = spark.createDataFrame([(i + 1, int(i < 40)) for i in range(80) if i % 4], "doc_id long, quality int")
    model = quality.fit_quality(table, labels)
    out = {r.doc_id: r.kept for r in quality.judge_quality(table, model).collect()}
    assert all(out[i + 1] == (i < 40) for i in range(80))
    none = quality.judge_quality(docs(spark, ODD_TEXTS), quality.fit_quality(table, labels.where("false"))).collect()
    assert len(none) == len(ODD_TEXTS) and not any(r.kept for r in none)


def test_surrogates_are_consistent_and_distinct(spark):
    # all persons, numbers and secrets here are made up for the test
    texts = [*ODD_TEXTS[:5], "Call Emma Petrosa at +1 (337) 555-7349 or emma.p@mail.example.com.", "Frau Petrosa, 337-555-7349, 10.0.0.1",
             "card 4111 1111 1111 1111, token = \"" + "ab12" * 10 + "\"", "Г-жа Иванова и Сергей Иванов"]
    source = docs(spark, texts)
    rows = {r.doc_id: r for r in pii.replace_personal_data(source, "key").collect()}
    assert len(rows) == len(texts) and rows[1].text is None and rows[3].text == texts[2]
    found = {t: rows[i] for i, t in enumerate(texts, 1) if i > 5}
    (a, b, c, d) = found.values()
    assert [e.kind for e in a.entities] == ["given_name", "last_name", "phone", "email"]
    assert a.entities[1].surrogate == b.entities[0].surrogate and "Petrosa" not in a.text + b.text
    digits = lambda s: "".join(filter(str.isdigit, s))
    assert digits(a.entities[2].surrogate)[1:] != "3375557349" and a.entities[2].surrogate.startswith("+1 (")
    assert pii._luhn(digits(c.entities[0].surrogate)) == 0 and c.entities[0].surrogate.count(" ") == 3
    assert d.entities[0].surrogate == d.entities[2].surrogate + "а"
    few = spark.createDataFrame([("k", str(i)) for i in range(12)], "kind string, identity string")
    again = pii.resolve(few, lambda kind, identity, attempt: str((int(identity) + attempt * (int(identity) + 1)) % 50 // (2 - min(attempt, 1))))
    used = {r.identity: r.attempt for r in again.collect()}
    assert used and all(n > 0 for n in used.values())


def test_no_surrogate_is_the_name_itself():
    for n in range(200):
        for names in pii.GIVEN_NAMES.values():
            new = [pii.surrogate("given_name", name.casefold(), b"%d" % n) for name in names]
            assert len(set(new)) == len(names) and all(a != b.casefold() for a, b in zip(new, names))


def test_more_names_than_short_surrogates(spark):
    names = spark.createDataFrame([("last_name", f"name{i}") for i in range(150)], "kind string, identity string")

    def make(kind, identity, attempt):  # two vowels and one consonant leave 16 surrogates at first
        return "".join({"a": "a", "e": "a", "i": "o", "o": "o"}.get(c, "b") for c in pii.surrogate(kind, identity, b"k", attempt))

    attempts = {r.identity: r.attempt for r in pii.resolve(names, make).collect()}
    assert len({make("last_name", f"name{i}", attempts.get(f"name{i}", 0)) for i in range(150)}) == 150


def test_unlisted_names_and_columns_of_any_name(spark):
    # all persons here are made up for the test
    texts = ["Dear Priya Patel, thank you.", "Then Kwame Mensah said no. Mensah left.", "Ask Yuki Tanaka (yuki@example.org) first.",
             "The Old Bridge stands. New York is far."]
    source = spark.createDataFrame([(i, t, 5, "u") for i, t in enumerate(texts)], "_row long, text string, _again int, _units string")
    rows = sorted(pii.replace_personal_data(source, "key").collect())
    assert [(r._row, r._again, r._units) for r in rows] == [(i, 5, "u") for i in range(4)]
    assert not any(name in r.text for r in rows for name in ("Priya", "Patel", "Kwame", "Mensah", "Yuki", "Tanaka", "yuki"))
    assert rows[3].text == texts[3]


def test_later_mentions_titles_and_phone_groupings():
    # all persons and numbers here are made up for the test
    cut = lambda text: [text[start:end] for start, end, *_ in pii.units(text)]
    assert cut("Emma Petrosa called. Petrosa said that Emma's car is PETROSA’s, not Weber's.") == [
        "Emma", "Petrosa", "Petrosa", "Emma", "PETROSA"]
    assert cut("Prof. Dr. Weber and Miss Okafor met. Later Weber left.") == ["Weber", "Okafor", "Weber"]
    for phone in ("+44 20 7946 0958", "+33 6 12 34 56 78", "+49 (0)30 901820", "06 12 34 56 78", "020 7946 0958", "(030) 901820",
                  "612 34 56 78", "8 (495) 123-45-67", "(337) 555-7349", "+13375557349"):
        assert cut(f"Call {phone}, please.") == [phone]
    assert cut("On 01.02.2024 at 12:30, 650 000 000 of 2024-01-02 and 0.123456789") == []


def test_licences(spark):
    texts = [*ODD_TEXTS, "Some text here.\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
             *[sentences(random.Random(i), 50) for i in range(30)]]
    out = {r.doc_id: (r.paragraph, r.family) for r in licences.find_licences(docs(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert out == {n + 1: (1, "mit"), n + 2: (0, "gpl")}


def test_common_notices_have_their_family(spark):
    lines = {"SPDX-License-Identifier: Apache-2.0": "apache", "SPDX-License-Identifier: MIT": "mit",
             "This program is free software: you can redistribute it and/or modify": "gpl",
             'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND': "mit",
             "Redistribution and use in source and binary forms are permitted": "bsd",
             "Distributed under the Boost Software License, Version 1.0.": "unknown", "SPDX-License-Identifier: Zlib": "unknown",
             "He was released on Monday and went home with his neighbour.": None}
    texts = [*lines, *[sentences(random.Random(i), 50) for i in range(30)]]
    out = {r.doc_id: r.family for r in licences.find_licences(docs(spark, texts, first=0)).collect()}
    assert out == {i: family for i, family in enumerate(lines.values()) if family}


def test_very_short_test_items_match_nothing(spark):
    table = docs(spark, ["what is it then and why", "a long question of at least eight words in all"])
    items = spark.createDataFrame([(1, "what is"), (2, "long question of at least eight words in all"), (3, None)], "item_id int, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, items).collect()] == [(2, 2)]


def test_language_model_is_a_distribution(spark):
    model = lm.Mixer()
    rng = random.Random(8)
    for _ in range(20):
        model.run([bytes(rng.choices(b"ab", k=rng.randint(0, 3))) for _ in range(200)], learn=True)
    words = [b""] + [bytes(w) for n in range(1, 9) for w in np.array(np.meshgrid(*[list(b"ab")] * n)).T.reshape(-1, n).astype(np.uint8)]
    model = lm.Mixer.from_parts(dict(model.parts()))
    assert 0.8 < (10 ** model.run(words, learn=False)).sum() <= 1.0001
    texts = [*ODD_TEXTS, *[sentences(rng, 100) for _ in range(20)]]
    rows = lm.score_texts(docs(spark, texts), training="doc_id % 4 > 0").collect()
    assert len(rows) == len(texts) and all(r.score < 0 and np.isfinite(r.score) for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[1] == 1
    nothing = lm.score_texts(docs(spark, ["a b"]), training="false").collect()
    assert nothing[0].train_tokens == 0 and np.isfinite(nothing[0].score)


def test_language_model_predicts_few_bits_for_common_bytes():
    words = [b"", *(w.encode() for w in sentences(random.Random(3), 200).split())]
    code = lm.ByteCode.of_words(words, np.ones(len(words), dtype=np.int64))
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    assert len(code.bits(data)[0]) < 5 * len(data)
    _, nodes, bits = code.bits(np.arange(256))
    codes = np.split(2 * nodes + bits, np.cumsum(code.lengths)[:-1])
    assert len({tuple(c) for c in codes}) == 256 and np.isclose((0.5 ** code.lengths).sum(), 1)


def test_language_model_predicts_common_words_whole():
    code = lm.TextCode([b"", b"common", b"word", b"rare"], [50, 90, 80, 1])
    symbols = code.symbols([b"common", b"rare", b"", b"", b"word", b""]).tolist()
    assert symbols == [lm.FIRST_WORD, lm.SPELT, *b"rare ", lm.TEXT_END, lm.TEXT_END, lm.FIRST_WORD + 1, lm.TEXT_END]
    assert len(code.bits(np.array([lm.FIRST_WORD]))[0]) <= 2
    codes = [tuple(2 * n + b for _, n, b in zip(*code.bits(np.array([i])))) for i in range(len(code.lengths))]
    assert len(set(codes)) == len(codes)
    # a text's score does not depend on the texts around it
    model = lm.Mixer(code)
    texts = [b"common word", b"", b"rare word common rare", b"word " * 300, b"x" * 9000]
    model.run(texts * 20, learn=True)
    assert np.allclose(model.run(texts, learn=False), [model.run([t], learn=False)[0] for t in texts])


def test_language_model_reads_words_in_their_order(spark):
    rng = random.Random(13)
    words = sentences(rng, 40, n=99).split()
    text = " ".join(words)
    mixed = " ".join(rng.sample(words, len(words)))
    rows = {r.doc_id: r for r in lm.score_texts(docs(spark, [text, mixed, *[text] * 60]), training="doc_id > 2").collect()}
    assert np.isclose(rows[1].base_score, rows[2].base_score) and rows[1].score > rows[2].score + 10


def plain_toxicity(texts, labels, nearest):
    """Cosines of all texts with all labelled ones, and the vote of the nearest, before calibration."""
    words = [Counter((t or "").lower().split()) for t in texts]
    ones = sum(labels.values())
    having, telling = Counter(w for c in words for w in c), {}
    for word in {w for i in labels for w in words[i]}:
        a = sum(labels[i] for i in labels if word in words[i])
        b = sum(word in words[i] for i in labels) - a
        c, d = ones - a, len(labels) - ones - b
        telling[word] = (a * d - b * c) ** 2 * len(labels) / max(1, ones * (len(labels) - ones) * (a + b) * (c + d))
    vectors = []
    for c in words:
        v = {w: math.log1p(n) * math.log((len(texts) + 1) / (having[w] + 1)) * telling[w] for w, n in c.items() if w in telling}
        norm = math.sqrt(sum(x * x for x in v.values())) or 1
        vectors.append({w: x / norm for w, x in v.items()})
    rate, votes = ones / len(labels), []
    for v in vectors:
        cosines = sorted((-round(sum(x * vectors[i].get(w, 0) for w, x in v.items()), 12), i) for i in labels)
        best = [(c * c, labels[i]) for c, i in cosines[:nearest]]
        votes.append((sum(c * y for c, y in best) + rate) / (sum(c for c, _ in best) + 1))
    return votes


def test_toxicity_equals_votes_by_all_cosines(spark):
    rng = random.Random(9)
    # stand-ins for telling words: short and long ones
    texts = [sentences(rng, 60, n=99) + rng.choice([" zut", " xo zut", " blighter"]) * (i % 3 == 0) for i in range(240)] + ["", None, "zut"]
    table = docs(spark, texts, first=0)
    labels = {i: int(i % 3 == 0) for i in range(160)}
    known = spark.createDataFrame([*labels.items(), (5, None), (None, 1)], "doc_id long, toxic int")
    rows = sorted(toxicity.score_toxicity(table, known, nearest=7).collect())
    votes = plain_toxicity(texts, labels, 7)
    assert len(rows) == len(texts)
    assert all(r.predicted == (i % 3 == 0) for i, r in enumerate(rows[:240])) and [r.predicted for r in rows[240:]] == [0, 0, 1]
    logit = [math.log(r.score / (1 - r.score)) for r in rows]
    slope, offset = np.polyfit(votes, logit, 1)
    assert slope > 0 and np.allclose(np.array(votes) * slope + offset, logit, atol=1e-6)  # a curve of the votes alone
    assert {r.score for r in toxicity.score_toxicity(table, known.where("toxic = 1")).collect()} == {1.0}
    assert {r.score for r in toxicity.score_toxicity(table, known.where("false")).collect()} == {0.0}
    assert toxicity.score_toxicity(table.where("false"), known).count() == 0


def test_block_search_equals_all_cosines():
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.1, (700, 90)) * (rng.random((700, 1)) < 0.97)
    vectors = [(np.flatnonzero(c), c[c > 0]) for c in counts]
    near = toxicity.NearestExamples(vectors, np.arange(700) % 2, list(range(700)), rng.random(90) ** 3, 10)
    dense = np.zeros((700, 90))
    for i, (words, values) in enumerate(near.vectors):
        dense[i, words] = values
    for i, vector in enumerate(near.vectors[:200]):
        cosines = dense @ dense[i]
        cosines[i] = 0
        expected = np.sort(cosines)[::-1][:10]
        assert np.allclose(near.search(*vector, near.shared([vector])[0], skip=i)[1], expected[expected > 0])


def test_passages_repeat_across_documents(spark):
    rng = random.Random(10)
    shared = sentences(rng, 80)
    texts = [*ODD_TEXTS, sentences(rng, 90) + " " + shared + " " + sentences(rng, 50), sentences(rng, 200), shared + "\n" + sentences(rng, 60)]
    out = passages.repeated_passages(docs(spark, texts)).collect()
    n = len(ODD_TEXTS)
    assert {(r.doc_id, r.kept_id) for r in out} == {(n + 3, n + 1)}
    assert all(r.end_word <= 85 for r in out)


def test_short_and_edited_passages_inside_other_paragraphs(spark):
    rng = random.Random(11)
    passage, long = sentences(rng, 56), sentences(rng, 60, n=60)
    edited = " ".join("changed" if i == 30 else w for i, w in enumerate(long.split(" ")))
    other = " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(long.split(" ")))
    texts = [f"{sentences(rng, 40)} {passage} {sentences(rng, 40)}", f"{sentences(rng, 16)} {passage}", long, edited, other]
    out = passages.repeated_passages(docs(spark, texts)).collect()
    assert {(r.doc_id, r.kept_id, r.first_word, r.end_word) for r in out} == {(2, 1, 16, 72), (4, 3, 0, 60)}


def test_an_edited_paragraph_of_short_sentences_is_found_whole(spark):
    rng = random.Random(13)
    lines = [sentences(rng, 55, n=11) for _ in range(60)]
    edited = [" ".join("changed" if i == 27 else w for i, w in enumerate(x.split(" "))) for x in lines]
    texts = [f"{sentences(rng, 30)}\n{x}\n{sentences(rng, 9)}" for x in [*lines, *edited]]
    out = {(r.doc_id, r.kept_id, r.first_word, r.end_word) for r in passages.repeated_passages(docs(spark, texts, first=0)).collect()}
    expected = {(60 + i, i, 30, 85) for i in range(60)}
    assert out <= expected and len(out) >= 0.95 * len(expected)


def test_sentences_with_many_edits_link_as_all_pairs_do(spark):
    rng = random.Random(12)
    first = sentences(rng, 40, n=40).rstrip(".").split(" ")
    texts = [" ".join(first)]
    for _ in range(150):  # each copies an earlier one with a word changed near an end, or in the middle
        words = rng.choice(texts).split(" ")
        words[rng.choice([0, 1, 38, 39, 20])] = rng.choice("vwxyz")
        texts.append(" ".join(words))
    sets = [passages.shingles(t.encode().split(), 5) for t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    out = passages.repeated_passages(docs(spark, texts, first=0)).collect()
    assert {(r.doc_id, r.kept_id) for r in out} == {(i, g) for i, g in enumerate(group) if i != g}


@pytest.mark.parametrize("shingle", [1, 3, 5])
def test_pieces_without_bands_have_no_near_copies(shingle):
    """Every two word lists with similar shingles are equal, or long enough or repetitive enough to get bands."""
    lists = [list(w) for n in range(1, 6) for w in product([b"a", b"b", b"c"], repeat=n)]
    for one, two in combinations(lists, 2):
        a, b = passages.shingles(one, shingle), passages.shingles(two, shingle)
        if len(a & b) >= 0.8 * len(a | b):
            assert all(passages.may_have_near_copies(x, shingle, 0.8) for x in (one, two))


@pytest.mark.parametrize("run", [
    lambda d: simhash.near_duplicates(d, 3, 3), repeats.remove_repeats, passages.repeated_passages,
    lambda d: pii.replace_personal_data(d, "key"), lambda d: lm.score_texts(d, "true"), licences.find_licences])
def test_empty_table(spark, run):
    assert run(docs(spark, ["x"]).where("false")).count() == 0
