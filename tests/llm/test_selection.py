"""Source divergence, languages and resampling against plain counts, on small rows made up for the tests."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex

from quayside.llm.divergence import beaten_by_fewer, divergence_audit, shares
from quayside.llm.languages import fit_languages, identify_languages
from quayside.llm.resample import crc32s, ranked, resample

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
# columns beside the read ones clash with names that the operators compute
DOCS = "doc_id long, text string, lang string, source string, rank string, n long, weight string, lang_score string"
ODD_TEXTS = [None, "", " \n\t", "word", "42 7", "É é İ ı ß", "a" * 100_000, "x\0y", "🎉 ok"]


def rows(texts, langs=("aa", "bb", None), sources=("s1", "s2", "s3", None, "")):
    return [(i, t, langs[i % len(langs)], sources[i % len(sources)], "r", 5, "w", "l") for i, t in enumerate(texts, 1)]


def made_up(rng, n, words=60):
    vocabulary = ["".join(rng.choices("abcdéÉXYZ", k=rng.randint(1, 3))) for _ in range(80)]
    return [" ".join(rng.choices(vocabulary, weights=range(80, 0, -1), k=rng.randint(0, words))) for _ in range(n)]


def plain_audit(data, k, least):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in data:
        words = [w.translate(LOWER) for w in regex.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for g, s in counts if g == lang]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            p = own[s]
            pairs = [(-sum((p[t] - own[o][t]) ** 2 // (p[t] + own[o][t]) for t in kept), o.encode(), "pair")
                     for o in sources if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode(), "term")
                     for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for found in (sorted(pairs), sorted(terms)[:k]):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item, part) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least", [3, 1000])
def test_divergence_equals_plain_counts(spark, least):
    data = rows([*ODD_TEXTS, *made_up(random.Random(1), 150)])
    data += data[:40]  # repeated rows count again
    got = divergence_audit(spark.createDataFrame(data, DOCS), k=4, least_docs=least).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_audit(data, 4, least)


def test_divergence_of_no_documents(spark):
    assert divergence_audit(spark.createDataFrame([], DOCS)).count() == 0


def test_skyband_keeps_rows_that_fewer_than_k_beat():
    import numpy as np
    rng = np.random.default_rng(3)
    n, lang_n, term = rng.integers(1, 12, 3000), rng.integers(1, 30, 3000), rng.permutation(3000)
    beaten = [((n >= n[i]) & (lang_n <= lang_n[i]) & (term <= term[i])).sum() - 1 for i in range(3000)]
    assert sorted(beaten_by_fewer(n, lang_n, term, 5)) == [i for i in range(3000) if beaten[i] < 5]


def test_shares_are_exact_for_very_many_words():
    import numpy as np
    counts, total = [0, 7, 10**12 + 1, 8 * 10**13], 8 * 10**13 + 10**12 + 8
    expected = [1 + 10**9 * (c + 2) // (total + 2 * 4) for c in counts]
    assert shares(np.array(counts), total, 4).tolist() == expected


def test_crc_matrix_equals_zlib():
    rng = random.Random(4)
    values = [rng.randbytes(rng.choice([0, 1, 2, 2, 2, 9, 255, 256, 257, 5000])) for _ in range(300)]
    assert crc32s(pa.array(values, pa.binary())).tolist() == [zlib.crc32(v) for v in values]
    assert crc32s(pa.array(values, pa.binary())[7:20]).tolist() == [zlib.crc32(v) for v in values[7:20]]
    assert not len(crc32s(pa.array([], pa.binary())))


def plain_ranks(data, target, longest, buckets, share, least, seed):
    def buckets_of(text):
        words = regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {r[0]: buckets_of(r[1]) for r in data}
    s, t = Counter(b for _, bs in found.values() for b in bs), Counter(b for x in target for b in buckets_of(x)[1])
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    out = {}
    for key, (words, bs) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in bs)
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [words, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((k for k in out if out[k][0] >= least), key=lambda k: (-out[k][3], k))
    for i, key in enumerate(fit[:len(fit) * share // 100], 1):
        out[key][4] = i
    return {(k, *v) for k, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_counts(spark, longest):
    rng = random.Random(5)
    data, target = rows([*ODD_TEXTS, *made_up(rng, 200)]), [None, "", *made_up(rng, 9)]
    docs, wanted = spark.createDataFrame(data, DOCS), spark.createDataFrame([(t,) for t in target], "text string")
    options = {"longest": longest, "buckets": 500, "share": 15, "least_words": 20, "seed": 7}
    expected = plain_ranks(data, target, longest, 500, 15, 20, 7)
    assert {tuple(r) for r in ranked(docs, wanted, **options).collect()} == expected
    drawn = resample(docs, wanted, **options)
    assert drawn.columns == docs.columns
    assert {tuple(r) for r in drawn.collect()} == {r for r in data if r[0] in {e[0] for e in expected if e[-1]}}


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([*rows(["one two"] * 3), *rows(["one two"] * 3), (None, "one two", *["x"] * 3, 1, "w", "l")], DOCS)
    none = docs.where("false")
    assert ranked(none, docs).count() == 0
    twice = ranked(docs, none, share=100, least_words=1).collect()
    assert sorted(r["rank"] for r in twice) == [1, 2, 3, 4, 5, 6, 7]
    assert len({(r.doc_id, r.score) for r in twice}) == 4


def invented_language(rng, syllables, n):
    return ["".join(rng.choices(syllables, k=3)) + " " + " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3)))
                                                               for _ in range(rng.randint(8, 80))) for _ in range(n)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    kinds = {"aa": ["ka", "lo", "mi", "ter", "ung"], "bb": ["sch", "eau", "oi", "ne", "ra"], "cc": ["ла", "мо", "ни"]}
    data = [(t, lang) for lang, syllables in kinds.items() for t in invented_language(rng, syllables, 60)]
    rng.shuffle(data)
    known = spark.createDataFrame([*data[:90], (None, "aa"), ("12", "bb"), ("ka lo", None)], "text string, lang string")
    dictionaries = fit_languages(known)
    assert set(dictionaries) == set(kinds)
    held_out = spark.createDataFrame([(t, lang, "clash") for t, lang in data[90:]], "text string, lang string, lang_score string")
    found = identify_languages(held_out, dictionaries).collect()
    assert sum(r.lang == r.likeliest_lang for r in found) >= 0.97 * len(found)
    assert all(r.lang == r.lang_found for r in found if r.lang_found)

    text = invented_language(rng, kinds["aa"], 1)[0]
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, text, text, "q"])], "id int, text string")
    got = {r.id: r for r in identify_languages(odd, dictionaries).collect()}
    assert len(got) == odd.count() and all(0 <= r.lang_score <= 1 for r in got.values())
    assert [i for i, r in got.items() if r.likeliest_lang == "und"] == [0, 1, 2, 4]
    assert got[9][2:] == got[10][2:] and got[9].lang_found == "aa"
    assert got[11].lang_found is None and got[11].likeliest_lang in kinds  # too short to tell


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert fit_languages(docs) == {} == fit_languages(docs.where("false"))
    assert [tuple(r)[-3:] for r in identify_languages(docs, {}).collect()] == [("und", 0.0, None)]
