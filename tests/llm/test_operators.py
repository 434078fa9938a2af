"""Small tables, odd rows included, against plain statements of each rule."""

import array
import hashlib
import random
import re
import textwrap
import zipfile
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tollway.llm import (
    components,
    decontamination,
    gru,
    language,
    licences,
    main_text,
    near_duplicates,
    private_data,
    quality,
    repeated_bytes,
    tokens,
    warc,
)

ODD = [None, "", " \n\t ", "one", "one two", "x" * 30_000, "né à Zürich\x00 ▁ 梦 \U0001f600", "one two"]


def _docs(spark, texts, **extra):
    """Documents with the texts, and a column named like a result."""
    rows = [(i, text, "taken") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


def _sentences(seed, n, words=60):
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(80)]
    return [" ".join(rng.choice(pool) for _ in range(words)) for _ in range(n)]


def test_benchmark_passages_by_brute_force(spark):
    items = [(1, "The quick brown fox jumps over the lazy dog again and again"), (2, "Short one"), (3, None), (4, "..."), (5, "Short one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [*ODD, "He said: the QUICK brown-fox jumps over the lazy dog again, and left.", "a short one", "shorter one"]
    got = {r.doc_id: r for r in decontamination.find_items(_docs(spark, texts), benchmark).collect()}
    assert len(got) == len(texts)
    hit = got[len(ODD)]
    assert hit.items == ["1"] and hit.hit_words == [[2, 13]]
    start, end = hit.hit_spans[0]
    assert texts[len(ODD)][start:end] == "the QUICK brown-fox jumps over the lazy dog again, and"
    assert got[len(ODD) + 1].items == ["2", "5"]
    assert all(not got[i].items for i in [*range(len(ODD)), len(ODD) + 2])


def test_large_benchmarks_use_several_automata(spark, monkeypatch):
    texts = _sentences(1, 6)
    benchmark = spark.createDataFrame([(i, t[:150]) for i, t in enumerate(texts)], "item_id long, text string")
    docs = _docs(spark, [texts[0] + " " + texts[3], *texts, None])
    rows = lambda: sorted((r.doc_id, r.hit_words, r.hit_spans, r.items) for r in decontamination.find_items(docs, benchmark).collect())
    once = rows()
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", 300)
    assert rows() == once


def test_token_ids_round_trip(spark):
    docs = _docs(spark, [*ODD, *_sentences(2, 3)])
    out = tokens.decode_ids(tokens.encode_texts(docs, tokens.model_path()), tokens.model_path()).collect()
    assert all(r.decoded == r.text for r in out)


def test_streamed_search_finds_the_best_split():
    with open(tokens.model_path(), "rb") as f:
        vocabulary = tokens.Vocabulary(f.read())
    vocabulary.merges = False  # as if the scores were those of a unigram model
    text = "▁" + "".join(_sentences(3, 1, 120)[0].split())
    score = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - vocabulary.longest), end):
            found = vocabulary.ids.get(text[start:end])
            score[end] = max(score[end], score[start] + (found[1] if found else -np.inf))
    groups = list(vocabulary.best_ids(text))
    scores = {i: s for i, s in vocabulary.ids.values()}
    assert len(groups) > 1  # ids came out before the end of the text
    assert sum(scores[i] for group in groups for i in group) == score[-1]
    for word in ("▁hello", "▁unbelievably", "▁xqzj"):
        vocabulary._learn({word})
        assert vocabulary.known[word] == array.array("i", [i for g in vocabulary.best_ids(word) for i in g]).tobytes()


def test_token_ids_are_those_that_merging_gives(spark):
    with open(tokens.model_path(), "rb") as f:
        library = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    rng = random.Random(12)
    texts = [t and t.replace("▁", "") for t in ODD] + _sentences(13, 5) + ["a" * 501, "the" * 300, "  two  spaces ", "\n\nif x:\n\t\treturn 'é'"]
    texts += ["".join(rng.choices("aeinorst", k=rng.randint(1, 90))) for _ in range(200)]
    rows = tokens.encode_texts(_docs(spark, texts), tokens.model_path()).collect()
    assert {r.doc_id: r.token_ids for r in rows} == {i: None if t is None else library.encode(t) for i, t in enumerate(texts)}


def test_web_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 20
    pages = [(1, "http://a.example/x y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long + "\r\n\r\nx")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    packages = warc.write_packages(table, f"file:{tmp_path}/archive")
    got = {int(r.key): r for r in warc.read_packages(packages, f"file:{tmp_path}/archive").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {k: ("response", None) for k in (1, 3, 4, 5, 6)} | {2: ("revisit", "1")}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert key == 2 or bytes(got[key].payload) == payload
    with zipfile.ZipFile(packages.first().path) as package:
        assert package.testzip() is None


def test_near_duplicates_by_brute_force(spark):
    base = _sentences(4, 3, 80)
    rng = random.Random(5)
    texts = [*ODD]
    for text in base:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.randint(0, 9)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset([tuple(w)] if w else []) for w in (re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts)]
    parent = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.doc_id: r for r in near_duplicates.group_documents(_docs(spark, texts), size=2).collect()}
    assert [got[i].component_id for i in range(len(texts))] == parent
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert got == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_quality_separates_symbol_noise(spark):
    good = _sentences(6, 60)
    noisy = [" ".join(w + "###" for w in text.split()) for text in _sentences(7, 12)]
    rows = {r.doc_id: r for r in quality.judge_documents(_docs(spark, [*good, *noisy, *ODD])).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 72 + len(ODD)))
    assert quality.repeated_words(b"a b c x a b c".split()) == 6


def test_main_text_of_short_and_odd_pages(spark):
    scores = main_text.learn_scores([f"<nav><a>{w}</a></nav><article><p>{w} word</p></article><footer>{w} x</footer>" for w in "abcdefgh"])
    page = "<nav><a>menu menu</a></nav><article><p>Fish &amp;\n chips<p>too</article><footer>many more words than the article</footer>"
    assert main_text.main_text(page, scores) == "Fish & chips\n\ntoo"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "plain")], "page_id long, html string")
    assert {r.page_id: r.text for r in main_text.extract(pages).collect()} == {1: "Fish & chips\n\ntoo", 2: "", 3: "", 4: "<p", 5: "plain"}


def test_links_lists_and_tables_belong_to_the_main_text():
    menu = "<nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>"
    scores = main_text.learn_scores([f"{menu}<article><p>{w} word</p></article><footer>{w} <a>x</a></footer>" for w in "abcdefghijkl"])
    parts = ["Fish is <a>good</a> food.", "<ul><li>Salt</li><li><a>Pepper</a></li></ul>", "<table><tr><td>One</td><td>Two</td></tr></table>", "<aside>Buy now</aside>", "<a>More</a>"]
    page = f"{menu}<article>{''.join(f'<p>{part}</p>' for part in parts)}</article><footer>many more words than any part</footer>"
    want = ["Fish is good food.", "Salt", "Pepper", "One", "Two", "More"]
    assert main_text.main_text(page, scores).split("\n\n") == want
    assert main_text.main_text(f"<form>{page}</form>small print", scores).split("\n\n") == want
    plain = "<div><a>Home page</a> <a>All news</a></div><div><p>Fish is <a>good</a> food.</p></div>"
    assert main_text.main_text(plain, scores) == "Fish is good food."


@pytest.mark.parametrize("pieces", [repeated_bytes.SLICE_PIECES, 2])
def test_repeated_bytes_by_brute_force(spark, monkeypatch, pieces):
    monkeypatch.setattr(repeated_bytes, "SLICE_PIECES", pieces)
    parts = _sentences(8, 5)
    texts = [*ODD, parts[0], parts[1] + parts[0], "tail" + parts[1][40:] + parts[2], parts[0], "ab " * 90, parts[3] + parts[3]]
    texts += [f"{other[:30 + k]}{parts[4][:150]}{other[-50 - k:]}" for k, other in enumerate(_sentences(9, 12))]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    got = repeated_bytes.remove_repeats(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept_text)) for r in got} == want


def test_gradients_match_differences():
    weights = {k: v.astype(float) for k, v in gru.new_weights(3, 2).items()}
    steps, labels = np.random.default_rng(0).integers(0, 255, (6, 5)).astype(np.uint8), np.array([0, 1, 0, 1, 1])
    _, slopes = gru.gradients(weights, steps, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        change = []
        for step in (0.01, -0.01):
            moved = weights[name].copy()
            moved[at] += step
            change.append(gru.gradients(weights | {name: moved}, steps, labels)[0])
        assert slope[at] == pytest.approx((change[0] - change[1]) / 0.02, rel=1e-2)


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and that with this from have".split(), "de": "über nicht schön auch für größe zwei".split()}
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, weights = language.learn(docs.where("doc_id < 80"), "text", "lang")
    got = language.predict(docs.where("doc_id >= 80"), langs, weights).collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 38
    odd = {r.doc_id: r.lang_pred for r in language.predict(_docs(spark, [None, "", "123 !", "é"]), langs, weights).collect()}
    assert [odd[i] == "und" for i in range(4)] == [True, True, True, False]
    assert language.predict(docs, [], None).where("lang_pred <> 'und'").count() == 0


def test_every_language_is_learned_from_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 40)
    monkeypatch.setattr(language, "LEAST_SHARE", 10)
    rows = [(f"common words {i}", "en") for i in range(2_000)] + [("one copied text", "de")] * 3_000 + [(f"rara {i}", "la") for i in range(3)]
    picked = language.sample(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    assert Counter(row.l for row in picked) == {"en": 13, "de": 1, "la": 3}


def test_private_data_offsets_and_redaction(spark):
    # Made up for this test: no real person, card or host.
    text = "é a.b@mail.example.com, 4111 1111 1111 1111; 4111 1111 1111 1112 300.1.1.1 10.0.0.1 +1 (555) 010-0000."
    got = {r.doc_id: r for r in private_data.find_private_data(_docs(spark, [text, *ODD])).collect()}
    assert [text[s.start : s.end] for s in got[0].base] == ["a.b@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-0000"]
    assert not any(got[i].base for i in range(1, len(ODD) + 1))
    clean = {r.doc_id: r.text for r in private_data.redact(_docs(spark, [text, None])).collect()}
    assert clean == {0: "é [EMAIL], [CARD]; 4111 1111 1111 1112 300.1.1.1 [IP] [PHONE].", 1: None}


def test_secrets_and_numbers_without_a_word_that_names_them(spark):
    # Made up for this test: no real key or number.
    rng = random.Random(11)
    key = lambda n: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n - 1)) + "7"
    named = [f"the token {key(24)} and password {key(12)}" for _ in range(60)]
    plain = [f"see chapter-{i} or 2026-03-{i % 28 + 1:02}T10" for i in range(10, 99)]
    short = key(12)
    last = f"AKIA{'X7' * 8} 219-09-9999 01 23 45 67 89 {short}"
    texts = [last, *named, *plain]
    got = {r.doc_id: r.added for r in private_data.find_private_data(_docs(spark, texts)).collect()}
    assert {s.value for s in got[0]} == {"AKIA" + "X7" * 8, "219-09-9999", "01 23 45 67 89", short}
    assert not any(got[i] for i in range(len(named) + 1, len(texts)))


@pytest.mark.parametrize("find", [private_data.find_private_data, private_data.redact])
def test_private_data_is_learned_from_every_span(spark, monkeypatch, find):
    # Made up for this test: no real key.
    text = F.format_string("%s ab1x%06dq", F.when(F.col("id") % 3 == 0, "the token").otherwise("see"), "id")
    docs = spark.range(20_500).select(text.alias("text"))
    weights = []
    fit = private_data.GBTClassifier.fit

    def noted(self, rows):
        weights.append(rows.agg(F.sum("weight")).first()[0])
        return fit(self, rows)

    monkeypatch.setattr(private_data.GBTClassifier, "fit", noted)
    assert find(docs).count() == 20_500
    assert weights == [20_500]


def test_splits_are_looked_for_in_every_kind_of_span(spark):
    # Made up for this test: 72,675 spans that differ in length, characters and the mark before
    # them, and a single one with a word that names it, which only its length sets apart.
    shares = spark.range(17**4).select(*(F.expr(f"cast(id div {17**i} % 17 as int)").alias(c) for i, c in enumerate("Z0g_"))).where("Z + `0` + g + _ <= 16")
    chars = F.concat(*(F.repeat(F.lit(c), F.col(c)) for c in "Z0g_"), F.repeat(F.lit("a"), F.expr("16 - Z - `0` - g - _")))
    plain = shares.select(chars.alias("c"), F.explode(F.array(*map(F.lit, (1, 2, 3, 4, 6)))).alias("n"), F.explode(F.array(*map(F.lit, ("", "=", '"')))).alias("before"))
    named = spark.createDataFrame([("ZZZ000ggg___aaaa", 40, "token ")], "c string, n int, before string")
    span = F.struct(F.lit("secret").alias("kind"), F.lit(0).cast("long").alias("start"), F.lit(9).cast("long").alias("end"), F.expr("repeat(c, n)").alias("value"), "before")
    found = plain.unionByName(named).select(F.array(span).alias("proposed"))
    assert private_data.learn_trees(found)[1] > 0.4


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "intro\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/x.py", None), ("a/y.py", ""), ("z.py", "code"), (None, "code"), ("q/w.py", "Licensed under CC BY-NC 4.0."),
    ]
    table = spark.createDataFrame(files, "path string, text string")
    got = {r.path: (r.licence, r.licence_from) for r in licences.find_licences(table).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "file"), "a/b/COPYING": ("Apache-2.0", "file"), "a/b/c/x.py": ("Apache-2.0", "a/b"),
        "a/y.py": ("MIT", "a"), "z.py": (None, None), None: (None, None), "q/w.py": ("CC-BY-NC-4.0", "file"),
    }


def test_licences_of_untitled_texts_wrapped_headers_and_tags(spark):
    texts = dict(licences.notices())
    header = textwrap.wrap(licences._GNU_HEADER.format("General Public License", "3"), 60)
    files = [
        *((f"{name}/LICENSE", text) for name, text in texts.items()),
        ("MIT/src/x.py", "code"),
        ("wrapped.py", "#!/bin/python\n# Tools.\n#\n" + "\n".join(f"# {line}" for line in header) + "\n\nimport x"),
        ("starred.c", "/*\n" + "\n".join(f" * {line}".rstrip() for line in texts["BSD-3-Clause"].splitlines()) + "\n */\nint x;"),
        ("tag.c", "// SPDX-License-Identifier: MIT\nint x;"), ("other.c", "/* SPDX-License-Identifier: Zlib */"), ("two.c", "# SPDX-License-Identifier: (MIT OR GPL-2.0-only)"),
    ]
    got = {r.path: r.licence for r in licences.find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {f"{name}/LICENSE": name for name in texts} | {
        "MIT/src/x.py": "MIT", "wrapped.py": "GPL-3.0", "starred.c": "BSD-3-Clause", "tag.c": "MIT", "other.c": "Zlib", "two.c": "MIT OR GPL-2.0",
    }


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_items(docs, benchmark).count() == 0
    assert quality.judge_documents(docs).count() == 0
    assert near_duplicates.group_documents(docs).count() == 0
    assert repeated_bytes.remove_repeats(docs).count() == 0
    assert private_data.redact(docs).count() == 0
    assert licences.find_licences(docs.withColumnRenamed("kept", "path")).count() == 0


def test_parity_sketches_differ_in_no_more_bits_than_the_sets_do():
    rng = np.random.default_rng(3)
    pool = np.unique(rng.integers(1, 2**63, 4000, dtype=np.uint64))
    for size, changed in ((1, 0), (1, 1), (150, 30), (3000, 400)):
        a, b = pool[:size], pool[changed : size + changed]
        bits = sum(int(x).bit_count() for x in (near_duplicates.parity_sketch(a) ^ near_duplicates.parity_sketch(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))
