"""Search, shards and conversations against plain statements of their rules."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np

from tollway.llm import conversations, lexical_search, sharding

ODD = [None, "", " \n\t ", "one", "one two", "x" * 3_000, "né à Zürich\x00 ▁ 梦 \U0001f600", "one two"]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _ranked(texts, items, best):
    """Every document's score for every item, in Python's whole numbers."""
    docs = [Counter(TERM.findall(_fold(t))) for t in texts]
    sizes = [sum(d.values()) for d in docs]
    n_docs, all_terms = sum(n > 0 for n in sizes), sum(sizes)
    frequency = Counter(t for d in docs for t in d)
    out = []
    for own, item in items:
        scores = []
        for i, doc in enumerate(docs):
            length = 50 + 50 * sizes[i] * n_docs // all_terms
            score = 0
            for t in set(TERM.findall(_fold(item))) & doc.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                score += weight * (1_000_000_000 * doc[t] // (1000 * doc[t] + 20 * length))
            if score > 0:
                scores.append((-score, i))
        out += [(own, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    monkeypatch.setattr(lexical_search, "TREE_VALUES", 4_000)
    monkeypatch.setattr(lexical_search, "TEXT_BYTES", 50)
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgÉß9", k=3)) for _ in range(120)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.04)), 119)] for _ in range(n))
    texts = [*ODD, *(text(rng.randint(1, 90)) for _ in range(400))]
    texts += texts[40:60]  # equal scores
    items = [(i, text(12).upper() + "!") for i in range(9)] + [(20, None), (21, "..."), (22, "nowhere-else"), (23, "one ONE two")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank_documents(docs, table, best=10).collect()
    assert sorted(map(tuple, got)) == _ranked(texts, [i for i in items if i[1]], 10)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 100)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, table, best=10).collect())) == sorted(map(tuple, got))
    assert lexical_search.rank_documents(docs.where("doc_id < 0"), table).count() == 0
    assert lexical_search.rank_documents(docs, table.where("item_id < 0")).count() == 0


def test_tree_search_leaves_out_documents(monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    rng = np.random.default_rng(2)
    topics = rng.integers(0, 20, 2000)
    values = np.zeros((2000, 200), np.int32)
    for i, topic in enumerate(topics):
        values[i, topic * 10 + rng.choice(10, 5, replace=False)] = rng.integers(1, 1_000_000, 5)
    groups = np.arange(0, 200, 2)
    tree = lexical_search.BallTree(values, np.arange(2000), groups)
    opened = []
    query = lexical_search.Query(np.arange(30, 40), np.full(200, 1000), groups)
    query.weights = type("Counted", (np.ndarray,), {"__rmatmul__": lambda self, left: opened.append(len(left)) or left @ np.asarray(self)})(10, np.int64, query.weights.copy())
    best = []
    tree.search(query, best, 10)
    scores = values[:, 30:40].astype(np.int64).sum(axis=1) * 1000
    assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:10]
    assert sum(n for n in opened if n <= 8) < 400


def _edits(rows, inserts):
    """All ways to edit the rows, as cost, initials and what is left."""
    new = [(5, "I", (role, "")) for role in ("user", "assistant")]
    for cuts in itertools.product(range(inserts + 1), repeat=len(rows) + 1):
        if sum(cuts) > inserts:
            continue
        steps = []
        for i in range(len(rows) + 1):
            steps += [new] * cuts[i]
            if i < len(rows):
                role, text, fault = rows[i]
                extra = 5 if fault == "truncated" else 0
                keep = [(extra, "K", (role, text))] + [(1 + extra, "R", (r, text)) for r in ("user", "assistant") if r != role]
                steps.append([(2, "D", None)] + (keep if fault in (None, "truncated") else []))
        for way in itertools.product(*steps):
            left = [w[2] for w in way if w[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in left)):
                yield sum(w[0] for w in way), "".join(w[1] for w in way), "\n".join(f"{r}:{t}" for r, t in left)


def _expected(rows):
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, judged, counts = set(), [], Counter()
    for _, _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] += 1
        judged.append((role, text, fault))
    turns = [t for known, t, _, _ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
    cost, audit, text = min(_edits(judged, 2 if len(rows) < 4 else 1 if len(rows) < 5 else 0))
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_are_the_cheapest_of_all_edits(spark):
    rng = random.Random(3)
    # Made-up chat turns with faults.
    talks = {}
    for conv in range(150):
        n = rng.randint(1, 6)
        talks[conv] = [(rng.choice([None, *range(8)]), rng.choice(["system", "user", "assistant", "user", "assistant", None]), rng.choice(["Yes.", "No!", "Why", " \n", None, "So? ", f"{n}."])) for _ in range(n)]
    rows = [(conv, *row, "x") for conv, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string").repartition(3)
    every = spark.createDataFrame([(i,) for i in [*talks, 999]], "conv_id long")
    repairs = conversations.repair_conversations(table, every)
    got = {r[0]: tuple(r)[1:] for r in repairs.collect()}
    assert got == {conv: _expected(talk) for conv, talk in talks.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    left = {conv: [] for conv in got}
    for row in conversations.repaired_rows(table, repairs).orderBy("conv_id", "place").collect():
        left[row.conv_id].append(f"{row.role}:{row.text}")
    assert {conv: hashlib.sha256("\n".join(lines).encode()).hexdigest() for conv, lines in left.items()} == {conv: row[-1] for conv, row in got.items()}
    assert conversations.repair_conversations(table.where("turn > 99")).count() == 0


def test_letters_of_long_conversations(monkeypatch):
    rng = random.Random(4)
    rows = [(rng.choice(["user", "user", "assistant"]), f"{i}", rng.choice([None, None, "truncated", "blank"])) for i in range(900)]
    results = []
    for places in (64, 1024):
        monkeypatch.setattr(conversations, "PLACES", places)
        monkeypatch.setattr(conversations, "_RANK", places * 3)
        monkeypatch.setattr(conversations, "_COST", places * 3 + 3)
        repair = conversations.Repair()
        for row in rows:
            repair.add(*row)
        results.append(repair.result())
    assert results[0] == results[1] and len(results[0][1]) == 900


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(5)
    texts = [*ODD, *(f"{i} " + "word " * int(rng.paretovariate(1.1) * 5 % 3000) for i in range(3000)), *["a copied text"] * 1500, *["few copies"] * 20]
    docs = spark.createDataFrame([(i if i else None, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, shard int").repartition(5)
    rows = sharding.assign_shards(docs, shards=8).collect()
    assert sorted((r.doc_id or 0, r.size) for r in rows) == [(i, len((t or "").encode()) + 1) for i, t in enumerate(texts)]
    loads, counts, places = Counter(), Counter(), {}
    for r in rows:
        loads[r.shard] += r.size
        counts[r.shard] += 1
        places.setdefault(texts[r.doc_id or 0] or "", set()).add(r.shard)
    assert max(loads.values()) < 1.03 * min(loads.values()) and max(counts.values()) < 1.1 * min(counts.values())
    assert {t for t, found in places.items() if len(found) > 1} == {"a copied text"}
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(counts[shard]))
    assert sharding.assign_shards(docs.where("doc_id < 0")).count() == 0
