"""Rules, filter audits and draws over whole documents, against plain loops over the same rows."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from treadwatt.llm import filter_audit, importance_sampling, quality_rules

DOCS = "doc_id long, text string, lang string, source string, n_words long, part string, score string"
LABELS = "doc_id long, quality long, toxic long"
SPACE = "\x20\x09-\x0d"


def docs(spark, texts, ids=None):
    """Documents of three sources, one of them null, with columns named like results."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", ("a", "b", None)[n % 3], 0, "x", "y") for n, (i, t) in enumerate(zip(ids, texts))], DOCS)


# ---- rules

def repeated(words, window=8):
    runs = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    often = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(window)})


def odd_texts():
    """Made-up texts: repeated passages, blank lines, marks, other scripts, nothing at all."""
    rng = np.random.default_rng(5)
    plain = [" ".join(f"w{x}" for x in rng.integers(0, 300, n)) for n in (3, 19, 20, 60, 200)]
    passage = " ".join(f"p{i}" for i in range(9))
    return [*plain, f"{passage} x {passage} y {plain[3]}", "a " * 50, "a b " * 7 + "c", "Ä ß é\x1cx\nsame\n\n \nsame\n same\nsame", "#*$%&|<> <b> &&", None, "", " \t\n",
            "long " * 20_000 + "end", "\n".join(["one line of nine words is here and here"] * 3)]


def test_measures_match_a_plain_search():
    for text in odd_texts():
        text = text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)), repeated(words))
        assert quality_rules.measure(text.encode()) == want


@pytest.mark.parametrize("seed", range(5))
def test_repeated_windows_of_few_different_words(seed):
    words = [b"ab"[x:x + 1] for x in np.random.default_rng(seed).integers(0, 2, 150 + seed)]
    assert quality_rules.repeated_words(words) == repeated(words)


def labelled_texts(count=600):
    """Made-up texts of common words; every third is rude and every fifth is full of marks."""
    rng = np.random.default_rng(11)
    texts, labels = [], []
    for i in range(count):
        words = [f"common{x}" for x in rng.zipf(1.4, 80) % 400]
        rude, marked = i % 3 == 1, i % 5 == 0
        if rude:
            words[::20] = [f"rude{x}" for x in rng.integers(0, 3, 4)]
        texts.append(" ".join(w + "%%" * marked for w in words))
        labels.append((i, int(not marked), int(rude)))
    return texts, labels


def test_rules_part_trusted_documents_from_others(spark):
    texts, labels = labelled_texts()
    known = [row for row in labels if row[0] % 2]  # half of the documents have no label
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs(spark, texts), spark.createDataFrame(known, LABELS)).collect()}
    unseen = [row for row in labels if row[0] % 2 == 0]
    good = [got[i]["kept"] for i, quality, toxic in unseen if quality and not toxic]
    bad = [got[i]["kept"] for i, quality, toxic in unseen if not quality or toxic]
    assert len(got) == len(texts) and np.mean(good) > 0.95 and np.mean(bad) < 0.05


def test_rules_without_labels_or_rows(spark):
    texts = odd_texts()
    rows = docs(spark, texts, [None, None, 7, 7, *range(10, 6 + len(texts))])
    got = quality_rules.apply_rules(rows, spark.createDataFrame([(None, 1, 0), (7, None, None)], LABELS)).collect()
    assert len(got) == len(texts) and all(r["kept"] != r["base_failed"] for r in got)
    wanted = Counter(len(w) >= 20 and 100 * repeated(w) <= 30 * len(w) for w in (re.findall(f"[^{SPACE}]+", t or "") for t in texts))
    assert Counter(r["kept"] for r in got) == wanted
    assert quality_rules.apply_rules(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


# ---- audit

def audited(rows, labels):
    """The audit by its definition: each order is applied to the documents, filter by filter."""
    known = {i: (q == 1, t == 1) for i, q, t in labels}
    facts = []
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text and i < doc_id for i, t, _ in rows)}
        facts.append((part or "", {f for f in fails if fails[f]}, *known.get(doc_id, (False, False))))
    want = {}
    for part in {f[0] for f in facts}:
        share = Counter()
        for order in itertools.permutations("ABCDE"):
            left = [f for f in facts if f[0] == part]
            for step, name in enumerate(order, 1):
                removed = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                share[name] += len(removed)
                failing = [f[1] for f in facts if f[0] == part and name in f[1]]
                want[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), failing.count({name}), sum(f[2] for f in removed), sum(f[3] for f in removed)]
        for (own, order, step), row in want.items():
            if own == part:
                row.append(share[order[step - 1]])
    return {key: tuple(row) for key, row in want.items()}


def test_audit_matches_filtering_in_every_order(spark):
    long, texts = " ".join(f"w{i}" for i in range(250)), odd_texts()
    texts = [*texts, long, long + " #", long.upper(), long, "w " * 300, long, None, "", long.upper(), *texts[:4]]
    ids = [*range(len(texts), 0, -1)]  # the first copy stands last
    labels = [(i, i % 2, int(i % 3 == 0)) for i in ids if i % 4]
    frame = docs(spark, texts, ids)
    got = filter_audit.audit_filters(frame, spark.createDataFrame([*labels, (None, 1, 1), (4, None, None)], LABELS)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got} == audited([(r["doc_id"], r["text"], r["source"]) for r in frame.collect()], labels)
    assert len(got) == 3 * 600


def test_audit_of_repeated_and_missing_ids(spark):
    frame, none = docs(spark, ["same"] * 6, [None, None, 5, 5, 9, 9]), spark.createDataFrame([], LABELS)
    steps = filter_audit.audit_filters(frame, none).filter("filter_order = 'EABCD' and step = 1").collect()
    assert sum(r["kept"] for r in steps) == 1 and sum(r["removed"] for r in steps) == 5
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), none).count() == 0


# ---- draws

def scored(texts, target, longest, buckets):
    """Weights and scores by their definition, with runs of words as texts."""
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def bucket(run):
        return zlib.crc32(run.encode()) % buckets
    corpus, wanted = (Counter(bucket(run) for t in side for run in features(t)[1]) for side in (texts, target))
    whole, all_wanted = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    rows = {}
    for i, text in enumerate(texts):
        words, runs = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[bucket(r)] + 1) * whole / ((corpus[bucket(r)] + 1) * all_wanted))) for r in runs)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(words), len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    places = {i: n for n, i in enumerate(able[:30 * len(able) // 100], 1)}
    return {i: (*row, places.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_draw_matches_plain_sums(spark, longest, buckets):
    texts = [*odd_texts(), *labelled_texts(60)[0], "ÄÖ It's 3D_x" * 9]
    target = [None, "common1 Common2 rude1", *labelled_texts(9)[0][1::3]]
    got = importance_sampling.draw_like(docs(spark, texts), docs(spark, target), 30, longest, buckets).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == scored(texts, target, longest, buckets)


def test_draw_of_repeated_rows_and_of_nothing(spark):
    text, none = " ".join(f"w{i}" for i in range(30)), spark.createDataFrame([], DOCS)
    got = importance_sampling.draw_like(docs(spark, [text] * 10, [None, None, *[3] * 8]), none, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5] and len({r["score"] for r in got}) == 2
    assert importance_sampling.draw_like(none, none).count() == 0
