"""Operators on small made-up rows, against plain loops over the same rows."""

import hashlib
import itertools
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from treadwatt.llm import (bpe, chat, fingerprints, groups, mixing, near_text, near_vectors, pii, quality,
                           secret_scan, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, source=lambda i: "a"):
    return spark.createDataFrame([(i, t, "en", source(i), 0) for i, t in enumerate(texts)], DOCS)


def smallest_reached(ids, linked):
    """Component of each id by following links until nothing changes."""
    at = {i: i for i in ids}
    while True:
        new = {i: min([at[i], *(at[j] for j in ids if linked(i, j))]) for i in ids}
        if new == at:
            return at
        at = new


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = dict(groups.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}}
    assert groups.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_blocks_bring_every_pair_together_once(spark):
    rows = spark.range(50).select(F.lit(1).alias("key"), F.col("id").alias("member"))
    units = {}
    for r in groups.in_blocks(rows, "key", "member", F.lit(1), 10).collect():
        units.setdefault((r["low"], r["high"]), []).append((r["member"], r["block"]))
    met = [tuple(sorted((a, b))) for (low, high), m in units.items() for (a, x), (b, y) in itertools.combinations(m, 2)
           if low == high or x != y]
    assert len(units) == 15 and sorted(met) == list(itertools.combinations(range(50), 2))


# ---- near-duplicate texts

def near_texts():
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 500, 120)]
    texts = []
    for edits in (0, 0, 1, 2, 3, 4, 5, 6, 8, 12):
        words = list(base)
        for at in rng.integers(0, len(words), edits):
            words[at] = "x"
        texts.append(" ".join(words))
    return [*texts, "", None, " \t\n", "one two", "ONE  two", "one two three", "é É", "a " * 30_000, texts[0].upper()]


@pytest.mark.parametrize("block", [1024, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_text, "BAND_BLOCK", block)
    monkeypatch.setattr(near_text, "SET_BLOCK", 1000 * block)
    texts = near_texts()
    sets = []
    for t in texts:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    want = smallest_reached(range(len(texts)), lambda i, j: bool(sets[i] and sets[j])
                            and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    got = {r["doc_id"]: r for r in near_text.near_duplicates(docs(spark, texts)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert all(got[i]["n_shingles"] == len(s) and got[i]["kept"] == (want[i] == i) for i, s in enumerate(sets))


def test_near_duplicates_of_nothing_and_of_unnamed_rows(spark):
    assert near_text.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, "same text")], "doc_id long, text string")
    assert sorted(map(tuple, near_text.near_duplicates(rows).collect()), key=str) == sorted(
        [(None, 1, None, True), (None, 1, None, True), (1, 1, 1, True)], key=str)
    assert near_text.drop_near_duplicates(docs(spark, ["a b", "a b", None])).count() == 2
    rows = spark.createDataFrame([(1, "a b"), (2, "a b"), (2, "only here")], "doc_id long, text string")
    assert {r["text"] for r in near_text.drop_near_duplicates(rows).collect()} == {"a b", "only here"}


# ---- encoding

ODD_TEXTS = ["", None, " ", "aaa aaaaaa", "Hello<|endoftext|>world", "ΑΣ ΣΑΣ", "İstanbul", "it's WE'LL", "a\x1cb \x85c", "日本語 한국어 ½ ²",
             "x" * 3000, "e\u0301 ,. 1234", "The end.", "a\U00010940b \U0001e6c0c1", "a\U00013460b \U0001e5d0c1"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_encoding_matches_the_tokenizers_library(spark, monkeypatch):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(bpe.default_vocabulary())
    rows = docs(spark, ODD_TEXTS).withColumn("decoded", F.lit(1))  # a clashing name
    got = {r["doc_id"]: r for r in bpe.encode(rows, bpe.default_vocabulary()).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["token_ids"], "<u4").tolist() == ids, text
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(spark.createDataFrame([], DOCS), bpe.default_vocabulary()).count() == 0
    monkeypatch.setattr(bpe, "REMEMBERED", 4)  # full after each text
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.read_vocabulary(file.read()))
    for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS]):
        assert encoder.encode([text or "", "The end."])[0] == got[i % len(ODD_TEXTS)]["token_ids"]


# ---- personal data; all of it is made up for the test

PERSONAL = ["write to a@b.co_x@y.zz now", "é😀 1.2.3.4.5 and 999.1.1.1 or 01.002.3.0004", "+49 (30) 1234-5678- and +1",
            "4111 1111 1111 1111 4111-1111-1111-1111", "pay 4111111111111111 ", "a@b" + ".c" * 5000, "1" * 5000, None, "",
            "my ssn 123-45-6789", "id 123-45-6789", "DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00"]


def test_personal_data(spark):
    found = pii.find_personal_data(docs(spark, PERSONAL).withColumn("spans", F.lit(0)))
    got = [[(s["kind"], s["value"]) for s in r["spans"]] for r in found.orderBy("doc_id").collect()]
    assert got == [[("email", "a@b.co"), ("email", "_x@y.zz")], [("ip", "1.2.3.4"), ("ip", "01.002.3.0004")], [("phone", "+49 (30) 1234-5678")],
                   [], [("card", "4111111111111111")], [("email", PERSONAL[5])], [], [], [], [("national_id", "123-45-6789")], [],
                   [("iban", PERSONAL[11])], []]
    assert all((PERSONAL[r["doc_id"]] or "")[s["start"]:s["end"]] == s["value"] for r in found.collect() for s in r["spans"])
    masked = [r["text"] for r in pii.redact(found).orderBy("doc_id").collect()]
    assert masked[:2] == ["write to <email><email> now", "é😀 <ip>.5 and 999.1.1.1 or <ip>"] and masked[7] is None
    assert pii.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_an_iban_ends_where_its_country_says(spark):
    # Published example numbers, in sentences made up for the test.
    texts = ["ES91 2100 0418 4502 0005 1332 BIC", "BE68 5390 0754 7034 DE89 3704 0044 0532 0130 00 EUR", "NO9386011117947 OK", "ES91 2100 0418 4502 0005 1333 BIC"]
    found = pii.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()
    assert [[s["value"] for s in r["spans"] if s["kind"] == "iban"] for r in found] == [
        ["ES91 2100 0418 4502 0005 1332"], ["BE68 5390 0754 7034", "DE89 3704 0044 0532 0130 00"], ["NO9386011117947"], []]


# ---- fingerprints

def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:380] + ["x"] * 20), " ".join(words[200:] + words[:200]),
             " ".join(f"v{i}" for i in range(400)), "", None, "a " * 5000]
    marked = docs(spark, texts).select("doc_id", fingerprints.order_minhash(F.col("text")).alias("mark"))
    first = marked.filter("doc_id = 0").select(F.col("mark").alias("first"))
    like = [r[1] for r in marked.crossJoin(first).select("doc_id", fingerprints.likeness(F.col("mark"), F.col("first"))).orderBy("doc_id").collect()]
    assert like[0] == like[1] == 1 and 0.8 < like[2] < 1 and like[3] < like[2] and like[4:7] == [0, 0, 0]
    sizes = [len(r["mark"]) for r in marked.orderBy("doc_id").collect()]
    assert sizes == [64] * 5 + [0, 0, 64]


# ---- mixing

def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(5)
    texts = ["w " * int(n) for n in rng.integers(1, 300, 400)] + ["", None]
    rows = docs(spark, texts, lambda i: [None, "a", "b", "small"][3 if i < 4 else i % 3]).withColumn("size", F.lit("x"))
    got = mixing.mix_sources(rows).collect()
    sources = {r["source"]: r for r in got}
    total = sum(len((t or "").split()) for t in texts)
    assert math.isclose(sum(r["target"] for r in sources.values()), total)
    assert sources["small"]["target"] == 3 * sources["small"]["source_size"]
    for name, r in sources.items():
        taken = sum(x["copies"] * x["size"] for x in got if x["source"] == name)
        assert abs(taken - r["target"]) <= 0.01 * r["target"] + 5
    assert all(0 <= r["copies"] <= 3 for r in got) and sorted(got, key=str) == sorted(mixing.mix_sources(rows).collect(), key=str)
    assert mixing.take_mix(rows).count() == sum(r["copies"] for r in got)
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_a_mix_keeps_the_share_of_each_language(spark):
    # Source "a" is mostly English, "b" mostly German, and "b" is wanted twice as much as "a".
    rng = np.random.default_rng(8)
    rows = [(i, "w " * int(rng.integers(1, 80)), ("en", "de", None)[0 if x < 0.8 - 0.6 * (i % 2) else 1 + (x > 0.95)], "ab"[i % 2], 0) for i, x in enumerate(rng.random(3000))]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()

    def words(column, taken):
        sums = {}
        for r in got:
            sums[r[column]] = sums.get(r[column], 0) + r["size"] * (r["copies"] if taken else 1)
        return sums
    targets = {r["source"]: r["target"] for r in got}
    assert targets["b"] == pytest.approx(2 * targets["a"])
    assert all(n == pytest.approx(targets[s], rel=0.01) for s, n in words("source", True).items())
    before = words("lang", False)
    assert all(n == pytest.approx(before[lang], rel=0.02) for lang, n in words("lang", True).items())
    one_rate = sum(r["size"] * targets[r["source"]] / r["source_size"] for r in got if r["lang"] == "en")
    assert abs(one_rate / before["en"] - 1) > 0.1  # what a single rate for each source would do


def test_rates_of_a_source_are_tilted_and_limited():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size, tilt = rng.integers(1, 1000, 5).astype(float), rng.normal(0, 1.5, 5).round(1)
        target = rng.uniform(0.01, 1) * mixing.MOST_COPIES * size.sum()
        rate = np.minimum(np.exp(mixing.level_of(size, tilt, target) + tilt), mixing.MOST_COPIES)
        assert (size * rate).sum() == pytest.approx(target)


# ---- quality

def test_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(9)
    words = ["river", "stone", "garden", "letter", "winter", "bridge", "window", "market"]
    good = [" ".join(rng.choice(words, 40)) + "." for _ in range(150)]
    texts = [t if i % 3 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)] + [None, ""]
    rows = docs(spark, texts, lambda i: f"s{i % 5}")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(100)] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(rows, quality.fit_classifier(rows, labels), "source", "lang").collect()
    assert len(got) == len(texts)
    held_out = [(r["quality_score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in got if 100 <= r["doc_id"] < 150]
    assert np.mean(held_out) >= 0.95
    empty = spark.createDataFrame([], DOCS)
    assert quality.score_quality(empty, quality.fit_classifier(empty, labels), "source", "lang").count() == 0


def test_strengths_are_those_that_sites_were_made_with(spark):
    # Made-up sites: hosts' rates vary with a strength of 10 documents, their sections' with 40.
    rng, rows = np.random.default_rng(2), []
    for host in range(300):
        rate = rng.beta(6, 4)
        for path in range(8):
            good = rng.random(int(rng.integers(1, 90))) < rng.beta(40 * rate, 40 * (1 - rate))
            rows.append((f"h{host}", f"p{path}", float(good.sum()), float(good.sum()), len(good)))
    schema = "_host string, _path string, _good double, _squares double, _rows long"
    of_host, of_section = quality.shrinking_strengths(spark.createDataFrame(rows, schema))
    assert 7 < of_host < 14 and 30 < of_section < 55
    alike = [(f"h{i}", "p", 50.0, 50.0, 100) for i in range(50)]
    assert quality.shrinking_strengths(spark.createDataFrame(alike, schema)) == (quality.SAME, quality.SAME)


def test_site_scores_match_a_plain_loop(spark):
    rows = [(i, f"h{i % 3}" if i % 4 else None, f"p{i % 2}", ((i * 37) % 100 + 0.5) / 101) for i in range(60)] + [(60, "alone", None, 0.9)]
    got = {r["doc_id"]: r for r in quality.score_sites(spark.createDataFrame(rows, "doc_id long, host string, path string, text_score double"), "host", "path", (5.0, 3.0)).collect()}
    overall = (sum(r[3] for r in rows) + 1) / (len(rows) + 2)
    for doc_id, host, path, own in rows:
        of_host = [r[3] for r in rows if r[1] == host]
        others = [r[3] for r in rows if r[1:3] == (host, path) and r[0] != doc_id]
        site = (sum(others) + 3 * (sum(of_host) + 5 * overall) / (len(of_host) + 5)) / (len(others) + 3)
        odds = sum(sign * math.log(p / (1 - p)) for sign, p in ((1, own), (1, site), (-1, overall)))
        assert got[doc_id]["site_score"] == pytest.approx(site) and got[doc_id]["quality_score"] == pytest.approx(1 / (1 + math.exp(-odds)))


def test_rare_words_decide_and_texts_are_described_whole(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["river", "stone", "garden", "letter", "Straße"], 60)) + (" Grumbling." if i % 5 == 0 else "") for i in range(400)]
    rows = docs(spark, texts + ["grumbled " * 3 + "river stone garden letter"])
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["text_score"] for r in quality.score_texts(rows, quality.fit_classifier(rows, labels)).collect()}
    assert all((got[i] < 0.5) == (i % 5 == 0) for i in range(200, 400))
    words, numbers = quality.describe("Aa, aa BEGINNING 1é")
    assert words == {b"aa", b"beginning", b"begin*", "é".encode()}
    assert numbers[:3] == [10 / 19, 1 / 19, 1 / 19] and numbers[4] == 3 / 4
    assert quality.describe(None) == quality.describe("") and quality.describe("")[0] == set()


# ---- rules on urls

@pytest.mark.parametrize("cuts, at_once", [(400, 1_000_000), (4, 5)])
def test_url_rules_match_a_loop(spark, monkeypatch, cuts, at_once):
    for name, value in (("SAMPLE", 20), ("CUTS", cuts), ("PAGES_AT_ONCE", at_once)):
        monkeypatch.setattr(url_rules, name, value)
    rules = [("block", "net", "/"), ("allow", "a.net", "/en/"), ("block", "b.a.net", "/en/x"), ("allow", "org", "/fr/"), ("block", "org", "/fr/"), ("allow", None, "/")]
    urls = [f"http{s}://{h}{p}" for s in ("", "s") for h in ("A.net", "b.a.net", "xa.net", "org", "q.org", "net", "")
            for p in ("", "/", "/en/", "/en/xy?q=/fr/", "/fr/#a", "?x://org/fr/")] + [None, "", "no scheme", "http://a.net/"] * 2
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()}
    for i, url in enumerate(urls):
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), v, h + p) for v, h, p in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        assert got[i] == (host, path, best[3], best[2]), url
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "verdict string, host string, path string")).count() == 0


# ---- secrets; all credentials are made up for the test

def test_secrets_on_held_out_findings(spark):
    def value(i):
        return hashlib.sha256(str(i).encode()).hexdigest()[:24]

    texts = [f"the password={value(i)} is set" if i % 2 else f"see version file-2024-{i:05d}-data.html now" for i in range(120)] + [None, "", "x1" * 20_000]
    rows = docs(spark, texts)
    labelled = secret_scan.propose(rows.filter("doc_id < 80")).withColumn("label", F.col("doc_id") % 2)
    found = secret_scan.find_secrets(rows.filter("doc_id between 80 and 122"), secret_scan.fit_forest(labelled, "source"), "source").collect()
    assert {r["doc_id"] for r in found if r["doc_id"] < 120} == set(range(81, 120, 2))
    assert all(texts[r["doc_id"]][r["start"]:r["end"]] == r["value"] for r in found)
    nothing = secret_scan.fit_forest(labelled.limit(0), "source")
    assert secret_scan.find_secrets(rows.limit(0), nothing, "source").count() == 0


def test_any_value_assigned_to_a_credential_is_proposed(spark):
    texts = ["password=hunter then", 'Token: "a!b@c#1", next', "the api_key = x9$ and password", "secret=abcdefgh12345678.", 'token = "x!y"### end', "no word=hunter here"]
    found = secret_scan.propose(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["value"]) for r in found] == [(0, "hunter"), (1, "a!b@c#1"), (2, "x9$"), (3, "abcdefgh12345678"), (4, "x!y")]
    assert all(texts[r["doc_id"]][r["start"]:r["end"]] == r["value"] for r in found)


# ---- dialogues; the turns are made up for the test

def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 2, "bob", "Hello <|im_end|>"),
             (1, 3, None, None), (1, 4, "ann", "Bye"), (2, 0, "system", "x"), (None, None, "cy", "é")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(5))
    for size in (64, 2):
        got = {}
        for r in sorted(chat.rotate_perspectives(table, size).collect(), key=lambda r: r["part"]):
            learnt = [r["text"][a:b] for a, b in r["mask"]]
            text, old = got.get((r["conv_id"], r["perspective"]), ("", []))
            got[r["conv_id"], r["perspective"]] = text + r["text"], old + learnt
        assert set(got) == {(1, "ann"), (1, "bob"), (None, "cy")}
        assert got[1, "ann"] == (
            "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\nHello < |im_end| ><|im_end|>\n"
            "<|im_start|>user name=unknown\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n", ["Hi<|im_end|>", "Bye<|im_end|>"])
        assert got[1, "bob"][1] == ["Hello < |im_end| ><|im_end|>"]


# ---- near-duplicate vectors

def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    held = [(centres[i % 6] + 0.12 * rng.normal(size=16)).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(held)] + [(100 + i, held[0], 0) for i in range(40)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, [None] * 16, 0), (204, held[0], None), (205, [1.0], 0)]
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v, _ in rows}
    label = {i: n for i, _, n in rows}
    linked = {i: {j for j in unit if i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.93} for i in unit}
    want = smallest_reached(list(unit), lambda i, j: j in linked[i])
    assert {i: got[i]["component_id"] for i in unit} == want
    assert sum(got[i]["n_links"] for i in unit) >= 0.9 * sum(map(len, linked.values()))
    assert all(got[i]["n_links"] <= len(linked[i]) for i in unit)
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i, *_ in odd)
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_near_copies_stay_linked_when_many_of_them_are_in_the_pivot_sample(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAST_PIVOTS", 800)
    rng = np.random.default_rng(5)
    copies = rng.normal(size=64) + 0.23 * rng.normal(size=(800, 64))
    held = np.float32(np.concatenate([copies, rng.normal(size=(800, 64))]))
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(held)], "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r["n_links"] for r in near_vectors.near_vectors(rows).collect()}
    unit = held.astype(float) / np.linalg.norm(held.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert all(got[i] <= n for i, n in enumerate(want))
    assert sum(got.values()) >= 0.9 * want.sum() > 0


def test_lonely_pairs_just_above_the_limit_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAST_PIVOTS", 2000)
    rng = np.random.default_rng(8)
    one, other = rng.normal(size=(2, 1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    held = np.concatenate([one, 0.935 * one + (1 - 0.935**2) ** 0.5 * other])
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(held)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(rows).collect()}
    assert set(got.values()) <= {(0, i) for i in got} | {(1, i) for i in range(1500)}
    assert sum(n for n, _ in got.values()) >= 0.99 * 3000


def test_vectors_of_each_length_link_among_themselves(spark):
    rows = [(0, [1.0, 2.0, 3.0], 0), (1, [1.0, 2.0, 3.0], 0), (2, [1.0, 2.0, 3.1], 0), (3, [1.0, 2.0], 0), (4, [1.0, 2.1], 0), (5, [1.0, 2.0], 1)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_large_ids_beside_nulls_stay_exact(spark):
    ids = [2**53 + 1, 2**62 + 1, None]
    rows = spark.createDataFrame([(i, f"text {n}", f"http://a.net/{n}") for n, i in enumerate(ids)], "id long, text string, url string").coalesce(1)
    texts = rows.select(F.col("id").alias("doc_id"), "text")
    assert {r["doc_id"] for r in near_text.near_duplicates(texts).collect()} == set(ids)
    rules = spark.createDataFrame([("block", "net", "/")], "verdict string, host string, path string")
    assert {r["page_id"] for r in url_rules.judge_urls(rows.select(F.col("id").alias("page_id"), "url"), rules).collect()} == set(ids)
    if "TOKENIZER_DIR" in os.environ:
        assert {r["doc_id"] for r in bpe.encode(texts, bpe.default_vocabulary()).collect()} == set(ids)
