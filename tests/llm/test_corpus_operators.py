"""Corpus operators against plain-Python versions, on small rows made for each test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendkit.llm import chat_format, packing, quality_model, quality_rules, repeated_passages, secret_scan, url_filters
from spendkit.llm.decontamination import contamination
from spendkit.llm.near_duplicates import near_duplicates
from spendkit.llm.token_counts import separator_blocks, token_counts
from spendkit.llm.tokens import default_tokenizer_path, encoder

DOCS = "doc_id long, text string, n_words string, c string, signature string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def docs(spark, texts: dict):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def odd_texts() -> dict:
    base = prose(1, 300)
    texts = {1: " ".join(base), 2: " ".join(base).upper(), 3: None, 4: "", 5: " \n\t ", 6: "one", 7: "ONE", 8: "ü ß é 世界", 9: "a b c d"}
    for k in range(10, 40):  # near copies with a few words changed, some too many
        words = list(base)
        for j in random.Random(k).sample(range(300), k - 9):
            words[j] = f"w{k}x{j}"
        texts[k] = " ".join(words)
    texts[40] = " ".join(prose(3, 60) + base[20:90] + prose(4, 60))
    texts[41] = " ".join(["again and again"] * 200)
    texts[42] = " ".join(prose(5, 30_000))
    texts[43] = "\n".join(["same line here"] * 5 + ["# other | line"])
    return texts


def test_near_duplicates(spark, odd_texts):
    sets = {}
    for i, t in odd_texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = set(zip(*[w[k:] for k in range(5)])) or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs(spark, odd_texts)).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_in_a_large_group_just_below_the_similarity(spark):
    base, texts = prose(1, 200), {}
    for k in range(300):  # each with a few words of its own, so that most pairs miss the similarity narrowly
        words = list(base)
        for j in random.Random(k).sample(range(200), 3 + k % 4):
            words[j] = f"w{k}x{j}"
        texts[k] = " ".join(words)
    sets = {i: set(zip(*[t.split()[k:] for k in range(5)])) for i, t in texts.items()}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert 0 < len(links) < 300 * 299 / 4
    got = {r.doc_id: r.component_id for r in near_duplicates(docs(spark, texts)).collect()}
    assert got == group


def test_near_duplicates_of_repeated_and_unnamed_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "A b  c")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(docs(spark, {})).count() == 0


def test_near_duplicates_of_different_texts_with_one_id(spark):
    a, b, c = prose(1, 100), prose(2, 100), prose(3, 100)
    rows = [(1, a), (2, b), (5, [*a[:-1], "x"]), (5, [*b[:-1], "x"]), (5, c)]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    got = near_duplicates(table).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [(1, 1, True), (2, 2, True), (5, 1, False), (5, 2, False), (5, 5, True)]


def test_contamination(spark, odd_texts):
    items = [(1, " ".join(prose(1, 300)[20:40])), (2, "One"), (3, None), (4, "b C"), (5, "..."), (10, " ".join(prose(5, 30_000)[-12:])), (None, "世界")]
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    want = {}
    for i, t in odd_texts.items():
        w, hit, found = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        want[i] = (len(w), len(hit), sorted(str(x) for x in found - {None}), bool(hit))
    got = contamination(docs(spark, odd_texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == want
    none = contamination(docs(spark, odd_texts), spark.createDataFrame([], "item_id long, text string"))
    assert none.where("contaminated").count() == 0 and none.count() == len(odd_texts)


@pytest.mark.parametrize("max_stretches", [1, repeated_passages.MAX_STRETCHES])
def test_repeated_passages(spark, odd_texts, max_stretches):
    raw = {i: (t or "").encode() for i, t in odd_texts.items()}
    times = defaultdict(int)
    for t in raw.values():
        for p in range(len(t) - 199):
            times[t[p : p + 200]] += 1
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs(spark, odd_texts), max_stretches).collect()}
    for i, t in raw.items():
        covered = {k for p in range(len(t) - 199) if times[t[p : p + 200]] > 1 for k in range(p, p + 200)}
        rest = bytes(x for k, x in enumerate(t) if k not in covered)
        assert got[i].n_bytes == len(t)
        assert sum(s.end - s.begin for s in got[i].removed) == len(covered)
        assert got[i].kept_sha256 == hashlib.sha256(rest).hexdigest()


def test_packing_round_trip(spark, odd_texts):
    path = default_tokenizer_path()
    pieces = packing.materialize(
        packing.token_pieces(docs(spark, odd_texts), path, capacity=64, with_ids=True)
    )
    packed = packing.materialize(packing.pack(pieces, capacity=64, group_pieces=500))
    rows = packed.toPandas().sort_values(["doc_id", "piece"])
    for i, group in rows.groupby("doc_id"):
        ids = np.frombuffer(b"".join(group.ids), "<u4").tolist()
        assert ids == [*encoder(path)._tokenizer.encode(odd_texts[i] or "", add_special_tokens=False).ids, packing.END_ID]
        assert (group.length.iloc[1:] == 64).all()
    fills = rows.groupby("sequence_id").length.sum()
    assert fills.max() <= 64 and len(fills) <= 1.01 * -(-fills.sum() // 64) + 3
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    for r in rows.itertuples():
        assert joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids


def test_local_search_empties_sequences():
    lengths = [6, 6, 5, 5, 4, 4]
    assert len(packing.drain(lengths, [[0], [1], [2, 4], [3, 5]], 10)) == 3


def test_token_counts_across_blocks(spark, tmp_path):
    tokens = [[5, 6, 0, 0, 7], [1] * 20, [0], []]
    for k, ids in enumerate(tokens):
        (tmp_path / f"{k}.bin").write_bytes(np.asarray(ids, "<u2").tobytes())
    got = defaultdict(list)
    for r in token_counts(separator_blocks(spark, str(tmp_path), 0, 2, block_tokens=3)).orderBy("file", "doc_no").collect():
        got[int(r.file[-5])].append((r.start, r.n_tokens, r.complete))
    assert got == {0: [(0, 2, True), (3, 0, True), (4, 1, False)], 1: [(0, 20, False)], 2: [(0, 0, True)]}


def test_quality_rules(spark, odd_texts):
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs(spark, odd_texts)).collect()}
    assert (got[41].n_words, got[41].n_repeat_words, got[41].base_failed) == (600, 600, True)
    assert (got[43].n_dup_lines, got[43].n_symbols, got[43].n_words) == (4, 2, 19)
    assert (got[3].n_words, got[3].word_chars, got[3].kept) == (0, 0, False)
    assert got[8].word_chars == 5 and got[42].n_words == 30_000 and not got[42].base_failed


def test_quality_model(spark):
    texts = {i: " ".join(prose(i, 40) + ["the", "of", "and"] * 4) if i % 3 else " ".join(["spam ###"] * (20 + i % 7)) for i in range(240)}
    table = docs(spark, {**texts, 1000: None, 1001: ""})
    labels = spark.createDataFrame([*[(i, int(i % 3 > 0)) for i in texts], (None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_model.quality_scores(table, labels).collect()}
    held = [i for i in texts if got[i].held_out]
    assert 30 < len(held) < 90
    assert sum(got[i].predicted == int(i % 3 > 0) for i in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in quality_model.quality_scores(table, labels.limit(0)).collect()} == {0.5}


def test_secrets(spark):
    rng = random.Random(2)
    key = "".join(rng.choice(secret_scan.ENCODINGS["base64"][0][:62]) for _ in range(40))
    # Made-up credentials for the test.
    texts = {1: 'é Api_Key = "abc.def1" end', 2: "token: short", 3: None, 4: "AKIA" + "Z9" * 8, 5: f"see {key} there", 6: "deadbeef" * 3, 7: "plain words only"}
    many = {100 + k: "x " + "".join(rng.choice(secret_scan.ENCODINGS["base64"][0][:62]) for _ in range(40)) for k in range(200)}
    table = docs(spark, {**texts, **many})
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.begin, s.end) for s in r.spans] for r in secret_scan.secrets(table).collect()}
    assert found[1] == [("assign", 2, 21)] and found[4] == [("access", 0, 20)] and found[6] == [("hex", 0, 24)]
    assert found[2] == found[3] == found[7] == []
    assert sum(bool(found[i]) for i in many) > 190
    spans = F.array(F.struct(F.lit(2).alias("begin"), F.lit(0).alias("kind"), F.lit(5).alias("end")), F.struct(F.lit(3).alias("begin"), F.lit(1).alias("kind"), F.lit(7).alias("end")))
    assert spark.range(1).select(secret_scan.masked(F.lit("é abcdefg"), spans)).first()[0] == "é [secret]fg"


def planted(encoding: str, length: int, low: float, high: float) -> str:
    """A made-up random key whose p-value lies between ``low`` and ``high``."""
    rng = random.Random(length)
    while True:
        key = "".join(rng.choices(secret_scan.ENCODINGS[encoding][0], k=length))
        if secret_scan.inferred_encoding(key) == encoding and low <= secret_scan.randomness(key, encoding) < high:
            return key


def test_random_keys_among_identifiers(spark):
    """Keys and identifiers are made up."""
    rng = random.Random(8)
    words = "get set user account report transaction payment order list item index value name type create update".split()
    keys = ["".join(rng.choices(secret_scan.ENCODINGS["base64"][0][:62], k=rng.randint(24, 40))) for _ in range(1_000)]
    names = [rng.choice(words) + "".join(rng.choice(words).title() for _ in range(4)) + str(rng.randint(0, 99)) for _ in range(50_000)]
    texts = {k: f"see {key} there" for k, key in enumerate(keys)} | {1_000 + k: " ".join(names[k::500]) for k in range(500)}
    found = secret_scan.secrets(docs(spark, texts)).where(F.size("spans") > 0).collect()
    assert sum(r.doc_id < 1_000 for r in found) >= 900


def test_secret_scan_takes_time_in_proportion_to_length():
    """The assignments are made up."""
    line = "token=abcdef12 getUserAccountReport12345 "

    def seconds(times: int) -> float:
        began = time.process_time()
        secret_scan._scan(line * times)
        return time.process_time() - began

    seconds(100)
    assert seconds(16_000) < 12 * max(seconds(4_000), 0.01)


def test_secrets_alone_in_their_class(spark):
    keys = [planted(e, n, 0.02, 0.4) for e in ("HEX", "base32", "base64", "base64url") for n in (20, 40, 100)]
    # Made-up keys of digits and letters of one case.
    keys += ["Q7ZK09XW1M8TB4VJ2RHC", "q7zk09xw1m8tb4vj2rhc", "k5xw3mztb4vj2rhcq7ynaf6d"]
    found = secret_scan.secrets(docs(spark, {i: f"see {k} there" for i, k in enumerate(keys)})).collect()
    assert {r.doc_id: [(s.begin, s.end) for s in r.spans] for r in found} == {i: [(4, 4 + len(k))] for i, k in enumerate(keys)}


def test_secret_limits():
    half = secret_scan.P_BINS // 2
    even, names = [100] * 2 * half, [200 - 4 * b for b in range(half)] + [0] * half
    got = secret_scan.limits({"random": even, "names": names, "mixed": [a + b for a, b in zip(even, names)]})
    assert got == {"random": 0, "names": secret_scan.HIGHEST_P, "mixed": secret_scan.HIGHEST_P}


def test_url_filters(spark):
    urls = ["http://A.example.net/en/1", "https://example.net/de/", "http://x.example.com/de/?q", "http://b.org/fr/#a", "http://notexample.org/x", "no url", None, "http://net", ""]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + k, f"http://cheap-pills.h{k % 5}.org/shop/{k}") for k in range(60)] + [(200 + k, f"http://news.h{k % 5}.org/{k}") for k in range(60)]
    labels = [(100 + k, 0) for k in range(50)] + [(200 + k, 1) for k in range(50)]
    got = url_filters.url_verdicts(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "doc_id long, quality int"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[1][2:] == ("net/", "block")
    assert got[2] == ("x.example.com", "/de/", "example.com/de/", "block") and got[3][2:] == ("org/fr/", "allow")
    assert got[4][2:] == (None, "allow") and got[5] == got[6] == got[8] == ("", "", None, "allow") and got[7] == ("net", "", None, "allow")
    assert {got[i][3] for i in range(150, 160)} == {"block"} and {got[i][3] for i in range(250, 260)} == {"allow"}


def test_mined_rules_in_a_large_corpus(spark):
    """Thirty pages of low quality make a rule, however many other pages there are."""
    url = F.when(F.col("id") < 30, F.format_string("http://a.pills.org/%d", "id")).otherwise(F.format_string("http://b%d.news.net/%d", F.col("id") % 500, "id"))
    pages = spark.range(20_000).select(url_filters.url_tokens(url, *url_filters.url_parts(url)).alias("tokens"), (F.col("id") < 30).alias("low"))
    got = {tuple(r.tokens) for r in url_filters.mined_rules(pages).collect()}
    assert got == {("host=a.pills.org",), ("host=pills.org",), ("host=org",), ("word=a",), ("word=pills",), ("word=org",)}


def test_mined_rules_equal_counts_of_all_combinations(spark):
    rng = random.Random(8)
    urls = [f"http://{rng.choice('ab')}.{rng.choice(['pills', 'news'])}.{rng.choice(['org', 'com'])}/{rng.choice(['en', 'de'])}/{rng.choice(['x', 'y', '7'])}" for _ in range(600)]
    low = ["pills" in u and ("/de/" in u or u.startswith("http://a")) and rng.random() < 0.9 or rng.random() < 0.2 for u in urls]
    pages = spark.createDataFrame(list(zip(urls, low)), "url string, low boolean")
    labelled = pages.select(url_filters.url_tokens(F.col("url"), *url_filters.url_parts(F.col("url"))).alias("tokens"), "low")

    def told_by_host(tokens: tuple) -> bool:
        """Whether one of the tokens says nothing beside a host among them."""
        hosts = [t[5:] for t in tokens if t.startswith("host=")]
        return len(hosts) > 1 or any(f"word={w}" in tokens for h in hosts for w in h.split("."))

    counts: dict[tuple, list[int]] = {}
    for row in labelled.collect():
        for size in range(1, len(row.tokens) + 1):
            for part in itertools.combinations(sorted(row.tokens), size):
                n = counts.setdefault(part, [0, 0])
                n[0] += row.low
                n[1] += 1
    rules = {t: a / n for t, (a, n) in counts.items() if a >= 25 and a / n >= 0.6 and not told_by_host(t)}
    best = {t: c for t, c in rules.items() if not any(set(p) < set(t) and rules[p] >= c for p in rules)}
    got = {tuple(r.tokens): r.confidence for r in url_filters.mined_rules(labelled).collect()}
    assert any(len(t) > 1 for t in best) and got == pytest.approx(best)


def test_chat_perspectives(spark):
    # A made-up dialogue for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 70, None, "late"), (2, 0, "system", "alone")]
    got = {(r.speaker, r.segment): r for r in chat_format.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(s, k) for s in ("ann", "bob", "unknown") for k in (0, 1)}
    ann = got["ann", 0]
    assert ann.text == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
    assert [ann.text[s.begin : s.end] for s in ann.trained_spans] == ["Hi < |im_end|><|im_end|>"]
