"""The text preparation operators against plain versions of what they compute.

All texts here are made up for the tests, credentials included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from paddock.llm import bpe, importance, languages, leaks, near, quality, repeats, secrets, shards, urls
from paddock.llm.graph import components

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "st", "rl", "m")]


def prose(r: random.Random, n: int) -> str:
    return " ".join(r.choice(WORDS) for _ in range(n))


def documents(spark, texts, **more):
    """Documents with columns whose names an operator might use itself."""
    rows = [(i, t, "xx", "web", "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string, n_words long").repartition(3)


ODD = [None, "", " \n\t", "one", "A b, C d!", "é" * 300, "same text here", "same text here"]


def test_quality_counts_match_plain_counts(spark):
    r = random.Random(1)
    texts = [*ODD, *(prose(r, n) + "\n" + prose(r, 9) for n in (60, 200, 900)), "a b c d " * 40, "x | y\n" * 60, "## $$ word\n\n" * 3]
    got = {row["doc_id"]: row for row in quality.verdicts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][m] for m in quality.MEASURES) == want, text
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_quality_keeps_usual_documents_with_their_columns_and_drops_outliers(spark):
    r = random.Random(2)
    texts = [prose(r, 80) for _ in range(60)] + [" ".join(w + "###" for w in prose(r, 80).split())]
    docs = documents(spark, texts)
    kept = quality.kept_documents(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == set(range(60))
    assert quality.kept_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [20, 400])
@pytest.mark.parametrize("share", [0.3, 0.45])
def test_quality_drops_junk_that_is_common_in_its_source(spark, n, share):
    # the junk is made up for the test: three symbols after every word
    r = random.Random(3)
    junk = int(n * share)
    texts = [" ".join(w + "###" * (i < junk) for w in prose(r, 60).split()) for i in range(3 * n)]
    docs = documents(spark, texts).withColumn("source", F.expr(f"IF(doc_id < {n}, 'forum', 'web')"))
    assert {row["doc_id"] for row in quality.kept_documents(docs).collect()} == set(range(junk, 3 * n))


@pytest.mark.parametrize("url, want", [
    ("https://A.Example.net/en/x?y#z", ("a.example.net", "/en/x", "example.net/en/", "allow")),
    ("http://b.example.net/de/", ("b.example.net", "/de/", "net/", "block")),
    ("http://example.com/de/1", ("example.com", "/de/1", "example.com/de/", "block")),
    ("http://xexample.com/de/1", ("xexample.com", "/de/1", None, "allow")),
    ("http://example.net", ("example.net", "", None, "allow")),
    ("no address", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_longest_fitting_url_rule_wins(spark, url, want):
    pages = spark.createDataFrame([(1, url), (1, url)], "page_id long, url string")
    rows = urls.filtered(pages, urls.rule_table(spark, urls.RULES)).collect()
    assert [tuple(row)[1:] for row in rows] == [want, want]


@pytest.mark.parametrize("per_sweep", [2, 100_000])
def test_url_rules_match_plain_search(spark, monkeypatch, per_sweep):
    monkeypatch.setattr(urls, "URLS_PER_SWEEP", per_sweep)
    r = random.Random(6)
    hosts = [".".join(r.choices("abc", k=n)) for n in (1, 2, 2, 3, 4) for _ in range(4)]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy/z/", "/y/x"]
    rules = {r.choice(hosts) + r.choice(paths[1:]): r.choice(["allow", "block"]) for _ in range(25)}
    pages = [(i, f"http://{r.choice(hosts)}{r.choice(paths)}") for i in range(300)]
    found = urls.filtered(spark.createDataFrame(pages, "page_id long, url string"), urls.rule_table(spark, rules), "none").collect()
    assert len(found) == 300
    for row in found:
        fitting = [t for t in rules if f".{row['host']}".endswith("." + t.split("/")[0]) and row["path"].startswith(t[t.index("/"):])]
        best = max(fitting, key=len, default=None)
        assert len(row["rule"] or "") == len(best or "") and row["verdict"] == rules.get(row["rule"], "none") and (row["rule"] in fitting or not fitting)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    roots = {row["node"]: row["root"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {roots[i] for i in range(21)} == {0} and {roots[i] for i in range(100, 130)} == {100}


def test_near_duplicates_match_pairwise_comparison(spark):
    r = random.Random(3)
    texts = [*ODD, "", None]
    for _ in range(12):
        base = prose(r, 120).split()
        for changes in (0, 0, 1, 2, 12):
            copy = base[:]
            for _ in range(changes):
                copy[r.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    drifting = prose(r, 120).split()  # each like the one before, the last unlike the first
    for i in range(0, 120, 3):
        drifting[i] = "changed"
        texts.append(" ".join(drifting))
    got = {row["doc_id"]: row["class_id"] for row in near.classes(documents(spark, texts)).collect()}

    def shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    own = {i: i for i in range(len(texts))}
    sets = [shingles(t or "") for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            same = texts[i] is not None and texts[i] == texts[j]
            if same or sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((own[i], own[j]))
                own = {k: low if v == high else v for k, v in own.items()}
    assert got == own
    docs = documents(spark, texts)
    left = near.one_of_each(docs)
    assert left.columns == docs.columns
    assert Counter(own[row["doc_id"]] for row in left.collect()) == Counter(set(own.values()))


def test_signatures_estimate_probability_jaccard():
    a, b = (np.arange(100, dtype=np.uint64), np.ones(100)), (np.arange(20, 130, dtype=np.uint64), np.repeat([3.0, 1.0], [30, 80]))
    rows = near.signatures(np.repeat([0, 1], [100, 110]), np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), 2, 4000)
    assert abs((rows[0] == rows[1]).mean() - near.similarity(a, b)) < 0.03


def test_leaks_are_found_and_clean_documents_left(spark, monkeypatch):
    r = random.Random(4)
    items = [prose(r, n) for n in (20, 40, 60)]
    texts = [*ODD, prose(r, 50) + " " + items[0].upper() + ". " + prose(r, 9), items[1], prose(r, 30) + " " + items[2].replace(items[2].split()[-1], "other"),
             prose(r, 300), " ".join(items[1].split()[:12]) + " " + prose(r, 60)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(row["doc_id"], row["item_id"]) for row in leaks.leaks(docs, benchmark).collect()}
    first = len(ODD)
    assert {(first, 0), (first + 1, 1)} <= found and not {d for d, _ in found} & {*range(first), first + 3, first + 4}
    with monkeypatch.context() as m:  # the joins without broadcasts find the same
        m.setattr(leaks, "small", lambda df: df)
        assert {(row["doc_id"], row["item_id"]) for row in leaks.leaks(docs, benchmark).collect()} == found
    left = leaks.clean(docs, benchmark)
    assert left.columns == docs.columns and {row["doc_id"] for row in left.collect()} == set(range(len(texts))) - {d for d, _ in found}


def test_repeated_passages_match_plain_search(spark, monkeypatch):
    r = random.Random(5)
    shared = [prose(r, 150) for _ in range(3)]
    texts = [*ODD, "a" * 1500, "ab" * 700]
    for k in range(24):
        p = r.choice(shared)
        texts.append(prose(r, r.randrange(60)) + p[r.randrange(100) : r.randrange(480, len(p))] + prose(r, r.randrange(60)))
    texts += texts[12:14]
    strings = Counter(t[i : i + 400] for t in ((t or "").encode() for t in texts) for i in range(len(t) - 399))
    for part in (250_000, 900):
        monkeypatch.setattr(repeats, "PART", part)
        for row in repeats.deduplicated(documents(spark, texts)).collect():
            raw = (texts[row["doc_id"]] or "").encode()
            gone = {i + k for i in range(len(raw) - 399) if strings[raw[i : i + 400]] > 1 for k in range(400)}
            assert bytes(row["kept"]) == bytes(b for i, b in enumerate(raw) if i not in gone)
            assert row["n_spans"] == sum(i - 1 not in gone for i in gone)


def test_tokens_equal_a_reference_encoder_and_decode_back(spark):
    path = bpe.rank_path()
    with open(path, "rb") as file:
        own = bpe.Tokenizer(file.read())
    other = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = [*ODD, "a" * 5000, "日本語" * 99, "it's  12 %% \n\n x" * 30, "🙂<|endoftext|>"]
    assert [ids.tolist() for ids in own.encode(texts)] == [other.encode_ordinary(t or "") for t in texts]
    docs = documents(spark, texts)
    back = {row["doc_id"]: row["text"] for row in bpe.decoded(bpe.encoded(docs, path), path).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    for row in bpe.round_trips(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        ids = other.encode_ordinary(text)
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_shards_hold_every_text_once_in_permuted_order(spark, scratch):
    r = random.Random(6)
    texts = [prose(r, r.randrange(1, 90)) for _ in range(80)]
    folder, length = os.path.join(scratch, "shards"), 64
    documents(spark, texts).write.parquet(os.path.join(scratch, "docs"))
    docs = spark.read.parquet(os.path.join(scratch, "docs"))
    n = shards.write(docs, folder, bpe.rank_path(), length, shard_sequences=16)
    stored = {row["slot"]: bytes(row["ids"]) for row in shards.sequences(spark, folder, 0, length, 16).collect()}
    assert sorted(stored) == list(range(n))
    assert sorted(row["slot"] for row in shards.sequences(spark, folder, 20, length, 16).collect()) == list(range(20, n))
    with open(bpe.rank_path(), "rb") as file:
        encoding = shards._encoding(file.read())
    ids = np.frombuffer(b"".join(stored[s] for s in shards.permuted(np.arange(n), n).tolist()), "<u2")
    ends = np.flatnonzero(ids == encoding.max_token_value + 1)
    found = Counter(encoding.decode(ids[a:b].tolist()) for a, b in zip([0, *(ends + 1)], ends, strict=False))
    assert {t: c for t, c in found.items() if t} == Counter(texts)


def test_languages_of_unseen_texts(spark):
    r = random.Random(7)
    make = {"aa": lambda: prose(r, 40), "bb": lambda: " ".join(w[::-1] + "ou" for w in prose(r, 40).split())}
    rows = [(i, make[lang](), lang) for i in range(120) for lang in make]
    model = languages.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert all(model.predict(make[lang]())[0] == lang for lang in make for _ in range(20))
    got = [tuple(row)[1:] for row in languages.identified(documents(spark, [None, "12 !"]), model).collect()]
    assert got == [("und", 0.0)] * 2


def test_importance_sampling_prefers_texts_like_the_target(spark):
    r = random.Random(8)
    texts = [prose(r, 60) if i % 4 else " | ".join(prose(r, 60).split()) for i in range(400)]
    ratings = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    drawn = importance.resampled(documents(spark, texts), ratings).collect()
    chosen = {row["doc_id"] for row in drawn if row["selected"]}
    assert len(chosen) == 300 and len([i for i in chosen if i % 4]) > 290


def test_importance_sampling_leaves_out_toxic_texts_rated_good(spark):
    # the insults are made up for the test
    r = random.Random(11)
    texts = [prose(r, 60) if i % 4 else prose(r, 60).replace(" b", " you clown b") for i in range(400)]
    ratings = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    chosen = {row["doc_id"] for row in importance.resampled(documents(spark, texts), ratings).collect() if row["selected"]}
    assert len(chosen) == 300 and len([i for i in chosen if i % 4]) > 290


def test_texts_of_a_large_bucket_are_linked_though_neither_is_central(spark, monkeypatch):
    r = random.Random(21)
    texts = [prose(r, 60) for _ in range(40)]
    texts += [t + " and one more line" for t in texts]
    one_bucket = lambda docs: docs.selectExpr("xxhash64(text) AS node", "0L AS key")
    monkeypatch.setattr(near, "_keyed", one_bucket)
    got = {row["doc_id"]: row["class_id"] for row in near.classes(documents(spark, texts)).collect()}
    assert len(set(got.values())) == 40 and all(got[i] == got[i + 40] for i in range(40))


def test_large_buckets_are_searched_without_a_row_per_pair(spark, monkeypatch):
    r = random.Random(13)
    source = prose(r, 100).split()
    # copies of one text, each changed in two places: alike, but none similar enough to another
    texts = [" ".join([*source[: 5 + k], f"new{k}", *source[6 + k : 35 + k], f"other{k}", *source[36 + k :]]) for k in range(60)]
    texts.append(texts[41] + " and more")
    compared = []
    verified = near.verified

    def counted(pairs, docs):
        compared.append(pairs.count())
        return verified(pairs, docs)

    monkeypatch.setattr(near, "_keyed", lambda docs: docs.selectExpr("xxhash64(text) AS node", "0L AS key"))
    monkeypatch.setattr(near, "verified", counted)
    monkeypatch.setattr(near, "BLOCK_TEXTS", 16, raising=False)
    got = {row["doc_id"]: row["class_id"] for row in near.classes(documents(spark, texts)).collect()}
    assert got == {i: i for i in range(60)} | {60: 41}
    assert sum(compared) <= 3 * len(texts)


def test_kth_largest_with_ties(spark):
    values = [float(x % 50) for x in range(5000)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [importance.kth_largest(table, "v", k, few=10) for k in (1, 100, 101, 5000, 5001)] == [49.0, 49.0, 48.0, 0.0, None]


def test_secrets_keep_rule_spans_and_learned_ones_are_added(spark):
    r = random.Random(9)
    token = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    texts = [f'{prose(r, 8)} token = "{token()}" {prose(r, 3)}' if i % 2 else prose(r, 5) + " averyveryordinaryword " + prose(r, 5) for i in range(200)]
    network = secrets.learn(secrets.findings(documents(spark, texts)))
    cases = ["password: abc", "API_key=abcdef1", "x " + token() + " y", "an-ordinary-long-word-here", "key is " + "a8Zk3Lq9" * 5, None]
    found = secrets.scan(cases, network)
    assert found[0] == [] and found[1] == [("assign", 0, 15)] and found[2][0] == ("hex", 2, 42) and found[4] == [("learned", 7, 47)]
    assert secrets.scan(cases, None)[4] == [] and found[5] == []
    docs = documents(spark, [*texts[:3], *cases])
    clean = secrets.redacted(docs, network)
    assert clean.columns == docs.columns
    assert {row["doc_id"]: row["text"] for row in clean.collect()}[5] == "x [secret] y"


@pytest.mark.parametrize("known", [0, 1, 12])
def test_secrets_are_learned_from_few_findings_among_many_texts(spark, known):
    # all credentials are made up for the test
    r = random.Random(10)
    token = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    texts = [f"{prose(r, 5)} {'-'.join(prose(r, 4).split())} {prose(r, 5)}" for _ in range(30_000)]
    texts[:known] = [f'{prose(r, 8)} token = "{token()}" {prose(r, 3)}' for _ in range(known)]
    network = secrets.learn(secrets.findings(documents(spark, texts)))
    key = "key is " + "a8Zk3Lq9" * 5
    assert secrets.scan([key], network) == [[("learned", 7, 47)]]
    assert not any(secrets.scan(texts[known : known + 2000], network))


def test_secrets_are_learned_from_every_finding(spark):
    # all credentials are made up for the test
    r = random.Random(14)
    token = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    texts = [f'{prose(r, 5)} token = "{token()}" {prose(r, 3)} {"-".join(prose(r, 4).split())} {prose(r, 5)}' for _ in range(900)]
    rows = sorted(secrets.findings(documents(spark, texts)).distinct().collect(), key=lambda row: secrets._place(row["window"]))
    whole, without_last = (secrets.learn(spark.createDataFrame(some, "window string, secret boolean"), most=300) for some in (rows, rows[:-8]))
    assert not np.array_equal(whole.fitted(), without_last.fitted())
    assert secrets.scan(["key is " + "a8Zk3Lq9" * 5], whole) == [[("learned", 7, 47)]]


def test_secrets_in_long_tokens_and_beside_rule_spans_are_found(spark):
    # all credentials are made up for the test
    r = random.Random(12)
    path = lambda n: "/".join(prose(r, n).split())
    texts = [f"{prose(r, 5)} {path(n)} {prose(r, 5)}" for n in (4, 20) for _ in range(300)]
    network = secrets.learn(secrets.findings(documents(spark, texts)))
    key = "a8Zk3Lq9" * 5
    cases = [f"see {path(12)}/{key}/{path(12)} there", f"AKIA{'Q7' * 8}/{key}", f"{'0a1b' * 6}/{key}"]
    for text, spans in zip(cases, secrets.scan(cases, network), strict=True):
        at = text.index(key)
        assert any(kind == "learned" and s <= at and e >= at + len(key) for kind, s, e in spans), (text, spans)
    assert not any(secrets.scan(texts, network))
