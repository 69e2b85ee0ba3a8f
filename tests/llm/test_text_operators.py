"""Text operators against plain versions of their rules, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from tillstream.llm import (context_tree, decontamination, host_trust, mixing, near_copies, passages, personal_data,
                            repetition, sharding, tables, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, row string, node string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up prose with copies, near copies, shared passages, and null, empty, blank and very long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    texts += [texts[3]] * 3 + [texts[5].replace(" ", "\n", 3), texts[6] + " one more"]
    shared = prose(60)
    texts += [f"{prose(30)} {shared} {prose(20)}" for _ in range(4)] + [prose(3) + "\n" + "same line here\n" * 30]
    texts += [None, None, "", " \t\n", "word", "A b", "a B", "x" * 70000, prose(9000)]
    return [(i, t, None if i % 7 == 0 else f"l{i % 3}", None if i % 5 == 0 else f"s{i % 4}", "a", "b", "c", "d") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition_counts(docs, rows, no_docs):
    got = {r.doc_id: r for r in repetition.repetition_report(docs).collect()}
    for i, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        triples = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(triples)
        inside = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        want = len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside)
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
    assert repetition.repetition_report(no_docs).count() == 0


def near_groups(rows, length=2):
    """The set of runs of ``length`` words of each made-up text and the smallest id that it reaches, by comparing all pairs."""
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(_lower(text))
        sets[i] = set(zip(*(w[k:] for k in range(length)))) or {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return sets, group


@pytest.mark.parametrize("length", [2, 5])
def test_near_copies_match_all_pairs(docs, rows, no_docs, length):
    sets, group = near_groups(rows, length)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(docs, length=length).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_copies.near_copies(no_docs).count() == 0


def test_near_copies_at_the_threshold(spark):
    """Many copies of one text, each with about as many changes as a link allows."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(f"x{rng.random()}" if rng.random() < share else w for w in base))
            for i, share in enumerate(rng.choice([0.02, 0.05, 0.06, 0.07]) for _ in range(250))]
    sets, group = near_groups(rows)
    assert 5 < len(set(group.values())) < 200
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), length=2).collect()
    assert {r.doc_id: r.component_id for r in got} == group


def test_passages_match_all_windows(docs, rows, no_docs):
    words = {i: WORD.findall(t or "") for i, t, *_ in rows}
    often = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r.doc_id: r for r in passages.cut_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if often[tuple(w[k:k + 35])] > 1 for j in range(35)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(w), len(gone), left)
        assert got[i].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert passages.cut_repeated_passages(no_docs).count() == 0


def test_decontamination_tolerates_replaced_words(spark, docs, no_docs):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    swapped = item.replace("five", "FIFTH").upper().replace(" ", ", ")
    half = " ".join(item.split()[:7])
    bench = spark.createDataFrame([(1, item, "x"), (2, None, "x"), (3, "too short", "x"), (4, item, "x")], "item_id long, text string, doc_id string")
    more = spark.createDataFrame([(900, f"before {item} after"), (901, f"a b {swapped} c"), (902, f"{half} and then other words follow here today again"), (903, None)], "doc_id long, text string")
    got = {r.doc_id: r.item_ids for r in decontamination.leaked_items(docs.select("doc_id", "text").union(more), bench).collect()}
    assert got == {900: [1, 4], 901: [1, 4]}
    assert decontamination.leaked_items(no_docs, bench).count() == 0
    assert decontamination.leaked_items(docs, bench.limit(0)).count() == 0


def test_decontamination_finds_every_pattern_of_replaced_words(spark):
    """Two words may be replaced in a stretch of 13, or in a whole item of 10 to 12, wherever they stand; none in shorter ones."""
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (4, 5, 6, 9, 10, 11, 12, 13, 40)}
    replaced = lambda n, gone: " ".join("other" if i in gone else w for i, w in enumerate(items[n]))
    found = [(n, replaced(n, gone)) for n in (10, 11, 12, 13) for gone in itertools.combinations(range(n), 2)]
    found += [(40, replaced(40, range(start, 40, 5))) for start in range(5)]
    found += [(n, f"before {replaced(n, ())} after") for n in (5, 6, 9)]
    clean = [replaced(n, gone) for n in (10, 13) for gone in itertools.combinations(range(n), 3)] + [replaced(4, ())]
    clean += [replaced(n, (gone,)) for n in (5, 6, 9) for gone in range(n)]
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    frame = spark.createDataFrame(list(enumerate([t for _, t in found] + clean)), "doc_id long, text string")
    got = {r.doc_id: r.item_ids for r in decontamination.leaked_items(frame, bench).collect()}
    assert got == {i: [n] for i, (n, _) in enumerate(found)}


@pytest.mark.parametrize("everything_passes", [False, True])
def test_leaks_of_neighbouring_texts_stay_apart(spark, monkeypatch, everything_passes):
    def key_filter(*args):
        made = tables.KeyFilter(*args)
        if everything_passes:
            made.words[:] = ~np.uint64(0)
        return made

    monkeypatch.setattr(decontamination, "KeyFilter", key_filter)
    passage = lambda name: " ".join(f"{name}{i}" for i in range(20))
    bench = spark.createDataFrame([(1, passage("a")), (2, passage("b"))], "item_id long, text string")
    texts = [passage("clean"), passage("a"), passage("b"), "short", passage("other"), None, passage("b")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.item_ids, r.n_words) for r in decontamination.leaked_items(frame, bench).collect()}
    assert got == {1: ([1], 20), 2: ([2], 20), 6: ([2], 20)}


def test_mixing_reaches_its_targets(docs, rows, no_docs):
    got = mixing.mix_sources(docs).collect()
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    source = {r[0]: r[3] for r in rows}
    taken, largest = collections.Counter(), collections.Counter()
    for r in got:
        assert r["size"] == size[r.doc_id] and 0 <= r.n_copies <= 3
        taken[source[r.doc_id]] += r["size"] * r.n_copies
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r["size"])
    for r in got:
        assert r.target <= 3 * r.source_size + 1e-6 and abs(taken[source[r.doc_id]] - r.target) <= largest[source[r.doc_id]] / 2 + 1
    assert sum({source[r.doc_id]: r.target for r in got}.values()) == pytest.approx(sum(size.values()))
    assert sorted((r.doc_id, r.n_copies) for r in got) == sorted((r.doc_id, r.n_copies) for r in mixing.mix_sources(docs.repartition(3)).collect())
    assert mixing.mix_sources(no_docs).count() == 0


def test_mixing_passes_over_a_document_that_does_not_fit(spark):
    """Every source has one document as long as twenty others; no source may miss its target by more than a short one."""
    rows = [(1000 * k + i, f"s{k:02}", "w " * (1500 if i == 0 else 60 + i % 30)) for k in range(40) for i in range(121)]
    taken, target = collections.Counter(), {}
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1, 3)).collect():
        taken[r.row.source] += r["size"] * r.n_copies
        target[r.row.source] = r.target
    assert len(target) == 40 and max(abs(taken[k] - target[k]) for k in target) < 60


def test_shards_are_even_and_keep_equal_texts_together(spark, rows, no_docs):
    many = spark.createDataFrame([(1000 * k + r[0], r[1] and f"{r[1]} {k}", *r[2:]) for k in range(12) for r in rows if r[0] < 45], SCHEMA)
    placed = sharding.numbered(sharding.shard_documents(many, 5).select("row.doc_id", "row.text", "shard"), "doc_id").collect()
    size, slots, of_text = collections.Counter(), collections.defaultdict(list), {}
    for r in placed:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        assert of_text.setdefault(r.text, r.shard) == r.shard
    assert len(placed) == many.count() and set(size) == set(range(5))
    assert max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(no_docs).count() == 0


def test_context_tree_is_a_distribution_and_predicts(docs, no_docs, spark):
    text = np.frombuffer(b"abracadabra abracadabra\n" * 40, np.uint8)
    keys, counts = np.unique(context_tree.grams(text, np.array([0, len(text)])), return_counts=True)
    context = keys[5] & ~np.uint64(255)
    every = np.concatenate([keys, np.setdiff1d(context | np.arange(256, dtype=np.uint64), keys)])
    order = np.argsort(every)
    chances, _ = context_tree.subtree(every[order], np.concatenate([counts, np.zeros(len(every) - len(keys))])[order], 0)
    chances = np.where(np.isnan(chances), 0.5, chances)  # decisions that training never had to take
    assert np.prod(chances, axis=1)[every[order] & ~np.uint64(255) == context].sum() == pytest.approx(1)
    prose = spark.createDataFrame([(i, " ".join(random.Random(i).choices(["walking", "talking", "walked", "talked", "jumping", "jumped"], k=60))) for i in range(200)], "doc_id long, text string")
    held = [r for r in context_tree.language_scores(prose).collect() if r.held_out]
    assert held and all(r.n_tokens == 61 for r in held)
    assert -70 < np.mean([r.score for r in held]) < 60 * np.log10(1 / 6) * 0.98
    got = context_tree.language_scores(docs).collect()
    assert len(got) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in got)
    assert context_tree.language_scores(no_docs).count() == 0


def test_personal_data_seeds_and_context(spark, docs, no_docs):
    # made-up numbers; the last has no country code, so only its surroundings give it away
    known = [(i, f"Please call +1 (555) 010-{1000 + i} today for details") for i in range(6)]
    extra = [(10, "Please call 555-0199-77 today for details"), (11, "mail a.b@example.org or 10.0.0.256 or 10.0.0.25"), (12, "card 4111 1111 1111 1111, not 4111 1111 1111 1112"), (13, "on 2024-01-01 nothing happened")]
    frame = spark.createDataFrame(known + extra, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.personal_data(frame).collect()}
    assert got[0] == "phone:12:29" and got[10] == "phone:12:23" and got[13] == ""
    assert got[11] == "email:5:20,ip:38:47" and got[12] == "card:5:24"
    assert {r.spans for r in personal_data.personal_data(docs).collect()} == {""}
    assert personal_data.personal_data(no_docs).count() == 0


def test_personal_data_in_groups_and_at_the_edges_of_texts(spark):
    # made-up numbers; those without a country code are known by their surroundings alone
    forms = ["Please call {} today", "My number is {}", "{} is my number."]
    known = [(10 * k + i, form.format(f"+1 (555) 010-{1000 + 10 * k + i}")) for k, form in enumerate(forms) for i in range(4)]
    new = [("Please call 555 123 4567 today", "phone:12:24"), ("Please call (555) 123-4567 today", "phone:12:26"),
           ("My number is (555) 123-9999.", "phone:13:27"), ("My number is 555 0188", "phone:13:21"),
           ("555 321 4567 is my number.", "phone:0:12"), ("In 2019, 300 people came", ""), ("Please call 12 today", "")]
    frame = spark.createDataFrame(known + [(100 + i, text) for i, (text, _) in enumerate(new)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.personal_data(frame).collect()}
    assert [got[100 + i] for i in range(len(new))] == [spans for _, spans in new]


def test_credentials_and_counterexamples(spark):
    # made-up credentials and numbers; the card-like numbers behind "order no" fail their checksum
    key = "9f3a5b7c1d2e4f60"
    texts = [(f'API_KEY = "{key}"', "secret:11:27"), (f"seen in the log: {key}.", "secret:17:33"), ("token: short1", ""),
             ("secret = 10.20.30.40.example", "ip:9:20"), ("the token is 1234567890abcdef12", ""), ("token = abcdefghijklmnopqrst", "")]
    cards = ["4111111111111111", "5500005555555559", "4012888888881881"]
    texts += [(f"order no {c} {w}", "card:9:25") for c, w in zip(cards, "abc")]
    texts += [(f"order no 411111111111111{i} {w}", "") for i, w in zip((2, 3, 4, 5), "defg")]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data(frame).collect()}
    assert [got[i].spans for i in range(len(texts))] == [spans for _, spans in texts]
    assert [got[i].n_spans for i in range(len(texts))] == [len(spans.split(",")) if spans else 0 for _, spans in texts]


def test_identifiers_behind_the_same_two_words(spark):
    # made-up phone numbers, each followed by another word
    known = [(i, f"my number: +1 555 010 {1000 + i} w{chr(97 + i)}") for i in range(5)]
    frame = spark.createDataFrame(known + [(9, "my number: 555-0177 or so"), (10, "a number: 555-0188 or not")], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.personal_data(frame).collect()}
    assert got[9] == "phone:11:19" and got[10] == ""


def test_host_trust_spreads_along_links(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/x">y</a>' for h in hosts)
    pages = [(1, "https://Good.com/a?b#c", link("friend.org")), (2, "http://bad.net/es/1", ""), (3, "http://shady.info/", link("bad.net")),
             (4, "http://friend.org", ""), (5, None, None), (6, "no url", ""), (7, "http://www.example.com/en/x", ""), (8, "http://example.com/en/x", "")]
    got = {r.page_id: r for r in host_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("good.com", "/a", "com/", "allow")
    assert (got[7].rule, got[7].verdict, got[8].rule, got[8].verdict) == ("www.example.com/en/", "allow", "example.com/en/", "block")
    assert got[4].trust > 0 and got[4].verdict == "allow" and got[3].distrust > 0 and got[3].verdict == "block"
    assert (got[5].host, got[6].path, got[5].verdict) == ("", "", "allow")


def test_token_counts_follow_edits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        counter = token_counts.Counter(file.read())
    rng, parts = random.Random(5), ["a", "b'll", " ", "  ", "\n", "12", "é", "'s", ".", "!!", "word ", "\t "]
    for _ in range(800):
        text = "".join(rng.choices(parts, k=rng.choice([0, 3, 30, 900])))
        tree = token_counts.TokenTree(counter, text)
        for _ in range(4):
            start = rng.randint(0, len(text))
            text, _ = tree.edit(text, start, min(len(text), start + rng.choice([0, 1, 5, 200])), "".join(rng.choices(parts, k=rng.choice([0, 1, 4]))))
            assert tree.tokens == len(counter.encoding.encode_ordinary(text))


def test_token_counts_of_documents(docs, no_docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    got = token_counts.count_edited(docs, vocabulary).collect()
    assert len(got) == docs.count() and all(r.n_tokens == r.n_tokens_edited for r in got)
    assert token_counts.count_edited(no_docs, vocabulary).count() == 0
