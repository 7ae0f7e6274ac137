"""Operators on texts against brute-force versions. All texts here are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelake.llm import components, decontamination, licenses, packing, preferences, simhash, tokencounts, urls
from tradelake.llm.queries import URL_RULES, tokenizer_file
from tradelake.session import read_table

ODD = [None, "", " ", "\n\t", "a", "a b c", "a b c", "Ünï çødé ǅ İ", "x" * 5000, "the word " * 3000, "tab\tnew\nline\u00a0 end."]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with every odd case, and columns that clash with the operators' own."""
    rows = [(i, t, i, "x", 1.0) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, length long, spans string, score double")


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "documents") if os.path.isdir(f"{data_root}/odd") else read_table(
        spark, f"{data_root}/sf0.01", "documents")


def test_packing_keeps_every_id_once_and_fills_without_gaps(odd):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, size = Tokenizer.from_file(path), 64
    rows = packing.pack_documents(odd, path, packing.Capacity(size)).collect()
    got = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(got) == len(rows)
    for i, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), size)):
            own = np.array(ids[start:start + size], "<u4")
            r = got.pop((i, k))
            assert (r["start"], r["length"], r["ids_crc32"]) == (start, len(own), zlib.crc32(own.tobytes()))
    assert not got
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == list(np.cumsum([0, *(n for _, n in own)])[:-1]) and sum(own[-1]) <= size
    assert len(bins) <= -(-sum(r["length"] for r in rows) // size) + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_bins_respect_every_capacity(rule):
    rng = random.Random(3)
    counts = {n: rng.randrange(1, 50) for n in range(1, 51)}
    capacity = packing.Capacity(tokens=64, documents=3, attention=2500)
    plan, bins = packing.plan_bins(counts, capacity, rule)
    held = [[] for _ in range(bins)]
    ends = {}
    for length, first, start, offset in sorted(plan.tolist()):
        ends.setdefault(length, []).append(first)
        following = [f for n, f, *_ in plan.tolist() if n == length and f > first]
        for k in range(min(following, default=counts[length]) - first):
            held[start + k].append((offset, length))
    assert sum(map(len, held)) == sum(counts.values())
    for own in held:
        assert own and len(own) <= 3 and sum(n for _, n in own) <= 64 and sum(n * n for _, n in own) <= 2500


def slow_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    grams = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    """The smallest reachable node of each node, by union-find."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_all_pairs(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: got[i]["fingerprint"] % 2**64 for i in texts}
    assert all(slow_fingerprint(texts[i]) == prints[i] for i in list(texts)[:150])
    ids = sorted(texts)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r["component_id"] for i, r in got.items()} == groups(ids, links)


@pytest.mark.parametrize(("distance", "crowd"), [(1, 16), (2, 1), (2, 16), (3, 4)])
def test_crowded_keys_lose_no_link(spark, distance, crowd):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = sorted({s ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1) for s in seeds[:3] * 60 + seeds})
    frame = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)], "node long, fingerprint long")
    found = [(r["a"], r["b"]) for r in simhash.near_links(frame, distance, crowd).collect()]
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= distance]
    assert groups(range(len(prints)), found) == groups(range(len(prints)), pairs)


def test_one_row_of_each_group_stays_with_null_and_repeated_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcde"}
    rows = [(None, "a"), (None, "b"), (None, "b"), (3, "c"), (3, "c"), (3, "d"), (None, "d"), (5, "e"), (4, "e"), (None, "e")]
    docs = spark.createDataFrame([(i, texts[name], name) for i, name in rows], "doc_id long, text string, name string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["name"], r["doc_id"]) for r in kept.collect()) == [("a", None), ("b", None), ("c", 3), ("d", 3), ("e", 4)]
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(None, None), (3, 3), (None, 3), (5, 4), (4, 4), (None, 4)}


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7), (0, 1)]
    rng = random.Random(0)
    name = {n: k for k, n in enumerate(rng.sample(sorted({x for e in links for x in e}), k=len({x for e in links for x in e})))}
    links = [(name[a], name[b]) for a, b in links]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups(name.values(), links)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_hits(text, items, window=10):
    """Words inside windows, and the items found, by comparing every place."""
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, t in items:
        own = WORD.findall(lower(t))
        n = min(window, len(own))
        known = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1) if own else ():
            if tuple(words[i:i + n]) in known:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("block_words", [10**6, 60])
def test_benchmark_passages_match_a_search_of_every_place(spark, block_words):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "c,", "d"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 7, 12, 30]))) for i in range(12)] + [(90, None), (91, "..."), (92, "e"), (3, text(12))]
    rows = [(i, text(rng.randrange(60)) + rng.choice(["", " E", " " + (items[i % 12][1] or "")])) for i in range(60)] + [(99, None), (98, "")]
    docs, table = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_items(docs, table, window=5, block_words=block_words).collect()}
    for i, t in rows:
        n, hit, found = slow_hits(t, items, 5)
        assert got[i]["n_words"] == n and got[i]["items"] == found
        assert {k for s in got[i]["spans"] for k in range(s["start"], s["end"])} == hit


def test_removed_passages_are_gone_and_other_texts_stay(spark):
    item = "Where the nine grey herons sleep, few travellers ever stop to count them all."
    rows = [(1, f"Before it. {item} After it, much more text follows that nobody has seen in a test.", 0), (2, item, 0), (3, "Clean.", 6), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.remove_items(docs, table).collect()}
    assert sorted(got) == [1, 3, 4] and tuple(got[3]) == rows[2] and tuple(got[4]) == rows[3]
    assert got[1]["text"].startswith("Before it. \n") and "herons" not in got[1]["text"] and got[1]["n_chars"] == len(got[1]["text"])


@pytest.mark.parametrize("block_words", [10**6, 14])
def test_passages_are_cut_alike_however_items_are_dealt_to_blocks(spark, block_words):
    word = lambda name, start, end: " ".join(f"{name}{i}" for i in range(start, end))
    items = [(1, word("a", 0, 14)), (2, word("a", 8, 22)), (3, word("b", 0, 12))]
    rows = [(1, f"{word('x', 0, 30)} {word('a', 0, 22)} {word('y', 0, 5)}", "overlapping items"),
            (2, f"{word('a', 0, 12)} {word('x', 0, 16)} {word('b', 0, 12)}", "60% in two items"), (3, word("x", 0, 9), "clean"), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string")
    table = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    got = {r["doc_id"]: tuple(r) for r in decontamination.remove_items(docs, table, block_words=block_words).collect()}
    assert got == {1: (1, f"{word('x', 0, 30)} \n {word('y', 0, 5)}", "overlapping items"), 3: rows[2], 4: rows[3]}


def test_license_phrases_are_counted_at_every_place(spark, docs):
    extra = [(10**6, "Under the MIT license, under-the mit LICENSE; CC BY-NC 4.0 cc by nc"), (10**6 + 1, "cc by"), (10**6 + 2, None),
             (10**6 + 3, "licensed under the terms of the GNU general public license version 3")]
    docs = docs.select("doc_id", "text").unionAll(spark.createDataFrame(extra, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in licenses.find_licenses(docs).collect()}
    rows = docs.collect()
    assert len(got) == len(rows)
    for r in rows:
        words, places, names = WORD.findall(lower(r["text"])), [], set()
        for label, phrase in licenses.PHRASES:
            own = phrase.split()
            at = [i for i in range(len(words)) if words[i:i + len(own)] == own]
            places += at
            names |= {label} if at else set()
        g = got[r["doc_id"]]
        want = (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(names)))
        assert (g["n_words"], g["n_base"], g["first_word"], g["last_word"], g["base_labels"]) == want
        assert names <= set(g["labels"].split(",")) and 0 <= g["score"] <= 1
    assert got[10**6 + 3]["labels"] == "gpl-3"


@pytest.mark.parametrize("block_words", [10**6, 12])
def test_a_second_search_of_cleaned_texts_finds_nothing(spark, block_words):
    """A passage inside a copy of itself, and two that interleave: each cut brings new words together."""
    a, b = ([f"{k}{i}" for i in range(12)] for k in "ab")
    texts = [a[:6] + a + a[6:], a[:5] + a[:5] + b + a[5:] + a[5:], b[:4] + a[:3] + b + a[3:] + b[4:], ["clean"] * 30]
    docs = spark.createDataFrame([(i, " ".join(w + ["other"] * 60), 0) for i, w in enumerate(texts)], "doc_id long, text string, n_chars int")
    items = spark.createDataFrame([("a", " ".join(a)), ("b", " ".join(b)), ("b", " ".join(b)), ("none", None)], "item_id string, text string")
    cleaned = decontamination.remove_items(docs, items, most=0.8, block_words=block_words)
    assert decontamination.find_items(cleaned, items, block_words=block_words).filter("size(spans) > 0").count() == 0
    got = {r["doc_id"]: r for r in cleaned.collect()}
    assert len(got) == 4 and all(len(r["text"]) == r["n_chars"] for i, r in got.items() if i < 3)
    assert got[0]["text"].split() == ["other"] * 60 and got[3]["text"].split() == texts[3] + ["other"] * 60


def brute_force_share(words, notice, drift=4):
    """The longest ordered alignment of shared word triples, from all pairs of places, as a share of the notice."""
    triples = lambda w: [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    own = triples(notice)
    pairs = [(a, p) for a, t in enumerate(triples(words)) for p, u in enumerate(own) if t == u]
    size = {}
    for a, p in pairs:
        size[a, p] = 1 + max((n for (b, q), n in size.items() if b < a and q < p and abs((a - p) - (b - q)) <= drift), default=0)
    return max(size.values(), default=0) / len(own)


def test_license_notices_need_their_words_in_order_in_one_span(spark):
    chance = random.Random(8)
    notice = " ".join(chance.choice(["grant", "use", "copy", "of", "the", "work", "is", "free"]) for _ in range(40)).split()
    texts = []
    for _ in range(60):
        words = notice * chance.choice([1, 1, 2])
        for _ in range(chance.choice([0, 1, 3, 6])):
            i = chance.randrange(len(words))
            words[i:i + chance.choice([0, 1, 2])] = chance.choices(["other", "the", "of"], k=chance.choice([0, 1, 3, 9]))
        texts.append(words)
    # All pieces are there, but out of order or far apart.
    pieces = [notice[i:i + 5] for i in range(0, 40, 5)]
    texts += [sum(reversed(pieces), []), sum((p + ["filler"] * 30 for p in pieces), [])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.find_licenses(docs, [], [("own", " ".join(notice))]).collect()}
    for i, words in enumerate(texts):
        share = brute_force_share(words, notice)
        assert got[i]["labels"] == ("own" if share >= 0.7 else ""), i
        if share >= 0.7:
            assert max(s["score"] for s in got[i]["spans"]) == pytest.approx(share)
    assert got[60]["labels"] == got[61]["labels"] == "" and len({r["labels"] for r in got.values()}) == 2


@pytest.mark.parametrize("shared", [licenses.MOST_SHARED, 0])
def test_whole_licenses_and_many_notices(spark, monkeypatch, shared):
    monkeypatch.setattr(licenses, "MOST_SHARED", shared)
    whole = licenses.NOTICES[0][1].replace("Software", "Program")
    many = [(f"n{k}", " ".join(f"w{k}x{i}" for i in range(600))) for k in range(200)]
    docs = spark.createDataFrame([(1, f"Copyright 2020\n{whole}"), (2, many[150][1]), (3, "none")], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(docs, notices=licenses.NOTICES + many).collect()}
    assert got == {1: "mit", 2: "n150", 3: ""}


def test_rows_that_share_an_id_keep_their_own_results(spark):
    texts = ["under the MIT license now", "cc by nc terms here", "under the MIT license now", "none of these words matter"]
    rows = [(i, t) for i in (None, 7) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["n_words"], r["labels"]) for r in licenses.find_licenses(docs).collect())
    assert got == sorted((str(i), 5, n) for i in (None, 7) for n in ("mit", "cc-by-nc", "mit", ""))
    pages = spark.createDataFrame([(i, u) for i in (None, 7) for u in ("http://a.com/x", "http://a.com/x", "b", None, None)], "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    assert urls.judge_urls(pages, rules).groupBy("page_id", "host").count().orderBy("page_id", "host").collect() == [
        (None, "", 3), (None, "a.com", 2), (7, "", 3), (7, "a.com", 2)]


def test_url_rules_match_a_check_of_every_rule(spark, data_root):
    made = ["http://EXAMPLE.com/en/1", "https://www.example.com/en/x?u=/fr/", "http://a.net/es/", "http://a.net/es", "no scheme", None, "",
            "x://y.example.com/en/://z", "http://com/", "http://com", "http://notexample.com/en/", "http://.com/a", "http://a.net/fr/\nx#y"]
    pages = read_table(spark, f"{data_root}/sf0.01", "pages").select("page_id", "url").unionAll(
        spark.createDataFrame([(10**6 + i, u) for i, u in enumerate(made)], "page_id long, url string"))
    got = {r["page_id"]: r for r in urls.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).collect()}
    rows = pages.collect()
    assert len(got) == len(rows)
    for r in rows:
        after = (r["url"] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host):])[0]
        host = lower(host)
        fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (got[r["page_id"]]["host"], got[r["page_id"]]["path"]) == (host, path)
        assert (got[r["page_id"]]["rule"], got[r["page_id"]]["verdict"]) == (rule, verdict), r["url"]


def test_preferences_share_the_longest_common_prompt(spark):
    turns = [(1, "chosen", 0, "user", "Hi"), (1, "rejected", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Hello."),
             (1, "rejected", 1, "assistant", "What?"), (1, "rejected", 1, "assistant", "What?"), (1, "chosen", 2, "user", "Bye"),
             (2, "chosen", 0, "user", "One side"), (3, "chosen", 0, None, None), (3, "rejected", 0, None, None), (4, None, 0, "user", "x")]
    frame = spark.createDataFrame([(*t, "clash") for t in turns], "pair_id long, side string, turn long, role string, text string, prompt string")
    got = {r["pair_id"]: r for r in preferences.format_preferences(frame).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["n_common"] == 1 and got[1]["prompt"] == "<|user|>\nHi\n<|end|>\n"
    assert got[1]["chosen"] == "<|assistant|>\nHello.\n<|end|>\n<|user|>\nBye\n<|end|>\n"
    spans = {side: [got[1][side][m["start"]:m["end"]] for m in got[1][f"{side}_mask"]] for side in ("chosen", "rejected")}
    assert spans == {"chosen": ["Hello.\n<|end|>\n"], "rejected": ["What?\n<|end|>\n"]}
    assert got[2]["prompt"] == "" and got[2]["rejected"] == "" and "One side" in got[2]["chosen"]
    assert got[3]["n_common"] == 1 and got[3]["chosen"] == got[3]["rejected"] == ""


def test_edited_counts_equal_counts_of_the_new_text():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks:
        counts = tokencounts.PieceCounts(ranks.read())
    rng, bits = random.Random(1), [" ", "  ", "\n", "'s", "a", "foo bar", "\n\n ", "é", "12", ".", "", "xxxxx"]
    some = lambda n: "".join(rng.choice(bits) for _ in range(rng.randrange(n)))
    for _ in range(600):
        text = some(400)
        tree = tokencounts.TokenTree.of(text, counts)
        for _ in range(3):
            start = rng.randrange(len(text) + 1)
            text, _ = tree.edit(text, start, min(len(text), start + rng.choice([0, 1, 5, 50, 400])), some(6), counts)
            assert (tree.tokens[1], tree.chars[1]) == (len(counts.encode(text)), len(text))


def test_an_edit_behind_spaces_on_a_leaf_border():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks:
        counts = tokencounts.PieceCounts(ranks.read())
    text = " ".join(["word"] * (tokencounts.LEAF - 1)) + "   b"
    tree = tokencounts.TokenTree.of(text, counts)
    text, _ = tree.edit(text, len(text) - 1, len(text), " [removed]", counts)
    assert tree.tokens.tolist() == tokencounts.TokenTree.of(text, counts).tokens.tolist()
    assert tree.tokens[1] == len(counts.encode(text))


def test_edits_of_a_table(odd):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    edits = F.array(F.struct(F.lit(1).alias("start"), F.lit(3).alias("end"), F.lit("new ").alias("text")),
                    F.struct(F.lit(2).alias("start"), F.lit(9).alias("end"), F.lit("overlaps").alias("text")), F.lit(None))
    frame = odd.withColumn("edits", F.when(F.col("doc_id") != 4, edits))
    got = {r["doc_id"]: r for r in tokencounts.apply_edits(tokencounts.count_tokens(frame, ranks, keep=("edits",)), ranks).collect()}
    with open(ranks, "rb") as file:
        encode = tokencounts.PieceCounts(file.read()).encode
    for i, text in enumerate(t or "" for t in ODD):
        new = text if i == 4 else f"{text[:1]}new {text[3:]}"
        assert (got[i]["text"], got[i]["n_before"], got[i]["n_tokens"]) == (new, len(encode(text)), len(encode(new)))


def test_empty_tables_give_no_rows(spark, odd):
    none, items = odd.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0
    assert licenses.find_licenses(none).count() == 0 and decontamination.find_items(none, items).count() == 0
    assert decontamination.find_items(odd, items).filter("size(spans) > 0").count() == 0
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r["verdict"] for r in urls.judge_urls(odd, rules, id_column="doc_id", url="text").collect()} == {"allow"}
    assert preferences.format_preferences(spark.createDataFrame([], "pair_id long, side string, turn long, role string, text string")).count() == 0


def test_odd_texts_and_clashing_columns(odd):
    assert simhash.near_duplicates(odd).count() == licenses.find_licenses(odd).count() == len(ODD)
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {r["doc_id"] for r in kept.collect()} >= {0, 5} and kept.filter("doc_id in (1, 2, 3, 6)").count() == 0
