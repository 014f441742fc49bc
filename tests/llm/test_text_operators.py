"""Operators on texts against plain Python versions. All rows are made up for these tests."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kindred.llm import bpe, contamination, lines, near_copies, passages, queries, secrets

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd texts: null, empty, blank, one word, other scripts, very long."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(400)]
    make = lambda n: " ".join(r.choices(words, k=n))
    passage = make(40)
    out = [make(r.randint(1, 120)) for _ in range(60)]
    out += [f"{make(20)} {passage}\n{make(15)}" for _ in range(15)]
    base = make(90).split()
    for _ in range(25):
        copy = list(base)
        for _ in range(r.randint(0, 3)):
            copy[r.randrange(90)] = r.choice(words)
        out.append(" ".join(copy))
    out += [out[3]] * 4 + [None, "", " \n\t ", "word", "Word", "a b", "A  B", "漢字 かな\x0b語", "x " * 50, "y " * 30_000, passage.upper()]
    return {i * 3 + 1: t for i, t in enumerate(r.sample(out, len(out)))}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).withColumn("node", F.lit(1))


def test_tokens_equal_the_tokenizer_library(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    library, spec = tokenizers.Tokenizer.from_file(path), bpe.load_spec(spark, path)
    texts = texts | {-1: "Ab'S ΣΑΣ x<|endoftext|>Y \x85 12½ é", -2: "aaaaaaaaaaa <|startoftext|>", -3: "thethethe inin"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    both = {r.doc_id: r for r in bpe.decode(bpe.encode(frame, spec), spec).collect()}
    short = {r.doc_id: r for r in bpe.round_trip_digest(frame, spec).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (both[i].token_ids, both[i].decoded, both[i].text) == (ids, decoded, text)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert [short[i].n_tokens, short[i].ids_sha256, short[i].decoded_sha256] == [len(ids), *sha]


def test_passages_of_smaller_documents_go(docs, texts):
    words = {i: SPACED.findall(t or "") for i, t in texts.items()}
    first = {}
    for i, w in sorted(words.items(), reverse=True):
        first.update({tuple(w[k : k + 13]): i for k in range(len(w) - 12)})
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].text) == (len(w), len(gone), None if texts[i] is None else kept)


def test_near_copy_groups(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = SPACED.findall(lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            break
    rows = near_copies.near_copy_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in near_copies.components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("part_bytes", [contamination.PART_BYTES, 300])
def test_benchmark_phrases(spark, docs, texts, monkeypatch, part_bytes):
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)  # the small value needs several passes
    read = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    long = [t for t in texts.values() if t and len(t.split()) > 50][:3]
    items = [(1, long[0][:300]), (2, long[1]), (2, "a b"), (3, None), (4, "..."), (None, long[2][50:250]), (5, "never seen words")]
    phrases = defaultdict(set)
    for item, text in items:
        w = read(text)
        for k in range(max(len(w) - 12, 1) if w else 0):
            phrases[tuple(w[k : k + 13])].add(item)
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: r for r in found.withColumn("n_hit", contamination.covered_words()).collect()}
    for i, text in texts.items():
        w, hit, named = read(text), set(), set()
        for phrase, of in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    named |= {str(x) for x in of if x is not None}
        assert (rows[i].n_words, rows[i].n_hit, sorted(rows[i].items)) == (len(w), len(hit), sorted(named))


def test_boilerplate_lines(spark):
    # twelve sites; one line is on all, one on eight of them, one on a single site a hundred times
    rows = [(i, f"s{i % 12}", f"own {i}\n Everywhere \n\nend{i}" + ("\nsome sites" if i % 12 < 8 else "")) for i in range(36)]
    rows += [(100 + i, "s1", "one site\r\nlast") for i in range(100)] + [(900, None, "Everywhere"), (901, "s1", None), (902, "s1", "")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in lines.remove_boilerplate(frame).collect()}
    assert len(got) == len(rows)
    for i, _, text in rows:
        kept = text and "\n".join(x for x in text.split("\n") if i == 0 or x.strip() != "Everywhere")
        assert got[i].text == kept
        assert got[i].n_removed == (text is not None and kept.count("\n") != text.count("\n") or i == 900)


def test_boilerplate_of_a_few_among_many_sites(spark):
    # of 300 sites a fifth have one notice and five have another line
    rows = [(i, f"s{i}", f"own {i}" + "\nour notice" * (i % 5 == 0) + "\nby chance" * (i % 60 == 1)) for i in range(300)]
    got = {r.doc_id: r.text for r in lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got == {i: text if i == 0 else text.replace("\nour notice", "") for i, _, text in rows}
    needed = [lines.sites_needed(n) for n in (0, 5, 12, 20, 10_000, 1_000_000)]
    assert needed == [5, 5, 9, 10, 19, 25]


def test_secrets(spark):
    # invented credentials
    key = "aB3" + "x9Zq" * 9 + "7"
    texts = {
        1: f"é Password = 'hunter22' and token:abc; AKIA{'Q' * 16} then {key} at https://api.example.org/x",
        2: f"only {key} and https://example.org",
        3: "0123456789abcdef0123456789 secret=0123456789abcdef0123456789",
        4: None,
        5: "",
        6: f"AKIA{'Z' * 20}" + " far" * 200 + f" {key}",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in secrets.scan_secrets(frame).collect()}
    assert got == {
        1: [("assign", "Password = 'hunter22"), ("access", f"AKIA{'Q' * 16}"), ("key", key), ("address", "https://api.example.org/x")],
        2: [],
        3: [("hex", "0123456789abcdef0123456789"), ("assign", "secret=0123456789abcdef0123456789"), ("hex", "0123456789abcdef0123456789")],
        4: [],
        5: [],
        6: [("access", f"AKIA{'Z' * 20}")],
    }


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for made in (
        passages.remove_repeated_passages(docs), near_copies.near_copy_groups(docs), contamination.find_contamination(docs, items),
        lines.remove_boilerplate(docs), secrets.scan_secrets(docs), bpe.encode(docs, queries.word_tokenizer(spark)),
    ):
        assert made.count() == 0


def test_very_long_addresses_are_confirmed(spark):
    # a made-up access identifier after, before and too far from addresses of several scopes' length
    address, access = "https://api.example.org/" + "x" * 1500, f"AKIA{'Q' * 16}"
    texts = {1: f"{address} {access}", 2: f"{access} {address}", 3: f"{address} {'- ' * 300}{access}"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: sorted(s.kind for s in r.spans) for r in secrets.scan_secrets(frame).collect()}
    assert got == {1: ["access", "address"], 2: ["access", "address"], 3: ["access"]}


def test_line_dedup_keeps_other_columns(spark):
    rows = [(i, f"site{i}", f"own line {i}\nUse of cookies", i * 2) for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, __mine long")
    got = {r.doc_id: r for r in lines.remove_boilerplate(frame).collect()}
    assert all(r.text == f"own line {i}" + "\nUse of cookies" * (i == 0) and r["__mine"] == 2 * i for i, r in got.items())
