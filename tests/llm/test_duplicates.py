"""Exact copies, SimHash components and line classes against brute force on small made-up documents."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from xxhash import xxh64_intdigest

from echoterms.llm import exact, lines, simhash
from echoterms.llm.frames import components

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def _classes(nodes, linked):
    parent = {n: n for n in nodes}
    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                x, y = sorted((_find(parent, a), _find(parent, b)))
                parent[y] = x
    return {n: _find(parent, n) for n in nodes}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _simhash(text):
    words = [w for w in SPACE.split(_lower(text)) if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_exact_copies_match_brute_force(odd_docs, odd_rows):
    groups = {}
    for i, t in odd_rows:
        groups.setdefault(SPACE.sub("", t or ""), []).append((-len(t or ""), i))
    want = {}
    for text, members in groups.items():
        keep = min(members)[1]
        want |= {i: (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for _, i in members}
    got = {r[0]: tuple(r[1:]) for r in exact.exact_duplicates(odd_docs).collect()}
    assert got == want


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact, "fingerprints", lambda docs, real=exact.fingerprints: real(docs).withColumns({"h0": exact.F.lit(1), "h1": exact.F.lit(1)}))
    docs = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "a bc"), (4, "abd")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact.exact_duplicates(docs).collect()} == {1: 3, 3: 3, 2: 2, 4: 2}


def test_chunk_hashes_combine():
    rng = random.Random(1)
    data = rng.randbytes(1000)
    for cut in (0, 1, 500, 1000):
        assert exact.combine(exact.chunk_hash(data[:cut]), exact.chunk_hash(data[cut:])) == exact.chunk_hash(data)
    assert exact.chunk_hash(b"\0") != exact.chunk_hash(b"\0\0")


def test_simhash_components_match_brute_force(odd_docs, odd_rows):
    prints = {i: _simhash(t) for i, t in odd_rows}
    classes = _classes(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_components(odd_docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", classes[i]) for i in prints}


def test_fingerprint_links_lose_no_component(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(30):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
    values = sorted(values)
    want = _classes(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    rows = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in enumerate(values)], "fingerprint long, doc_id long")
    found = {r.node: r.component for r in components(simhash.fingerprint_links(rows, 3), "test").collect()}
    assert {i: found.get(i, i) for i in want} == want


def test_components_of_chains_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    random.Random(2).shuffle(edges)
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), "test").collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200, 202: 200}


def _shingles(line):
    return {line[i : i + 8] for i in range(max(1, len(line) - 7))}


def test_line_classes_match_brute_force(odd_docs, odd_rows):
    rows = [((i, n), line) for i, t in sorted(odd_rows) for n, line in enumerate((t or "").split("\n")) if re.search(r"[^ \t\n\x0b\f\r]", line)]
    text = dict(rows)

    def similar(a, b):
        x, y = _shingles(text[a]), _shingles(text[b])
        return len(x & y) >= 0.8 * len(x | y)

    want = _classes(sorted(text), similar)
    got = {(r[0], r[1]): (r[2], r[3]) for r in lines.line_classes(odd_docs).collect()}
    assert got == want


def test_documents_keep_their_own_lines(odd_docs):
    kept = {r.doc_id: r.text for r in lines.without_repeated_lines(odd_docs).collect()}
    assert kept[40].startswith("same line") and kept[41] == "another own line, nothing shared"
    assert 42 not in kept and 33 not in kept and 34 not in kept
    assert kept[7] is None and kept[5] == "" and kept[11] == " \n\t "
    assert lines.without_repeated_lines(odd_docs).columns == odd_docs.columns


def test_empty_tables(no_docs):
    for run in (exact.exact_duplicates, simhash.fingerprint_components, lines.line_classes, lines.without_repeated_lines):
        assert run(no_docs).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in exact.exact_duplicates(docs).collect()) == [(0, 0, 1), (0, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert {r.keep_doc_id for r in lines.line_classes(docs).collect()} == {1}


def test_near_copies_go_and_rows_without_id_stay(spark):
    copied, own, other = ("made up text for copies", "a text that stands alone here", "one more text of its own kind")
    rows = [(1, copied, 1), (2, copied, 2), (2, own, 3), (3, copied, 4), (4, other, 5), (4, other, 6), (None, copied, 7), (None, "clean", 8), (None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, copied), (2, copied), (2, own), (4, other), (None, copied), (None, "clean"), (None, None)])


def test_chunks_join_to_the_text(spark):
    texts = ["", "a", "é\n𝄞" * 50_000, "x" * exact.CHUNK, "x" * (exact.CHUNK + 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chunks = defaultdict(dict)
    for r in docs.select("doc_id", exact._chunks(docs["text"])).collect():
        chunks[r.doc_id][r.part] = r.chunk
    assert ["".join(chunks[i][k] for k in sorted(chunks[i])) for i in range(5)] == texts
    assert [len(chunks[i]) for i in range(5)] == [1, 1, 3, 1, 2]


def test_line_candidates_across_batches(spark):
    small = {key: [10 * key + i for i in range(key)] for key in range(1, 7)}
    rows = [(key, mark) for key, marks in small.items() for mark in marks] + [(9, mark) for mark in range(1000, 1200)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        links = [tuple(r) for r in lines._candidates(spark.createDataFrame(3 * rows, "key long, mark long")).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(p for p in links if p[0] < 1000) == sorted(p for marks in small.values() for p in combinations(marks, 2))
    common = [p for p in links if p[0] >= 1000]
    assert len(common) <= 200 * (lines.NEIGHBOURS + 1) and {m for p in common for m in p} == set(range(1000, 1200))


def test_line_similarities_match_sets():
    texts = ["a", "same words in a line", "same words in a line!", "aaaaaaaaaaaaaaaaaaaa", "È　unusual signs 😀 here", "x" * 30 + "y" * 3000]
    left, right = zip(*((a, b) for a in texts for b in texts), strict=True)
    want = [len(_shingles(a) & _shingles(b)) / len(_shingles(a) | _shingles(b)) for a, b in zip(left, right, strict=True)]
    assert lines.similarities(left, right).tolist() == want


def test_crowded_lines_all_find_their_like(spark):
    rng = random.Random(5)
    shared = "".join(rng.choices("abcdefghijklmnop ", k=200))  # a made-up template; each pair of lines adds an end of its own
    texts = []
    for _ in range(150):
        own = "".join(rng.choices("abcdefghijklmnop", k=50))
        texts += [f"{shared}{own}", f"{shared}{own[:35]}{''.join(rng.choices('qrstuvwxyz', k=15))}"]
    rng.shuffle(texts)
    sets = [_shingles(t) for t in texts]
    want = _classes(range(len(texts)), lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    got = {r.doc_id: r.keep_doc_id for r in lines.line_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(set(want.values())) == 150 and got == want
