"""Filter audits and vector codes against brute force, and language identification on held-out texts."""

import hashlib
import math
from itertools import permutations

import numpy as np
import pytest
from echoterms.llm import filter_audit, language_id, vector_codes

#: Syllables of three invented languages; the first two are close to each other.
SYLLABLES = {"de": "an ber chen der ein ge heit ich", "nl": "aan ber tje der een ge heid ijk", "es": "ado ción la mos que ría los ña"}


def failed(text, earlier):
    words = text.split()
    rules = (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        any(c in "#$%&*|" for c in text), text in earlier,
    )
    return {name for name, broken in zip("ABCDE", rules, strict=True) if broken}


def audit(docs, labels):
    """The audit by running every order over all documents."""
    out = {}
    fails = {i: failed(text or "", {t or "" for k, t, _ in docs if k < i}) for i, text, _ in docs}
    for part in {lang or "" for *_, lang in docs}:
        ids = [i for i, _, lang in docs if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                removed_by[name] += len(gone)
                failing = sum(name in fails[i] for i in ids)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(fails[i] == {name} for i in ids), good, toxic, name]
        # one entry of removed_by per filter, known only after all orders
        for (of, _, _), row in out.items():
            if of == part:
                row[-1] = removed_by[row[-1]]
    return {key: tuple(row) for key, row in out.items()}


def test_filter_audit_equals_running_every_order(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", long, long, long + " #", "A B C " * 100, "short", long.upper(), "same " * 300, "same " * 300, long, "é" * 40 + " Ab"]
    docs = [(i, text, [None, "", "en", "de"][i % 4]) for i, text in enumerate(texts)]
    labels = {i: (i % 2, (i // 2) % 2) for i in range(0, 12, 1) if i != 5}
    table = spark.createDataFrame([(i, t, lang, i, "x") for i, t, lang in docs], "doc_id long, text string, lang string, mask int, digest string").repartition(3)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_audit(table, marks).collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found} == audit(docs, labels) and len(found) == 3 * 600
    assert filter_audit.filter_audit(table.limit(0), marks).isEmpty()


def test_copies_without_id_come_last_and_equal_ids_are_no_copies(spark):
    table = spark.createDataFrame([(None, "a", "en"), (4, "a", "en"), (4, "a", "en"), (7, "a", None)], "doc_id long, text string, lang string")
    cells = filter_audit.mask_cells(table, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.mask, r.n) for r in cells} == {("en", 1, 2), ("en", 17, 1), ("", 17, 1)}


def codes(vectors, entries):
    """Plain k-means by parts over rows (vec_id, vector)."""
    whole = np.array([[math.floor(1024 * x) for x in v] for _, v in sorted(vectors)])
    parts = whole.reshape(len(whole), 4, -1).transpose(1, 0, 2)
    books = [part[:entries].copy() for part in parts]
    for again in range(5):
        near = [((part[:, None] - book) ** 2).sum(-1).argmin(1) for part, book in zip(parts, books, strict=True)]
        for part, book, chosen in zip(parts, books, near, strict=True):
            for e in set(chosen.tolist()) if again < 4 else ():
                book[e] = part[chosen == e].sum(0) // (chosen == e).sum()
    error = sum(((part - book[chosen]) ** 2).sum(1) for part, book, chosen in zip(parts, books, near, strict=True))
    mark = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{n[k]:02x}" for n in near), int(error[k])) for k, (i, _) in enumerate(sorted(vectors))}, mark


@pytest.mark.parametrize("width", [12, 64])
def test_vector_codes_equal_plain_clustering(spark, width):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(0, 0.2, width).round(2).tolist()) for i in range(300)]
    vectors += [(300 + i, v) for i, v in vectors[:20]]
    odd = [(900, None, 1), (901, [0.1] * (width - 1) + [None], 1), (902, [math.nan] * width, 1), (903, [math.inf] + [0.0] * (width - 1), None)]
    rows = [(i, v, [None, 1, 2][i % 3]) for i, v in vectors] + odd
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, whole int").repartition(3)
    found = vector_codes.vector_codes(table, entries=32).collect()
    expected, mark = codes(vectors, 32)
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and {r.codebooks_sha256 for r in found} == {mark}
    for k in range(3):
        assert {r.label_error for r in found if r.vec_id % 3 == k} == {sum(e for i, (_, e) in expected.items() if i % 3 == k)}


def test_nearest_entry_of_large_and_equal_values():
    rng = np.random.default_rng(5)
    for size in (10, 1 << 25):
        rows, entries = rng.integers(-size, size, (200, 5)), rng.integers(-size, size, (40, 5))
        entries[30:] = entries[:10]
        gaps = ((rows[:, None] - entries) ** 2).sum(-1)
        chosen, error = vector_codes.nearest(rows, entries)
        assert (chosen == gaps.argmin(1)).all() and (error == gaps.min(1)).all()


def test_vectors_of_odd_lengths_and_sizes(spark):
    table = spark.createDataFrame([(1, [0.5], None), (1, [0.5], None), (None, [1e300, 2.0, 3.0, 4.0, 5.0], 3), (4, [], 3)], "vec_id long, embedding array<double>, label int")
    found = vector_codes.vector_codes(table).collect()
    assert len(found) == 4 and {r.error for r in found} == {0}
    assert vector_codes.vector_codes(table.limit(0)).isEmpty()


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        lang = list(SYLLABLES)[i % 3]
        words = ["".join(rng.choice(SYLLABLES[lang].split(), 3)) for _ in range(rng.integers(3, 40))]
        rows.append((i, " ".join(words), lang if i % 17 else None, "en"))
    rows += [(1000, None, "de", ""), (1001, "12 !?", "de", ""), (1002, "", None, ""), (None, "derberchen einheit", "de", ""), (1003, "que la ción " * 30_000, None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string").repartition(3)
    found = language_id.languages(table).collect()
    truth = {i: list(SYLLABLES)[i % 3] for i in range(400)}
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(held_out) > 50 and sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert {by_id[i].lang_pred for i in (1000, 1001, 1002)} == {"und"} and by_id[1003].lang_pred == "es" and by_id[None].lang_pred == "de"


def test_languages_without_anything_to_learn_from(spark):
    table = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in language_id.languages(table).collect()] == [("und", 0.0)]
    assert language_id.languages(table.limit(0)).isEmpty()
