"""Duplicate removal against brute force, on small tables made up for the tests with odd rows in them."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lendwise.llm.chunk_dedup import chunk_duplicates, chunk_ends
from lendwise.llm.exact_dedup import exact_duplicates
from lendwise.llm.line_dedup import line_duplicates
from lendwise.llm.simhash import simhash, simhash_duplicates
from lendwise.llm.substring_dedup import substring_duplicates
from lendwise.llm.vector_dedup import BUCKET, hyperplane_tables, vector_duplicates

SCHEMA = "doc_id long, text string, kept string, start string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrnlm") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    shared, long = prose(0, 60), prose(1, 9000)
    texts = [prose(i + 10, 80) for i in range(12)]
    texts += [f"{prose(40, 30)} {shared} {prose(41, 30)}", f"{prose(42, 35)} {shared}", shared, shared.replace(" ", " \n ", 3)]
    texts += [long, long, long[:-1] + "x", "", None, " ", "é" * 70, "é" * 71, "same line\n" * 30, prose(10, 80)]
    out = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[2], None, None), (5, "another text under the same id", None, None)]


def test_exact_duplicates(spark, rows):
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {}
    for name, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(name)
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    for r in found:
        group = groups[re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")]
        assert (r["group_size"], r["keep_id"]) == (len(group), min(n for n in group if n is not None))


def test_simhash_groups(spark, rows):
    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for _, t, *_ in rows]
    assert prints == [simhash(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 4) for p in prints]
    first = {g: min(n for (n, *_), h in zip(rows, group) if h == g and n is not None) for g in group}
    want = sorted((str(n), first[g]) for (n, *_), g in zip(rows, group))
    found = simhash_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in found) == want
    assert sum(r["kept"] for r in found) == len(first)


def test_substrings(spark, rows):
    key = [(2**63 - 1 if n is None else n, (t or "").encode()) for n, t, *_ in rows]
    first = {}
    for n, data in sorted(key):
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], n)
    want = []
    for n, data in key:
        cut = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < n:
                cut[i:i + 50] = True
        want.append((n, len(data), int(cut.sum()), int((np.diff(cut.astype(int), prepend=0) == 1).sum())))
    found = substring_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((2**63 - 1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found) == sorted(want)


def test_chunks_find_their_places_again_after_an_insertion():
    data = prose(7, 2000).encode()
    moved = data[:500] + b"something new " + data[500:]
    ends, later = set(chunk_ends(data)), {e - 14 for e in chunk_ends(moved) if e > 514}
    assert len(later & ends) > 0.9 * len([e for e in ends if e > 500])


def test_chunks_find_passages_of_300_bytes(spark):
    texts = []
    for i in range(300):
        passage = prose(5 * i, 70)[:300]
        texts += [f"{prose(5 * i + 1, 40)} {passage} {prose(5 * i + 2, 40)}", f"{prose(5 * i + 3, 45)} {passage} {prose(5 * i + 4, 30)}"]
    found = chunk_duplicates(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)).filter("doc_id % 2 = 1").toPandas()
    assert (found.n_removed > 0).mean() > 0.99 and found.n_removed.mean() > 0.65 * 300


def test_chunks_leave_short_phrases(spark):
    # Two chunks of 24 bytes; only the first is repeated.
    texts = ["a" * 24 + "b" * 24, "a" * 24 + "c" * 24]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert [chunk_duplicates(rows, most=24, shortest=n).agg(F.sum("n_removed")).first()[0] for n in (24, 40)] == [24, 0]


def test_chunks_remove_shared_passages_only(spark, rows):
    found = {r["doc_id"]: r for r in chunk_duplicates(spark.createDataFrame(rows[:25], SCHEMA)).collect()}
    assert all(found[i]["n_removed"] == 0 and found[i]["text"] == rows[i][1] for i in range(13))
    assert found[13]["n_removed"] > 150 and found[17]["n_removed"] > 0.99 * found[17]["n_bytes"]


def test_line_runs(spark):
    texts = ["a\nb\n" + prose(1, 20), "x\n" + prose(1, 20) + "\ny", "a\nb\nc", "\n" * 50, None, "\n".join(["short line"] * 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_duplicates(docs).collect()}
    assert found[0] == texts[0] and found[1] == "x\ny" and found[2] == texts[2] and found[3] == texts[3] and found[4] == ""
    assert found[5].count("short line") < 9


def test_many_blank_lines_before_a_repeated_line(spark):
    text = "\n" * 100_000 + prose(3, 20)
    found = {r.doc_id: r for r in line_duplicates(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect()}
    assert found[1].text == text and (found[2].text, found[2].n_removed, found[2].n_lines) == ("", 100_001, 100_001)


def test_line_runs_of_every_length(spark):
    rng = random.Random(4)
    parts = ["", "a", "bc", "eleven char", "nineteen characters", "a line of thirty-one characters", prose(3, 12)]
    texts = ["\n".join(rng.choices(parts, [4, 3, 3, 3, 2, 1, 1], k=rng.randint(1, 25))) for _ in range(60)]
    last = 2**63 - 1
    rows = [*enumerate(texts), (None, texts[6])]
    seen, want = {}, []
    for n, text in enumerate(t for _, t in rows):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if sum(map(len, run)) >= 40 and seen.setdefault(run, (n, i)) != (n, i):
                    gone.update(range(i, j))
        want.append((n if n < len(texts) else last, "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)))
    found = line_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((last if r["doc_id"] is None else r["doc_id"], r["text"], r["n_removed"]) for r in found) == want
    repeated = [*rows, rows[3], (7, texts[8])]
    assert line_duplicates(spark.createDataFrame(repeated, "doc_id long, text string")).count() == len(repeated)


def test_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    x = np.concatenate([base, base[:20] + 0.02 * rng.standard_normal((20, 16)), base[0] + 0.02 * rng.standard_normal((300, 16))])
    labels = [int(i) % 2 for i in range(60)] + [i % 2 for i in range(20)] + [0] * 300
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels))]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [1.0, None], 1)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    found = {r["vec_id"]: r for r in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i]["n_links"] for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(900, 905))


def test_tight_groups_of_vectors_next_to_each_other(spark):
    rng = np.random.default_rng(5)
    first, second = np.eye(16)[0], 0.985 * np.eye(16)[0] + np.sqrt(1 - 0.985**2) * np.eye(16)[1]
    x = np.concatenate([np.repeat([first, second], 20, axis=0) + 1e-4 * rng.standard_normal((40, 16)), rng.standard_normal((40, 16))])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    found = {r["vec_id"]: r for r in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [(found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) for i in range(40)] == [(39, 0, i == 0) for i in range(40)]


def test_vector_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(7)
    one, side = rng.standard_normal((2, 800, 32))
    one /= np.linalg.norm(one, axis=1)[:, None]
    side -= (side * one).sum(1)[:, None] * one
    side /= np.linalg.norm(side, axis=1)[:, None]
    x = np.concatenate([one, 0.982 * one + np.sqrt(1 - 0.982**2) * side, one[0] + 0.001 * rng.standard_normal((600, 32))])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    found = {r["vec_id"]: r for r in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i]["n_links"] for i in range(len(x))] == ((unit @ unit.T >= 0.98).sum(1) - 1).tolist()
    assert all(found[i]["component_id"] == found[i + 800]["component_id"] for i in range(800))


def test_hyperplane_tables_show_nearly_every_link():
    assert hyperplane_tables(BUCKET, 0.98) == (1, 0)
    tables, bits = hyperplane_tables(10**7, 0.98)
    assert bits and (1 - (1 - np.arccos(0.98) / np.pi) ** bits) ** tables <= 1e-6


@pytest.mark.parametrize("remove", [exact_duplicates, simhash_duplicates, substring_duplicates, chunk_duplicates, line_duplicates])
def test_an_empty_table_stays_empty(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_vectors_count_as_copies(spark):
    rng = np.random.default_rng(9)
    one, other = rng.standard_normal((2, 8))
    x = [one] * 3000 + [2 * one, one + 1e-3 * other, other]
    found = {r.vec_id: r for r in vector_duplicates(spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (3001, 0, i == 0) for i in range(3002))
    assert (found[3002].n_links, found[3002].component_id) == (0, 3002)


def test_no_vectors(spark):
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).filter(F.lit(True)).count() == 0
