"""Line templates, n-gram join and benchmark search against brute force on small documents.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from rnalake.llm import decontamination, line_templates, ngram_join

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s", None) for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return [f"w{rng.randrange(3000)}x" for _ in range(n)]


# ------------------------------------------------------------------ line templates

def test_recurring_templates_stay_in_their_first_document(spark):
    own = [f"{a} tells a story that {b} never heard before {c}" for a, b, c in
           [("ann", "bob", "noon"), ("mia", "tom", "dusk"), ("eva", "ian", "dawn"), ("kim", "lee", "night")]]
    texts = [f"{line}\nPage {7 * i} of 90 printed\nsigned in from the main office by u{"abcd"[i]} today" for i, line in enumerate(own)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].dropped_lines == 0
    assert [got[i].text for i in (1, 2, 3)] == own[1:]
    assert [got[i].dropped_lines for i in (1, 2, 3)] == [2, 2, 2]


def test_a_leaf_holds_several_templates(spark):
    names = ["ann", "bob", "eva", "ian"]
    lines = [f"this page was written by {n} for the town library" for n in names]
    lines += [f"this page was printed on {n} paper without any colour" for n in ("white", "grey", "brown", "thick")]
    lines += [f"this page was {' '.join(w + x for w in 'abcdefg')}" for x in "pqrstuvw"]
    texts = [f"{line}\nown{chr(97 + i)}" for i, line in enumerate(lines)]
    got = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert {i for i, n in got.items() if n} == {1, 2, 3, 5, 6, 7}


def test_a_word_in_a_field_does_not_split_a_template(spark):
    places = ["rome", "rome", "oslo", "oslo", "bonn", "bonn"]
    texts = [f"news from our office in {p} written by {n} this morning" for p, n in zip(places, ["ann", "bob", "eva", "ian", "kim", "lee"], strict=True)]
    texts += [f"news from our {' '.join(w + x for w in 'abcdefgh')}" for x in "pqrstuvw"]
    got = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert {i for i, n in got.items() if n} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("line", ["版权所有，未经许可不得转载", "本页共有{}人阅读过", "สงวนลิขสิทธิ์ห้ามคัดลอก", "home\tabout\tcontact"])
def test_recurring_lines_without_spaces_go(spark, line):
    texts = [f"own{c}\n{line.format(i + 10)}\n目录\n{i}月{i}日" for i, c in enumerate("abc")]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "ownb\n目录\n1月1日", 2: "ownc\n目录\n2月2日"}


def test_lines_in_fewer_documents_and_short_lines_stay(spark):
    texts = ["Yes.\nthe same line here", "Yes.\nthe same line here", "Yes.\nthe same line here\nthe same line here"]
    rows = line_templates.drop_recurring_lines(documents(spark, texts), min_docs=4).collect()
    assert sorted(r.text for r in rows) == sorted(texts)
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents(spark, texts), min_docs=3).collect()}
    assert [rows[i].text for i in range(3)] == ["Yes.\nthe same line here", "Yes.", "Yes."]
    assert rows[2].dropped_lines == 2


def test_line_templates_handle_odd_rows(spark):
    line = "all of this was said before"
    rows = [(1, line), (2, line), (2, line), (3, line), (None, line), (4, None), (5, ""), (6, "a " * 50_000 + "\n" + line)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, dropped long, version long")
    got = line_templates.drop_recurring_lines(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.text if r.doc_id != 6 else len(r.text)) for r in got} == {
        (1, line), (2, ""), (3, ""), (None, line), (4, None), (5, ""), (6, 100_000)}
    assert {(r.dropped, r.version) for r in got} == {(1, 2)}
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ n-gram join

def brute_groups(texts, words, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_join_equals_brute_force(spark, words, percent):
    rng = random.Random(words)
    texts = [None, "", " \t\n", "One", "one", "ONE two", "one two three", "É a b c d", "é a b c d"]
    passage = prose(rng, 60)
    for _ in range(12):
        base = prose(rng, rng.choice([6, 12, 25, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append("\n".join(copy[rng.randrange(2):]))
        texts.append(" ".join(passage + prose(rng, rng.randrange(20))))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(documents(spark, texts), words, percent).collect()}
    assert got == brute_groups(texts, words, percent)


def test_join_of_long_texts_with_a_common_passage(spark):
    """Chains of copies, each shorter than the last, link texts several size bands apart."""
    rng = random.Random(8)
    passage, texts = prose(rng, 150), []
    for _ in range(6):
        base = passage + prose(rng, rng.randrange(300, 2_000))
        texts += [" ".join(base[:int(len(base) * part)]) for part in (1, 0.9, 0.81, 0.73, 0.5)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(documents(spark, texts)).collect()}
    assert got == brute_groups(texts, 5, 80)
    assert len({c for _, c in got.values()}) == 12


def test_join_handles_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (2, "A B")], "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.join_similar(docs).collect()}
    assert got == {(None, 1, 2), (3, 1, 2), (2, 1, 2)}
    assert ngram_join.join_similar(docs.limit(0)).count() == 0


def test_bitmap_bound_is_never_below_the_overlap():
    import numpy as np
    rng = np.random.default_rng(1)
    for _ in range(200):
        every = rng.integers(0, 2**63, 300, dtype=np.uint64)
        a, b = (np.unique(rng.choice(every, rng.integers(1, 300))) for _ in range(2))
        bound = ngram_join.most_overlap(ngram_join.parity(a), ngram_join.parity(b), len(a) + len(b))
        assert bound >= len(np.intersect1d(a, b))


# ------------------------------------------------------------------ benchmark passages

def test_passages_are_found_whole_and_slightly_changed(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (16, 30, 30, 55)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (None, "a b c d e f")],
                                      "item_id long, text string")
    cut_short = items[3][:-4]
    changed = items[3][:50] + ["other"] + items[3][51:]
    texts = [
        " ".join(prose(rng, 40) + items[0] + prose(rng, 40)),
        " ".join(items[1]).upper() + ", " + "; ".join(items[2]),
        " ".join(prose(rng, 5) + cut_short + prose(rng, 90)),
        " ".join(prose(rng, 5) + changed + prose(rng, 9)),
        " ".join(prose(rng, 20) + items[1][:12] + prose(rng, 20)),
        " ".join(prose(rng, 300)), "", None, "one two",
    ]
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (1, 2), (2, 3), (3, 3)}
    assert got[0, 0].similarity == pytest.approx(1) and got[0, 0].start == 40
    assert got[1, 2].start == 30 and 0.8 <= got[3, 3].similarity < 1


def test_an_item_that_repeats_itself_is_found(spark):
    rng = random.Random(6)
    item = prose(rng, 30) + prose(rng, 10) * 4 + prose(rng, 30)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item))], "item_id long, text string")
    docs = documents(spark, [" ".join(prose(rng, 25) + item + prose(rng, 25)), " ".join(prose(rng, 90))])
    got = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.start) for r in got] == [(0, 1, 25)]
    assert got[0].similarity == pytest.approx(1)


def test_benchmark_search_without_rows(spark):
    docs = documents(spark, ["a b c d e f"])
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.find_benchmark_passages(docs, benchmark).count() == 1
    assert decontamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_block_variants_reach_every_fingerprint_within_the_radius(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), decontamination.RADIUS):
            b ^= 1 << bit
        rows.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, b)))
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "a long, b long")
    hit = F.lit(False)
    for spot in decontamination.BLOCKS:
        hit = hit | F.array_contains(decontamination.near_values(F.col("a"), *spot), decontamination.block(F.col("b"), *spot))
    assert df.where(~hit).count() == 0
