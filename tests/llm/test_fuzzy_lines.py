"""Fuzzy line removal on lines made up for the test."""

from __future__ import annotations

import random

from mobility_lake.llm.fuzzy_lines import _signatures, _verified, remove_repeated_lines


def run(docs):
    return {r.doc_id: (r.text, r.line_dedup_lines, r.line_dedup_removed) for r in remove_repeated_lines(docs).collect()}


def test_exact_and_near_lines_leave_one_occurrence(spark):
    rng = random.Random(2)
    line = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(8)]
    near = line[2].replace(line[2].split()[5], line[2].split()[5] + "s")
    shout = "  " + line[3].upper()
    rows = [
        (1, line[0] + "\n" + line[1] + "\nyes", "x"), (2, line[2] + "\n" + line[0] + "\nyes", "x"), (3, line[3] + "\n\n" + line[4], "x"),
        (4, shout + "\n" + line[5] + "\n" + line[5], "x"), (5, near, "x"), (6, None, "x"), (7, "", "x"), (None, line[6] + "\n" + line[4], "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = run(docs)
    assert got.pop(5) == ("", 1, 1)
    assert got == {
        1: (rows[0][1], 3, 0), 2: (line[2], 3, 2), 3: (rows[2][1], 3, 0), 4: (line[5], 3, 2),
        6: (None, 0, 0), 7: ("", 1, 0), None: (line[6], 2, 1),
    }


def test_most_near_lines_are_found_and_others_stay(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):
        words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(80)]
        rows.append((i, " ".join(words)))
        words[rng.randrange(80)] = "changed"
        rows.append((1000 + i, " ".join(words)))
    got = run(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(got[i][2] == 0 for i in range(200))
    assert sum(got[1000 + i][2] for i in range(200)) >= 170


def test_long_lines_of_one_word_and_empty_table(spark):
    rows = [(i, "of " * (5 + i)) for i in range(60)] + [(100, "the " * 70_000), (101, "the " * 70_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = run(docs)
    assert got[0][2] == 0 and got[59][2] == 1 and (got[100][2], got[101][2]) == (0, 1)
    assert run(docs.limit(0)) == {}


def test_similarity_counts_characters(spark):
    line = "several travellers waited patiently beside the crowded northern platform"
    typos = line.replace("waited", "waitde").replace("crowded", "crowdet")
    other = line.replace("travellers waited patiently", "dogs")
    texts = spark.createDataFrame([(1, line), (2, typos), (3, other)], "node long, line string")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in _verified(pairs, texts).collect()] == [(1, 2)]


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    rows = [(1, "Home\n今日はとても良い天気です\n\na\tb\tc\td\te\tf"), (2, "home \n今日はとても良い天気です\n\na\tb\tc\td\te\tf\nnew")]
    got = run(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got == {1: (rows[0][1], 4, 0), 2: ("\nnew", 5, 3)}


def test_recall_against_all_pairs_by_length(spark):
    """Lines with one changed word: the share found rises with their length, and nothing else goes."""
    rng = random.Random(6)
    rows = []
    for i in range(800):
        n = (10, 20, 35, 50)[i % 4]
        words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]
        rows.append((i, " ".join(words)))
        words[rng.randrange(n)] = "".join(rng.choices("qrstuvwxyz", k=6))
        rows.append((1000 + i, " ".join(words)))
    got = run(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(got[i][2] == 0 for i in range(800))
    found = [sum(got[1000 + i][2] for i in range(kind, 800, 4)) / 200 for kind in range(4)]
    print("recall by length", found)
    assert all(share >= least for share, least in zip(found, (0.2, 0.45, 0.65, 0.75)))


def test_lines_of_the_same_words_do_not_part_near_copies(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(30)]
    near = [" ".join(words), " ".join([words[1], words[0], *words[2:]])]
    mixed = [" ".join(words[i:] + words[:i]) for i in range(8, 23)]
    rows = [(i, line) for i, line in enumerate(near + mixed)]
    got = run(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got[0][2] == 0 and got[1][2] == 1


def test_every_near_copy_among_lines_of_the_same_words_is_found(spark):
    """Lines of equal SimHash and length stand in no useful order, so neighbours alone would miss most copies."""
    rng = random.Random(10)
    rows = []
    for group in range(12):
        words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(30)]
        near = [" ".join(words), " ".join([words[1], words[0], *words[2:]])]
        mixed = [" ".join(words[i:] + words[:i]) for i in range(8, 23)]
        rows += [(100 * group + i, line) for i, line in enumerate(near + mixed)]
    got = run(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [got[100 * group + 1][2] for group in range(12)] == [1] * 12
    assert all(got[100 * group][2] == 0 for group in range(12))


def test_table_rows_of_other_words_are_no_candidates(spark):
    """The bars between the cells of made-up table rows don't decide the SimHash."""
    rng = random.Random(12)
    rows = [(" | ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(12)),) for _ in range(60)]
    bits = [r.bits for r in _signatures(spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "doc_id long, text string")).collect()]
    assert len(set(bits)) == 60


def test_a_text_is_not_split_again_for_each_of_its_lines(spark):
    docs = spark.createDataFrame([(1, "one\ntwo\none")], "doc_id long, text string")
    plan = remove_repeated_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(text") == 1
