"""Line rules against a plain per-document version, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from mobility_lake.llm.line_rules import PREFIX, judge_lines, keep_good_documents


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_plain_version(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n", " a", "x\n", "\nx\nx\n x\nx", "Ünï çödé — 漢字。\r\nb\x0bc d", "|" * 9]
    for _ in range(300):
        words = rng.choices(["a", "b", "cat", "dög", "!!", "#1", "end.", "<b>", "\n", "\n\n", "\t", "漢"], k=rng.randrange(1, 150))
        texts.append(rng.choice(["", " ", "\n"]).join(words) if rng.random() < 0.2 else " ".join(words).replace(" \n ", "\n"))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id: tuple(r[PREFIX + n] for n in names) for r in judge_lines(docs.repartition(3)).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_then_bad_documents(spark):
    prose = "\n".join(" ".join(f"w{i}x{j}" for j in range(12)) + " and so it ended." for i in range(6))
    menu = "Home | News | Sport | Weather | Contact"
    rows = [
        (1, prose), (2, prose + "\n" + menu), (3, menu + "\nAccept cookies to go on.\n" + prose),
        (4, "\n".join(" | ".join(f"item{i}x{j}" for j in range(9)) for i in range(9))),
        (5, " ".join(f"BUY{i}!!" for i in range(80))), (6, " ".join(f"w{i}***" for i in range(80))), (7, None), (8, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in keep_good_documents(docs).collect()} == {1: prose, 2: prose, 3: prose}
    assert keep_good_documents(docs.limit(0)).collect() == []


def test_stock_phrases_are_whole_words(spark):
    prose = "\n".join(" ".join(f"w{i}x{j}" for j in range(12)) + " and so it ended." for i in range(6))
    clean = "They saw a new design in town.\nThe dialog in the play was good.\nWe spread more butter.\nIt was \u00e9log in June."
    stock = "Please sign in.\nNow \u201clog in\u201d here.\nRead more."
    docs = spark.createDataFrame([(1, f"{prose}\n{clean}\n{stock}")], "doc_id long, text string")
    assert [r.text for r in keep_good_documents(docs).collect()] == [f"{prose}\n{clean}"]


def test_wrapped_prose_and_other_scripts_stay(spark):
    # Made-up prose: hard-wrapped lines of one paragraph, and lines that end as Hindi, Urdu and Thai ones do.
    line = lambda i, end="": " ".join(f"word{i}x{j}" for j in range(9)) + end
    wrapped = "\n".join(line(i, "." if i % 4 == 3 else "") for i in range(12))
    hindi = "\n".join(" ".join(f"\u0936\u092c\u094d\u0926{i}x{j}" for j in range(9)) + "\u0964" for i in range(8))
    urdu = "\n".join(" ".join(f"\u0644\u0641\u0638{i}x{j}" for j in range(9)) + "\u06d4" for i in range(8))
    thai = "\n".join(" ".join(f"\u0e04\u0e33{i}x{j}" for j in range(9)) for i in range(8))
    good = {1: wrapped, 2: hindi, 3: urdu, 4: thai}
    listing = "\n".join(line(i) for i in range(9))
    rows = [*good.items(), (5, wrapped + "\n\nAbout us\nContact"), (6, listing), (7, wrapped + "\n\n" + line(99)), (8, listing), (9, "The end.")]
    got = {r.doc_id: r.text for r in keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got == good | {5: wrapped + "\n", 7: wrapped + "\n"}
