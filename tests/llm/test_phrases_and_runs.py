"""Collocations, repeated stretches and quality rules against brute-force versions."""

import math
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import collocations, jobs, quality_rules, repetitions

DOCS = "doc_id long, text string, lang string, phrase string, runs int, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(seed: int = 0) -> list[tuple]:
    """Made-up documents of few different words, with clashing column names, nulls and repeated rows."""
    rng = random.Random(seed)
    words = ["New", "york", "city", "a", "b", "é", "Straße", "x|y", "#1", "\x01"]
    def text() -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b"]) for _ in range(rng.randrange(150)))
    rows = [(i, text(), rng.choice(["en", "en", "de", None]), "clash", 1, None) for i in range(300)]
    return [*rows, rows[0], rows[0], (900, None, "en", None, None, None), (901, "", None, None, None, None), (902, "New york " * 400, "fr", None, None, None)]


def collocations_by_hand(rows: list[tuple], longest: int, least: int, top: int) -> set[tuple]:
    counts, total, found = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        total[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 2 * b >= a for q, b in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])}
    return found


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 25), (2, 1, 7)])
def test_collocations_equal_brute_force(spark, monkeypatch, longest, least, top):
    monkeypatch.setattr(collocations, "BLOCK_CHARS", 3_000)
    rows = documents()
    got = collocations.find_collocations(spark, spark.createDataFrame(rows, DOCS), longest, least, top=top).collect()
    assert len(got) > 20 and {tuple(r) for r in got} == collocations_by_hand(rows, longest, least, top)


def test_large_counts_are_exact(spark, monkeypatch):
    counts = [("en", "", 10**15), ("en", "a", 10**15 - 1), ("en", "b", 10**15 - 3), ("en", "a b", 10**15 - 7)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_, **__: spark.createDataFrame(counts, "lang string, phrase string, f long"))
    (row,) = collocations.find_collocations(spark, spark.range(0), longest=2).collect()
    assert row.score == 10**6 * (10**15 - 7) ** 2 // ((10**15 - 1) * (10**15 - 3))


def runs_by_hand(words: list) -> list[tuple]:
    """Start, end and smallest period of every stretch that holds its period twice, by trying all periods."""
    seen, ids = {}, {w: i for i, w in enumerate(dict.fromkeys(words))}
    numbers = np.array([ids[w] for w in words], np.int64)
    for period in range(1, len(words) // 2 + 1):
        breaks = np.concatenate([[-1], np.flatnonzero(numbers[:-period] != numbers[period:]), [len(words) - period]])
        for a, b in zip(breaks.tolist(), breaks[1:].tolist()):
            if b - a - 1 >= period:
                seen.setdefault((a + 1, b + period), period)
    return sorted((a, b, p) for (a, b), p in seen.items())


def test_runs_equal_brute_force():
    rng = random.Random(3)
    nested = [0, 1]
    for _ in range(5):
        nested = nested * 3 + nested[: len(nested) // 2 + 1]
    rows = [[], [5], nested[:700], [0] * 90, [0, 1] * 40 + [0] + [0, 1] * 40]
    for _ in range(400):
        row: list[int] = []
        while len(row) < rng.randrange(1, 250):
            unit = [rng.randrange(rng.choice([2, 3])) for _ in range(rng.randrange(1, 14))]
            row += unit * rng.randrange(1, 7) + unit[: rng.randrange(len(unit) + 1)]
        rows.append(row)
    for row in rows:
        got = sorted(map(tuple, repetitions.find_runs(np.array(row, np.int64)).T.tolist()))
        assert got == runs_by_hand(row), row


def test_texts_are_cut_to_the_first_period(spark):
    rows = documents()
    rows[5] = (5, "one two three four\n" * 30 + "end", "en", None, None, None)
    got = {r.doc_id: r for r in repetitions.with_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(got) == {r[0] for r in rows} and got[7].phrase == "clash"
    assert got[5].runs == [(0, 120, 4)] and got[5].collapsed_text == "one two three four end"
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = [r for r in runs_by_hand(words) if r[1] - r[0] >= 12]
        dropped = {i for a, b, p in runs for i in range(a + p, b)}
        assert [tuple(r) for r in got[doc_id].runs] == sorted((a, b - a, p) for a, b, p in runs)
        assert got[doc_id].collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_of_repeated_stretches(spark):
    rows = {r.doc_id: r for r in jobs.repeated_stretches(spark.createDataFrame([(1, "a b c " * 7 + "d"), (2, None)], "doc_id long, text string")).collect()}
    assert tuple(rows[1])[:6] == (1, 1, 0, 21, 3, 7000) and tuple(rows[2])[:6] == (2, 0, None, None, None, None)
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert rows[1].runs_sha256 == digest("0,21,3\n") and rows[1].collapsed_sha256 == digest("a b c d")
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == digest("")


def test_counts_of_quality_rules(spark):
    rows = documents(1)
    counted = quality_rules.with_counts(spark.createDataFrame(rows, DOCS), "text", ["doc_id"]).collect()
    got = {r.doc_id: tuple(r)[1:] for r in counted}
    assert len(counted) == len(rows)
    for doc_id, text, *_ in rows:
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert got[doc_id] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(c.isupper() for c in text),
                               len(lines), len(lines) - len(set(lines)), len(repeated))


def test_binomial_risk_is_exact(spark):
    pairs = [(x, n) for n in (1, 5, 50, 1000, 20000) for x in (0, 1, 2, 5, 10, 19, 30, 300) if x <= n]
    table = spark.createDataFrame(pairs, "x long, n long")
    for x, n, risk in table.select("x", "n", quality_rules.upper_binomial_risk(F.col("x"), F.col("n"), 0.02)).collect():
        tail = sum(math.comb(n, i) * Decimal("0.02") ** i * Decimal("0.98") ** (n - i) for i in range(x + 1))
        assert risk == pytest.approx(float(tail) if x < n * 0.02 else 1.0, rel=1e-9)


def test_certified_cutoffs_reject_junk_and_keep_good_documents(spark):
    # Made-up documents: good ones are plain words, bad ones are full of symbols; one language has few labels.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    def text(bad: bool) -> str:
        return " ".join(word() + ("%%" if bad else "") for _ in range(60))
    rows = [(i, text(i % 5 == 0), "rare" if i % 40 == 1 or i % 200 == 0 else "en") for i in range(3000)]
    rows += [(5000, None, "en"), (5001, text(False), None), (5002, "w " * 80, "en"), (None, text(True), "en"), rows[1]]
    labels = [(i, int(i % 5 > 0), 0) for i in range(2500)] + [(0, None, 1), (1, 0, 0), (None, 1, 0), (9999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"kept": F.lit("clash"), "factor": F.lit(1), "scales": F.lit(1)})
    got = quality_rules.judge_documents(spark, docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(rows)
    verdicts = {r.doc_id: r.kept for r in got}
    assert not any(verdicts[i] for i in (5000, 5002, None)) and verdicts[5001]
    for i, _, lang in rows[:3000]:
        if lang == "rare" or i % 5 == 0:
            assert verdicts[i] == (lang == "rare"), i
    good = [verdicts[i] for i, _, lang in rows[2500:3000] if lang == "en" and i % 5]
    assert sum(good) >= 0.98 * len(good)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert collocations.find_collocations(spark, docs).count() == 0
    assert repetitions.with_runs(docs).count() == 0
    assert quality_rules.judge_documents(spark, docs, labels).count() == 0
