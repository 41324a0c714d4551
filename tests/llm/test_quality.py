"""Text counts against plain definitions; outliers planted among usual texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ratekit.llm.quality import FLOOR, quality_verdicts, robust_spread, text_counts


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(covered)


def test_counts_match_the_plain_definitions():
    rng = random.Random(6)
    texts = [None, "", " \n ", "a", "a b c", "#\n#\n#", "a b c a b c a", "é\x85x\x1c \n\r\n\r"]
    texts += ["".join(rng.choice(["a ", "b ", "c#", "\n", " d\t", "e "]) for _ in range(rng.randrange(120))) for _ in range(200)]
    for text in texts:
        assert text_counts(text) == _plain(text)


def test_planted_outliers_go_and_usual_texts_stay(spark):
    rng = random.Random(8)
    letters = "abcdefghij"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    usual = lambda: " ".join(word(rng.randint(3, 8)) for _ in range(rng.randint(80, 400)))
    rows = [(i, usual(), "en", "hot" if i % 3 else "small") for i in range(900)]
    rows += [(900 + i, " ".join(word(2) + "|#$%" for _ in range(200)), "en", "hot") for i in range(20)]  # junk, made up
    rows += [(950, None, "en", None), (951, "too short", None, "hot"), (952, "a b c " * 60, "en", "hot"), (None, usual(), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in range(900))
    assert not any(found[900 + i].kept or found[900 + i].base_failed for i in range(20))
    assert all(found[i].base_failed and not found[i].kept for i in (950, 951, 952))


def test_repetition_alone_makes_an_outlier(spark):
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]
    rows = [(i, " ".join(words(rng.randint(80, 400))), "en", "web") for i in range(600)]
    # Made-up texts: 45 % of the words in a passage said twice, and a short text with one phrase said twice.
    for i in range(5):
        passage, phrase = words(45), words(3)
        rows.append((600 + i, " ".join([*passage, *words(110), *passage]), "en", "web"))
        rows.append((700 + i, " ".join([*phrase, *words(54), *phrase]), "en", "web"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert not any(found[600 + i].kept or found[600 + i].base_failed for i in range(5))
    assert all(r.kept for i, r in found.items() if i < 600 or i >= 700)


def test_a_source_of_another_style_gets_the_same_verdicts_at_any_size(spark):
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8)))
    text = lambda mark: " ".join(word() + mark * rng.randint(0, 2) for _ in range(rng.randint(80, 300)))
    rows = [(i, text(""), "en", "plain") for i in range(190)]
    for source, size in (("rich_40", 40), ("rich_100", 100), ("rich_200", 200)):  # made-up texts full of symbols
        rows += [(len(rows) + i, text("#"), "en", source) for i in range(size)]
    single = len(rows)
    rows.append((single, " ".join("a|#$%|" for _ in range(60)) + " b", "en", "single"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_verdicts(docs).collect()}
    assert not kept.pop(single) and all(kept.values())


def test_estimates_match_plain_steps(spark):
    rng = np.random.default_rng(4)
    groups = {"a": rng.normal(0, 1, (301, 4)) * [1, 2, 0.1, 0.5], "b": np.vstack([rng.normal(3, 0.2, (60, 4)), rng.normal(9, 1, (20, 4))])}
    points = spark.createDataFrame([(g, list(map(float, x))) for g, xs in groups.items() for x in xs], "grp string, x array<double>")
    for found in robust_spread(points).collect():
        xs = groups[found.grp]
        low, centre, high = np.quantile(xs, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
        spread, last = np.diag(((high - low) / 1.349) ** 2), np.inf
        while True:
            apart = np.einsum("ni,ij,nj->n", xs - centre, np.linalg.inv(spread + np.diag(FLOOR)), xs - centre)
            near = xs[apart <= np.quantile(apart, 0.5, method="inverted_cdf")]
            centre, spread = near.mean(0), np.cov(near.T, bias=True)
            now = np.linalg.slogdet(spread + np.diag(FLOOR))[1]
            if last - now <= 0.01:
                break
            last = now
        assert np.allclose(found.centre, centre) and np.allclose(np.reshape(found.covariance, (4, 4)), spread)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_verdicts(docs).count() == 0
