"""Document statistics and quality verdicts on small texts made up for the tests."""

import collections
import random
import re

import numpy as np

from qosmos.llm.quality import FEATURES, Trees, fit_quality, fit_trees, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """Statistics by reading the text once more for each of them."""
    text = text or ""
    words, seen, copies = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def made_up(rng, good):
    """Plain words in lines, or words with symbols stuck to them."""
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(12, 80))]
    return "\n".join(" ".join(words[i:i + 12]) + "." for i in range(0, len(words), 12)) if good else " ".join(w + rng.choice(["###", "%%", "&"]) for w in words)


def test_statistics_and_verdicts(spark):
    rng = random.Random(2)
    texts = [made_up(rng, k % 3 > 0) for k in range(300)]
    odd = [None, "", " \n\t\x0b", "one", "a b c d e a b c d e", "x " * 4000, "a\n a\na\n\na", "ÀÉ # \xa0 \x1c |", "one two three four five six seven eight nine ten", texts[1]]
    rows = [(i, t, "x", 5) for i, t in enumerate([*texts, *odd])]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", None, None)], "doc_id long, text string, quality string, n_words int")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = judge_quality(docs, fit_quality(docs, labels)).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        text = rows[r["doc_id"]][1] if r["doc_id"] is not None else "no id"
        own = plain(text)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == own, text
        assert r["base_failed"] == (own[0] < 10 or 100 * own[4] > 20 * own[0])
        assert not (r["kept"] and r["base_failed"])
    unseen = [r["kept"] == (r["doc_id"] % 3 > 0) for r in found if r["doc_id"] is not None and 200 <= r["doc_id"] < 300]
    assert np.mean(unseen) > 0.95
    assert judge_quality(docs.where("false"), fit_quality(docs, labels)).count() == 0
    same = fit_quality(docs, labels.where("quality = 1"))
    assert all(r["kept"] != r["base_failed"] for r in judge_quality(docs, same).collect())
    assert isinstance(fit_quality(docs.where("false"), labels), Trees)


def test_trees_follow_their_signs():
    rng = np.random.default_rng(4)
    x = rng.random((3000, 3))
    good = (np.sin(9 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, 3000) > 0.6).astype(float)
    model = fit_trees(x, good, [-1, 1, 0])
    grid = np.linspace(0, 1, 50)
    for _ in range(30):
        probe = np.repeat(rng.random((1, 3)), 50, axis=0)
        for axis, sign in ((0, -1), (1, 1)):
            moved = probe.copy()
            moved[:, axis] = grid
            assert (sign * np.diff(model.probability(moved)) >= -1e-12).all()
    free = fit_trees(x, good, [0, 0, 0])
    assert ((free.probability(x) > 0.5) == good).mean() > 0.85
    assert len(FEATURES) == 11
