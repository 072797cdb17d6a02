"""Spelling variants against comparing all pairs of words, on words made up here."""

import random
from collections import Counter

import pytest

from cardmart.llm.spellings import in_lower_case, letter_runs, near_words, spelling_variants

RUNS = "word string"


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def runs():
    rng, out = random.Random(2), []
    for stem in range(40):
        word = "".join(rng.choices("abcdéß", k=rng.randint(7, 11)))
        out += [word] * rng.choice([3, 40, 500])
        for _ in range(6):
            at, letter = rng.randrange(len(word)), rng.choice("abcdéß")
            changed = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            out += [changed] * rng.choice([1, 2, 3, 45])
            word = changed if stem % 3 == 0 else word
    return out + ["a" * 5000] * 30 + ["a" * 4999] * 2 + ["short"] * 9 + [None]


def test_variants_equal_comparing_all_pairs(spark, runs):
    n = {w: c for w, c in Counter(runs).items() if w and len(w) >= 7 and c >= 2}
    near = {a: [b for b in n if one_edit_apart(a, b)] for a in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    assert any(form[f] for f in form.values() if f)
    wanted = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    got = spelling_variants(spark.createDataFrame([(w,) for w in runs], RUNS).repartition(5)).collect()
    assert len(got) == len(wanted) and {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == wanted


def test_no_pair_of_near_words_is_missed(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(7, 10))) for _ in range(700)})
    pairs = near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long")).collect()
    assert {(r.word, r.near) for r in pairs} == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_runs_keep_their_letters(spark):
    texts = [("Éclairs, ABCDEFGÀ1abcdefg short x" + "Z" * 9,), (None,), ("",)]
    docs = spark.createDataFrame(texts, "text string")
    found = docs.select(letter_runs(docs.text).alias("runs")).selectExpr("explode(runs) AS run")
    assert [r[0] for r in found.select(in_lower_case(found.run)).collect()] == ["Éclairs", "abcdefgÀ", "abcdefg", "x" + "z" * 9]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], RUNS)).count() == 0
