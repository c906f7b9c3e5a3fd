"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

from starmart.llm.spelling import edited_keys, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def plain_variants(counts, dominance=5):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    forms = {w: x for w, x in best.items() if counts[x] >= dominance * counts[w]}
    roots = {}
    for word in counts:
        roots[word] = word
        while roots[word] in forms:
            roots[word] = forms[roots[word]]
    return {(w, forms.get(w), roots[w], n, len(near[w]), counts[forms[w]] if w in forms else None) for w, n in counts.items()}


def test_variants_of_random_words(spark):
    random.seed(4)
    base = ["".join(random.choices("aábcdeé", k=random.randint(6, 9))) for _ in range(40)]
    counts = Counter()
    for k, word in enumerate(base):
        for frequent in (700, 130, 25, 5, 5):  # a chain of ever rarer misspellings
            counts[word] += frequent if k % 3 else 5
            at, letter = random.randrange(len(word)), random.choice("aábcé")
            word = random.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
    words = [w for w, n in counts.items() for _ in range(n)]
    random.shuffle(words)
    texts = [(" ".join(w.capitalize() if w[0] < "z" else w for w in words[i::50]), None) for i in range(50)]
    long = "xy" * 3_000
    texts += [(None, 1), ("", 1), ("rarely rarely 123456 -- \U0001f600", 1)] + [(long, 1), (long[1:], 2)] * 5
    found = spelling_variants(spark.createDataFrame(texts, "t string, word int"), "t", "A-Za-zÀ-ÿ").collect()
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5} | {long: 5, long[1:]: 5}
    assert {tuple(r) for r in found} == plain_variants(known)
    assert len(found) == len(known)


def test_every_edit_of_a_word_is_listed():
    """Twenty letters, so that the keys come in several pieces when many words are given."""
    random.seed(5)
    words = ["".join(random.choices("abcdefghij", k=20)) for _ in range(5)]
    keys = {k: set() for k in range(5)}
    for which, found in edited_keys(words):
        for row, key in zip(which.tolist(), found.tolist()):
            keys[row].add(key)

    def own(word):
        from starmart.llm.spelling import _prefix_hashes, _reduced

        return int(_prefix_hashes(_reduced([word]))[0][0, -1])

    for k, word in enumerate(words):
        for at in range(21):
            edits = [word[:at] + "e" + word[at:], word[:at] + word[at + 1 :], word[:at] + "z" + word[at + 1 :]]
            assert all(own(edit) in keys[k] for edit in edits)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "t string"), "t", "a-z").count() == 0
