"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

from gavel.llm.spelling_variants import near_words, spelling_variants, vocabulary_of, words_of


def _one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _made_up_vocabulary(count):
    pick = random.Random(9)
    words = set()
    while len(words) < count:
        word = "".join(pick.choices("abeéÿo", k=pick.randint(2, 7)))
        words |= {word, word[1:] + pick.choice("ab"), word + "a"}
    for size in (14, 15, 16, 17, 40):  # longer than a code
        word = "".join(pick.choices("ab", k=size))
        words |= {word, word[:-1], word[:3] + word[4:], "c" + word[1:], "b" + word, word[:10] + "c" + word[11:]}
    return [(word, pick.choice([3, 3, 4, 7, 20, 90, 400])) for word in sorted(words) if word]


def test_forms_and_roots_equal_those_of_all_pairs(spark):
    vocabulary = _made_up_vocabulary(400)
    n = dict(vocabulary)
    near = {word: [other for other in n if _one_edit_apart(word, other)] for word in n}
    best = {word: min(others, key=lambda x: (-n[x], x)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if n[other] >= 2 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    wanted = [(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n]
    frame = spark.createDataFrame([(w, k, "clash") for w, k in vocabulary], "word STRING, n BIGINT, form STRING")
    found = spelling_variants(frame)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert len({word for word in form if form[word] in form}) > 5  # some forms lead on to others
    assert spelling_variants(frame.limit(0)).count() == 0


def test_pairs_are_found_once_each_way(spark):
    frame = spark.createDataFrame([("aabaa", 3), ("aaaa", 3), ("aaba", 3), ("zzzzz", 3)], "word STRING, n BIGINT")
    found = Counter((r.word, r.near) for r in near_words(frame).collect())
    assert found == Counter(
        [("aabaa", "aaaa"), ("aaaa", "aabaa"), ("aabaa", "aaba"), ("aaba", "aabaa"), ("aaaa", "aaba"), ("aaba", "aaaa")]
    )


def test_words_of_odd_texts(spark):
    rows = [(1, "Été ÉTÉ Strasse, strasse strASSE x1y"), (2, None), (3, ""), (3, "12 strasse"), (3, "strasse")]
    words = words_of(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert Counter(map(tuple, words.collect())) == {(1, "Été"): 1, (1, "ÉtÉ"): 1, (1, "strasse"): 3, (1, "x"): 1, (1, "y"): 1, (3, "strasse"): 2}
    assert [tuple(r) for r in vocabulary_of(words).collect()] == [("strasse", 5)]


def test_no_vocabulary_is_gathered_in_the_driver(spark, capsys):
    frame = spark.createDataFrame([("aabaa", 3), ("aaaa", 9)], "word STRING, n BIGINT")
    for found in (near_words(frame), spelling_variants(frame)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
