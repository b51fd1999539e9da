import numpy as np

from tarmac.llm.suffix_array import Suffixes, maximal_repeats


def arranged(texts):
    width = max(map(len, texts))
    rows = np.array([list(text.ljust(width, b"\0")) for text in texts], np.uint8)
    return rows, np.array([len(text) for text in texts])


def test_only_suffixes_that_can_begin_with_a_repeat_are_sorted():
    suffixes = Suffixes(*arranged([b"one passage of its own", b"and another, quite different"]), 5)
    assert len(suffixes.text) == 0
    assert maximal_repeats(suffixes, 5) == []


def test_repeats_in_texts_of_any_length():
    shared = b"a passage that both texts hold, longer than a dozen keys of seven symbols each can tell apart, to the end"
    suffixes = Suffixes(*arranged([b"x" + shared, b"before it " + shared + b"!"]), 50)
    (length, first, end), = maximal_repeats(suffixes, 50)
    assert length == len(shared)
    assert sorted(zip(suffixes.text[first:end].tolist(), suffixes.start[first:end].tolist())) == [(0, 1), (1, 10)]
