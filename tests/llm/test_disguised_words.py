"""Toxic words in disguise are found, and proper words that look like them are not. All spellings are made up for the tests."""

import pytest

from kmpost.llm.toxicity import FuzzyLexicon, term_strengths

TERMS = ["idiot", "stupid", "scum", "fool", "degenerate"]


@pytest.mark.parametrize(("spelling", "term"), [
    ("idoit", "idiot"), ("id1ot", "idiot"), ("1d10t", "idiot"), ("!diot", "idiot"), ("st*pid", "stupid"), ("$tupid", "stupid"),
    ("scumm", "scum"), ("sc*m", "scum"), ("f00l", "fool"), ("degenrtae", "degenerate"), ("*idiot*", "idiot"), ("idiot!", "idiot"),
    ("idiot42", "idiot")])
def test_disguised_words_are_found(spelling, term):
    assert {key // 2 for key in term_strengths(FuzzyLexicon(TERMS), f"you {spelling} there")} == {TERMS.index(term)}


def test_similar_proper_words_are_not():
    text = "food pool tool foot scam slum drum studied patriot rapid generate generation degree mp3 f16 10 1990 a*b c# sum"
    assert term_strengths(FuzzyLexicon(TERMS), text) == {}
