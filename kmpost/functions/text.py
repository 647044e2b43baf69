"""Name normalization as built-in column expressions.

A name or search term is normalized in three steps, all inside the JVM:

1. a hyphen between two word characters becomes a space, scanning left to right
   without overlap (so ``a-b-c`` gives ``a b-c``);
2. accents are folded: canonical decomposition with the combining marks dropped,
   plus a few letters that do not decompose and expand instead;
3. for tokens, the text is lower-cased and split into maximal runs of letters and digits.

Accent folding uses ``translate`` with a table built once from the Unicode database
(every character whose canonical decomposition, minus marks, is one other character),
then ``replace`` for the letters that expand, so that an accented letter of either kind
folds like its plain form. Hangul syllables are taken apart by arithmetic. A final removal
of combining marks also folds text that arrives already decomposed (NFD).
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters without a canonical decomposition that fold to other letters, both cases.
EXPANDING_LETTERS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "þ": "th", "Þ": "TH",
}
SINGLE_LETTER_FOLDS = {
    "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L",
    "đ": "d", "Đ": "D",
}

# Hangul syllables: every combination of a lead, a vowel and an optional tail, in this order.
HANGUL_FIRST, HANGUL_LAST = 0xAC00, 0xD7A3
HANGUL_LEADS, HANGUL_VOWELS, HANGUL_TAILS = 19, 21, 28

WORD_CHAR = r"[\p{L}\p{N}_]"
HYPHEN_BETWEEN_WORDS = rf"({WORD_CHAR})-({WORD_CHAR})"
TOKEN = r"[\p{L}\p{N}]+"
COMBINING_MARK = r"\p{M}+"


@functools.lru_cache(maxsize=1)
def decomposition_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: each character whose canonical
    decomposition without combining marks is a single different character."""
    src, dst = [], []
    for code in (*range(0x80, HANGUL_FIRST), *range(HANGUL_LAST + 1, 0xD800), *range(0xE000, sys.maxunicode + 1)):
        ch = chr(code)
        if not unicodedata.decomposition(ch) and ch not in SINGLE_LETTER_FOLDS:
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.category(c).startswith("M"))
        base = SINGLE_LETTER_FOLDS.get(base, base)
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def decompose_hangul(col: Column) -> Column:
    """Replace each Hangul syllable by its two or three letters; other text costs one search."""
    leads, vowels, tails = ("".join(map(chr, range(first, first + n))) for first, n in
                            ((0x1100, HANGUL_LEADS), (0x1161, HANGUL_VOWELS), (0x11A8, HANGUL_TAILS - 1)))

    def letters(ch: Column) -> Column:
        number = F.ascii(ch) - HANGUL_FIRST
        pick = lambda text, at: F.substring(F.lit(text), at.cast("int"), F.lit(1))
        tail = number % HANGUL_TAILS
        parts = F.concat(pick(leads, F.floor(number / (HANGUL_VOWELS * HANGUL_TAILS)) + 1),
                         pick(vowels, F.floor(number / HANGUL_TAILS) % HANGUL_VOWELS + 1),
                         F.when(tail > 0, pick(tails, tail)).otherwise(""))
        return F.when(number.between(0, HANGUL_LAST - HANGUL_FIRST), parts).otherwise(ch)

    return F.when(col.rlike(f"[{chr(HANGUL_FIRST)}-{chr(HANGUL_LAST)}]"),
                  F.array_join(F.transform(F.split(col, ""), letters), "")).otherwise(col)


def hyphen_to_space(col: Column) -> Column:
    """Replace each hyphen between two word characters by a space (non-overlapping)."""
    return F.regexp_replace(col, HYPHEN_BETWEEN_WORDS, "$1 $2")


def fold_accents(col: Column) -> Column:
    """Fold accented letters to their base letters; case is kept."""
    src, dst = decomposition_table()
    col = F.translate(decompose_hangul(col), src, dst)
    for letter, expansion in EXPANDING_LETTERS.items():
        col = F.replace(col, F.lit(letter), F.lit(expansion))
    return F.regexp_replace(col, COMBINING_MARK, "")


def normalize_text(col: Column) -> Column:
    """The hyphen rule followed by accent folding, case kept."""
    return fold_accents(hyphen_to_space(col))


def tokens_of_normalized(normalized: Column) -> Column:
    """Lower-cased tokens, in order, of an already normalized text."""
    lowered = F.regexp_replace(F.lower(normalized), COMBINING_MARK, "")
    return F.regexp_extract_all(lowered, F.lit(TOKEN), 0)


def tokens(col: Column) -> Column:
    """Ordered tokens of a raw text: normalized, lower-cased, split on non-alphanumerics."""
    return tokens_of_normalized(normalize_text(col))


def contains_phrase(terms: Column, phrase: Column) -> Column:
    """True when the tokens ``phrase`` occur in ``terms`` as one contiguous run, in order.

    An empty phrase never matches. Tokens never hold spaces, so a phrase is a part of a name exactly if its text is.
    """
    text = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return F.coalesce((F.size(phrase) > 0) & text(terms).contains(text(phrase)), F.lit(False))
