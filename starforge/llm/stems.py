"""How words begin: the text features that the classifiers share."""

from __future__ import annotations

import re

LENGTH = 5
#: Letters and signs of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff]+")
STEM = re.compile(rf"([^\W\d_]{{1,{LENGTH}}})[^\W\d_]*")


def word_stems(text: str) -> tuple[list[str], int]:
    """The first letters of each word, and how many of them stand for words that no spaces tell apart.

    In scripts without spaces between words, a word may begin at any letter, so all
    stretches of LENGTH letters count.
    """
    if text.isascii() or not UNSPACED.search(text):
        return STEM.findall(text), 0
    runs = UNSPACED.findall(text)
    inside = [run[i:i + LENGTH] for run in runs for i in range(len(run))]
    return STEM.findall(UNSPACED.sub(" ", text)) + inside, len(inside)
