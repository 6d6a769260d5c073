"""Counterfactual sentence generation by identity term substitution."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Neutral English identity terms, grouped by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("citizens", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled"),
    ("elderly", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")


class TermSwapper:
    """Finds sentences that contain identity terms and substitutes other terms from the same category."""

    def __init__(self, categories: Sequence[Sequence[str]] = IDENTITY_TERMS):
        categories = [
            [term.lower() for term in category]
            for category in categories
            if len(category) > 1
        ]
        self._others = {
            term: category[i + 1 :] + category[:i]
            for category in categories
            for i, term in enumerate(category)
        }
        self._any_term = "|".join(
            map(re.escape, sorted(self._others, key=len, reverse=True))
        )
        self._mention = re.compile(rf"\b(?:{self._any_term})\b")

    def pairs(self, texts: pa.Array) -> Iterator[tuple[str, str]]:
        """Yield lowercase ``(sentence, counterfactual)`` pairs for each sentence that contains an identity term.

        Each counterfactual replaces every term with the alternative at the same cyclic offset in its category.
        """
        if not self._others:
            return
        for text in texts.filter(
            pc.match_substring_regex(texts, self._any_term, ignore_case=True)
        ).to_pylist():
            for sentence in _SENTENCE.findall(text.lower()):
                n_variants = max(
                    (
                        len(self._others[term])
                        for term in self._mention.findall(sentence)
                    ),
                    default=0,
                )
                for offset in range(n_variants):
                    yield sentence, self._swapped(sentence, offset)

    def _swapped(self, sentence: str, offset: int) -> str:
        return self._mention.sub(
            lambda match: self._others[match[0]][offset % len(self._others[match[0]])],
            sentence,
        )
