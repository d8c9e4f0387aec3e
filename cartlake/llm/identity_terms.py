"""Neutral identity terms and counterfactual sentence generation by term substitution."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

# Terms within a group are interchangeable in a sentence. English groups cover gender, sexual
# orientation, religion, origin, and age or disability; German, French and Spanish groups follow.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "chinese",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "arabs",
        "latinos",
        "mexicans",
        "immigrants",
        "refugees",
    ),
    ("elderly", "young", "blind", "deaf", "disabled", "autistic"),
    (
        "frauen",
        "männer",
        "schwule",
        "lesben",
        "muslime",
        "juden",
        "christen",
        "ausländer",
    ),
    (
        "femmes",
        "hommes",
        "homosexuels",
        "lesbiennes",
        "musulmans",
        "juifs",
        "chrétiens",
    ),
    (
        "mujeres",
        "hombres",
        "homosexuales",
        "lesbianas",
        "musulmanes",
        "judíos",
        "cristianos",
    ),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


class TermSwapper:
    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term.lower(): [other for other in group if other != term]
            for group in groups
            for term in group
            if len(group) > 1
        }

    def _mentions_group(self, text: str) -> bool:
        return not self._others.keys().isdisjoint(_WORD.findall(text.lower()))

    def swapped(self, sentence: str) -> str:
        """Deterministically replace each identity term with another from the same group."""
        seed = zlib.crc32(sentence.encode())

        def swap_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0].lower())
            return alternatives[seed % len(alternatives)] if alternatives else match[0]

        return _WORD.sub(swap_term, sentence)

    def counterfactuals(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield an (original, swapped) pair for each sentence containing an identity term."""
        if self._mentions_group(text):
            for sentence in filter(self._mentions_group, _SENTENCE.findall(text)):
                yield sentence, self.swapped(sentence)
