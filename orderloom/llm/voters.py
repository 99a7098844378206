"""Cheap, noisy labeling functions for toxicity. Each votes "toxic" on a text or abstains."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.terms import FREQUENT_TERM_MARKER, STEM_LENGTHS, find_term_matches

# Common abusive terms. A trailing asterisk marks a stem (prefix match).
LEXICONS = {
    "stupidity": (
        "cretin*",
        "dimwit*",
        "dumb",
        "fool",
        "fools",
        "idiot*",
        "imbecil*",
        "moron*",
        "stupid*",
    ),
    "contempt": (
        "clown*",
        "coward*",
        "freak",
        "jerk",
        "loser*",
        "pathetic*",
        "useless",
        "worthless",
    ),
    "disgust": (
        "disgust*",
        "filth*",
        "garbage",
        "parasite*",
        "repulsive",
        "scum*",
        "trash",
        "vermin",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit",
        "dickhead*",
        "fuck*",
        "shit",
        "shitty",
    ),
    "german": (
        "abschaum",
        "arschloch",
        "drecksau",
        "dummkopf",
        "trottel*",
        "vollidiot",
        "wichser*",
    ),
    "french": (
        "abruti*",
        "connard*",
        "connasse*",
        "crétin*",
        "enfoiré*",
        "imbécile*",
        "salaud*",
        "salope*",
    ),
    "spanish": (
        "cabrón",
        "escoria",
        "estúpid*",
        "gilipollas",
        "imbécil*",
        "mierda",
        "pendej*",
    ),
}
# RE2 patterns for phrases and spellings that often indicate abuse.
PATTERNS = {
    "name calling": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|an? (?:complete|total|utter)) ",
    "threat": r"(?i)\b(?:i will|i'll|gonna|going to) (?:beat|destroy|hurt|kill) you\b",
    "dismissal": r"(?i)\b(?:drop dead|go to hell|kill yourself|nobody likes you|shut up)\b",
    "masked profanity": r"(?i)\b(?:f[*#]+(?:ck|k|ing)|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)\b",
    "shouting": r"[A-Z]{4,}[!?]{2,}",
}


@dataclass(frozen=True)
class LabelingFunctions:
    """Lexicons and regex patterns. A lexicon votes when a text contains any of its terms, a pattern when it matches."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        base_terms = (term.removesuffix(FREQUENT_TERM_MARKER) for term in self.terms)
        if invalid_stems := [
            term
            for term in base_terms
            if term.endswith("*") and len(term) - 1 not in STEM_LENGTHS
        ]:
            raise ValueError(
                f"stems have {STEM_LENGTHS[0]} to {STEM_LENGTHS[-1]} characters, unlike {invalid_stems}"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return list(
            dict.fromkeys(
                term for lexicon in self.lexicons.values() for term in lexicon
            )
        )

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return a vote bitmask for each text, with one bit per labeling function in the order of `names`."""
        term_masks = dict.fromkeys(self.terms, 0)
        for bit_index, lexicon in enumerate(self.lexicons.values()):
            term_masks.update(
                {term: term_masks[term] | 1 << bit_index for term in lexicon}
            )
        rows, term_ids = find_term_matches(texts, list(term_masks))
        vote_masks = self.matches(texts) @ (
            1 << np.arange(len(self.lexicons), len(self.names))
        )
        np.bitwise_or.at(
            vote_masks, rows, np.fromiter(term_masks.values(), np.int64)[term_ids]
        )
        return pa.array(vote_masks)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean match matrix with one row per text and one column per pattern."""
        pattern_matches = [
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in self.patterns.values()
        ]
        return np.array(pattern_matches, bool).reshape(len(self.patterns), len(texts)).T
