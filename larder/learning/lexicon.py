"""Sentiment lexicon of positive and negative words and phrases."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

# Common English sentiment terms, lowercased and without apostrophes. Regular inflections of single
# words are generated automatically. Food and running idioms are listed last.
POSITIVE_WORDS = (
    "adore",
    "amazing",
    "appetizing",
    "awesome",
    "beautiful",
    "beneficial",
    "benefit",
    "best",
    "better",
    "boost",
    "brilliant",
    "comforting",
    "convenient",
    "crave",
    "decent",
    "delicious",
    "delight",
    "delightful",
    "dependable",
    "digestible",
    "effective",
    "energise",
    "energize",
    "enjoy",
    "enjoyable",
    "essential",
    "excellent",
    "exceptional",
    "fabulous",
    "fan",
    "fantastic",
    "favorite",
    "favourite",
    "fine",
    "flavorful",
    "flawless",
    "gentle",
    "glad",
    "good",
    "gorgeous",
    "great",
    "handy",
    "happy",
    "healthy",
    "heavenly",
    "help",
    "helpful",
    "ideal",
    "impress",
    "impressive",
    "improve",
    "incredible",
    "lifesaver",
    "liked",
    "love",
    "lovely",
    "magic",
    "marvelous",
    "nice",
    "nourishing",
    "nutritious",
    "outstanding",
    "perfect",
    "phenomenal",
    "pleasant",
    "pleased",
    "prefer",
    "recommend",
    "refreshing",
    "reliable",
    "satisfy",
    "saved",
    "solid",
    "soothing",
    "splendid",
    "superb",
    "superfood",
    "tasty",
    "terrific",
    "trust",
    "unbeatable",
    "underrated",
    "useful",
    "wholesome",
    "winner",
    "wonderful",
    "worked",
    "works",
    "worthwhile",
    "yum",
    "yummy",
    "cant beat",
    "dont skip",
    "easy on the stomach",
    "easy to digest",
    "felt fresh",
    "felt strong",
    "game changer",
    "i like",
    "kept me going",
    "my go to",
    "sat well",
    "sit well",
    "sits well",
    "swear by",
    "swears by",
    "worth it",
)
NEGATIVE_WORDS = (
    "ache",
    "annoying",
    "appalling",
    "atrocious",
    "avoid",
    "awful",
    "backfire",
    "bad",
    "bland",
    "bloat",
    "bonk",
    "boring",
    "chalky",
    "cloying",
    "constipation",
    "cramp",
    "crash",
    "dangerous",
    "despise",
    "diarrhea",
    "disappoint",
    "disappointment",
    "disaster",
    "discomfort",
    "disgust",
    "dislike",
    "dizzy",
    "dread",
    "dreadful",
    "fade",
    "fail",
    "foul",
    "gag",
    "greasy",
    "gross",
    "harmful",
    "hate",
    "headache",
    "heartburn",
    "horrible",
    "hurt",
    "ill",
    "indigestion",
    "inedible",
    "ineffective",
    "junk",
    "lousy",
    "mediocre",
    "miserable",
    "mistake",
    "nasty",
    "nausea",
    "nauseous",
    "nightmare",
    "overhyped",
    "overpriced",
    "overrated",
    "pain",
    "painful",
    "pointless",
    "poor",
    "problem",
    "puke",
    "queasy",
    "regret",
    "revolting",
    "rotten",
    "rubbish",
    "ruin",
    "sick",
    "sickly",
    "sluggish",
    "soggy",
    "stale",
    "struggle",
    "suck",
    "suffer",
    "tasteless",
    "terrible",
    "trouble",
    "unhealthy",
    "unpleasant",
    "unreliable",
    "upset",
    "useless",
    "vile",
    "vomit",
    "waste",
    "worse",
    "worst",
    "worthless",
    "wreck",
    "yuck",
    "cant stand",
    "didnt like",
    "didnt work",
    "doesnt work",
    "dont like",
    "hard to digest",
    "hit the wall",
    "never again",
    "said no",
    "stay away",
    "threw up",
    "too sweet",
)
NEGATIONS = (
    "arent",
    "barely",
    "cannot",
    "cant",
    "couldnt",
    "didnt",
    "doesnt",
    "dont",
    "hardly",
    "isnt",
    "never",
    "no",
    "not",
    "prevent",
    "prevents",
    "wasnt",
    "werent",
    "without",
    "wont",
    "wouldnt",
    "zero",
)


@dataclass(frozen=True)
class Lexicon:
    """Positive and negative terms, and negations that flip the polarity of a term shortly after."""

    favourable: Sequence[str] = POSITIVE_WORDS
    unfavourable: Sequence[str] = NEGATIVE_WORDS
    negations: Sequence[str] = NEGATIONS

    @classmethod
    def from_file(cls, path: str) -> Lexicon:
        """Load a lexicon from a local JSON file keyed by field name. Omitted fields use defaults."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


def expand_inflections(words: Iterable[str]) -> list[str]:
    """Return the words and their regular English inflections. Invalid forms simply never match."""
    forms = set()
    for word in words:
        stem = word.removesuffix("e")
        forms |= {word, f"{word}s", f"{stem}es", f"{stem}ed", f"{stem}ing", f"{word}ly"}
        if word.endswith("y"):
            forms |= {word[:-1] + suffix for suffix in ("ies", "ied", "ier", "iest")}
    return sorted(forms)


ENGLISH_LEXICON = Lexicon()
