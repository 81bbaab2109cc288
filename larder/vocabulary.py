"""Food keywords, their canonical names and their categories."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

# Keywords the loader matches in titles and descriptions. Matches are listed in this order.
KEYWORDS = (
    "carb",
    "carbs",
    "carbohydrate",
    "protein",
    "fat",
    "banana",
    "oatmeal",
    "pasta",
    "rice",
    "egg",
    "chicken",
    "gel",
    "energy gel",
    "bar",
    "protein bar",
    "coffee",
    "sports drink",
    "hydration",
    "yogurt",
    "milk",
    "sweet potato",
    "quinoa",
    "salmon",
    "avocado",
    "nuts",
    "berries",
    "bread",
    "bagel",
    "smoothie",
    "fruit",
)

# Search queries for the nightly fetch.
SEARCH_PHRASES = (
    "runner nutrition food",
    "marathon nutrition",
    "running diet",
    "ultramarathon fueling",
    "what runners eat",
)

# Maps each canonical food name to its synonyms.
SYNONYMS = {
    "carbohydrates": ("carb", "carbs", "carbohydrate"),
    "protein bar": ("bar", "bars", "energy bar"),
    "energy gel": ("gel", "gels", "energy gels"),
}

# The canonical names in each food category.
MACRONUTRIENTS = ("carbohydrates", "protein", "fat")
SPORTS_NUTRITION = ("protein bar", "energy gel", "sports drink")
WHOLE_FOODS = (
    "egg",
    "banana",
    "rice",
    "oatmeal",
    "pasta",
    "chicken",
    "yogurt",
    "milk",
    "coffee",
    "fruit",
)


@dataclass(frozen=True)
class Vocabulary:
    """The word lists used by a job. Food names must be lower case and contain no commas."""

    keywords: Sequence[str] = KEYWORDS
    synonyms: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: dict(SYNONYMS)
    )
    macronutrients: Sequence[str] = MACRONUTRIENTS
    sports_nutrition: Sequence[str] = SPORTS_NUTRITION
    whole_foods: Sequence[str] = WHOLE_FOODS
    search_phrases: Sequence[str] = SEARCH_PHRASES

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a local JSON file; omitted fields use the built-in defaults."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def __post_init__(self) -> None:
        if not self.keywords:
            raise ValueError("There must be at least one keyword.")
        if isinstance(self.search_phrases, str):
            raise ValueError(f"{self.search_phrases!r} must be a list of phrases.")
        categories = [self.macronutrients, self.sports_nutrition, self.whole_foods]
        for names in [
            self.keywords,
            self.synonyms,
            *self.synonyms.values(),
            *categories,
        ]:
            _validate_names(names)
        if len(set(self.keywords)) != len(self.keywords):
            raise ValueError("Keywords must not repeat.")


def _validate_names(names: Iterable[str]) -> None:
    """Reject names that are not normalised, as they would never match a normalised list entry."""
    if isinstance(names, str):
        raise ValueError(f"{names!r} must be a list of names.")
    for name in names:
        if not name or "," in name or name != name.strip(" ").lower():
            raise ValueError(f"{name!r} must be trimmed, lower case and comma-free.")


DEFAULT_VOCABULARY = Vocabulary()
