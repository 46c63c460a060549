"""Fixed word lists, thresholds and column names shared by every job.

The values below decide matching results, so they are kept together and in
their natural order.  Jobs take them as parameters with these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Characters deleted from names before stop words are removed.
DELETED_CHARACTERS = ",.()[]-"

# Stop words of the basic form (recipe titles and master ingredient text),
# deleted as substrings one after another in this order.
BASIC_STOP_WORDS = ("fresh", "chopped", "sliced", "diced", "optional", "small", "large")

# Stop words of the canonical form (matching keys): the basic seven, then raw, cooked.
CANONICAL_STOP_WORDS = BASIC_STOP_WORDS + ("raw", "cooked")

# Nutrient output names and the cleaned catalog columns they come from.
NUTRIENT_SOURCES = (
    ("calories", "calories_kcal_per_100g"),
    ("protein", "protein_g_per_100g"),
    ("fat", "fat_g_per_100g"),
    ("carbohydrates", "carbohydrates_g_per_100g"),
    ("fiber", "dietary_fiber_g_per_100g"),
    ("sodium", "sodium_mg_per_100g"),
    ("vitamin_c", "vitamin_c_mg_per_100g"),
    ("vitamin_b11", "vitamin_b11_mg_per_100g"),
    ("iron", "iron_mg_per_100g"),
)
NUTRIENTS = tuple(name for name, _ in NUTRIENT_SOURCES)

# Relation labels of query expansion and their priorities (higher wins).
RELATION_PRIORITY = (("original", 4), ("synonym", 3), ("hyponym", 2), ("hypernym", 1))

# Noun suffix rules used to find base forms of a word in the lexicon.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# The twelve exported recipe columns; two rows equal in all of them are repeats.
RECIPE_EXPORT_COLUMNS = (
    "id", "name", "minutes", "contributor_id", "submitted", "tags", "nutrition",
    "n_steps", "steps", "description", "ingredients", "n_ingredients",
)

MAX_MINUTES = 30
FUZZY_THRESHOLD = 80.0
TOP_N = 5


@dataclass(frozen=True)
class MatchConfig:
    """Parameters of normalization, expansion and ranking."""

    basic_stop_words: tuple[str, ...] = BASIC_STOP_WORDS
    canonical_stop_words: tuple[str, ...] = CANONICAL_STOP_WORDS
    deleted_characters: str = DELETED_CHARACTERS
    max_minutes: int = MAX_MINUTES
    fuzzy_threshold: float = FUZZY_THRESHOLD
    top_n: int = TOP_N
    suffix_rules: tuple[tuple[str, str], ...] = NOUN_SUFFIX_RULES
    relation_priority: tuple[tuple[str, int], ...] = RELATION_PRIORITY
    # Largest alias dictionary turned into an in-expression map; larger ones are joined.
    max_alias_map_entries: int = 50_000
    # Largest dimension table (rows, and bytes as text) given a broadcast hint.
    max_broadcast_rows: int = 500_000
    max_broadcast_bytes: int = 128 << 20
    # Rows of one term that a task of the recipe join takes from either side; more
    # frequent terms are spread over as many tasks as that asks for.
    join_cell_rows: int = 32_768


DEFAULT_CONFIG = MatchConfig()
