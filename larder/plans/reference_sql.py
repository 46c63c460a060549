"""DuckDB SQL stating what several jobs return, used to test them.

Each statement reads the service's tables as views named like the tables.
The text forms are spelled out as SQL expressions built from the same word
lists as the library (``larder.config``), so a statement reads as the rule it
checks.
"""

from __future__ import annotations

from larder.config import BASIC_STOP_WORDS, CANONICAL_STOP_WORDS, DELETED_CHARACTERS

# Python's str.strip() white space: the Unicode White_Space characters plus
# the information separators U+001C..U+001F, as code points.
WHITE_SPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WS = " || ".join(f"chr({c})" for c in WHITE_SPACE_CODE_POINTS)

EXPORT_COLUMNS = (
    "id, name, minutes, contributor_id, submitted, tags, nutrition, n_steps, steps, description, "
    "ingredients, n_ingredients"
)


def _strip(e: str) -> str:
    return f"trim({e}, {WS})"


def _delete_words(e: str, words) -> str:
    for w in words:
        e = f"replace({e}, '{w}', '')"
    return e


def basic_form(e: str) -> str:
    """SQL of the basic form of expression ``e`` (null gives '')."""
    x = _strip(f"lower(coalesce({e}, ''))")
    x = f"translate({x}, '{DELETED_CHARACTERS}', '')"
    return _strip(_delete_words(x, BASIC_STOP_WORDS))


def canonical_pre_alias(e: str) -> str:
    """SQL of the canonical form of ``e`` before alias substitution."""
    x = _strip(f"lower({e})")
    x = f"translate({x}, '{DELETED_CHARACTERS}', '')"
    x = _delete_words(x, CANONICAL_STOP_WORDS)
    x = f"(CASE WHEN suffix({x}, 's') AND length({x}) > 3 THEN left({x}, length({x}) - 1) ELSE {x} END)"
    return _strip(x)


PREP_STATS = f"""
WITH d AS (SELECT DISTINCT {EXPORT_COLUMNS} FROM raw_recipes)
SELECT
  (SELECT count(*) FROM raw_recipes) AS raw_rows,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'raw_recipes')::INTEGER AS raw_columns,
  count(*) AS distinct_rows,
  count(*) FILTER (WHERE minutes > 30) AS skipped_rows,
  count(*) FILTER (WHERE minutes IS NULL OR minutes <= 30) AS kept_rows
FROM d
"""

DEDUP_RAW_RECIPES = f"""
SELECT {EXPORT_COLUMNS}, count(*) AS copies
FROM raw_recipes
GROUP BY ALL
"""

UNION_SHARDS = """
SELECT source_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM raw_recipes
GROUP BY source_file
"""

FILTER_MAX_MINUTES = f"""
SELECT id, name, minutes
FROM (SELECT DISTINCT {EXPORT_COLUMNS} FROM raw_recipes)
WHERE minutes IS NULL OR minutes <= 30
"""

PROJECT_MASTER = f"""
SELECT id AS recipe_id, name AS name_raw, coalesce(steps, '') AS instructions, minutes AS time,
       ingredients AS ingredients_raw
FROM (SELECT DISTINCT {EXPORT_COLUMNS} FROM raw_recipes)
WHERE minutes IS NULL OR minutes <= 30
"""

NORMALIZE_BASIC_TITLES = f"""
SELECT id, name, {basic_form('name')} AS title FROM raw_recipes
"""

NORMALIZE_DELIMITED_INGREDIENTS = f"""
SELECT id, ingredients,
  CASE WHEN ingredients IS NULL THEN ''
       ELSE array_to_string(
              list_transform(string_split({_strip('lower(ingredients)')}, ','), lambda p: {basic_form('p')}), ', ')
  END AS master_ingredients
FROM raw_recipes
"""

CLEAN_TEXT_COLUMNS = f"""
SELECT id, {_strip("lower(coalesce(name, ''))")} AS name_clean,
       {_strip("lower(coalesce(ingredients, ''))")} AS ingredients_clean
FROM (SELECT DISTINCT {EXPORT_COLUMNS} FROM raw_recipes)
"""

_CANONICAL_NAMES = f"""
SELECT c.food_order, c.food_normalized, coalesce(a.canonical, c.pre) AS canonical
FROM (SELECT food_order, food_normalized, {canonical_pre_alias('food_normalized')} AS pre
      FROM food_catalog WHERE food_normalized IS NOT NULL) c
LEFT JOIN ingredient_aliases a ON a.alias = c.pre
"""

NORMALIZE_CANONICAL_TERMS = _CANONICAL_NAMES

STRIP_PLURAL = f"""
SELECT food_order, base,
       CASE WHEN suffix(base, 's') AND length(base) > 3 THEN left(base, length(base) - 1) ELSE base END AS singular
FROM (SELECT food_order, {basic_form('food_normalized')} AS base FROM food_catalog WHERE food_normalized IS NOT NULL)
"""

FIRST_ROW_PER_FOOD = f"""
SELECT canonical, min(food_order) AS food_order, count(*) AS rows
FROM ({_CANONICAL_NAMES})
GROUP BY canonical
"""

_PANTRY_PIECES = """
SELECT pantry_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS item_pos, unnest(pieces) AS piece
FROM (SELECT DISTINCT pantry_id, pantry_text, string_split(pantry_text, ',') AS pieces
      FROM pantries WHERE pantry_text IS NOT NULL)
"""

PARSE_PANTRY_ITEMS_NUTRITION = f"""
SELECT pantry_id, item_pos, {_strip('piece')} AS item
FROM ({_PANTRY_PIECES})
WHERE {_strip('piece')} <> ''
"""

APPLY_ALIASES = f"""
SELECT p.pantry_id, p.item_pos, p.item, coalesce(a.canonical, p.item) AS resolved
FROM (SELECT pantry_id, item_pos, {_strip('lower(piece)')} AS item FROM ({_PANTRY_PIECES})) p
LEFT JOIN ingredient_aliases a ON a.alias = p.item
WHERE p.item <> ''
"""

PARSE_PANTRY_ITEMS_RECOMMEND = f"""
WITH first AS (
  SELECT p.pantry_id, p.item_pos, coalesce(a.canonical, p.pre) AS item
  FROM (SELECT pantry_id, item_pos, {canonical_pre_alias('piece')} AS pre FROM ({_PANTRY_PIECES})) p
  LEFT JOIN ingredient_aliases a ON a.alias = p.pre
)
SELECT f.pantry_id, f.item_pos, f.item, coalesce(a.canonical, f.pre) AS term
FROM (SELECT *, {canonical_pre_alias('item')} AS pre FROM first) f
LEFT JOIN ingredient_aliases a ON a.alias = f.pre
"""

_NUTRITION_NORMS = f"""
SELECT DISTINCT coalesce(a.canonical, n.pre) AS item_norm
FROM (SELECT {canonical_pre_alias('item')} AS pre FROM ({PARSE_PANTRY_ITEMS_NUTRITION})) n
LEFT JOIN ingredient_aliases a ON a.alias = n.pre
"""

LOOKUP_FAMILY = f"""
SELECT DISTINCT n.item_norm, f.family, f.family_order
FROM ({_NUTRITION_NORMS}) n
JOIN ingredient_families f ON n.item_norm = f.family OR n.item_norm = f.member
"""

DUPLICATE_RECIPE_VERSIONS = f"""
SELECT id AS recipe_id, count(*) AS versions, count(DISTINCT {basic_form('name')}) AS distinct_titles,
       (count(DISTINCT minutes) + max(CASE WHEN minutes IS NULL THEN 1 ELSE 0 END)) AS distinct_times
FROM (SELECT DISTINCT {EXPORT_COLUMNS} FROM raw_recipes)
WHERE minutes IS NULL OR minutes <= 30
GROUP BY id
HAVING count(*) > 1
"""

ALL: dict[str, str] = {
    "prep_stats": PREP_STATS,
    "dedup_raw_recipes": DEDUP_RAW_RECIPES,
    "union_shards": UNION_SHARDS,
    "filter_max_minutes": FILTER_MAX_MINUTES,
    "project_master": PROJECT_MASTER,
    "normalize_basic_titles": NORMALIZE_BASIC_TITLES,
    "normalize_delimited_ingredients": NORMALIZE_DELIMITED_INGREDIENTS,
    "clean_text_columns": CLEAN_TEXT_COLUMNS,
    "normalize_canonical_terms": NORMALIZE_CANONICAL_TERMS,
    "strip_plural": STRIP_PLURAL,
    "first_row_per_food": FIRST_ROW_PER_FOOD,
    "parse_pantry_items_nutrition": PARSE_PANTRY_ITEMS_NUTRITION,
    "apply_aliases": APPLY_ALIASES,
    "parse_pantry_items_recommend": PARSE_PANTRY_ITEMS_RECOMMEND,
    "lookup_family": LOOKUP_FAMILY,
    "duplicate_recipe_versions": DUPLICATE_RECIPE_VERSIONS,
}
