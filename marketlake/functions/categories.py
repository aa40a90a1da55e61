"""Category paths to ``gender``, ``category`` (levels joined by ' | ') and numbered levels.

Each marketplace writes its category differently (a list literal, a breadcrumb, a URL
path, ...) and hides the target gender in it. Every function here returns one struct
column; callers select ``s.*``. All work stays in Spark's higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.literals import parse_string_list
from marketlake.functions.text import (capitalize, col, last_match, literal_pattern, nth,
                                       strip_ws, title_case)

JOIN = " | "


def _levels_struct(gender: Column | None, levels: Column, n: int, present: Column) -> Column:
    fields = []
    if gender is not None:
        fields.append(gender.alias("gender"))
    fields.append(F.when(present, F.array_join(levels, JOIN)).alias("category"))
    for i in range(1, n + 1):
        fields.append(F.when(present, nth(levels, i)).alias(f"category_{i}"))
    return F.struct(*fields)


def _first_present(arr: Column, ordered: list[tuple[str, str]]) -> Column:
    """Value paired with the first word of ``ordered`` that ``arr`` contains."""
    return F.coalesce(*[F.when(F.array_contains(arr, w), F.lit(v)) for w, v in ordered])


# Amazon list items that name a gender, in rising priority, with the gender they give.
LIST_GENDER_ITEMS = [("Homme", "Homme"), ("Femme", "Femme"), ("Bébé", "Bébé"),
                     ("Garçon", "Garçon"), ("Fille", "Fille"),
                     ("Chaussures femme", "Femme"), ("Chaussures homme", "Homme")]


def from_list(raw: Column | str) -> Column:
    """Amazon: a Python list literal of levels; gender items are removed."""
    items = parse_string_list(raw)
    words = [w for w, _ in LIST_GENDER_ITEMS]
    gender = _first_present(items, list(reversed(LIST_GENDER_ITEMS)))
    kept = F.filter(items, lambda x: ~x.isin(words) & (strip_ws(x) != ""))
    return _levels_struct(gender, kept, 4, items.isNotNull())


# eBay US breadcrumb levels that name a gender (lower case or capitalized).
BREADCRUMB_GENDERS = {"Women": ["women", "female"], "Men": ["men", "male"],
                      "Kids": ["children", "kids", "boys", "girls"], "Baby": ["babies", "baby"]}


def _breadcrumb_gender(x: Column) -> Column:
    expr = None
    for gender, words in BREADCRUMB_GENDERS.items():
        forms = words + [w.capitalize() for w in words]
        expr = (F.when(x.isin(forms), F.lit(gender)) if expr is None
                else expr.when(x.isin(forms), F.lit(gender)))
    return expr


def from_breadcrumb(path: Column | str, with_gender: Column) -> Column:
    """eBay: a '>' breadcrumb. Where ``with_gender`` holds, every gender level is removed
    and the last one sets the gender; otherwise levels are kept and gender is NULL."""
    path = col(path)
    levels = F.filter(F.transform(F.split(path, ">"), strip_ws), lambda x: x != "")
    genders = F.transform(levels, _breadcrumb_gender)
    gender = F.when(with_gender, last_match(genders, lambda g: g.isNotNull()))
    kept = F.when(with_gender, F.filter(levels, lambda x: _breadcrumb_gender(x).isNull())).otherwise(levels)
    return _levels_struct(gender, kept, 3, path.isNotNull())


def from_slash_path(path: Column | str, brand_slug: Column | str) -> Column:
    """Mercari: 'Site / Gender / Gender's level / Brand'. The site name, 'Men'/'Women'
    levels and the brand level are dropped; levels are capitalized."""
    path, brand = col(path), col(brand_slug)
    parts = F.transform(F.split(path, "/"), strip_ws)
    rest = F.filter(parts, lambda x, i: (i > 0) & (x != ""))
    rest = F.transform(rest, lambda x: F.replace(F.replace(x, F.lit("Women's "), F.lit("")),
                                                 F.lit("Men's "), F.lit("")))
    gender = (F.when(F.array_contains(rest, "Men"), F.lit("Men"))
              .when(F.array_contains(rest, "Women"), F.lit("Women")))
    kept = F.filter(rest, lambda x: ~x.isin("Men", "Women")
                    & ~F.replace(F.lower(x), F.lit(" "), F.lit("_")).eqNullSafe(brand))
    kept = F.transform(kept, capitalize)
    return _levels_struct(gender, kept, 2, path.isNotNull())


def from_columns(path: Column | str) -> Column:
    """Poshmark: 'category|feature' as levels 1 and 2 (no gender)."""
    path = col(path)
    first = strip_ws(F.substring_index(path, "|", 1))
    second = F.when(path.contains("|"), strip_ws(F.substring(path, F.instr(path, "|") + 1, 1 << 30)))
    c1 = F.when(first != "", first)
    c2 = F.when(second != "", second)
    return F.struct(F.when(path.isNotNull(), F.concat_ws(JOIN, c1, c2)).alias("category"),
                    c1.alias("category_1"), c2.alias("category_2"))


def from_path_without_brand(path: Column | str, brand_slug: Column | str) -> Column:
    """Rakuten: a ' > ' path that repeats the brand. Brand words are deleted in any case;
    'homme'/'femme' inside a level set the gender and are deleted; levels are trimmed,
    title-cased, and empty or repeated levels dropped."""
    path, brand = col(path), col(brand_slug)
    words = F.filter(F.split(brand, "_"), lambda w: w != "")
    pattern = F.concat(F.lit("(?i)(?:"), F.array_join(F.transform(words, literal_pattern), "|"), F.lit(")"))
    text = F.when(F.size(words) > 0, F.regexp_replace(path, pattern, F.lit(""))).otherwise(path)
    levels = F.transform(F.split(text, ">"), strip_ws)
    genders = F.transform(levels, lambda x: F.when(x.contains("femme"), F.lit("Femme"))
                          .when(x.contains("homme"), F.lit("Homme")))
    gender = last_match(genders, lambda g: g.isNotNull())
    cleaned = F.transform(levels, lambda x: title_case(strip_ws(
        F.replace(F.replace(x, F.lit("femme"), F.lit("")), F.lit("homme"), F.lit("")))))
    kept = F.array_distinct(F.filter(cleaned, lambda x: x != ""))
    return _levels_struct(gender, kept, 3, path.isNotNull())


def url_path_segments(url: Column | str) -> Column:
    """Non-empty path segments of a URL (after the host; query and fragment dropped)."""
    url = col(url)
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/]*)?([^?#]*)", 1)
    return F.filter(F.split(path, "/"), lambda x: x != "")


# Vinted path segments naming a gender, in rising priority.
URL_GENDER_SEGMENTS = ["women", "men", "kids", "boys", "girls",
                       "femmes", "hommes", "enfants", "garcons", "filles"]


def from_url_path(url: Column | str) -> Column:
    """Vinted: category levels from the item URL path; the last segment is the item."""
    url = col(url)
    segs = url_path_segments(url)
    segs = F.filter(segs, lambda x, i: i < F.size(segs) - 1)
    gender = F.coalesce(*[F.when(F.array_contains(segs, w), F.lit(w))
                          for w in reversed(URL_GENDER_SEGMENTS)])
    rest = F.filter(segs, lambda x: ~x.isin(URL_GENDER_SEGMENTS))
    cats = F.transform(rest, lambda x: title_case(F.replace(x, F.lit("-"), F.lit(" "))))
    return _levels_struct(title_case(gender), cats, 3, url.isNotNull())


# Multilingual Vinted gender segments; Kids beats Men beats Women.
MULTILINGUAL_WOMEN = ["femmes", "women", "dames", "damen", "mujer", "donna", "mulher"]
MULTILINGUAL_MEN = ["hommes", "men", "heren", "herren", "hombre", "uomo", "homem"]
MULTILINGUAL_KIDS = ["enfants", "kids", "kinderen", "kinder", "ninos", "ninas", "filles",
                     "garcons", "bambini", "jongenskleding", "meisjeskleding", "bebe-garcon",
                     "bebe-filles", "boys-clothing", "girls-clothing", "jungs",
                     "abbigliamento-bambino", "abbigliamento-bambina", "Ninos", "babykleding"]
# Substring synonyms that bring localized category names to the French ones.
MULTILINGUAL_SYNONYMS = [("vestiti", "vetements"), ("kleding", "vetements"),
                         ("ropa", "vetements"), ("cappotti-e-giacche", "manteaux-et-vestes")]
# Words kept in their own spelling after title-casing the category.
MULTILINGUAL_CASE_FIXES = [(" En ", " en "), (" And ", " and "), ("T Shirts", "T-Shirts")]


def from_multilingual_path(url: Column | str) -> Column:
    """Vinted (any language): gender from 34 words, one category from the first segment."""
    url = col(url)
    segs = F.filter(url_path_segments(url), lambda x: x != "beaute")

    def has_any(words):
        return F.arrays_overlap(segs, F.array(*[F.lit(w) for w in words]))

    gender = (F.when(has_any(MULTILINGUAL_KIDS), F.lit("Kids"))
              .when(has_any(MULTILINGUAL_MEN), F.lit("Men"))
              .when(has_any(MULTILINGUAL_WOMEN), F.lit("Women")))
    gender_words = MULTILINGUAL_WOMEN + MULTILINGUAL_MEN + MULTILINGUAL_KIDS
    rest = F.filter(segs, lambda x: ~x.isin(gender_words))

    def synonyms(x):
        for src, dst in MULTILINGUAL_SYNONYMS:
            x = F.replace(x, F.lit(src), F.lit(dst))
        return x

    first = nth(F.transform(rest, synonyms), 1)
    cat = title_case(F.replace(first, F.lit("-"), F.lit(" ")))
    for src, dst in MULTILINGUAL_CASE_FIXES:
        cat = F.replace(cat, F.lit(src), F.lit(dst))
    levels = F.when(cat.isNotNull(), F.array(cat)).otherwise(F.array().cast("array<string>"))
    return _levels_struct(gender, levels, 3, url.isNotNull())
