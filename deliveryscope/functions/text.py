"""Column expressions over titles, tags and labels.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules

# Unicode white space at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Letters, digits and underscore: the characters that glue a word together.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space (tabs and no-break spaces too) at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def na_to_null(c: Column | str) -> Column:
    """The text 'N/A' or an empty string means a missing value."""
    c = col_of(c)
    return F.when(c.isin("N/A", ""), F.lit(None).cast("string")).otherwise(c)


def _extract_or_null(c: Column, pattern: str, group: int = 1) -> Column:
    # regexp_extract answers '' when nothing matches; a match must also be seen.
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def tag_lake(title: Column | str) -> Column:
    """Workstream of a story: the first bracketed tag, cut at its first hyphen.

    The tag is the shortest non-empty text between the first '[' and a ']'
    on the same line; white space is trimmed before and after the cut.
    Case is kept.  No tag, or an empty result, gives NULL.
    """
    title = col_of(title)
    tag = strip_ws(_extract_or_null(title, r"\[([^\n]+?)\]"))
    cut = F.when(tag.contains("-"), strip_ws(F.substring_index(tag, "-", 1))).otherwise(tag)
    return F.when(cut != "", cut)


def classify_title(title: Column | str, rules: DeliveryRules = DEFAULT_RULES) -> Column:
    """Category of a subtask by its upper-cased title; the first rule that holds wins.

    'STORY', optional white space, 'BUG' is a story bug; 'RN-FMK' is a
    framework business rule; 'RN' as a whole word is a business rule;
    everything else, NULL included, is other development work.
    """
    up = F.upper(col_of(title))
    return (
        F.when(up.rlike(r"(?U)STORY\s*BUG"), F.lit(rules.story_bug_label))
        .when(up.contains("RN-FMK"), F.lit(rules.framework_rule_label))
        .when(up.rlike(rf"(?<!{_WORD_CHAR})RN(?!{_WORD_CHAR})"), F.lit(rules.business_rule_label))
        .otherwise(F.lit(rules.other_label))
    )


def story_tag(title: Column | str) -> Column:
    """First bracketed tag of a story title that holds at least one character and no ']'."""
    return _extract_or_null(col_of(title), r"\[([^\]]+)\]")


def normalize_story_id(raw: Column | str) -> Column:
    """Join key for stories: tags written in any case and spacing become one id.

    Trim, upper-case, drop brackets, collapse white space, then remove a
    single space beside each hyphen.  NULL stays NULL.
    """
    s = F.upper(strip_ws(col_of(raw)))
    s = F.translate(s, "[]", "")
    s = F.trim(F.regexp_replace(s, r"(?U)\s+", " "))
    for search in (" - ", " -", "- "):
        s = F.replace(s, F.lit(search), F.lit("-"))
    return s


def story_id_of_title(title: Column | str) -> Column:
    return normalize_story_id(story_tag(title))


def size_letter(title: Column | str) -> Column:
    """Letter after the first 'TAMANHO:' marker that is followed by a size letter."""
    return _extract_or_null(col_of(title), r"(?U)TAMANHO:\s*([PGM])")


def size_points(title: Column | str, rules: DeliveryRules = DEFAULT_RULES) -> Column:
    """Story points of a title by its size marker; no marker scores 0."""
    letter = size_letter(title)
    expr = F.lit(0).cast("bigint")
    for size, points in reversed(rules.size_points):
        expr = F.when(letter == size, F.lit(points).cast("bigint")).otherwise(expr)
    return expr
