"""Native column expressions: text rules, date parsing and status flags."""

from .dates import parse_created, parse_due, parse_instant, utc_day
from .status import is_closed, is_delivered, is_in_progress
from .text import (
    classify_title,
    na_to_null,
    normalize_story_id,
    size_letter,
    size_points,
    story_id_of_title,
    story_tag,
    strip_ws,
    tag_lake,
)

__all__ = [
    "classify_title", "is_closed", "is_delivered", "is_in_progress", "na_to_null",
    "normalize_story_id", "parse_created", "parse_due", "parse_instant", "size_letter",
    "size_points", "story_id_of_title", "story_tag", "strip_ws", "tag_lake", "utc_day",
]
