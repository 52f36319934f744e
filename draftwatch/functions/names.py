"""File name predicates and name-based keys. Predicates are case-insensitive and do not trim."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    ilike,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    substr,
    substring,
    translate,
    upper,
    when,
)

from draftwatch.conventions import Conventions

TextLike = Column | str

# Latin letters and full-width digits mistyped in designations, and their replacements.
CODE_HOMOGLYPHS = "TtCc０１２３４５６７８９"
CODE_REPLACEMENTS = "ТтСс0123456789"
INVALID_SEPARATORS = ("_", "-")
# Length of the file kind code that follows the designation, such as СБ.
KIND_CODE_LENGTH = 2

# The letter ё and Latin homoglyphs in person names, and their Cyrillic replacements.
NAME_HOMOGLYPHS = "ёaceot"
NAME_REPLACEMENTS = "еасеот"


def matches_any_pattern(text: TextLike, *patterns: str) -> Column:
    """Check whether the whole string matches any ILIKE pattern, treating backslashes as literal."""
    conditions = (
        ilike(text, lit(pattern.replace("\\", "\\\\"))) for pattern in patterns
    )
    return reduce(or_, conditions, lit(False))


def is_excluded(name: TextLike, patterns: tuple[str, ...]) -> Column:
    """Check whether a name is null or matches any of the patterns. The result is never null."""
    return isnull(name) | matches_any_pattern(name, *patterns)


def text_length(text: TextLike) -> Column:
    """Return the number of characters, excluding trailing spaces."""
    return length(rtrim(text))


def normalize_name(text: TextLike) -> Column:
    """Lowercase a name and strip trailing spaces, matching how the vault compares names."""
    return lower(rtrim(text))


def designation_prefix(name: TextLike, conventions: Conventions) -> Column:
    """Return the designation-length prefix of a name, without validating or normalizing it."""
    return substring(name, 1, conventions.designation_length)


def extract_designation(name: TextLike, conventions: Conventions) -> Column:
    """Return the uppercase designation, used as the join key between related files."""
    return upper(designation_prefix(name, conventions))


def companion_pattern(name: TextLike, conventions: Conventions) -> Column:
    """Build the LIKE pattern for a file's companion drawings, treating a null name as empty."""
    prefix = designation_prefix(name, conventions)
    return concat_ws("", prefix, lit(conventions.companion_suffix))


def has_designation(name: TextLike, conventions: Conventions) -> Column:
    """Check whether a name starts with a well-formed designation."""
    literals = conventions.designation_form.lower().split("#")
    regex = "[0-9]".join(re.escape(literal) for literal in literals)
    return lower(designation_prefix(name, conventions)).rlike(rf"\A{regex}\z")


def matches_template(name: TextLike, conventions: Conventions) -> Column:
    """Check whether a name is a designation followed by the text document suffix."""
    suffix = _suffix_after_designation(name, conventions)
    return matches_any_pattern(suffix, conventions.document_suffix) & has_designation(
        name, conventions
    )


def is_template_document(name: TextLike, conventions: Conventions) -> Column:
    """Check whether a name matches the template and none of the ``stale_exclusions``."""
    return matches_template(name, conventions) & ~is_excluded(
        name, conventions.stale_exclusions
    )


def is_companion_drawing(name: TextLike, conventions: Conventions) -> Column:
    """Check whether a name is a designation followed by the assembly drawing suffix."""
    suffix = _suffix_after_designation(name, conventions)
    return matches_any_pattern(suffix, conventions.companion_suffix) & has_designation(
        name, conventions
    )


def file_kind(name: TextLike, conventions: Conventions) -> Column:
    """Return any letters directly after the designation plus the extension, e.g. ``сб.slddrw``."""
    kind_code = regexp_extract(
        _suffix_after_designation(name, conventions), r"\A\p{L}*", 0
    )
    extension = regexp_extract(name, r"\.[^.]*\z", 0)
    return lower(
        concat_ws("", when(has_designation(name, conventions), kind_code), extension)
    )


def strip_whitespace(text: TextLike) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def repair_homoglyphs(name: TextLike, conventions: Conventions) -> Column:
    """Replace letter and digit homoglyphs in the designation and the kind code only."""
    width = conventions.designation_length + KIND_CODE_LENGTH
    repaired_prefix = translate(
        substring(name, 1, width), CODE_HOMOGLYPHS, CODE_REPLACEMENTS
    )
    return concat(repaired_prefix, substr(name, lit(width + 1)))


def repair_separators(name: TextLike, conventions: Conventions) -> Column:
    """Replace invalid separators with dots wherever ``designation_form`` has a dot."""
    position_regex = "|".join(
        rf"\A.{{{pos}}}" for pos in conventions.designation_positions(".")
    )
    separators = re.escape("".join(INVALID_SEPARATORS))
    return regexp_replace(
        name, f"(?s)[{separators}](?<={position_regex or '(?!)'})", "."
    )


def normalize_person_name(name: TextLike) -> Column:
    """Lowercase a person's name, replace homoglyphs, and remove spaces and dots."""
    return translate(lower(name), NAME_HOMOGLYPHS + " .", NAME_REPLACEMENTS)


def _suffix_after_designation(name: TextLike, conventions: Conventions) -> Column:
    return substr(name, lit(conventions.designation_length + 1))
