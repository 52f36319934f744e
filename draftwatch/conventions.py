"""Naming conventions and thresholds for a vault."""

import json
from dataclasses import dataclass

# Calendar days that a document may stay in correction before it is overdue.
GRACE_DAYS = 1


@dataclass(frozen=True)
class Conventions:
    """Naming conventions for a vault's folders, statuses, attributes and files.

    All matching is case-insensitive. In patterns, ``%`` matches any string and ``_`` any single
    character; everything else is literal. In ``designation_form``, ``#`` matches an ASCII
    digit. The defaults ``ИГТ``, ``И`` and ``СБ`` are Cyrillic; Latin homoglyphs do not match.
    """

    # Projects are one level deeper than this folder.
    anchor_folder: str = "Проекты"
    # The attribute that holds the name of a file's designer.
    designer_attribute: str = "п_Разраб"
    # Pattern for the statuses in which a document is being corrected.
    correction_status: str = "%Корректировка%"
    # Embedded components, generated items and copies, which are never corrected manually.
    overdue_exclusions: tuple[str, ...] = ("%^ИГТ.%", "Элемент%", "Sheet%", "%^Копия%")
    # Embedded components and copies, which need no drawing of their own.
    stale_exclusions: tuple[str, ...] = ("%^%",)
    # Format of the file name prefix shared by related files, which is their only join key.
    designation_form: str = "ИГТ.######.###.##.###"
    # Suffix patterns after the designation for a template document and its assembly drawings.
    document_suffix: str = "И1%.docx"
    companion_suffix: str = "СБ%.slddrw"
    # File type patterns, which match on the extension only.
    text_files: str = "%.docx"
    drawing_files: str = "%.slddrw"
    model_files: tuple[str, ...] = ("%.sldprt", "%.sldasm")

    @classmethod
    def from_json(cls, text: str) -> "Conventions":
        """Load conventions from a JSON object, using the defaults for omitted fields."""
        overrides = json.loads(text)
        tuple_fields = {
            name: tuple(value)
            for name, value in overrides.items()
            if isinstance(value, list)
        }
        return cls(**overrides | tuple_fields)

    @property
    def designation_length(self) -> int:
        return len(self.designation_form)

    def designation_positions(self, symbol: str) -> list[int]:
        """Return the 1-based positions of ``symbol`` in ``designation_form``."""
        return [
            pos for pos, char in enumerate(self.designation_form, 1) if char == symbol
        ]
