"""Generate a random vault with far more data quality issues than a real one. All rows are synthetic."""

import random
from datetime import datetime, timedelta

from tests.support import Tables

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
DOCUMENTS, FOLDERS = 400, 40

STATUSES = [
    (1, "Корректировка", 1),
    (2, "срочная КОРРЕКТИРОВКА ", 1),
    (3, "Корректировка (старая)", 0),
    (4, "Утверждено", 1),
    (5, None, 1),
    (6, "Пробная корректировка", None),
    (7, "Kорректировка", 1),
]
STATUS_IDS = [1, 1, 1, 2, 2, 3, 4, 4, 5, 6, 7, -1, 99, None]
NAME_ENDINGS = [
    *["И1.docx", "и12 а\nб.DOCX", "СБ.slddrw", "сб^Копия 😀.SLDDRW"] * 4,
    *[
        "И1^Копия.docx",
        "И2.docx",
        "И1.docx\n",
        "И1.docx ",
        "CБ.slddrw",
        ".SLDDRW",
        " Вал.sldprt",
    ],
    *[".sldasm", "^Узел.sldprt", "", "ж" * 240 + ".sldprt"],
]
EDGE_CASE_NAMES = [
    *[
        None,
        "",
        "  ",
        "Sheet1",
        "ЭЛЕМЕНТ2",
        "а^игт.1",
        "Вал",
        "вал  ",
        "Вал\t",
        "%.docx",
    ],
    *["_.docx", "а\\б[1]%(.docx", "а\\б[1]+(.docxСБ.slddrw", "😀.docxсб.slddrw"],
    "%_%_%_%_%_%_%_%_%_%1%.docx",
]
EDGE_CASE_TIMESTAMPS = [
    *[None] * 20,
    *[
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 12, 31),
    ],
]
DESIGNERS = [
    *[
        "Горохов А.Б.",
        "горохов а. б. ",
        "Гoрохов А.Б.",
        "Горохова А.Б.",
        "Порохова А.Б.",
    ],
    *["Горохов А.В.", "Ёжиков Д.Е.", "Ежиков Д.Е.", "Ежков Д.Е.", "Ли А.Б.", "Ни А.Б."],
    *[" ", ".", "", None],
]


def generate_messy_tables(seed: int = 1) -> Tables:
    """Generate all eleven tables, guaranteeing only unique IDs and non-null key columns."""
    rng = random.Random(seed)
    choice = rng.choice
    document_ids = [-(2**63), 2**63 - 1, *range(-2, DOCUMENTS)]

    def random_document_id() -> int:
        return choice([1, 1, DOCUMENTS + 5, *rng.choices(document_ids, k=17)])

    def random_sequence_number() -> int | None:
        outliers = [
            None,
            INT_MIN,
            INT_MAX,
            rng.randint(-300_000, 300_000),
            rng.randint(65_534, 65_538),
        ]
        return rng.randint(0, 6) if rng.random() < 0.85 else choice(outliers)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows += rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    folders, closure = _random_folder_tree(rng)
    return {
        "statuses": STATUSES,
        "users": [(user_id,) for user_id in range(8)],
        "vault_attributes": [(1, "П_РАЗРАБ  "), (2, "п.Разраб"), (3, None)],
        "folders": folders,
        "folder_closure": add_duplicates(closure),
        "vault_documents": [
            (
                document_id,
                _random_file_name(rng),
                choice(STATUS_IDS),
                choice([0] * 10 + [1, None]),
            )
            for document_id in document_ids
        ],
        "document_folders": add_duplicates(
            [(document_id, rng.randint(1, FOLDERS + 2)) for document_id in document_ids]
            + [(random_document_id(), rng.randint(1, FOLDERS // 2)) for _ in range(60)]
        ),
        "transitions": add_duplicates(
            [
                (
                    random_document_id(),
                    random_sequence_number(),
                    _random_timestamp(rng),
                    choice(STATUS_IDS),
                )
                for _ in range(1800)
            ]
        ),
        "user_revisions": add_duplicates(
            [(random_document_id(), _random_timestamp(rng)) for _ in range(700)]
        ),
        "revisions": add_duplicates(
            [
                (
                    random_document_id(),
                    choice([1, 1, 2, None]),
                    choice([None, *range(10)]),
                )
                for _ in range(2000)
            ]
        ),
        "attribute_values": add_duplicates(
            [
                (
                    random_document_id(),
                    choice([1, 1, 2, 3, 9]),
                    random_sequence_number(),
                    choice(DESIGNERS),
                )
                for _ in range(2000)
            ]
        ),
    }


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Return a timestamp biased toward the as-of date, midnights, half hours and DST gaps."""
    days_back = rng.choice(
        [rng.randint(-3, 9), rng.randint(0, 50), rng.randint(0, 2200)]
    )
    minutes = rng.choice([0, 30, 60, 150, rng.randint(0, 1439)])
    offset = timedelta(
        days=-days_back, minutes=minutes, microseconds=rng.choice([0, 0, 1, -1])
    )
    return (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.08
        else datetime(2024, 3, 15) + offset
    )


def _random_file_name(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_NAMES)
    code = (
        f"ИГТ.10000{rng.randint(0, 3)}.001.0{rng.randint(0, 3)}.00{rng.randint(0, 3)}"
    )
    typos = [
        code.lower(),
        code.replace("Т", "T"),
        code.replace(".", "_", 2),
        f"\t{code}",
    ]
    typos += [code.replace("1", "１", 1), code.replace("001", "%"), code[:-1] + "%"]
    return rng.choice([code] * 25 + typos) + rng.choice(NAME_ENDINGS)


def _random_folder_tree(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate folders and a closure table with missing rows, wrong levels, unknown IDs and cycles."""
    folders = [(1, "Хранилище", 0), (2, "ПРОЕКТЫ", 0), (3, "Проекты", 1)]
    paths = {1: [1], 2: [1, 2], 3: [1, 3]}
    closure = [(1, 1, 0), (1, 2, 0), (2, 2, 1)]
    for folder_id in range(4, FOLDERS + 2):
        paths[folder_id] = [
            *paths[rng.choice([2, 3, folder_id - 1, folder_id - 1])],
            folder_id,
        ]
        for level, ancestor_id in enumerate(paths[folder_id]):
            if rng.random() < 0.9:
                closure.append(
                    (
                        ancestor_id,
                        folder_id,
                        rng.choice([level] * 30 + [None, -1, INT_MAX]),
                    )
                )
        if folder_id <= FOLDERS:
            name = rng.choice(["Насос", "Насос", "насос ", "а/б", "", None, "Проекты "])
            folders.append((folder_id, name, rng.choice([0, 0, 0, 1, None])))
    spurious_edges = [
        (rng.randint(4, FOLDERS + 3), rng.randint(4, FOLDERS + 3), 2) for _ in range(8)
    ]
    return folders, [*closure, *spurious_edges, (7, 6, 5), (6, 7, 5)]
