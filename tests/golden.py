"""A small synthetic vault with hand-computed expected reports.

Documents 1 to 14 exercise the overdue report. Documents 101 to 110 exercise the companion report,
and 201 to 206 are their drawings. Projects are at level 2 of the folder hierarchy.
"""

from tests.support import Tables

FOLDER_PATHS = [
    [1],
    [1, 2],
    [1, 3],
    [1, 4],
    [1, 2, 10],
    [1, 2, 11],
    [1, 3, 12],
    [1, 2, 10, 20],
]

GOLDEN_TABLES = {
    "folders": [
        (1, "Хранилище", 0),
        (2, "Проекты", 0),
        (3, "Архив", 0),
        (4, "Проекты", 1),
        (10, "Насос", 0),
        (11, "Редуктор", 1),
        (12, "Старое", 0),
        (20, "Чертежи", 0),
    ],
    "folder_closure": [
        (ancestor, path[-1], level)
        for path in FOLDER_PATHS
        for level, ancestor in enumerate(path)
    ],
    "statuses": [
        (1, "Корректировка", 1),
        (2, "Срочная корректировка КД", 1),
        (3, "Корректировка (старая)", 0),
        (4, "Утверждено", 1),
    ],
    "vault_attributes": [(47, "п_Разраб"), (48, "п_Пров")],
    "users": [(1,)],
    "vault_documents": [
        (1, "Вал.sldprt", 1, 0),
        (2, "Корпус.sldprt", 2, 0),
        (3, "Гайка.sldprt", 1, 0),
        (4, "Болт.sldprt", 3, 0),
        (5, "Шайба.sldprt", 1, 1),
        (6, "Деталь^ИГТ.01.sldprt", 1, 0),
        (7, "ЭЛЕМЕНТ1.sldprt", 1, 0),
        (8, "Sheet1.sldprt", 1, 0),
        (9, "Вал^Копия.sldprt", 1, 0),
        (10, "Ось^Узел.sldprt", 1, 0),
        (11, "Крышка.sldprt", 1, 0),
        (12, "Втулка.sldprt", 1, 0),
        (13, None, 1, 0),
        (14, "Фланец.sldprt", 4, 0),
        (101, "ИГТ.100001.001.01.001И1.docx", 4, 0),
        (102, "ИГТ.100002.001.01.001И1.docx", 4, 0),
        (103, "игт.100003.001.01.001и12.DOCX", 4, 0),
        (104, "ИГТ.100004.001.01.001И1.docx", 4, 0),
        (105, "ИГТ.100005.001.01.001И1.docx", 4, 0),
        (106, "ИГТ.100001.001.01.001И1^Копия.docx", 4, 0),
        (107, "ИГТ.100001.001.01.001И2.docx", 4, 0),
        (108, "ИГТ.100001.001.01.001И1 а.docx", 4, 0),
        (109, "ИГТ.100001.001.01.001И1 б.docx", 4, 0),
        (110, "ИГТ.100001.001.01.001И1 в.docx", 4, 0),
        (201, "ИГТ.100001.001.01.001СБ.SLDDRW", 4, 0),
        (202, "ИГТ.100001.001.01.001СБ лист2.slddrw", 4, 0),
        (203, "ИГТ.100001.001.01.001СБ лист3.slddrw", 4, 1),
        (204, "ИГТ.100002.001.01.001СБ.slddrw", 4, 0),
        (205, "ИГТ.100003.001.01.001СБ^Копия.slddrw", 4, 0),
        (206, "ИГТ.100004.001.01.001СБ.slddrw", 4, 0),
    ],
    "document_folders": [
        *[(document, 20) for document in (1, 3, 4, 5, 6, 7, 8, 9, 12, 13, 14)],
        *[
            (document, 20)
            for document in (101, 101, 102, 104, 105, 106, 107, 108, 109, 110)
        ],
        *[(2, 10), (2, 11), (10, 12), (11, 2), (103, 11)],
    ],
    "transitions": [
        (1, 1, "2024-02-01 09:00", 2),
        (1, 2, "2024-03-10 23:59", 1),
        (2, 1, "2024-03-13 23:59", 2),
        (3, 1, "2024-02-01 09:00", 4),
        (3, 2, "2024-03-14 00:00", 1),
        (10, 1, "2024-03-14 10:00", 4),
        (10, 2, "2024-03-10 08:00", 1),
        (10, 2, "2024-03-10 17:00", 1),
        (10, 2, "2024-03-08 12:00", 1),
        *[
            (document, 1, "2024-03-01 09:00", 1)
            for document in (4, 5, 6, 7, 8, 9, 11, 13, 14)
        ],
    ],
    "user_revisions": [
        (101, "2024-02-01 09:00"),
        (101, "2024-03-06 00:01"),
        (102, "2024-03-05 23:00"),
        *[(document, "2024-03-12 09:00") for document in range(104, 110)],
        (110, "2024-03-03 09:00"),
        (201, "2024-03-05 23:59"),
        (202, "2024-03-01 09:00"),
        (203, "2024-03-14 09:00"),
        (204, "2024-03-05 01:00"),
        (205, "2024-03-13 09:00"),
    ],
    "revisions": [
        *[(document, 1, 1) for document in (101, 102, 103, 104, 105, 106, 107, 110)],
        *[(101, 2, 1), (108, 2, 1), (109, 1, 99)],
    ],
    "attribute_values": [
        (1, 47, 1, "Орлов"),
        (1, 47, 2, "Иванов"),
        (1, 47, 3, ""),
        (2, 47, 1, "Петров"),
        (2, 47, 1, "Яковлев"),
        (10, 48, 1, "Сидоров"),
        (101, 47, 1, "Иванов"),
    ],
}

GOLDEN_OVERDUE = [
    ("Корпус.sldprt", "13.03.2024  ", 2, 2, "Петров", 10, 10, "Насос"),
    ("Корпус.sldprt", "13.03.2024  ", 2, 2, "Петров", 11, 11, "Редуктор"),
    ("Ось^Узел.sldprt", "10.03.2024  ", 5, 10, None, 12, 12, "Старое"),
    ("Вал.sldprt", "10.03.2024  ", 5, 1, "Иванов", 20, 10, "Насос"),
    ("Ось^Узел.sldprt", "08.03.2024  ", 7, 10, None, 12, 12, "Старое"),
]

GOLDEN_STALE = [
    (103, 11, "игт.100003.001.01.001и12.DOCX", "Редуктор", None, 2),
    (101, 20, "ИГТ.100001.001.01.001И1.docx", "Насос", "Иванов", 10),
]


def golden_with_added_rows(**rows_by_table: list[tuple]) -> Tables:
    """Return the golden tables with the given rows appended."""
    return GOLDEN_TABLES | {
        name: [*GOLDEN_TABLES[name], *rows] for name, rows in rows_by_table.items()
    }


def golden_with_replaced_rows(table: str, *rows: tuple) -> Tables:
    """Return the golden tables with ``rows`` upserted into ``table`` by id."""
    rows_by_id = {row[0]: row for row in [*GOLDEN_TABLES[table], *rows]}
    return GOLDEN_TABLES | {table: list(rows_by_id.values())}
