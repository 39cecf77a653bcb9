"""A tiny invented warehouse that exercises every crediting rule.

All names, labels and numbers are made up for the tests.
"""

import datetime as dt

T0 = dt.datetime(2025, 1, 10, 7, 0)


def _ts(s):
    return dt.datetime.fromisoformat(s)


BOX = [
    ("B1", "A", "B", "rec1", "2024-12-30 08:00:00"),
    ("B1", "A", "B", "rec1", "2024-12-30 08:00:00"),
    ("B1", "A", "B", "REC1", "2024-12-30 08:00:00"),
    ("B2", "A", "B", "REC1", "2024-12-30 18:59:59"),
    ("B3", "A", "B", "REC1", "2024-12-30 19:00:00"),
    ("B4", "0", "B", "REC1", "2024-12-30 09:00:00"),
    ("B5", "A", "0", "REC1", "2024-12-30 00:00:00"),
    ("B6", "A", "A", "REC1", "2024-12-30 09:00:00"),
    ("B7", None, "B", "REC1", "2024-12-30 09:00:00"),
    ("B7", None, "B", "REC1", "2024-12-30 09:00:00"),
    ("B8", "A", "B", "WAIT1", "2024-12-30 09:00:00"),
    ("B9", "A", "B", "new1", "2024-12-30 20:00:00"),
]
DEST = [
    ("D1", "A", "B", "FORK1", "2024-12-30 09:00:00"),
    ("D2", "A", "B", "FORK1", "2025-01-04 09:00:00"),
    ("D3", "A", "B", "GONE1", "2024-12-30 09:00:00"),
    ("D4", "A", "B", "NEW1", "2024-12-30 09:00:00"),
    ("D5", "A", "B", "NEW2", "2024-12-30 09:00:00"),
    ("D6", "A", "B", "", "2024-12-30 09:00:00"),
]
LOG = [
    ("2024-12-30", "OUT", "ACME", 10, "REC1", "FORK1"),
    ("2024-12-30", "out", "Easy", 5, "rec1", "fork one"),
    ("2024-12-30", "IN", "EASY", 7, "REC1", "FORK ONE"),
    ("2024-12-30", "OTHER", "ACME", 9, "REC1", "FORK1"),
    ("2024-12-30", "IN", "ACME", 4, "REC1", "NOBODY"),
    ("2025-01-03", "OUT", "EASY", 25, "FORK1", "FORK1"),
    ("2025-01-03", "OUT", "ACME", None, "REC1", "FORK1"),
    ("2025-01-05", "OUT", None, 3, "REC1", "FORK1"),
]
WORKERS = [
    ("REC1", None, "Receiver One", "RECEPCIONISTA", "SIMPLE", "1.00", True, "activo"),
    ("FORK1", None, "Fork One", "GRUERO", "DOBLE", "0.70", True, "activo"),
    ("WAIT1", None, "WAIT1", None, None, "1.00", True, "pendiente"),
    ("GONE1", None, "Gone One", "GRUERO", None, "1.00", False, "inactivo"),
]
ALIASES = [("Fork One", "FORK1")]
SCHEDULE = [(1, "Monday", "9.00", "0.85"), (2, "Tuesday", "9.00", "0.85"),
            (3, "Wednesday", "9.00", "0.85"), (4, "Thursday", "9.00", "0.85"),
            (5, "Friday", "8.50", "0.85"), (6, "Saturday", "0.00", "0.85")]

# Expected daily rows: username, day, weekday, week, year, box, dest, out, in, total, hours, rate.
EXPECTED_DAILY = [
    ("FORK1", "2024-12-30", 1, 1, 2024, 0, 1, 10, 7, 18, "7.65", "2.35"),
    ("FORK1", "2025-01-03", 5, 1, 2025, 0, 0, 100, 0, 100, "7.23", "13.83"),
    ("FORK1", "2025-01-04", 6, 1, 2025, 0, 1, 0, 0, 1, "0.00", "0.00"),
    ("REC1", "2024-12-30", 1, 1, 2024, 4, 0, 20, 0, 24, "7.65", "3.14"),
    ("REC1", "2025-01-03", 5, 1, 2025, 0, 0, 0, 0, 0, "7.23", "0.00"),
    ("REC1", "2025-01-05", 7, 1, 2025, 0, 0, 3, 0, 3, None, "0.00"),
]
