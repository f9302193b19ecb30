"""Generate a small synthetic loan book in which nearly every row is an edge case.

Dates and amounts are drawn from short lists, so ties and exact matches are common. The data is
skewed: one loan, one borrower and one landed key each account for about a third of their tables.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from loanmart.schema import TABLES
from tests.files import WRITERS
from tests.tables import write_tables

_STATES = [
    "North",
    "North",
    "NORTH",
    "North ",
    "Zé",
    "Ze\N{COMBINING ACUTE ACCENT}",
    None,
]
_CITIES = ["Aldby", "Aldby", "Upper, Aldby", None]
_FREQUENCIES = [
    "monthly",
    "monthly",
    " Monthly ",
    "MONTHLY",
    "weekly",
    "MÖNTHLY",
    "30",
    None,
]
_EDGE_DAYS = [
    *(
        "2020-11-30",
        "2020-12-31",
        "2021-01-01",
        "2021-01-31",
        "2023-12-31",
        "2024-01-01",
    ),
    *(
        "2024-02-29",
        "2024-10-02",
        "2024-12-01",
        "2024-12-02",
        "2024-12-31",
        "2025-01-01",
    ),
    *("2025-03-31", "2025-04-01"),
]
_DUE_AMOUNTS = [*["100"] * 8, "50", "250.50", "0.01", "0", "-20", None]
_PAID_AMOUNTS = [
    *["100"] * 6,
    "50",
    "50",
    "200",
    "99.9999",
    "0.0001",
    "0",
    "-100",
    "-50",
    None,
]

_MISSING_CELLS = [None, "", "NA", "NULL", "NaN"]
_DATE_CELLS = [
    *("2024-02-29", "01/02/2022", "2/2/2022", "15/02/2022", "5-fEb-2022", "20220215"),
    *(" 2022-02-15 ", "2018-11-04 00:30:00", "1000-01-01", "1582-10-10", "9999-12-31"),
]
_BAD_DATE_CELLS = [
    *(
        "2023-02-29",
        "13/13/2022",
        "2022-2-15",
        "0999-01-01",
        "2022-02-15\n",
        "\t2022-02-15",
    ),
    *(
        "2022-02-15 24:00:00",
        "5-February-2022",
        "5-Foo-2022",
        "1/2/22",
        "5000",
        "na",
        " ",
    ),
    *("+2022-02-15", "2022-02-15T10:00:00", "２０２２-02-15"),
]
_NUMBER_CELLS = [
    "100",
    "100.00",
    "+7",
    "-0.005",
    " 12.5 ",
    "0.00005",
    "007",
    "1." + "9" * 60,
]
_BAD_NUMBER_CELLS = [
    "1,250",
    "1e3",
    ".5",
    "5.",
    "９５",
    "12\n",
    "9" * 45,
    "#REF!",
    " NA",
    "--1",
]


def write_edge_case_book(output_dir: Path, seed: int) -> str:
    """Write stored tables, landed tables and uploads, generated deterministically from the seed."""
    generator = _BookGenerator(Random(seed))
    tables = {
        **generator.stored(),
        **generator.landed(),
        "source_files": generator.uploads(),
    }
    return write_tables(output_dir, **tables, loan_actions=generator.actions())


class _BookGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.pick = rng.choice
        self.borrowers = [
            "007",
            "7",
            "b",
            "B",
            "é",
            "😀",
            "～",
            *(f"b{n}" for n in range(23)),
        ]
        self.loans = [
            "fleet",
            "Fleet",
            "fleet ",
            "😀",
            "～",
            *(f"l{n}" for n in range(75)),
        ]

    def mostly_first(self, ids: list[str], *orphan_ids: str | None) -> str | None:
        return (
            ids[0]
            if self.random.random() < 1 / 3
            else self.pick([*ids, *orphan_ids, *orphan_ids])
        )

    def day(self) -> date | None:
        draw = self.random.random()
        if draw < 0.04:
            return None
        if draw < 0.25:
            return date.fromisoformat(self.pick(_EDGE_DAYS))
        return date(2022, 6, 1) + timedelta(days=15 * self.random.randrange(75))

    def moment(self) -> datetime:
        return datetime(2025, 1, 1) + timedelta(hours=6 * self.random.randrange(120))

    def stored(self) -> dict[str, list[tuple]]:
        pick = self.pick
        load_times = [
            None,
            "2024-01-01 00:00:00",
            "2024-01-08 23:59:59",
            "2024-01-09 01:00:00",
        ]
        borrowers = [
            (key, pick(_STATES), pick(_CITIES), pick(["00123", None]), pick(load_times))
            for key in self.borrowers
        ]
        loans = [
            (
                key,
                self.mostly_first(self.borrowers, None, "gone"),
                self.day(),
                pick([1, 2, 6, 12, 12, 600, 601, 0, -1, None]),
                pick(["0", "12", "18.25", "36.75", "999.99", "-1", None]),
                pick(["300", "300", "1000.01", "0.01", "9" * 20, "0", "-5", None]),
                pick(["10", None]),
                pick(_FREQUENCIES),
                self.day(),
            )
            for key in self.loans
        ]
        schedule = [
            (
                f"{pick('sS😀～')}{n}",
                self.mostly_first(self.loans[:-6], None, "gone"),
                self.day(),
            )
            + (pick(_DUE_AMOUNTS),)
            for n in range(600)
        ]
        payment_loan_ids = self.loans[:-12] + self.loans[-3:]
        payments = [
            (
                f"{pick('pP😀～')}{n}",
                self.mostly_first(payment_loan_ids, "gone"),
                pick(_PAID_AMOUNTS),
            )
            + (self.day(), pick(load_times))
            for n in range(900)
        ]
        schedule += [
            ("early", "l1", "1924-05-01", 100),
            ("far", "l2", "9999-12-31", 100),
        ]
        schedule += [(f"same{n}", "fleet", "2024-03-01", 100) for n in range(60)]
        payments += [
            ("early", "l3", 100, "1024-05-01"),
            ("far", "l4", 100, "9999-12-31"),
        ]
        payments += [
            (f"same{n}", "fleet", 100, "2024-03-02", pick(load_times))
            for n in range(90)
        ]
        loans += [("closed", "007", "2021-01-05"), ("renewal", "007", "2021-03-01")]
        schedule.append(("closed", "closed", "2021-02-05", 100))
        payments.append(("closed", "closed", 100, "2021-02-06"))
        return {
            "borrower_table": borrowers,
            "loan_table": loans,
            "payment_schedule": schedule,
            "loan_payment": payments,
        }

    def actions(self) -> list[tuple]:
        action_types = ["write_off", "write_off", "restructuring", "WRITE_OFF", None]
        return [
            (
                action_no,
                self.mostly_first(self.loans, None, "gone"),
                self.pick(action_types),
                self.day(),
            )
            for action_no in range(120)
        ]

    def cell(self, valid: list, invalid: list) -> str | None:
        draw = self.random.random()
        return self.pick(
            _MISSING_CELLS if draw < 0.05 else invalid if draw < 0.12 else valid
        )

    def key(self, prefix: str, count: int, stored_ids: list[str]) -> str | None:
        ids = [f"{prefix}{n}" for n in range(count)]
        malformed_ids = [
            f" {ids[1]}",
            ids[2].upper(),
            stored_ids[0].upper() + " ",
            "x" * 101,
            "x" * 256,
        ]
        return self.cell([self.mostly_first(ids + stored_ids)], malformed_ids)

    def landed(self) -> dict[str, list[tuple]]:
        def date_cell() -> str | None:
            return self.cell(_DATE_CELLS, _BAD_DATE_CELLS)

        def number_cell(*boundary_values: str) -> str | None:
            return self.cell(_NUMBER_CELLS, [*_BAD_NUMBER_CELLS, *boundary_values * 4])

        def borrower_id() -> str | None:
            return self.key("nb", 40, self.borrowers)

        def loan_id() -> str | None:
            return self.key("nl", 90, self.loans[:30])

        def make_rows(count: int, make_cells: Callable[[], tuple]) -> list[tuple]:
            row_numbers = self.random.sample(range(-5, 3 * count), count)
            return [(row_no, *make_cells(), self.moment()) for row_no in row_numbers]

        def address_cells() -> tuple:
            zip_code = self.cell(["00123", "😀" * 20], ["0" * 21])
            return self.pick(_STATES), self.pick(_CITIES), zip_code

        def loan_cells() -> tuple:
            term = number_cell("2147483647.5", "-2147483648")
            rate = number_cell("999.995", "999.994")
            frequency = self.cell(_FREQUENCIES, ["w" * 51])
            return (
                date_cell(),
                term,
                rate,
                number_cell(),
                number_cell(),
                frequency,
                date_cell(),
            )

        def payment_cells() -> tuple:
            cells = (date_cell(), number_cell("99999999999.99995", "20220215"))
            return cells[::-1] if self.random.random() < 0.1 else cells

        stored_ids = ["early", "far", "same1", "same2"]
        return {
            "landed_borrowers": make_rows(
                150, lambda: (borrower_id(), *address_cells(), date_cell())
            ),
            "landed_loans": make_rows(
                250, lambda: (borrower_id(), loan_id(), *loan_cells())
            ),
            "landed_schedules": make_rows(
                400,
                lambda: (
                    loan_id(),
                    self.key("ns", 150, stored_ids),
                    date_cell(),
                    number_cell(),
                ),
            ),
            "landed_payments": make_rows(
                500,
                lambda: (loan_id(), self.key("np", 200, stored_ids), *payment_cells()),
            ),
        }

    def uploads(self) -> list[tuple]:
        pick, landed = self.pick, self.landed()
        files = []
        for file_no in self.random.sample(range(500), 120):
            table, file_format = pick(TABLES), pick(list(WRITERS))
            header = [
                cell.header or pick([cell.name] * 5 + ["", "NA"])
                for cell in table.cells
            ]
            rows = self.random.sample(
                landed[table.landed_name], pick([0, 1, 5, 20, 40])
            )
            records = [header, *(list(row[1:-1]) for row in rows)]
            if table.by_header:
                column_order = self.random.sample(range(5), 5)
                records = [
                    [[*record, "note"][i] for i in column_order] for record in records
                ]
            records = [
                pick([r] * 16 + [r[:-1], [*r, ""], [*r, "", r[1]], []]) for r in records
            ]
            content = WRITERS[file_format](records)
            content = pick(
                [content] * 12 + [None, b"", content[:-9], content + b"\xff"]
            )
            target = pick([table.name] * 15 + [table.name.upper(), None])
            mime_type = pick(
                [file_format.mime_type] * 15 + [file_format.mime_type.upper(), None]
            )
            files.append(
                (file_no, "upload.csv", target, mime_type, content, self.moment())
            )
        return files
