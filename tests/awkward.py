"""Edge-case test data allowed by the sources: nulls, duplicates, ties, Unicode confusables and boundary ids.

All names, addresses and corrupt files are synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from cratehouse.sources.workbooks import EMPLOYEE_COLUMNS
from tests.support import build_customer_xml, build_sheet_rows, build_workbook

_rng = random.Random(7)
_pick = _rng.choice

LARGEST_ID = 2**63 - 1
HOT_CUSTOMER = 3

_DATES = [
    *(
        "1980-02-29",
        "02/29/1968",
        " 1966-06-01  ",
        "12/31/1942",
        "1989-07-04",
        "1957-01-01",
        "2004-05-06",
    ),
    *(
        "2007-06-15",
        "2088-01-01",
        "0001-01-01",
        "29501",
        " 38000 ",
        "1971-01-10",
        "03/01/2001",
    ),
    *(
        "1975-02-30",
        "0000-01-01",
        "1980-2-3",
        "31/12/1980",
        "1980-02-03\n",
        "\t1980-02-03",
        "١٩٨٠-٠٢-٠٣",
    ),
    *("", " ", None),
]
_INTEGERS = [
    "12",
    " +7 ",
    "-30",
    "0000144",
    "2147483647",
    "2147483648",
    "1,200",
    "12.5",
    "1e3",
    "7\n",
    "",
    None,
]
_KELVIN = "\N{KELVIN SIGN}"
_ACCENT = "\N{COMBINING ACUTE ACCENT}"
_NAMES = [
    "Ana Bo",
    " ana bo ",
    "Ana  Bo",
    "Zoé",
    f"Zoe{_ACCENT}",
    "ZOÉ",
    "Unknown",
    "\tTab",
    "R&D <1>",
    "",
    "  ",
    None,
]
_EMAILS = [
    "a@x.example",
    " A@X.EXAMPLE",
    "k@x.example",
    f"{_KELVIN}@x.example",
    "b@x.example",
    *["none", "", None] * 4,
]
_PRODUCTS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1 + 2**32, 2 + 3 * 2**32, LARGEST_ID, -1, -7]
_CUSTOMERS = [*range(40), LARGEST_ID]
_EMPLOYEES = [*range(14), LARGEST_ID]


def _random_customer() -> tuple:
    type_code = _pick(["R", "R", "r", " R ", "R  ", "W", " w", "X", "Retail", "", None])
    return (
        _pick(_NAMES),
        type_code,
        _pick(_DATES),
        _pick([1, 2, 3, 4, 5, 6, 99, None]),
        _pick(_EMAILS),
        _pick([None, "🍋\n"]),
    )


def _random_employee() -> tuple:
    return (
        _pick(_NAMES),
        _pick(["F", "f ", "F", "M", " m", "M", "?", None]),
        _pick(_DATES[:16]),
        _pick(_DATES[4:17]),
    )


def _random_date() -> date | None:
    edge_cases = [
        date(2005, 12, 31),
        date(2006, 1, 1),
        date(2007, 2, 28),
        date(2007, 3, 1),
        date(2008, 2, 29),
        None,
    ]
    edge_cases += [
        date(2008, 6, 1),
        date(2009, 7, 31),
        date(2009, 12, 31),
        date(2010, 1, 1),
        date(1900, 1, 1),
    ]
    return (
        _pick(edge_cases)
        if _rng.random() < 0.1
        else date(2006, 1, 1) + timedelta(_rng.randrange(1461))
    )


def _generate_sales_lines(num_invoices: int) -> list[tuple]:
    lines = []
    for invoice in range(num_invoices):
        invoice_date = _random_date()
        employee = _pick([*_EMPLOYEES, 50, 51, 999, -1, None])
        customer = (
            HOT_CUSTOMER
            if _rng.random() < 0.33
            else _pick([*_CUSTOMERS, 70, 71, 999, -1, -5, None])
        )
        for _ in range(_pick([1, 2, 3, 8])):
            product = _pick([*_PRODUCTS[:9], *_PRODUCTS[10:], 1, 2, 3, 404, None])
            sale_date = _random_date() if _rng.random() < 0.05 else invoice_date
            line = (
                invoice,
                _rng.randint(1, 9),
                sale_date,
                customer,
                employee,
                product,
                _pick([1, 1, 2, 5, 12, 900, 0, -3, None]),
            )
            lines += [line] * _pick([1] * 9 + [3])
    return lines


def _to_live_line(line: tuple) -> tuple:
    ticket, line_no, sale_date, *rest = line
    sold_on = sale_date and datetime.combine(
        sale_date, [time(0), time(2, 30), time(23, 59, 59, 999999)][ticket % 3]
    )
    delay = _pick(
        [
            timedelta(0),
            timedelta(1),
            timedelta(1, microseconds=1),
            timedelta(-2),
            timedelta(40),
        ]
    )
    recorded_at = max(
        sold_on + delay if sold_on else datetime.min, datetime(2009, 11, 1)
    )
    return (
        ticket,
        line_no,
        sold_on,
        *rest,
        _pick([None] * 8 + [" ring\r\ntwice 🍋 ", ""]),
        recorded_at,
    )


def _generate_prices() -> list[tuple]:
    def random_price() -> Decimal | None:
        return _pick(
            [
                None,
                Decimal("0.00"),
                Decimal("-1.00"),
                *[Decimal(_rng.randint(50, 900)) / 100] * 12,
            ]
        )

    entry_times = [
        None,
        datetime(2006, 1, 1),
        datetime(2009, 12, 31, 23, 59, 59),
        datetime(2010, 1, 1),
    ]
    effective_dates = [
        None,
        date(1, 1, 1),
        date(9999, 12, 31),
        date(1950, 1, 1),
        *(_random_date() for _ in range(40)),
    ]
    product_ids = [*_PRODUCTS[:7], *_PRODUCTS[9:], 404, None]
    prices = [
        (_pick(product_ids), _pick(effective_dates), random_price(), _pick(entry_times))
        for _ in range(120)
    ]
    daily_prices = [
        (1, date(2006, 6, 1) + timedelta(n), random_price(), _pick(entry_times))
        for n in range(900)
    ]
    late_arriving_price = (
        7,
        date(2008, 1, 1),
        Decimal("12345.67"),
        datetime(2010, 2, 1),
    )
    return [*prices, *prices[:20], *daily_prices, late_arriving_price]


_CATEGORIES = ["Beer", " cola", "ENERGY DRINK", "Juice  ", "soda"]
_CATEGORIES += ["Beer", f"Energy Drin{_KELVIN}", "ſoda", "Juice", "Cola"]
_VOLUMES = ["330", " 0500 ", "+1000", "330", "0", "-330", "1,5 L", None]
_CONTAINERS = ["can", " BOTTLE", "keg"]
_STOCK_DATES = [*_DATES, *["2002-01-01", "07/15/2003", "2004-12-31"] * 9]

_STAGED = {
    "sales_history": _generate_sales_lines(700),
    "sales_current": [_to_live_line(line) for line in _generate_sales_lines(400)],
    "raw_customers": [
        (n, source_id, *_random_customer())
        for n, source_id in enumerate([*_CUSTOMERS, *_CUSTOMERS[:9], -1, -5, None])
    ],
    "raw_employees": [
        (-n, source_id, *_random_employee())
        for n, source_id in enumerate([*_EMPLOYEES, *_EMPLOYEES[:4], -1, None])
    ],
    "raw_products": [
        (
            product,
            _pick(_NAMES),
            category,
            _pick(["Y", " n", "N", "yes"]),
            _pick(_VOLUMES),
            _pick(_CONTAINERS),
        )
        for product, category in zip(
            _PRODUCTS, [*_CATEGORIES, "Soda", None, "Cola", "Beer", "Beer"], strict=True
        )
    ],
    "raw_prices": _generate_prices(),
    "raw_geography": [
        *((1, "Alba", "South"), (2, " Alba ", "North  "), (3, "Brea", "south")),
        *((4, None, "South"), (5, "Cora", " "), (6, "Dale", "North")),
    ],
    "raw_stock": [
        (_pick([*_PRODUCTS, 404, None]), _pick(_STOCK_DATES), _pick(_INTEGERS))
        for _ in range(200)
    ],
}

# Map each raw id in the delivered files to its expected parsed value.
_CUSTOMER_IDS = {
    " 70": 70,
    "+071 ": 71,
    "72": 72,
    "3": 3,
    "4": 4,
    "-1": -1,
    "7.0": None,
    str(2**63): None,
    None: None,
}
_EMPLOYEE_IDS = {"50": 50, " 51 ": 51, "2": 2, "003": 3, "-4": -4, "total": None}
_PRODUCT_IDS = {"1": 1, " +2 ": 2, "404": 404, "-7": -7, '"3': None, "": None}

_NEW_CUSTOMERS = [
    [(raw_id, *_random_customer()) for raw_id in [*_CUSTOMER_IDS, "3", " 70"]]
    for _ in range(3)
]
_NEW_EMPLOYEES = [
    [(raw_id, *_random_employee()) for raw_id in [*_EMPLOYEE_IDS, "50"]]
    for _ in range(2)
]
_NEW_STOCK = [
    (raw_id, _pick(_DATES[:18]), _pick(_INTEGERS[:9])) for raw_id in [*_PRODUCT_IDS] * 3
]

_DOCUMENTS = [
    build_customer_xml([value and str(value) for value in row] for row in file)
    for file in _NEW_CUSTOMERS
]
_WORKBOOKS = [
    build_workbook({"Employees": build_sheet_rows([EMPLOYEE_COLUMNS, *file])})
    for file in _NEW_EMPLOYEES
]
_STOCK_TEXT = (
    "product_id|movement_date|quantity\r\n"
    + "\n".join(map("|".join, _NEW_STOCK))
    + "\n\n1;2;3\r\n1|2|3|4"
)


def _make_delivery(contents: list) -> list[tuple]:
    return [
        (file_id, f"file año {file_id}", content)
        for file_id, content in enumerate(contents)
    ]


TABLES = _STAGED | {
    "customer_files": _make_delivery([*_DOCUMENTS, _DOCUMENTS[0][:-9], "", None]),
    "employee_files": _make_delivery([*_WORKBOOKS, _WORKBOOKS[0][:-40], b""]),
    "stock_files": _make_delivery([_STOCK_TEXT, "", None]),
}


def _to_staged_rows(files: list[list[tuple]], parsed_ids: dict) -> list[tuple]:
    records = [record for file in files for record in file]
    return [
        (1000 + n, parsed_ids[raw_id], *rest)
        for n, (raw_id, *rest) in enumerate(records)
    ]


TABLES_AFTER_DELIVERY = _STAGED | {
    "raw_customers": _STAGED["raw_customers"]
    + _to_staged_rows(_NEW_CUSTOMERS, _CUSTOMER_IDS),
    "raw_employees": _STAGED["raw_employees"]
    + _to_staged_rows(_NEW_EMPLOYEES, _EMPLOYEE_IDS),
    "raw_stock": _STAGED["raw_stock"]
    + [(_PRODUCT_IDS[raw_id], *rest) for raw_id, *rest in _NEW_STOCK],
}
