"""Edge-case inputs with a large number of synthetic customers and sales. Hashed values limit compression."""

from datetime import date
from decimal import Decimal
from hashlib import sha256
from zlib import crc32

from tests import awkward

LATE_CUSTOMER, LATE_SELLER, BEER = 70, 50, 5

_CUSTOMERS = [
    (n, n, sha256(b"%d" % n).hexdigest(), "R", "1970-06-15", None, None, None)
    for n in range(1_000, 2_000)
]
_SALES = [
    (
        crc32(b"%d" % n),
        1,
        date(2007, 3, 1 + n % 28),
        1_000 + n % 97,
        1,
        (1, BEER)[n % 2],
        n % 50,
    )
    for n in range(80_000)
]
TABLES = awkward.TABLES | {
    "raw_customers": [*awkward.TABLES["raw_customers"], *_CUSTOMERS],
    "sales_history": [
        *_SALES,
        (1, 1, date(2007, 3, 3), LATE_CUSTOMER, LATE_SELLER, 1, 4),
    ],
    "sales_current": [],
    "raw_prices": [
        (product, date(2007, 1, 1), Decimal(2), None) for product in (1, BEER)
    ],
}
