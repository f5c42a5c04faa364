"""A small synthetic retail dataset with edge-case values, ties, duplicates and skewed keys."""

import math
import random
from datetime import date, datetime, timedelta, timezone

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{BYTE ORDER MARK}"
MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A"]
NAMES = [
    *MISSING_VALUES,
    *(
        "Ann Marsh",
        " Ann Marsh\t",
        "ANN MARSH",
        "Oak, Ben",
        'Cy "Kit" Dale',
        "Di\nFox",
        "Ed\r\nGale",
        "Flo\rHay",
    ),
    *(
        "Back\\slash\\",
        " NA ",
        "  ",
        "Zoë Tovëbrek",
        "Ωμέγα 🌿",
        "ｚ wide",
        "#hash",
        '"',
        "note " * 400,
    ),
]
EMAILS = [
    *MISSING_VALUES,
    *(f"user{number}@post.example" for number in range(60)),
    *(
        " USER1@Post.Example ",
        "NAN",
        "a b@c.d",
        "a@b..",
        "a@.c",
        "a@b.",
        "@b.c",
        "a@@b.c",
        "a@",
        "nobody",
        NBSP,
    ),
]
REGIONS = [
    *MISSING_VALUES,
    *(
        "Northmarch",
        f"{WIDE_SPACE}Northmarch{NBSP}",
        "northmarch",
        "Île",
        "East, Far",
        " NA",
        " ",
        "Unknown",
    ),
]
STATUSES = [
    *("completed", "Done", " COMPLETE\t", "dOnE", f"{NBSP}completed") * 3,
    *("pending", "canceled", "CANCELLED", "Refunded", "shipped", " ", "N/A", None),
]
EDGE_CASE_DATES = [
    *MISSING_VALUES,
    *(
        " ",
        "tbd",
        "31/02/2024",
        "2023-02-29",
        "29/2/2024",
        "13-13-2025",
        "0000-00-00",
        "9999-12-31",
        "1677-12-31",
    ),
    *(
        "05/15/2024",
        "15-05-2024",
        "5/3/24",
        "2024-05-1T",
        "2024-05-15Z",
        "2024-05-15 24:00:00",
        "00/05/2024",
    ),
    *(
        "31-Apr-2024",
        "Sept 5, 2024",
        "may 5, 2024",
        "2024-5-5T1:2:3",
        "2024-05-15\n",
        "20241301",
    ),
]
DATE_FORMATS = ["%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y"] * 3 + [
    "%d-%b-%Y",
    "%B %d, %Y",
    "%Y%m%d",
    f"{NBSP}%Y/%m/%d ",
]
CATALOG = [
    ("P01", "Lamp", "Home", 10.0),
    ("P02", "Mug", "Kitchen", 4.25),
    ("P03", "Mug", "Kitchen", 5.0),
    ("P04", "Mug", "Gifts, Small", None),
    ("P05", "Mug", None, 4.25),
    ("P06", 'Rug 12"', "home", 0.0),
    ("P07", "Unpriced", "Floor", math.nan),
    ("P08", None, "Home", 3.0),
    ("P09", "NA", "Home", 3.0),
    ("P10", " Lamp", "Home ", -1.0),
    ("P11", "Théière № 4", "N/A", 0.01),
    ("P12", "Never Sold", "Garden", 7.0),
    *(
        (f"P2{number}", f"Pan {number}", "Kitchen", 2.5 * (number + 1))
        for number in range(7)
    ),
]
PRODUCTS = [
    *{name: None for _, name, _, _ in CATALOG if name != "Never Sold"},
    "Ghost",
    "lamp",
    "Lamp ",
    "Mgu",
    "",
]
AMOUNTS = [
    None,
    None,
    math.nan,
    math.inf,
    0.0,
    -0.0,
    -10.0,
    4.25,
    8.5,
    10.0,
    10.0,
    20.25,
    30.0,
    12.75,
    17.5,
    2500.0,
]
EDGE_CASE_AMOUNT_STRINGS = [
    " 1.5e1 ",
    ".5",
    "5.",
    "+7",
    "$12.50",
    "12,50",
    "1e999",
    "12d",
    "0x10",
    "inf",
    ".",
]
FEED_START = datetime(2026, 1, 29, tzinfo=timezone.utc)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, prefix: str, n_keys: int) -> str | None:
        """Generate a skewed key: about a third are a single hot key, and 10% are missing or malformed."""
        sample = self.random.random()
        if sample < 0.1:
            return self.pick([*MISSING_VALUES, f" {prefix}1", f"{prefix.lower()}1"])
        return f"{prefix}{1 if sample < 0.43 else self.random.randrange(n_keys)}"

    def day(self, start_date: date, n_days: int) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(EDGE_CASE_DATES)
        random_date = start_date + timedelta(
            self.random.randrange(0, n_days, 15) + self.pick([0, 1])
        )
        return random_date.strftime(self.pick(DATE_FORMATS))

    def instant(self) -> datetime:
        return FEED_START + timedelta(
            hours=12 * self.random.randrange(12), microseconds=self.pick([0, 0, -1])
        )

    def customer(self, n_keys: int) -> tuple:
        signup_date = self.pick(
            [self.day(date(2024, 1, 1), 600), f"2025-09-01 {self.pick([7, 19])}:00:00"]
        )
        return (
            self.key("C", n_keys),
            self.pick(NAMES),
            self.pick(EMAILS),
            self.pick(REGIONS),
            signup_date,
        )

    def order(self, n_keys: int, start_date: date, n_days: int) -> tuple:
        product = self.pick(["Mug", self.pick(PRODUCTS), self.pick(PRODUCTS)])
        amount = None if product == "Unpriced" else self.pick(AMOUNTS)
        return (
            self.key("O", n_keys),
            self.key("C", 60),
            product,
            amount,
            self.day(start_date, n_days),
            self.pick(STATUSES),
        )

    def feed(self, records: list[tuple]) -> list[tuple]:
        """Build shuffled feed messages with some duplicates and many timestamps tied or exactly a day apart."""
        messages = [
            (message_id, *record, self.instant())
            for message_id, record in enumerate(records)
        ]
        messages += self.random.sample(messages, len(messages) // 5)
        self.random.shuffle(messages)
        return messages

    def csv_field(self, value: str) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if "," in value or self.random.random() < 0.3
            else value
        )

    def csv_line(
        self, header: list[str], columns: list[str], record: tuple
    ) -> str | None:
        values = dict(zip(columns, record))
        if "amount" in values and self.random.random() < 0.3:
            values["amount"] = self.pick(EDGE_CASE_AMOUNT_STRINGS)
        fields = [
            "" if values.get(name) is None else str(values.pop(name)).replace("\n", " ")
            for name in header
        ]
        line = ",".join(map(self.csv_field, fields))
        malformed = [
            line + ",",
            line + ',"open',
            '"closed"early,' + line,
            line.partition(",")[0],
            "",
            " ",
            None,
            ",,",
        ]
        return self.pick(malformed) if self.random.random() < 0.2 else line

    def uploads(self) -> tuple[list[tuple], list[tuple]]:
        customer_columns = ["customer_id", "name", "email", "region", "signup_date"]
        order_columns = [
            "order_id",
            "customer_id",
            "product",
            "amount",
            "order_date",
            "status",
        ]
        file_specs = [
            ("orders", ",".join(order_columns), 250),
            (
                "orders",
                BOM + ",".join(f'"{name}"' for name in reversed(order_columns)),
                40,
            ),
            ("orders", ",".join(["channel", *order_columns, "amount"]), 40),
            ("orders", ",".join(order_columns[1:-1]), 3),
            ("orders", ",".join(order_columns), 0),
            ("orders", '"order_id,customer_id', 3),
            ("orders", BOM + " ", 3),
            ("customers", ",".join(customer_columns), 80),
            ("customers", ",".join([*reversed(customer_columns), ""]), 40),
            ("customers", ", ".join(customer_columns), 3),
            ("customers", None, 3),
            ("returns", "a,b", 8),
        ]
        files = [(99, "orders", "branch/without_lines.csv", FEED_START)]
        lines = [
            (77, 1, ",".join(order_columns)),
            (77, 2, "O1,C1,Lamp,1,2024-01-01,done"),
        ]
        for file_id, (dataset, header, n_rows) in enumerate(file_specs):
            files.append(
                (
                    file_id,
                    dataset,
                    f"branch/{file_id}.csv",
                    FEED_START + timedelta(hours=file_id),
                )
            )
            lines.append((file_id, 1, header))
            header_columns = (header or "").replace(BOM, "").replace('"', "").split(",")
            columns = customer_columns if dataset == "customers" else order_columns
            for line_no in range(2, n_rows + 2):
                record = (
                    self.customer(50)
                    if dataset == "customers"
                    else self.order(400, date(2024, 6, 1), 570)
                )
                lines.append(
                    (file_id, line_no, self.csv_line(header_columns, columns, record))
                )
        return files, lines


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    customers = [generator.customer(50) for _ in range(160)] + [(None,) * 5]
    orders = [generator.order(700, date(2024, 6, 1), 570) for _ in range(800)] + [
        (None,) * 6
    ]
    files, lines = generator.uploads()
    return {
        "raw_customers": customers + customers[:20],
        "raw_orders": orders + orders[:30] + orders[:1] * 40,
        "raw_products": CATALOG,
        "customer_feed": generator.feed([generator.customer(70) for _ in range(80)]),
        "order_feed": generator.feed(
            [generator.order(250, date(2025, 10, 1), 200) for _ in range(250)]
        ),
        "csv_files": files,
        "csv_lines": lines,
    }
