"""Generate small synthetic input tables in which nearly every row is an edge case.

The data satisfies only the guarantees of its schemas. Values are sampled from short lists so that
ties, duplicates, revisions and boundary timestamps are common.
"""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import (
    make_arrow_table,
    dump_document,
    item,
    ticket,
    format_pos_timestamp,
)
from tillroll import schemas

CLIENT_IDS = [
    1,
    2**32,
    -5,
    0,
    2**63 - 1,
    *[50000000000] * 4,
    *range(52000000000, 52000000005),
]
MALLS = [None, "", "1", "1", "10", "é"]
NAMES = [
    *[
        "",
        " ",
        "()",
        "null",
        "a None",
        "No(n)e",
        'say "x" \\',
        "A     B",
        "tab\t",
        "two\nlines",
    ],
    *["MILK 1,5L", "MILK 1.5L", "milk  1.5l", "MILK 1.5", "CAFÉ SOLO", "CAFÉ SOLO"],
    *["ＷＩＤＥ", "🍋 DROPS X", "🍊 DROPS X", "NumberInt(3)", "X" * 1800, "X" * 1799],
    *["BAG"] * 9,
]
UNITS = [1, 1, 1, 2, 3, 7, 0, -1, -2, 3_000_000_000]
AMOUNTS = [
    "0.00",
    "0.01",
    "0.05",
    "1.00",
    "1.00",
    "2.50",
    "-1.00",
    "-0.05",
    "99999999.99",
]
ITEM_IDS = [-(2**31), -1, 0, *range(100000, 100009), 2**31 - 1]
TICKET_DATES = [
    "2016-02-04",
    "2016-02-05",
    "2016-04-01",
    "2016-06-04",
    "2016-09-01",
    "2016-11-30",
]
HISTORY_DATES = [
    "1969-12-30",
    "2015-01-31",
    "2015-08-01",
    "2015-10-30",
    "2015-11-28",
    "2015-12-29",
]
INVALID_DATES = [
    None,
    "",
    "2016-02-30",
    "2016-3-1",
    "01/03/2016",
    "1969-12-31",
    "9999-12-31",
]
MINUTE_OFFSETS = [0, 0, 30, 60, 61, 24 * 60, 48 * 60, 48 * 60 + 1, 168 * 60, -60]


def write_tables(output_dir: Path, seed: int = 0, size: int = 150) -> str:
    """Write all input tables with about ``size`` tickets each. ``size=0`` writes empty tables."""
    generator = _RecordGenerator(seed)
    num_files = size // 25
    tickets = [generator.ticket(seq * 3 - 9) for seq in range(size)]
    rows_by_table = {
        "tickets": tickets + tickets[: size // 5] + tickets[:1] * 9,
        "purchase_history": [generator.line() for _ in range(size * 4)],
        "ticket_dump": [
            (n - 1, "same name", generator.dump()) for n in range(num_files)
        ],
        "ticket_json": [
            (n - 1, f"_{n}.gz", generator.json_array()) for n in range(num_files)
        ],
        "interaction_text": [(n, generator.count_line()) for n in range(size)],
        "item_name_text": [(-n, generator.catalog_line()) for n in range(size // 5)],
        "client_factors": [
            (key, generator.vector()) for key in dict.fromkeys(CLIENT_IDS[1:size])
        ],
        "product_factors": [(key, generator.vector()) for key in ITEM_IDS[1:size]],
        "run_requests": [(n, *generator.request()) for n in range(size // 2)],
        "long_dump": list(enumerate(generator.pieces(num_files))),
    }
    for name, rows in rows_by_table.items():
        generator.shuffle(rows)
        pq.write_table(
            make_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _RecordGenerator(random.Random):
    def rarely_null(self, value):
        return None if self.random() < 0.08 else value

    def later(self, timestamp):
        return timestamp + dt.timedelta(minutes=self.choice(MINUTE_OFFSETS))

    def instant(self):
        return self.later(
            dt.datetime.fromisoformat(f"{self.choice(TICKET_DATES)}T00:00Z")
        )

    def items(self):
        return [
            item(
                *(
                    self.rarely_null(self.choice(values))
                    for values in (NAMES, UNITS, AMOUNTS)
                )
            )
            for _ in range(self.choice([0, 1, 2, 4, 9]))
        ]

    def ticket(self, seq):
        sold_at = self.instant()
        date_raw = format_pos_timestamp(sold_at).replace(
            "+0000", self.choice(["+0000", "+0000", "-0000", "-0130"])
        )
        return ticket(
            seq,
            ticket_id=str(self.randrange(60)),
            mall=self.choice(MALLS),
            client=self.rarely_null(self.choice(CLIENT_IDS)),
            date_raw=self.choice(
                [date_raw] * 8 + [date_raw[:10], self.choice(INVALID_DATES)]
            ),
            items=self.rarely_null([self.rarely_null(entry) for entry in self.items()]),
            loaded_at=self.later(sold_at),
        )

    def line(self):
        key = self.randrange(40)
        sale_date = dt.date.fromisoformat(self.choice(HISTORY_DATES)) + dt.timedelta(
            self.randrange(3)
        )
        item_fields = (
            self.choice(NAMES),
            self.choice(UNITS),
            Decimal(self.choice(AMOUNTS)),
        )
        return (
            CLIENT_IDS[key % len(CLIENT_IDS)],
            str(key % 30),
            *item_fields,
            sale_date,
            self.choice(MALLS),
        )

    def dump(self):
        texts = [
            dump_document(self.ticket(0) | {"mall": 1, "items": self.items()})
            for _ in range(25)
        ]
        # Truncate about 10% of the documents at a random offset.
        documents = (
            t if self.random() < 0.9 else t[: self.randrange(len(t))] + "\n"
            for t in texts
        )
        return "".join(documents).replace(
            "\n", self.choice(["\n", "\r\n", " \n", "\n\n"])
        )

    def pieces(self, num_dumps):
        text = "".join(self.dump() for _ in range(num_dumps))
        for field, alias in zip(schemas.ITEM_FIELDS, ("descr", "qty", "total")):
            text = text.replace(f'"{field}"', f'"{alias}"')
        lines = text.split("\n")[:-1]
        return [
            "\n".join(lines[offset : offset + 37])
            for offset in range(0, len(lines), 37)
        ]

    def json_array(self):
        documents = [
            {
                "_id": self.choice([1, "x", None]),
                "date": self.choice(TICKET_DATES + INVALID_DATES),
                "client": self.choice(CLIENT_IDS),
                "items": [
                    {
                        "total": 1.005,
                        "brand": 0,
                        "quantity": row["units"],
                        "article": row["name"],
                    }
                    for row in self.items()
                ],
            }
            for _ in range(self.choice([0, 9, 9]))
        ]
        return json.dumps(documents)[: self.choice([None, None, None, -1])]

    def count_line(self):
        fields = (
            self.choice(CLIENT_IDS),
            self.choice(ITEM_IDS),
            self.choice([1, 1, "+2", *UNITS]),
        )
        template = self.choice(
            ["{} {} {}"] * 9 + ["{} {} {} x", " {} {} {}", "{} {} {}\r", "{} {}"]
        )
        return template.format(*fields)

    def catalog_line(self):
        template = self.choice(
            ["{}     {}"] * 5 + ["{}      {} \r", "{} {}", "{}0     {}"]
        )
        return template.format(
            self.choice(ITEM_IDS[:-1]), self.choice(NAMES).replace("\n", " ")
        )

    def vector(self):
        factors = [self.randint(-2, 2) / 4 for _ in range(10)]
        invalid_vectors = [
            [],
            factors[1:],
            [None, *factors[1:]],
            [float("nan"), *factors[1:]],
        ]
        return self.choice(
            [factors] * 5
            + [[0.0] * 10, [0.5] * 10, [0.5] * 10, self.choice(invalid_vectors)]
        )

    def request(self):
        client = self.choice([*CLIENT_IDS, None, 5200])
        end_date = self.choice(TICKET_DATES * 3 + INVALID_DATES)
        return (
            self.instant(),
            client,
            end_date,
            self.choice([1, 2, 7, 300, 2**31 - 1, 0, -7, None]),
        )
