"""Small edge-case extracts with nulls, duplicates, ties, boundary dates and malformed text.

All data is synthetic, including the phone numbers and the corrupted text.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stockflow import schemas

SCHEMAS = {
    "stored_requests": schemas.REQUESTS,
    "stored_deliveries": schemas.DELIVERIES,
    "stored_sales": schemas.SALES,
    "stored_balances": schemas.BALANCES,
    "ticket_export": schemas.TICKET_EXPORT,
    "auto_delivery_sheet": schemas.AUTO_SHEET,
    "urgent_delivery_sheet": schemas.URGENT_SHEET,
    "branch_operations": schemas.OPERATIONS,
    "branch_list": schemas.BRANCH_LIST,
    "branch_master": schemas.BRANCH_MASTER,
    "opening_hours": schemas.OPENING_HOURS,
    "divisions": schemas.DIVISIONS,
    "delivery_statuses": schemas.DELIVERY_STATUSES,
}
NON_NULL_COLUMNS = {
    "stored_requests": {"id", "balance", "order_count", "order_type"},
    "stored_deliveries": {"id", "delivery_type"},
    "stored_sales": {"expense_type"},
    "stored_balances": set(schemas.BALANCES.names),
    "divisions": set(schemas.DIVISIONS.names),
    "delivery_statuses": set(schemas.DELIVERY_STATUSES.names),
}

NBSP = "\N{NO-BREAK SPACE}"
NOISE_STRINGS = [
    "",
    " ",
    '"',
    '""',
    ";",
    "\\",
    "\n",
    "\r",
    "\r\n",
    NBSP,
    "😀",
    "_x000D_",
    "<&",
    "ё",
    "\0",
]
BRANCH_KEYS = [
    "0017_00005",
    "0017_00006",
    "0017_00007",
    "0017_00008",
    "0029_00005",
    "8647_00005",
]
BRANCH_KEYS += [
    "0018_00001",
    "0018_00002",
    "12345_00001",
    "17_5",
    "0017_00029",
    "0000_00000",
    "",
    "я",
]
LOW_ACTIVITY_BRANCH_KEYS = [f"0017_001{unit:02d}" for unit in range(20)]
STATUSES = ["Закрыто", "Выполнено", "закрыто", "Закрыто ", "В работе", "Ожидание", ""]
BOUNDARY_DATES = [
    date(2014, 12, 31),
    date(2015, 1, 1),
    date(2015, 1, 2),
    date(2019, 9, 14),
]
BOUNDARY_DATES += [
    date(2019, 9, 15),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 2, 29),
]
UNDERSCORE_CODES = [
    "38_17_5",
    "038_0017_00005",
    "38_17_6",
    "38_29_5",
    "38_8647_5",
    "38_18_1",
    "17_5",
]
UNDERSCORE_CODES += [
    "175",
    "5",
    "",
    "_",
    "__",
    "38_17_5 ",
    "38_1_7_5",
    "38_12345_1",
    "38_17_5к",
]
PREFIXED_CODES = [
    "038_17_5",
    "038_17_6",
    "038_18_1",
    "038_175",
    "038__",
    "0_1",
    "038_1_7_5",
    "",
]
DASH_CODES = [
    "38-17-5",
    "38-17-6",
    "38-29-5-9",
    "38-17-5a",
    "17-5",
    "175",
    "--5",
    "38-17-",
    "17",
]
DASH_CODES += ["38-17-5-6-7-8-9-10", f"38{NBSP}17"]
FIXED_WIDTH_CODES = [
    "0380017005",
    "038001700006",
    "038  17 7",
    f"038{NBSP}17 {NBSP}8",
    "038001800001",
]
FIXED_WIDTH_CODES += [
    "0380018002",
    "0380029005",
    "0388647005",
    "038",
    "0",
    "",
    "0380017123456",
]
DAY_FIRST_DATES = [
    "01.04.2020 09:00:00",
    "1.4.20 9:05",
    "5.05.2020",
    "29.02.2020 23:59:59",
    "31.04.2020",
]
DAY_FIRST_DATES += [
    "29.02.2019",
    "1.4.2020 24:00",
    "1.4.2020 9:60",
    "1.4.2020 9:00:60",
    "1.4.202",
    "",
]
DAY_FIRST_DATES += [
    "1.4.2020\n",
    " 1.4.2020",
    "2020-04-01",
    "1.1.0000",
    "0.4.2020",
    "08.03.2020 02:30",
]
DAY_FIRST_DATES += [
    "1.4.2020 9:5",
    "20.06.2020 10:00",
    "1.13.2020",
    "１.4.2020",
    "10.6.20",
    "11.6.20",
]
ISO_DATES = [
    "2020-06-01",
    "2020-06-20 10:00:00",
    "2020-04-01 24:00:00",
    "2020-02-30",
    "-",
    "",
]
SLASH_CODES = [
    "17/5",
    "17/6",
    "29/5",
    "0029_00005",
    "1/2/3",
    "/",
    "175",
    " 17/5",
    "12345/7",
    "",
]
AMOUNTS = [
    "2000,00",
    "30,00",
    "-30",
    "12,50",
    "1,000,00",
    f"2{NBSP}000,00",
    ",00",
    "+5",
    "",
]
NOTES = [
    "с 1.2.19 по 03.04.2020",
    "1.2.20201.3.21",
    "123.4.56789",
    "99.99.99",
    "нет",
    "",
]
REASONS = ["карты заканчиваются", "брак партии, СРОЧНО!", "партия с браком", ""]
OUTCOMES = ["arrived", *["cancelled", "on_the_way"] * 4]
EMPLOYEES = ["1", "2", "3", "10", ""]
CITIES = [
    "г. Тула",
    "Г. ТУЛА",
    "Самара",
    "пгт Мирный",
    "р.п. Ёлки",
    "п",
    "г.  Тула",
    "",
    "д😀",
]
STREETS = [
    "ул. Большая Мира",
    "ул. Большая Мирная",
    "пл. Ёлочная",
    "УЛ. БОЛЬШАЯ МИРА",
    "",
]
HOUSE_NUMBERS = ["12", "'12", "12а", "1", "41", "'", "", "б/н", "1/2"]
LEGAL_ADDRESSES = [
    "300041, Тула, Мира, 12",
    "300041, ТУЛА, МИРА, 12",
    "443000, Самара, 1",
    "Елки 12",
    "",
]
TIME_RANGES = [
    "09:00-18:00",
    "9:00-16:00",
    "20:00-02:00",
    "00:00-24:00",
    "24:00-0:00",
    "09:00-25:00",
]
TIME_RANGES += [
    "13:00-13:00",
    "12:30-13:15",
    "09:60-10:00",
    "с 9 до 15",
    "09:00-18:00\n",
    "",
    "",
    "",
]
REGIONS = ["Столичный округ", "Лесной округ", "Лесной округ", "Речной округ"]


def write_extracts(
    folder: Path, seed: int, rows: int = 240, null_rate: float = 0.07
) -> str:
    """Write every extract into the folder and return its path."""
    rng = random.Random(seed)
    for table, generators in _ValueGenerator(rng, rows).makers().items():
        non_null_columns = {"row_no", *NON_NULL_COLUMNS.get(table, ())}
        row_counts = {
            "stored_sales": 8 * rows,
            "branch_master": rows // 6,
            "divisions": min(rows, 4),
        }
        records = [
            {
                name: (
                    None
                    if name not in non_null_columns and rng.random() < null_rate
                    else generate(row_index)
                )
                for name, generate in zip(SCHEMAS[table].names, generators, strict=True)
            }
            for row_index in range(row_counts.get(table, rows))
        ]
        if "row_no" not in SCHEMAS[table].names and not non_null_columns & {
            "id",
            "gosb",
            "status_id",
        }:
            records += records[: rows // 20]
        rng.shuffle(records)
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)


class _ValueGenerator:
    def __init__(self, rng: random.Random, rows: int):
        self.chance = rng
        self.rows = rows

    def makers(self) -> dict[str, list[Callable[[int], object]]]:
        """Return each table's column generators, which map a row index to a value."""
        pick = self.pick
        branch = pick([*BRANCH_KEYS * 6, *LOW_ACTIVITY_BRANCH_KEYS])
        status = pick(STATUSES)
        department = self.department
        cards = pick(
            [Decimal(n) for n in ("0", "-1", "1.5", "39.99", "40", "100", "100", "250")]
        )
        units = pick([0, -3, 1, 1, 2, 2, 3, 3, 4, 4, 5, 8, 45, 130])
        gosb = pick([17, 17, 18, 29, 8647, 12345, 0])
        unit = pick([0, 1, 5, 6, 7, 123456])
        city = pick(CITIES)
        province = pick(["Тульская", "ТУЛЬСКАЯ", "Омская", ""])
        return {
            "stored_requests": [
                "R{}".format,
                self.moment,
                department,
                branch,
                pick([0, 50, 100]),
                pick([0, -5, 10, 60, 100, 300]),
                pick([0, 0, 1]),
                status,
                self.address,
                self.noise,
                self.noise,
            ],
            "stored_deliveries": [
                lambda n: f"R{n + self.rows // 3}",
                self.day,
                department,
                branch,
                cards,
                pick([0, 1]),
                self.noise,
            ],
            "stored_sales": [self.day, pick(EMPLOYEES), branch, pick([0]), city, units],
            "stored_balances": [
                branch,
                cards,
                pick([date(2020, 3, 20), *BOUNDARY_DATES]),
            ],
            "ticket_export": [
                int,
                self.ticket_id,
                pick(["Заказ SIM-карт", "Заказ SIM-карт", "заказ SIM-карт", ""]),
                self.form,
                pick(DAY_FIRST_DATES),
                status,
                pick(
                    ["12 Анна Ли (x)", "12 Пётр", "Анна", "1 2 Ann-Marie ", "1  ", ""]
                ),
                pick([*REGIONS, ""]),
                department,
            ],
            "auto_delivery_sheet": [
                int,
                pick(ISO_DATES),
                pick(SLASH_CODES),
                cards,
                self.ticket_id,
                department,
                self.noise,
            ],
            "urgent_delivery_sheet": [
                int,
                self.ticket_id,
                pick(DAY_FIRST_DATES),
                pick(AMOUNTS),
                pick(["Завершено", "Доставлен", "доставлен", "В пути", ""]),
                pick(["Доставлен", "Завершено", ""]),
            ],
            "branch_operations": [
                pick(
                    [
                        *BOUNDARY_DATES,
                        *(date(2020, m, d) for m in (3, 4, 6) for d in (4, 5, 6, 20)),
                    ]
                ),
                pick(BOUNDARY_DATES),
                pick([1.0, 1203.0, 12345678.0, 0.0, float("nan"), float("inf")]),
                pick(["Ли", "ЛИ", ""]),
                pick(["стажёр", ""]),
                pick(UNDERSCORE_CODES),
                pick([435, 557, 635, 701]),
                pick([118, 268, 268, 5]),
                units,
            ],
            "branch_list": [
                pick([*UNDERSCORE_CODES, "", "", ""]),
                gosb,
                unit,
                self.address,
                pick(LEGAL_ADDRESSES),
                pick(REGIONS),
                province,
                city,
                self.noise,
                self.noise,
                pick(NOTES),
            ],
            "branch_master": [
                pick(FIXED_WIDTH_CODES),
                pick(LEGAL_ADDRESSES),
                city,
                pick(STREETS),
                pick(HOUSE_NUMBERS),
                self.noise,
                pick(FIXED_WIDTH_CODES),
                pick([0.1, 0.1, 2.5, 1e-7, 7.0, float("nan"), float("-inf")]),
                province,
            ],
            "opening_hours": [
                pick([*REGIONS, "Головной офис", ""]),
                gosb,
                unit,
                pick([0, 0, 1, 2]),
                pick(["обслуживание юридических лиц", "обслуживание частных лиц", ""]),
                province,
                city,
                self.noise,
                pick(
                    [
                        date(2020, 3, 30) + timedelta(days)
                        for days in (0, 1, 5, 6, 7, 9, 15, 21)
                    ]
                ),
                pick(TIME_RANGES),
                pick(TIME_RANGES),
                self.noise,
                pick(PREFIXED_CODES),
            ],
            "divisions": [
                [17, 18, 8647, 12345].__getitem__,
                "Управление {}".format,
                REGIONS.__getitem__,
                ["cap", "les", "lea", "rec"].__getitem__,
            ],
            "delivery_statuses": [int, self.noise, pick(OUTCOMES)],
        }

    def pick(self, values: list) -> Callable[[int], object]:
        return lambda _: self.chance.choice(values)

    def noise(self, _: int) -> str:
        return "".join(self.chance.choices(NOISE_STRINGS, k=self.chance.randrange(4)))

    def day(self, _: int) -> date:
        if self.chance.random() < 0.1:
            return self.chance.choice(BOUNDARY_DATES)
        return date(2020, 3, 20) - timedelta(int(200 * self.chance.random() ** 2))

    def moment(self, row_index: int) -> datetime:
        time_of_day = self.chance.choice(
            [time(), time(2, 30), time(9), time(9), time(23, 59, 59)]
        )
        return datetime.combine(self.day(row_index), time_of_day)

    def department(self, _: int) -> str:
        return (
            f"D{self.chance.randrange(self.chance.choice([8, 5000, 5000, 5000, 5000]))}"
        )

    def ticket_id(self, _: int) -> str:
        template = self.chance.choice(["R{}"] * 7 + ["r{}", "R{} ", "R7", ""])
        return template.format(self.chance.randrange(self.rows * 3 // 2))

    def address(self, _: int) -> str:
        return ", ".join(map(self.chance.choice, (CITIES, STREETS, HOUSE_NUMBERS)))

    def form(self, row_index: int) -> str:
        choice = self.chance.choice
        fields = [
            f"Телефон: {choice(['+7 (000) 000-00-00', '', ' '])}",
            f"Здание: {choice([self.address(row_index), 'Заказ SIM-карт'])}",
            "Заказ SIM-карт",
            f"Количество: {choice(['100', '007', 'около 5', '9' * 20, '５'])}",
            f"Причина: {choice(REASONS)}",
            f"Остаток: {choice(['5', '120', '12 шт', '9' * 20])}",
            f"Отделение: {choice(DASH_CODES)}",
        ]
        sampled_fields = [
            field
            for field in fields * choice([1, 1, 1, 2])
            if self.chance.random() < 0.9
        ]
        return "".join(
            field + choice([" "] * 8 + [self.noise(row_index)])
            for field in sampled_fields
        )
