"""Business labels, codes and thresholds used by the jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Labels, code lists and thresholds. Every job accepts an instance or uses ``DEFAULTS``."""

    urgent_title: str = "Заказ SIM-карт"

    # The heading and six field labels of the help desk form. They are regular expressions
    # without capturing groups, so that one label can match several spellings.
    form_heading: str = "Заказ SIM-карт"
    phone_label: str = "Телефон"
    address_label: str = "Здание"
    quantity_label: str = "Количество"
    reason_label: str = "Причина"
    stock_label: str = "Остаток"
    branch_label: str = "Отделение"
    # Captures the requester's name, which follows an employee number.
    client_name_pattern: str = r" ([a-zA-Zа-яА-Я\- ]+)"

    # Status values used by the help desk and the courier.
    closed_statuses: Sequence[str] = ("Закрыто", "Выполнено")
    delivered_states: Sequence[str] = ("Завершено", "Доставлен")
    delivered_statuses: Sequence[str] = ("Доставлен",)

    # Warehouse product and operation codes that together identify a card sale.
    card_products: Sequence[int] = (435, 557, 558, 559, 613, 635)
    sale_operations: Sequence[int] = (118, 268)

    # Retired division codes and their successors, applied to sales and automatic deliveries.
    division_successors: Mapping[str, str] = field(
        default_factory=lambda: {"0029": "8647"}
    )

    # Delivery counts below ``pack_threshold`` are in packs; the courier reports monetary amounts.
    pack_threshold: int = 40
    pack_size: int = 100
    card_price: int = 20

    history_start: date = date(2015, 1, 1)
    reload_days: int = 14

    # Review rules. Setting a flag to an empty string disables its rule.
    repeat_days: int = 14
    surplus_floor: int = 90
    surplus_ratio: float = 1.5
    repeat_flag: str = "repeat"
    delivered_flag: str = "delivered_this_month"
    surplus_flag: str = "surplus"

    # Output labels and match strings for the directory and the duty schedule.
    planned_unit: str = "новое"
    address_match: str = "Совпадает"
    address_mismatch: str = "Не совпадает"
    corporate_category: str = "обслуживание юридических лиц"
    caption_suffix: str = ""
    metro_regions: Sequence[str] = ("cap",)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML, overriding the defaults. Unknown keys raise ``TypeError``."""
        return cls(**tomllib.loads(text))


DEFAULTS = Settings()
