"""Test column expressions against hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from stockflow.functions import addresses, dates, keys, quantities, text
from stockflow.functions.forms import extract_form_fields
from stockflow.settings import DEFAULTS, Settings
from tests.awkward import NBSP


@pytest.fixture
def check(spark):
    def assert_cases(function, cases, types="string"):
        """Check ``function`` against ``cases``, a map of argument(s) to expected value."""
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(types.split())
        )
        input_rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = spark.createDataFrame(input_rows, schema)
        actual = df.select(function(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in actual))) == cases

    return assert_cases


def test_zero_pad_does_not_truncate(check):
    cases = {"7": "0007", "123456": "123456", "": "0000", None: None}
    check(partial(text.zero_pad, width=4), cases)


def test_key_from_slash(check):
    cases = {
        "17/5": "0017_00005",
        "12345/7": "12345_00007",
        "1/2/3": "01/2_00003",
        "175": "175",
    }
    check(keys.key_from_slash, {**cases, "/": "0000_00000", None: None})


def test_key_from_underscores(check):
    cases = {
        "38_17_5": "0017_00005",
        "17_5": "0000_00005",
        "175": "0017_00175",
        "": "0000_00000",
    }
    check(keys.key_from_underscores, {**cases, "38_1_7_5": "01_7_00005", None: None})


def test_key_from_dashes(check):
    cases = {"38-17-5": "0017_00005", "38-17-5-9": "0017_00005", "38-17-5a": "0017_5a"}
    check(
        keys.key_from_dashes,
        {**cases, "17-5": "17_5", "175": "175", "--": "_", None: None},
    )


def test_key_from_fixed_width(check):
    cases = {
        "0380017005": "0017_00005",
        f"038 17{NBSP} 5 ": "0017_00005",
        "038": "0000_00000",
    }
    check(keys.key_from_fixed_width, {**cases, None: None})


def test_key_from_prefixed(check):
    check(
        keys.key_from_prefixed, {"038_17_5": "0017_00005", "038_175": None, "0_1": None}
    )


def test_key_falls_back_to_numeric_ids_then_planned_marker(check):
    cases = {
        ("38_17_5", 99, 9): "0017_00005",
        (None, 17, 5): "0017_00005",
        (None, 17, 0): "0017_new",
        (None, 17, None): "0017_new",
    }
    check(
        partial(keys.key_with_fallback, planned_unit="new"), cases, "string long long"
    )


def test_remaps_only_division_prefix_without_chaining(check):
    remap = partial(keys.remap_prefix, successors={"0029": "8647", "8647": "0001"})
    check(remap, {"0029_00029": "8647_00029", "0017_00029": "0017_00029", None: None})


def test_well_formed_keys(check):
    cases = {"0017_00005": True, "0017_00005\n": False, "17_5": False, None: False}
    check(keys.is_well_formed, cases)


def test_parses_day_first_timestamps(check):
    invalid_values = [
        "31.4.2020",
        "1.4.2020 24:00",
        "1.4.2020 9:00:60",
        "1.4.202",
        "1.4.2020\n",
        None,
    ]
    cases = {
        "1.4.20": datetime(2020, 4, 1),
        "29.02.2020 9:05": datetime(2020, 2, 29, 9, 5),
        "08.03.2020 02:30:15": datetime(2020, 3, 8, 2, 30, 15),
    }
    check(dates.parse_day_first, {**cases, **dict.fromkeys(invalid_values)})


def test_parses_iso_dates(check):
    invalid_values = [
        "-",
        "2020-02-30",
        "2020-4-1",
        "2020-04-01 25:00:00",
        "2020-04-01T10:00:00",
    ]
    cases = {"2020-04-01": date(2020, 4, 1), "2020-04-01 23:59:59": date(2020, 4, 1)}
    check(dates.parse_iso_date, {**cases, **dict.fromkeys(invalid_values)})


def test_last_date_in_text(check):
    cases = {"from 1.2.19 to 03.04.2020": "03.04.2020", "99.99.99999": "99.99.9999"}
    check(dates.last_date_in_text, {**cases, "none": "", None: ""})


def test_report_months_cross_year_boundary_and_current_month_is_open_ended(check):
    def build_month_flags(day):
        return F.array(
            *(
                dates.in_report_month(day, date(2020, 1, 31), months_back)
                for months_back in range(3)
            )
        )

    cases = {
        date(2021, 5, 1): [True, False, False],
        date(2019, 12, 31): [False, True, False],
        date(2019, 11, 1): [False, False, True],
        date(2019, 10, 31): [False, False, False],
    }
    check(build_month_flags, cases, "date")


def test_period_caption(check):
    cases = {
        (date(2021, 5, 5), date(2021, 5, 5)): "05 мая 2021г.",
        (
            date(2020, 12, 31),
            date(2021, 1, 8),
        ): "С 31 декабря 2020г. по 08 января 2021г.",
        (None, None): None,
    }
    check(dates.period_caption, cases, "date date")


def test_span_minutes(check):
    cases = {
        "9:00-18:30": 570,
        "20:00-02:00": 360,
        "00:00-24:00": 1440,
        "13:00-13:00": 0,
    }
    check(
        dates.span_minutes,
        {**cases, "09:00-24:01": None, "09.00-13.00": None, None: None},
    )


def test_counts_below_threshold_are_treated_as_packs(check):
    convert = partial(quantities.packs_to_cards, threshold=40, pack_size=100)
    check(convert, {39: 3900, 40: 40, 0: 0, -1: -100, None: None}, "int")


def test_converts_amounts_to_cards_without_precision_loss(check):
    cases = {"2000,00": 100, "30,00": Decimal("1.5"), "-1": Decimal("-0.05"), None: 0}
    edge_cases = {
        "9" * 16: Decimal("499999999999999.95"),
        "9" * 17: None,
        "12,50": None,
    }
    check(partial(quantities.amount_to_cards, price=20), {**cases, **edge_cases})


def test_hundredths_round_trip_exactly_and_overflow_to_null(check):
    def round_trip(cards):
        return quantities.from_hundredths(quantities.to_hundredths(cards))

    counts = map(Decimal, ["0.01", "-1.55", "9999999999999999.99"])
    check(round_trip, {count: count for count in counts}, "decimal(18,2)")
    check(round_trip, {7: 7, 2**63 - 1: None, -(2**63): None, None: None}, "long")


def test_employee_numbers_have_no_fraction_or_exponent(check):
    cases = {
        1203.0: "1203",
        12345678.0: "12345678",
        1e20: "1" + "0" * 20,
        float("inf"): None,
    }
    check(quantities.plain_digits, {**cases, None: None}, "double")


def test_extracts_short_client_names(check):
    extract_name = partial(text.first_match, pattern=DEFAULTS.client_name_pattern)
    check(extract_name, {"123 Anna Lee (x)": "Anna Lee ", "1 Пётр": "П", "Anna": None})


def test_strips_settlement_prefixes(check):
    cases = {
        "г. Тула": "тула",
        "пгт Мирный": "мирный",
        "Самара": "амара",
        "Р.П. Лес": "лес",
    }
    check(addresses.normalize_settlement, cases)


def test_address_agreement(check):
    legal_address = "300041, Тула, Мира, 12"
    cases = {
        (legal_address, "г. Тула", "12а"): True,
        (legal_address, "Г. ТУЛА", "1"): True,
        (legal_address, "г. Тула", None): True,
        (legal_address, "г. Тула", "41"): False,
        (legal_address, "г. Омск", "12"): False,
        (legal_address, None, "99"): True,
        (None, "г. Тула", "12"): True,
    }
    check(addresses.address_agrees, cases, "string string string")


def test_composed_addresses_skip_blank_parts(check):
    cases = {("Тула", None, "12"): "Тула, 12", ("Тула", "Мира", ""): "Тула, Мира"}
    check(
        addresses.compose_address,
        {**cases, (None, "", None): None},
        "string string string",
    )


def test_trigrams_cover_the_whole_text(check):
    check(
        text.trigrams,
        {"ababa": ["aba", "bab"], "мир1": ["мир", "ир1"], "ab": [], None: None},
    )


def fields_of(spark, form, settings=DEFAULTS):
    fields = extract_form_fields(F.lit(form).cast("string"), settings)
    return spark.range(1).withColumns(fields).drop("id").first().asDict()


def test_extracts_form_fields_at_end_of_long_text(spark):
    # The phone number is synthetic test data.
    form = (
        "Телефон: +7 000 Здание: Мира, 1 Заказ SIM-карт Количество: 150 "
        f"Причина: брак Остаток: 7 Отделение: 38-17-5{NBSP}спасибо"
    )
    assert fields_of(spark, "Количество: много\n" * 5000 + form) == {
        "order_count": 150,
        "balance": 7,
        "vsp_src": "38-17-5",
        "phone": "+7 000",
        "reason": "брак",
        "address": "Мира, 1 ",
    }


def test_missing_or_invalid_form_fields_use_defaults(spark):
    expected = {"order_count": 0, "balance": 0}
    expected |= dict.fromkeys(["vsp_src", "phone", "reason", "address"])
    assert fields_of(spark, None) == expected
    assert (
        fields_of(spark, f"Количество: {'9' * 20} Остаток: 5 шт Отделение: 17")
        == expected
    )


def test_only_line_feed_terminates_form_line(spark):
    assert fields_of(spark, "Здание: Мира\r1\r\nдалее")["address"] == "Мира\r1\r"


def test_form_label_regex_matches_multiple_spellings(spark):
    settings = Settings.from_toml('quantity_label = "Нужно ...-карт|Cards"')
    forms = ["Нужно SIM-карт: 25", "Нужно СИМ-карт: 25", "Количество: 1 Cards: 25"]
    assert [fields_of(spark, form, settings)["order_count"] for form in forms] == [
        25
    ] * 3
