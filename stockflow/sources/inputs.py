"""Readers for business input files, with their formats, sheets, headers and column letters.

Export readers take a ``numbered`` flag. If true, the files contain a ``row_no`` column;
if false, ``row_no`` is derived from each row's position, with files ordered by name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockflow import schemas
from stockflow.sources.delimited import read_csv
from stockflow.sources.workbooks import (
    DAY_FIRST_DATE_FORMAT,
    read_workbook_columns,
    read_workbooks,
)

LEGACY_ENCODING = "windows-1251"
DELIVERY_SHEET = "Sheet1"

# Headers exported by the source systems. A file may use either these or the column names.
TICKET_HEADERS = {
    "id": "Код",
    "short_desc": "Краткое описание",
    "full_desc": "Описание",
    "dttm": "Время регистрации",
    "status": "Статус",
    "client": "Внутренний Клиент",
    "tb": "Организация",
    "dep_id": "ID подразделения ВК",
}
AUTO_SHEET_HEADERS = {
    "dt": "Дата поставки",
    "vsp": "ВСП",
    "delivery_cnt": "Кол-во доставл",
    "id": "ID Обращения",
    "dep_id": "ID Организации ВК",
    "status": "Статус",
}
URGENT_SHEET_HEADERS = {
    "id": "Номер заказа",
    "dt": "Дата доставки",
    "amount": "Оценочная сумма",
    "delivery_state": "Состояние",
    "order_status": "Статус заказа",
}
HOURS_HEADERS = {"worktime": "work_time"}

# Excel column letters of the required columns in the two wide workbooks.
BRANCH_LIST_LETTERS = {
    "D": "urf_code",
    "F": "gosb",
    "G": "vsp",
    "J": "fact_address",
    "K": "ul_address",
    "M": "tb_name",
    "N": "subj_rf",
    "P": "city",
    "R": "vsp_format",
    "V": "actions",
    "AH": "kun",
}
MASTER_LETTERS = {
    "A": "vsp_code",
    "M": "ul_address",
    "S": "city",
    "T": "street",
    "U": "house",
    "V": "address_add",
    "Y": "near_vsp",
    "Z": "near_vsp_dist",
    "CZ": "subj_rf",
}


def read_tickets(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read help desk ticket exports from quoted UTF-8 CSV."""
    return read_csv(
        spark, path, aliases=TICKET_HEADERS, **_rows(schemas.TICKET_EXPORT, numbered)
    )


def read_auto_sheet(
    spark: SparkSession,
    path: str,
    numbered: bool = True,
    sheet: str | int = DELIVERY_SHEET,
) -> DataFrame:
    """Read the automatic replenishment sheet from workbooks."""
    schema_kwargs = _rows(schemas.AUTO_SHEET, numbered)
    return read_workbooks(
        spark, path, sheet=sheet, aliases=AUTO_SHEET_HEADERS, **schema_kwargs
    )


def read_auto_csv(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read the automatic replenishment sheet from UTF-8 CSV."""
    return read_csv(
        spark, path, aliases=AUTO_SHEET_HEADERS, **_rows(schemas.AUTO_SHEET, numbered)
    )


def read_urgent_sheet(
    spark: SparkSession,
    path: str,
    numbered: bool = True,
    sheet: str | int = DELIVERY_SHEET,
) -> DataFrame:
    """Read the courier report from workbooks. Date cells are formatted day-first, like text dates."""
    schema_kwargs = _rows(schemas.URGENT_SHEET, numbered)
    return read_workbooks(
        spark,
        path,
        sheet=sheet,
        aliases=URGENT_SHEET_HEADERS,
        date_format=DAY_FIRST_DATE_FORMAT,
        **schema_kwargs
    )


def read_urgent_csv(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read the courier report from UTF-8 CSV."""
    schema_kwargs = _rows(schemas.URGENT_SHEET, numbered)
    return read_csv(spark, path, aliases=URGENT_SHEET_HEADERS, **schema_kwargs)


def read_branch_list(spark: SparkSession, path: str, sheet: str | int = 0) -> DataFrame:
    return read_workbook_columns(
        spark, path, schemas.BRANCH_LIST, BRANCH_LIST_LETTERS, sheet
    )


def read_master(spark: SparkSession, path: str, sheet: str | int = 0) -> DataFrame:
    return read_workbook_columns(
        spark, path, schemas.BRANCH_MASTER, MASTER_LETTERS, sheet
    )


def read_master_csv(
    spark: SparkSession, path: str, encoding: str = LEGACY_ENCODING
) -> DataFrame:
    return read_csv(spark, path, schemas.BRANCH_MASTER, encoding)


def read_divisions(spark: SparkSession, path: str, sheet: str | int = 0) -> DataFrame:
    return read_workbooks(spark, path, schemas.DIVISIONS, sheet)


def read_hours(
    spark: SparkSession, path: str, encoding: str = LEGACY_ENCODING
) -> DataFrame:
    return read_csv(spark, path, schemas.OPENING_HOURS, encoding, HOURS_HEADERS)


def read_hours_workbooks(
    spark: SparkSession, path: str, sheet: str | int = 0
) -> DataFrame:
    """Read the branches' own opening hours sheets, which identify a branch only by ``vsp_name``."""
    return read_workbooks(spark, path, schemas.BRANCH_HOURS, sheet, HOURS_HEADERS)


def _rows(schema: StructType, numbered: bool) -> dict[str, object]:
    if numbered:
        return {"schema": schema}
    return {
        "schema": StructType([f for f in schema if f.name != "row_no"]),
        "position": "row_no",
    }
