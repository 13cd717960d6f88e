"""The branch directory: a hand-kept list reconciled with master data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.addresses import address_agrees, compose_address
from stockflow.functions.dates import last_date_in_text
from stockflow.functions.keys import (
    division_code,
    extract_division_code,
    key_from_fixed_width,
    key_with_fallback,
)
from stockflow.functions.text import blanks_to_null, matching_labels_array
from stockflow.operators.joins import join_dimension, join_repeated
from stockflow.scratch import row_count
from stockflow.settings import DEFAULTS, Settings

# The directory's columns, in the order in which it is published.
DIRECTORY_COLUMNS = (
    "tb_name",
    "gosb_name",
    "vsp_mod",
    "subj_rf",
    "city",
    "street",
    "house",
    "address_add",
    "ul_address",
    "adr_equal",
    "vsp_format",
    "actions",
    "plan_dt_open",
    "plan_dt_close",
    "dt_close",
    "kun",
    "dt_kun",
    "fact_address",
)
_MANUAL_ENTRY_COLUMNS = ("plan_dt_open", "plan_dt_close", "dt_close")
_COMPARED_COLUMNS = ("subj_rf", "city", "ul_address")
_SHARED_COLUMNS = (*_COMPARED_COLUMNS, "fact_address")


def normalize_branch_list(
    branch_list: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The list with a key (``vsp_mod``), a padded division and the last date in its notes.

    Where a branch has a code, the code overrules the division column.
    """
    code = F.col("urf_code")
    numbered = F.zeroifnull("gosb")
    key = key_with_fallback(code, numbered, F.col("vsp"), settings.planned_unit)
    division = F.when(code.isNull(), division_code(numbered)).otherwise(
        extract_division_code("vsp_mod")
    )
    return (
        blanks_to_null(branch_list)
        .withColumn("vsp_mod", key)
        .withColumns({"gosb": division, "dt_kun": last_date_in_text(F.col("kun"))})
    )


def master_addresses(master: DataFrame) -> DataFrame:
    """Master data with its own key, its nearest neighbour's key and a composed street address."""
    # An apostrophe is how a spreadsheet user stops a house number from turning into a date.
    cleaned = blanks_to_null(master).withColumn("house", F.replace("house", F.lit("'")))
    return cleaned.select(
        "vsp_code",
        key_from_fixed_width(F.col("vsp_code")).alias("vsp_mod"),
        "subj_rf",
        "city",
        "street",
        "house",
        "address_add",
        "ul_address",
        compose_address(F.col("city"), F.col("street"), F.col("house")).alias(
            "fact_address"
        ),
        key_from_fixed_width(F.col("near_vsp")).alias("near_key"),
        "near_vsp_dist",
    )


def with_address_match_flag(
    branches: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``adr_equal``: whether ``ul_address`` names the row's own ``city`` and ``house``."""
    agrees = address_agrees(F.col("ul_address"), F.col("city"), F.col("house"))
    verdict = F.when(agrees, settings.address_match).otherwise(
        settings.address_mismatch
    )
    return branches.withColumn("adr_equal", verdict)


def build_branch_directory(
    branch_list: DataFrame,
    master: DataFrame,
    divisions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Every listed branch with its division's name, its best known address and a verdict on it.

    Master data wins wherever it has a value. A branch that master data repeats appears once per
    repeat, so that the conflict is seen. The result is text throughout, with ``''`` for null.
    """
    official = master_addresses(master).withColumnsRenamed(
        {name: f"master_{name}" for name in _SHARED_COLUMNS}
    )
    names = divisions.select(division_code(F.col("gosb")).alias("gosb"), "gosb_name")
    matched = join_repeated(
        normalize_branch_list(branch_list, settings), official, ["vsp_mod"], "left"
    )
    reconciled = (
        join_dimension(matched, names, ["gosb"], row_count(divisions))
        .withColumns(
            {name: F.coalesce(f"master_{name}", name) for name in _SHARED_COLUMNS}
        )
        .withColumns(dict.fromkeys(_MANUAL_ENTRY_COLUMNS, F.lit("")))
    )
    return (
        with_address_match_flag(reconciled, settings)
        .select(*DIRECTORY_COLUMNS)
        .fillna("")
    )


def directory_conflicts(
    branch_list: DataFrame, master: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keys that are missing, repeated or described differently in the list and master data.

    Some list value differs from some master value exactly when the least of one side differs from
    the greatest of the other, so repeated rows are never paired up.
    """

    def summary(rows: DataFrame, side: str) -> DataFrame:
        return (
            rows.filter(F.col("vsp_mod").isNotNull())
            .groupBy("vsp_mod")
            .agg(
                F.count("*").alias(f"{side}_rows"),
                *(
                    F.min(F.lower(name)).alias(f"{side}_min_{name}")
                    for name in _COMPARED_COLUMNS
                ),
                *(
                    F.max(F.lower(name)).alias(f"{side}_max_{name}")
                    for name in _COMPARED_COLUMNS
                ),
            )
        )

    def differs(name: str) -> Column:
        return (F.col(f"list_min_{name}") != F.col(f"master_max_{name}")) | (
            F.col(f"list_max_{name}") != F.col(f"master_min_{name}")
        )

    issues = {
        "not_in_master": F.col("master_rows") == 0,
        "not_in_list": F.col("list_rows") == 0,
        "repeated_in_list": F.col("list_rows") > 1,
        "repeated_in_master": F.col("master_rows") > 1,
        **{name: differs(name) for name in _COMPARED_COLUMNS},
    }
    return (
        summary(normalize_branch_list(branch_list, settings), "list")
        .join(summary(master_addresses(master), "master"), "vsp_mod", "full")
        .fillna(0, ["list_rows", "master_rows"])
        .withColumn("issue", F.explode(matching_labels_array(issues)))
        .select("vsp_mod", "issue", "list_rows", "master_rows")
    )
