"""Parse the help desk export and the two delivery sheets into typed rows."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.functions.dates import parse_day_first, parse_iso_date
from stockflow.functions.forms import extract_form_fields
from stockflow.functions.keys import key_from_dashes, key_from_slash, remap_prefix
from stockflow.functions.quantities import amount_to_cards, packs_to_cards
from stockflow.functions.text import blanks_to_null, first_match
from stockflow.operators.joins import lookup
from stockflow.operators.ranking import last_per_key
from stockflow.settings import DEFAULTS, Settings


def extract_ticket_fields(
    tickets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the six labelled form fields from each ticket, keeping its ``row_no``."""
    fields = extract_form_fields(F.col("full_desc"), settings)
    return tickets.withColumns(fields).select("row_no", *fields)


def parse_tickets(
    tickets: DataFrame,
    since: date | datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse each ticket row into a typed request, keeping its reason and region.

    Unparseable timestamps and branch codes become null without dropping the row. If ``since`` is
    set, tickets with an earlier or null registration time are filtered out.
    """
    parsed = blanks_to_null(tickets).withColumn("dttm", parse_day_first(F.col("dttm")))
    if since is not None:
        parsed = parsed.filter(
            F.col("dttm") >= F.lit(since.isoformat()).cast(schemas.LOCAL_TIME)
        )
    requests = parsed.withColumns(
        extract_form_fields(F.col("full_desc"), settings)
    ).withColumns(
        {
            "vsp": key_from_dashes(F.col("vsp_src")),
            "client_short": first_match(F.col("client"), settings.client_name_pattern),
            "order_type": request_type(settings),
        }
    )
    return requests.select("row_no", *schemas.REQUESTS.names, "reason", "tb")


def request_type(settings: Settings = DEFAULTS) -> Column:
    """Classify a ticket as urgent or automatic by an exact match on its title."""
    is_urgent = F.col("short_desc") == settings.urgent_title
    return F.when(is_urgent, schemas.URGENT_REQUEST).otherwise(
        schemas.AUTOMATIC_REQUEST
    )


def sheet_branch_key(code: Column, settings: Settings = DEFAULTS) -> Column:
    """Convert a sheet's branch code to a key, mapping retired divisions to their successors."""
    return remap_prefix(key_from_slash(code), settings.division_successors)


def clean_auto_deliveries(sheet: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse each automatic-replenishment row into a typed delivery with its quantity in cards."""
    card_count = packs_to_cards(
        F.col("delivery_cnt"), settings.pack_threshold, settings.pack_size
    )
    deliveries = blanks_to_null(sheet).withColumns(
        {
            "dt": parse_iso_date(F.col("dt")),
            "vsp": sheet_branch_key(F.col("vsp"), settings),
            "delivery_cnt": card_count,
            "delivery_type": F.lit(schemas.AUTOMATIC_DELIVERY),
            "is_delivered": F.when(card_count > 0, 1),
        }
    )
    return deliveries.select("row_no", *schemas.DELIVERIES.names, "is_delivered")


def parse_courier_parcels(sheet: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse each courier report row into a typed parcel. The report has no branch column."""
    state = F.col("delivery_state")
    status = F.col("order_status")
    is_delivered = state.isin(*settings.delivered_states) | status.isin(
        *settings.delivered_statuses
    )
    return blanks_to_null(sheet).select(
        "row_no",
        "id",
        F.to_date(parse_day_first(F.col("dt"))).alias("dt"),
        amount_to_cards(F.col("amount"), settings.card_price).alias("delivery_cnt"),
        F.lit(schemas.URGENT_DELIVERY).alias("delivery_type"),
        F.concat(state, F.lit(";"), status).alias("status"),
        F.when(is_delivered, 1).alias("is_delivered"),
    )


def clean_urgent_deliveries(
    sheet: DataFrame, requests: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse courier parcels and look up their branch and department by request ``id``."""
    parcels = parse_courier_parcels(sheet, settings)
    enriched = lookup(parcels, requests.select("id", "vsp", "dep_id"), ["id"])
    return enriched.select("row_no", *schemas.DELIVERIES.names, "is_delivered")


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the highest ``row_no`` and dropping null or empty ids."""
    return last_per_key(df.filter(F.col("id") != ""), ["id"], ["row_no"])
