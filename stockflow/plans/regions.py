"""Map divisions to their regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.keys import DIVISION_WIDTH, division_code

UNKNOWN_REGION = "unknown"


def with_region(
    df: DataFrame, divisions: DataFrame, default: str | None = None
) -> DataFrame:
    """Add the region (``tb``) for each row's ``division`` code, falling back to ``default``."""
    regions = divisions.select(division_code(F.col("gosb")).alias("division"), "tb")
    # Safe to broadcast: division numbers are unique, so under 11,000 have a four-character code.
    region_lookup = regions.filter(F.length("division") == DIVISION_WIDTH)
    joined = df.join(F.broadcast(region_lookup), "division", "left")
    return joined.withColumn("tb", F.coalesce("tb", F.lit(default)))
