"""Cost of covering each station's capacity shortfall, based on available price quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.analyses.capacity.expansion import ExpansionPolicy, expansion_plan
from parcelscope.network import Network
from parcelscope.operators.joins import lookup
from parcelscope.schema import LONG, TEXT, make_schema
from parcelscope.sources.tables import locate_dataset, read_dataset
from parcelscope.workspace import materialize

QUOTES = "expansion_quotes"
QUOTE_SCHEMA = make_schema(
    quote_id=LONG,
    station_id=LONG,
    action=TEXT,
    fixed_eur=LONG,
    unit_eur=LONG,
    max_packages=LONG,
)


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read expansion quotes, each covering up to `max_packages` a day at a fixed and unit price."""
    return read_dataset(spark, *locate_dataset(spark, folder, QUOTES), QUOTE_SCHEMA)


def cheapest_expansion_offers(
    network: Network, quotes: DataFrame, policy: ExpansionPolicy = ExpansionPolicy()
) -> DataFrame:
    """Select the cheapest single offer covering each station's shortfall in the expansion plan.

    Rezoning is eligible only if neighbours can absorb the entire shortfall. Offers with an unknown
    action, a null or negative price, or a total cost of zero are ignored. Ties are broken by the
    lowest quote id. Stations with no eligible offer have null offer columns and need new quotes.
    """
    plan_df = expansion_plan(network, policy).withColumnRenamed(
        "action", "planned_action"
    )
    shortfalls_df = materialize(
        plan_df.select("station_id", "station_code", "shortfall", "planned_action")
    )
    cost = F.col("fixed_eur") + F.col("unit_eur") * F.col("shortfall").cast("double")
    is_feasible = F.col("action").isin(
        "upgrade", "new_station", F.col("planned_action")
    )
    covers_shortfall = F.coalesce(
        F.col("max_packages") >= F.col("shortfall"), F.lit(True)
    )
    has_valid_price = (F.least("fixed_eur", "unit_eur") >= 0) & (cost > 0)
    offers_df = lookup(quotes, shortfalls_df, ["station_id"], spread_by="quote_id")
    offers_df = offers_df.filter(
        is_feasible & covers_shortfall & has_valid_price
    ).withColumn("yearly_cost_eur", cost)
    cheapest_offer = F.min(F.struct("yearly_cost_eur", "quote_id", "action")).alias(
        "best"
    )
    selected_df = shortfalls_df.join(
        offers_df.groupBy("station_id").agg(cheapest_offer), "station_id", "left"
    )
    return selected_df.select(
        *shortfalls_df.columns, "best.quote_id", "best.action", "best.yearly_cost_eur"
    )
