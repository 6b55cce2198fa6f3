"""Graph analysis of cardholders, cards and merchants: connected components and risk propagation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    substr,
    when,
    zeroifnull,
)

from cardrisk.functions.values import is_fraud
from cardrisk.operators.components import connected_components
from cardrisk.operators.groups import Groups
from cardrisk.operators.joins import lookup
from cardrisk.operators.windows import add_group_aggregates
from cardrisk.sources.scratch import materialize

PROPAGATION_STEPS = 10

_CHECKPOINT_INTERVAL = 5


def find_holder_groups(history: DataFrame) -> DataFrame:
    """Return each cardholder with the ID and size of its group, a connected component linked by shared cards."""
    groups_df = _find_member_components(
        history.filter(col("chid").isNotNull()), "chid", "cano"
    )
    return groups_df.drop("amount").toDF(
        "chid", "group_id", "holder_count", "card_count", "txn_count"
    )


def find_fraud_rings(history: DataFrame) -> DataFrame:
    """Return each defrauded card with its fraud ring, a connected component of cards and merchants linked by fraud."""
    fraud_df = history.filter(is_fraud()).dropna(subset=["cano", "mchno"])
    rings_df = _find_member_components(fraud_df, "cano", "mchno")
    return rings_df.toDF(
        "cano", "ring_id", "card_count", "merchant_count", "fraud_count", "fraud_amount"
    )


def _find_member_components(
    rows: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Return each member with its component's minimum member ID, member, link and row counts, and total amount."""
    # Prefixes prevent collisions between member and link IDs. A member with a null link gets a self-loop.
    member_node = concat(lit("m"), member_col)
    link_node = concat(lit("l"), link_col)
    edges_df = materialize(
        rows.groupBy(
            member_node.alias("a"), coalesce(link_node, member_node).alias("b")
        ).agg(count("*").alias("own_rows"), F.sum("conam").alias("own_amount"))
    )
    member_totals_df = edges_df.groupBy(col("a").alias("node")).agg(
        *[F.sum(name).alias(name) for name in ("own_rows", "own_amount")]
    )
    components_df = connected_components(edges_df)

    is_member = col("node").startswith("m")
    node_key = substr("node", lit(2))
    component_aggs = {
        "lowest": F.min(when(is_member, node_key)),
        "members": count_if(is_member),
        "links": count_if(~is_member),
        "rows": F.sum("own_rows"),
        "amount": F.sum(zeroifnull("own_amount")),
    }
    groups = Groups.of(components_df, "component", spread_by=["node"]).over(
        components_df.join(member_totals_df, "node", "left")
    )
    return (
        add_group_aggregates(groups, component_aggs)
        .filter(is_member)
        .select(node_key, *component_aggs)
    )


def propagate_risk(history: DataFrame, steps: int = PROPAGATION_STEPS) -> DataFrame:
    """Propagate risk from defrauded cards for one or more steps and return a score for every card and merchant.

    Each step sets a merchant's risk to the mean risk of its cards, then sets a card's risk to the average of its
    seed (1 if it has a fraud, otherwise 0) and the mean risk of its merchants. Edges are shuffled once by card and
    once by merchant. All steps in a query plan reuse those shuffles, so only the risk scores are reshuffled.
    """
    edges_df = materialize(history.select("cano", "mchno").dropna().distinct())
    seeds_df = materialize(
        history.filter(is_fraud())
        .select("cano", lit(1.0).alias("seed"))
        .dropna()
        .distinct()
    )
    edges_by_card, edges_by_merchant = Groups.several(
        edges_df, [["cano"], ["mchno"]], spread_by=["cano", "mchno"]
    )

    def average_neighbour_risk(
        edge_groups: Groups, risk_df: DataFrame, target_col: str
    ) -> DataFrame:
        joined_df = lookup(edge_groups, risk_df.select(*edge_groups.keys, "risk"))
        return joined_df.groupBy(target_col).agg(
            count("*").alias("neighbour_count"), avg(zeroifnull("risk")).alias("risk")
        )

    cards_df = seeds_df.withColumnRenamed("seed", "risk")
    for step in range(1, steps + 1):
        merchants_df = average_neighbour_risk(edges_by_card, cards_df, "mchno")
        if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
            merchants_df = materialize(merchants_df)
        cards_df = average_neighbour_risk(edges_by_merchant, merchants_df, "cano").join(
            seeds_df, "cano", "left"
        )
        cards_df = cards_df.withColumn("risk", zeroifnull("seed") / 2 + col("risk") / 2)
    return cards_df.select(*_node_columns("card", "cano")).union(
        merchants_df.select(*_node_columns("merchant", "mchno"))
    )


def _node_columns(node_type: str, key_col: str) -> list[Column]:
    return [
        lit(node_type).alias("kind"),
        col(key_col).alias("node_key"),
        col("neighbour_count"),
        col("risk"),
    ]
