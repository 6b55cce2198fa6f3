"""Investigation jobs exposed as named queries over the transaction history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.features.table import add_clock_features
from cardrisk.investigation import behaviour, merchants, network
from cardrisk.investigation.patterns import mine_risky_patterns
from cardrisk.investigation.switching import detect_card_switches
from cardrisk.modeling.inputs import CATEGORICAL_INPUTS, ModelInputs, is_training_row
from cardrisk.sources.tables import read_history


def card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of rapid transactions on a single card."""
    return behaviour.detect_bursts(read_history(spark, data_dir))


def place_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each card's city and country changes, with the elapsed time and whether the location is new."""
    return behaviour.detect_location_changes(read_history(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect amount outliers per card, merchant and category."""
    return behaviour.detect_amount_outliers(read_history(spark, data_dir))


def interval_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusually short or long time gaps between a card's transactions."""
    return behaviour.detect_gap_outliers(read_history(spark, data_dir))


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's volume, card count, median amount, night-time share and fraud metrics."""
    return merchants.build_merchant_profiles(read_history(spark, data_dir))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where multiple cards were used shortly before their first fraud."""
    return merchants.find_common_purchase_points(read_history(spark, data_dir))


def card_switch_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how cardholders shift their spending to other cards after a fraud."""
    return detect_card_switches(read_history(spark, data_dir))


def linked_holder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cardholders who are linked through shared cards and can be treated as one customer."""
    return network.find_holder_groups(read_history(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards into fraud rings by the merchants where the fraud occurred."""
    return network.find_fraud_rings(read_history(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from defrauded cards through shared merchants to rank those with no known fraud."""
    return network.propagate_risk(read_history(spark, data_dir))


def mine_fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the labelled batches for minimal patterns of up to ten categorical inputs with a fraud rate above 50%."""
    labelled_df = add_clock_features(read_history(spark, data_dir)).filter(
        is_training_row()
    )
    return mine_risky_patterns(
        ModelInputs(numeric=()).select(labelled_df, "label"), CATEGORICAL_INPUTS
    )
