"""Input table schemas and derived feature names."""

# Transaction schema, as reported by the card network.
TRANSACTION_TYPES = {
    "txkey": "string",  # transaction key
    "locdt": "int",  # day index, not a calendar date
    "loctm": "int",  # time of day as HHMMSS without leading zeros
    "chid": "string",  # cardholder
    "cano": "string",  # card
    "conam": "double",  # amount
    "mcc": "int",  # merchant category code
    "mchno": "string",  # merchant
    "acqic": "string",  # acquiring bank
    "scity": "int",  # city
    "stocn": "int",  # country
    "contp": "int",  # transaction type
    "etymd": "int",  # entry mode
    "ecfg": "int",  # online flag
    "insfg": "int",  # instalment flag
    "stscd": "int",  # status code
    "hcefg": "int",  # payment method
    "csmcu": "int",  # currency
    "flg_3dsmk": "int",  # 3-D Secure flag
    "bnsfg": "int",  # bonus flag
    "flbmk": "int",  # fallback flag
    "ovrlt": "int",  # over-limit flag
    "iterm": "int",  # number of instalments
}

# Batch file schema: `label` is 1 for fraud, 0 for legitimate and null if not yet known.
LABELLED_TYPES = {**TRANSACTION_TYPES, "label": "int"}

# History table schema: `batch` is the batch number and `seq` is the input order within a batch.
HISTORY_TYPES = {**LABELLED_TYPES, "batch": "int", "seq": "bigint"}

TABLE_TYPES = {
    "card_txns": HISTORY_TYPES,
    "key_template": {"txkey": "string", "seq": "bigint"},
    "legacy_scores": {"txkey": "string", "label": "int", "score": "double"},
    "txn_feed": {**TRANSACTION_TYPES, "sent_second": "bigint"},
    "label_reports": {
        "report_id": "bigint",
        "txkey": "string",
        "label": "int",
        "report_day": "int",
    },
    "csv_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
}

# Batches up to and including this one are labelled; later batches are for scoring.
LAST_LABELLED_BATCH = 2

# The 29 behavioural features, keyed by the step that derives them.
FEATURE_STEPS = {
    "card_share_features": (
        "card_transaction_count",
        "customer_total_transactions",
        "card_transaction_ratio_before_30",
        "card_transaction_ratio_after_30",
        "ratio_change",
    ),
    "usage_cycle_features": (
        "previous_transaction_date",
        "days_since_last_transaction",
        "total_transactions",
        "first_use_date",
        "last_use_date",
        "days_active",
        "average_use_frequency",
    ),
    "amount_spread_features": ("mad_conam", "conam_diff_from_mad"),
    "seconds_since_last": ("difference_seconds",),
    "card_interval_stats": ("avg_interval", "std_interval"),
    "category_features": (
        "median_conam_per_mcc",
        "conam_diff_mcc",
        "mcc_count_per_cano",
        "mcc_freq_ratio",
    ),
    "merchant_features": (
        "median_conam_per_mchno",
        "conam_diff_mchno",
        "mchno_count_per_cano",
        "mchno_freq_ratio",
    ),
    "place_scores": ("city_score", "country_score"),
    "clock_features": ("hour", "loctm_seconds"),
}

FEATURES = tuple(name for names in FEATURE_STEPS.values() for name in names)


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
