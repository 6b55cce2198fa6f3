"""Investigation queries for fraud analysts: anomalous card behaviour, high-risk merchants and linked cases."""
