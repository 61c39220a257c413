"""Defaults shared by the jobs. Every value can be overridden by an argument."""

from __future__ import annotations

from dataclasses import dataclass

# The 13 model inputs in the order of the model's feature vector.
FEATURE_NAMES = (
    "user_txn_count_1h",
    "user_txn_count_24h",
    "user_avg_amount_7d",
    "user_amount_zscore_7d",
    "user_unique_merchants_24h",
    "merchant_txn_count_1h",
    "device_user_count_24h",
    "is_new_device_for_user",
    "city_change_flag_24h",
    "amount",
    "hour_of_day",
    "is_weekend",
    "is_international",
)

# Allowed values of the enumerated payment and label columns.
CATEGORIES = ("retail", "food", "travel", "entertainment", "other")
CHANNELS = ("mobile", "web", "atm", "phone")
CURRENCIES = ("USD", "EUR", "GBP", "CAD")
LABEL_SOURCES = ("chargeback", "manual_review", "model_approved")
RISK_BANDS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
DECISIONS = ("manual_review", "monitor", "approve")

# Risk band lower bounds (inclusive), highest first, and the decision of each band.
BAND_CUTOFFS = (("CRITICAL", 0.85), ("HIGH", 0.65), ("MEDIUM", 0.35))
BAND_DECISIONS = {
    "CRITICAL": "manual_review",
    "HIGH": "manual_review",
    "MEDIUM": "monitor",
    "LOW": "approve",
}

# Prior risk of each merchant category used by the model-free heuristic score.
CATEGORY_RISK = {
    "retail": 0.55,
    "food": 0.20,
    "travel": 0.45,
    "entertainment": 0.65,
    "other": 0.30,
}

HOUR = 3600
DAY = 86400
WEEK = 7 * DAY


@dataclass(frozen=True)
class Settings:
    maturity_days: int = 7
    production_version: str = "production_model_v1"
    scoring_version: str = "risk_lr_2025_04"
    review_capacity: int = 500
    top_k: int = 100
    class_threshold: float = 0.5
    seed: int = 42
    psi_bins: int = 10
    psi_floor: float = 1e-6
    baseline_fraction: float = 0.7
    extraction_time: str = "2025-04-02 00:00:00"


DEFAULTS = Settings()
