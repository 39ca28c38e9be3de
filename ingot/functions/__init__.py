"""Column expressions shared by the warehouse models."""

from ingot.functions.labels import (
    ACCOUNT_STAGES,
    account_stage,
    account_status,
    activity_profile,
    balance_status,
    flow_status,
    net_position_change,
    order_day,
    safe_ratio,
    side_label,
    status_label,
    trim_key,
    type_label,
)

__all__ = [
    "ACCOUNT_STAGES",
    "account_stage",
    "account_status",
    "activity_profile",
    "balance_status",
    "flow_status",
    "net_position_change",
    "order_day",
    "safe_ratio",
    "side_label",
    "status_label",
    "trim_key",
    "type_label",
]
