"""The declared test suite over small hand-built tables, each with planted failures."""

from __future__ import annotations

from ingot.plans import quality
from tests.builders import feed, ts


def test_suite_finds_the_planted_failures_of_every_table(spark):
    rows = spark.createDataFrame
    landed = feed(spark, [dict(record_id=1, creation_timestamp=ts("2024-01-01")), dict(record_id=1, creation_timestamp=ts("2024-01-01")),
                          dict(record_id=2)])
    dims = {
        "dim_customer": rows([(1, "a", "e"), (2, "b", None)], "account_key long, user_identifier string, user_email string"),
        "dim_status": rows([(1, 1, "Completed"), (3, 7, "Completed")], "approval_key long, status_code int, status_detail string"),
        "dim_side": rows([(1, "BUY", "b"), (2, "HOLD", "h")], "direction_key long, direction_code string, direction_description string"),
        "dim_order_type": rows([(1, "LIMIT", "l"), (2, "LIMIT", "l")],
                               "operation_key long, operation_code string, operation_description string"),
        "dim_category": rows([(1, "GOLD", "GOLD", "USD", "GOLD/USD", "GTC"), (2, "GOLD", "GOLD", "USD", "GOLD/EUR", None)],
                             "category_key long, product_type string, category_level_1 string, category_level_2 string, "
                             "category_level_3 string, category_level_4 string"),
        "dim_provider": rows([(1, "p", "P", True, None, "Retired")],
                             "provider_key long, provider_code string, provider_name string, is_active boolean, "
                             "insert_timestamp timestamp_ntz, provider_status string"),
    }
    amounts = ", ".join(f"{c} double" for c in quality.FACT_AMOUNTS)
    keys = ", ".join(f"{c} long" for c, _ in quality.FACT_LINKS)
    fact = rows([(1, 5, ts("2024-01-02"), ts("2024-01-01"), 1.0, 1.0, 1.0, 2.0, 1.0, 0.5, -1.0, 1, 1, 1, 1, 1, 9)],
                f"id long, natural_key long, create_date timestamp_ntz, update_date timestamp_ntz, {amounts}, {keys}")
    day = ts("2024-01-01")
    stages = rows([(1, day.date(), day, 0, "Old", day, day, "x"), (1, day.date(), day, 1, "New Account", day, None, "y")],
                  "account_key long, activity_date date, first_activity_date timestamp_ntz, activity_day_number long, "
                  "account_stage string, stage_valid_from timestamp_ntz, stage_valid_to timestamp_ntz, scd_id string")
    profiles = rows([(8, day.date(), 1, 1, 2, None, 1.0, 1.0, "Moderate Activity", day, None, "x")],
                    "account_key long, detail_date date, unique_products long, unique_directions long, total_transactions long, "
                    "total_volume double, total_fees double, avg_transaction_size double, activity_profile string, "
                    "activity_valid_from timestamp_ntz, activity_valid_to timestamp_ntz, scd_id string")
    found = quality.quality_report(quality.declared_suite(landed, dims, fact, stages, profiles, ts("2024-02-01"))).collect()
    assert len({(r["table_name"], r["check_name"]) for r in found}) == len(found) >= 124
    failed = {}
    for r in found:
        if r["status"] == "fail":
            failed.setdefault(r["table_name"], {})[r["check_name"]] = r["failures"]
    assert failed == {
        "order_feed": {"not_null:creation_timestamp": 1, "unique_combination:record_id,creation_timestamp": 1},
        "dim_customer": {"not_null:user_email": 1},
        "dim_status": {"accepted_values:status_code": 1, "label:status_detail": 1, "sequential:approval_key": 1},
        "dim_side": {"accepted_values:direction_code": 1},
        "dim_order_type": {"unique:operation_code": 1, "unique:operation_code,operation_description": 1},
        "dim_category": {"relationship_where:category_key": 1},
        "dim_provider": {"accepted_values:provider_status": 1},
        "fact_orders": {"accepted_range:provider_fee": 1, "expression:executed_le_base": 1, "expression:updated_after_created": 1,
                        "relationship:provider_key": 1},
        # An empty version lets the next one start at the same time, which breaks the sequence too.
        "account_stage_history": {"history_sequence": 1, "accepted_values:account_stage": 1, "positive:activity_day_number": 1,
                                  "expression:valid_period": 1, "expression:stage_matches_rule": 1},
        "product_activity_history": {"relationship:account_key": 1, "not_null:total_volume": 1, "expression:profile_matches_rule": 1},
    }
