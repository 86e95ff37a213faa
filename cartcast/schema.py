"""Behaviour codes, column groups and DDL schemas shared across tables."""

VIEW, FAVORITE, CART, PURCHASE = CODES = (1, 2, 3, 4)

PAIR_KEY = ["user_id", "item_id"]
DAY_PAIR_KEY = ["time_day", *PAIR_KEY]
ACTION_COLUMNS = [*PAIR_KEY, "behavior_type", "event_time"]
EVENT_COLUMNS = [*PAIR_KEY, "behavior_type", "event_hour", "time_day"]
COUNT_COLUMNS = [f"type_{code}" for code in CODES]
MASK_COLUMNS = [f"hours_{code}" for code in CODES]
FEATURE_COLUMNS = [f"t{number}" for number in range(1, 10)]


def build_ddl(columns: list[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same data type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


PAIR_DDL = build_ddl(PAIR_KEY, "bigint")
ACTION_DDL = f"{PAIR_DDL}, behavior_type int, event_time string"
DELIVERY_DDL = f"delivery_id bigint, received_at timestamp_ntz, {ACTION_DDL}"
EVENT_DDL = f"{PAIR_DDL}, behavior_type int, event_hour timestamp_ntz, time_day date"
TOTALS_DDL = f"{PAIR_DDL}, {build_ddl(COUNT_COLUMNS, 'bigint')}"
MASKS_DDL = build_ddl(MASK_COLUMNS, "int")
FEATURES_DDL = build_ddl(FEATURE_COLUMNS, "double")
SCORE_DDL = "probability double, prediction double"
