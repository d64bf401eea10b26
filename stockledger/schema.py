"""Column lists, declared input schemas and report definitions."""

from pyspark.sql import types as T

# The ten printed cells of a statement line, in file order.
RAW_CELLS = [
    "item",
    "opening_quantity",
    "opening_value",
    "receipt_quantity",
    "receipt_value",
    "issue_quantity",
    "issue_value",
    "closing_quantity",
    "closing_value",
    "stale_stock",
]

QUANTITIES = [
    "opening_quantity",
    "receipt_quantity",
    "issue_quantity",
    "closing_quantity",
    "stale_stock",
]
VALUES = ["opening_value", "receipt_value", "issue_value", "closing_value"]
# The nine numeric measures in file order.
MEASURES = RAW_CELLS[1:]

# Short suffixes used by the growth report for the four values.
VALUE_SUFFIX = {
    "opening_value": "ov",
    "receipt_value": "rv",
    "issue_value": "iv",
    "closing_value": "cv",
}

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Lines that carry these item texts (after trimming spaces) are report furniture.
MARKER_ITEMS = ["TOTAL", "ITEM DESCRIPTION", "itemdescri"]

STATEMENT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("depot", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("checksum", T.StringType()),
    ]
)

STATEMENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("depot", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_CELLS]
)

PRODUCT_LIST_SCHEMA = T.StructType(
    [
        T.StructField("sno", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("company", T.StringType()),
    ]
)

PRODUCT_LIST_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

LEDGER_COLUMNS = ["line_id", "depot", "inventory_month", "item"] + MEASURES

# The eight stock reports: folder name, producing operator, DDL schema, sort keys.
REPORTS = {
    "monthly_values_companywise": (
        "company_monthly_values",
        "company_name string, inventory_month date, month string, opening_value double, "
        "receipt_value double, issue_value double, closing_value double",
        [("inventory_month", "asc"), ("closing_value", "desc"), ("company_name", "asc")],
    ),
    "monthly_values_vs_growth_rate": (
        "monthly_growth",
        "inventory_month date, month string, total_opening_value double, MoM_growth_percent_ov double, "
        "total_receipt_value double, MoM_growth_percent_rv double, total_issue_value double, "
        "MoM_growth_percent_iv double, total_closing_value double, MoM_growth_percent_cv double",
        [("inventory_month", "asc")],
    ),
    "monthly_values_vs_moving_avg": (
        "monthly_moving_average",
        "inventory_month date, month string, total_opening_value double, avg_opening_value double, "
        "total_receipt_value double, avg_receipt_value double, total_issue_value double, "
        "avg_issue_value double, total_closing_value double, avg_closing_value double",
        [("inventory_month", "asc")],
    ),
    "monthly_company_total_vs_moving_avg": (
        "company_moving_average",
        "company_name string, inventory_month date, month string, total_opening_value double, "
        "avg_opening_value double, total_receipt_value double, avg_receipt_value double, "
        "total_issue_value double, avg_issue_value double, total_closing_value double, "
        "avg_closing_value double",
        [("inventory_month", "asc"), ("company_name", "asc")],
    ),
    "monthly_inventory_turnover_ratio": (
        "monthly_turnover",
        "inventory_month date, month string, inventory_turnover_ratio double",
        [("inventory_month", "asc")],
    ),
    "company_inventory_turnover_ratio": (
        "company_turnover",
        "company_name string, inventory_month date, month string, total_opening_value double, "
        "total_issue_value double, total_closing_value double, inventory_turnover_ratio double",
        [("company_name", "asc"), ("inventory_month", "asc")],
    ),
    "inventory_turnover_ratio_vs_avg_ratio": (
        "company_rolling_turnover",
        "company_name string, inventory_month date, inventory_turnover_ratio double, "
        "avg_inventory_turnover_ratio double",
        [("company_name", "asc"), ("inventory_month", "asc")],
    ),
    "days_sales_inventory": (
        "days_sales_of_inventory",
        "item string, company_name string, days_sales_of_inventory double, zero_inventory_count bigint",
        [("company_name", "asc"), ("days_sales_of_inventory", "desc"), ("item", "asc")],
    ),
}
