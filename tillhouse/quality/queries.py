"""Data quality reports for the lake or extract in `source`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tillhouse.datasets import (
    ALL_DATASETS,
    CLICKSTREAM,
    CUSTOMERS,
    DAILY_DATASETS,
    ORDERS,
    Dataset,
)
from tillhouse.functions.text import ID_WIDTH, fit
from tillhouse.operators.frames import prepend_labels, to_client_types, union_all
from tillhouse.plans.shop import Source, open_shop
from tillhouse.quality import (
    checks,
    monitoring,
    orders,
    quarantine,
    schema_drift,
    suite,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.extracts import Extract
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize, scratch_path


def check_suite(spark: SparkSession, source: Source) -> DataFrame:
    """Return failure counts for all 26 checks; use `run_checks` for the overall pass/fail result."""
    return checks.run_checks(
        _build_models_to_check(spark, source), suite.MODEL_CHECKS
    ).to_frame(spark)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Return the duplicate key values that fail the uniqueness checks."""
    models = _build_models_to_check(spark, source)

    def find_duplicate_keys(check: checks.Check) -> DataFrame:
        key_value = col(check.column).cast("string").alias("key_value")
        duplicates_df = check.violations(models[check.model]).select(
            key_value, "occurrences"
        )
        return prepend_labels(
            duplicates_df, model=check.model, column_name=check.column
        )

    return union_all(map(find_duplicate_keys, suite.UNIQUE_KEY_CHECKS))


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the model, column and row key of each not-null violation."""
    models = _build_models_to_check(spark, source)
    return union_all(
        models[model].select(
            lit(model).alias("model"),
            explode(checks.violated_columns(model_checks)).alias("column_name"),
            col(suite.MODEL_KEYS[model]).cast("string").alias("row_id"),
        )
        for model, model_checks in checks.group_checks_by_model(
            suite.NOT_NULL_CHECKS
        ).items()
    )


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return order statuses outside the accepted set, with their counts."""
    return suite.ACCEPTED_STATUS_CHECK.violations(open_shop(spark, source).stg_orders())


def check_positive_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose amount in cents is null or not positive."""
    stg_orders = open_shop(spark, source).stg_orders(through="order_id")
    violations_df = suite.POSITIVE_AMOUNT_CHECK.violations(stg_orders)
    return to_client_types(violations_df.select("order_id", "total_amount"))


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphaned customer and product foreign keys in orders and page views."""
    shop = open_shop(spark, source)
    stg_orders = shop.stg_orders(through="product_id")
    order_keys_df = materialize(stg_orders.select("customer_id", "product_id"))
    # Cleaning deduplicates customers but never drops an ID, so the raw IDs match the dimension's.
    customers_df = shop.raw(CUSTOMERS).select(fit("customer_id", ID_WIDTH))
    products_df = shop.catalog().select(fit("product_id", ID_WIDTH))
    relations = {
        "order_customer": (order_keys_df, customers_df, "customer_id"),
        "order_product": (order_keys_df, products_df, "product_id"),
        "event_customer": (
            shop.stg_clickstream(through="customer_id"),
            customers_df,
            "customer_id",
        ),
    }
    return union_all(
        prepend_labels(
            checks.find_orphan_keys(*relation).toDF("missing_key", "child_rows"),
            relation=name,
        )
        for name, relation in relations.items()
    )


def check_customer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose SCD2 history has gaps, overlaps or multiple current versions."""
    dim_customers = open_shop(spark, source).dim_customers(through="customer_id")
    return checks.find_scd2_violations(dim_customers, "customer_id")


def check_order_arithmetic(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose total is not quantity times unit price."""
    stg_orders = open_shop(spark, source).stg_orders(through="unit_price")
    return to_client_types(orders.find_total_mismatches(stg_orders))


def unknown_customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and GMV of orders with the unknown customer key, by date and reason."""
    shop = open_shop(spark, source)
    stg_orders = shop.stg_orders(through="customer_id")
    return to_client_types(
        orders.count_unknown_customer_orders(
            stg_orders, shop.stg_customers(through="customer_id")
        )
    )


def publish_checked_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Publish order loads that pass the quality gate, hold the rest, and report each decision."""
    stg_orders = open_shop(spark, source).stg_orders(keep=["load_date"])
    return orders.publish_checked_loads(stg_orders, scratch_path(spark, "gate"))


def quarantine_bad_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the lines of incoming files, then quarantine and return the invalid ones."""
    shop = open_shop(spark, source)
    root = scratch_path(spark, "screening")

    def validate_dataset(dataset: Dataset) -> DataFrame:
        result = quarantine.validate_and_write_lines(
            shop.deliveries.read_lines(dataset), dataset, root
        )
        return prepend_labels(result.quarantined, dataset=dataset.name)

    return union_all(map_concurrently(spark, validate_dataset, DAILY_DATASETS))


def quarantine_rejected_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine and return every raw order dropped during cleaning, with its rejection reason."""
    root = scratch_path(spark, "screening")
    return quarantine.quarantine_orders(open_shop(spark, source).raw(ORDERS), root)


def detect_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the fields and JSON types in each clickstream load with the declared schema."""
    bronze = raw_source = open_shop(spark, source).deliveries
    if isinstance(raw_source, Extract):
        bronze = Lake.temporary(spark).bronze
        bronze.land_lines(CLICKSTREAM, raw_source.read_lines(CLICKSTREAM))
    return schema_drift.profile_field_types(bronze.read_text(CLICKSTREAM), CLICKSTREAM)


def reconcile_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw, duplicate, rejected, added, staged and late rows per dataset and load."""
    shop = open_shop(spark, source)
    return union_all(
        prepend_labels(
            monitoring.reconcile_row_counts(dataset, shop.raw(dataset), shop.catalog()),
            dataset=dataset.name,
        )
        for dataset in DAILY_DATASETS
    )


def arrival_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each dataset's rows that has arrived N days after the event date."""
    shop = open_shop(spark, source)
    return monitoring.compute_arrival_delays(
        {dataset: shop.raw(dataset) for dataset in DAILY_DATASETS}
    )


def profile_raw_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each raw string column: nulls, padding, length and most frequent value."""
    shop = open_shop(spark, source)
    return union_all(
        prepend_labels(
            monitoring.profile_text(shop.raw(dataset), dataset.text_columns),
            table_name=f"raw_{dataset.name}",
        )
        for dataset in ALL_DATASETS
    )


def load_volume_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag daily loads that are missing, or much smaller or larger than in the previous week."""
    shop = open_shop(spark, source)
    raw_dfs = {dataset.name: shop.raw(dataset) for dataset in DAILY_DATASETS}
    return monitoring.detect_volume_anomalies(raw_dfs)


def load_value_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each load's drift from the previous week in status, device, source, tier and city."""
    shop = open_shop(spark, source)
    return monitoring.compute_value_drift(
        {dataset: shop.raw(dataset) for dataset in DAILY_DATASETS}
    )


def _build_models_to_check(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Build the models, pruning the source columns after the last one that a check uses."""
    return open_shop(spark, source).models(
        {
            "stg_customers": "email",
            "stg_clickstream": "session_id",
            "dim_customers": "customer_id",
        }
    )
