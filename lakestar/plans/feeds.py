"""The nine marketplace feeds: names, landing-file prefixes and landed columns.

Bronze tables hold every feed column as text plus ``landed_file``, the struct of the landing
file's name and modification time.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """One raw feed: its silver/bronze table name, file prefix and landed column list."""

    name: str
    prefix: str
    columns: tuple[str, ...]

    @property
    def bronze_table(self) -> str:
        """Name of the feed's bronze table (``bronze_<name>``)."""
        return f"bronze_{self.name}"


LANDED_FILE = "landed_file"

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed(
            "customers",
            "customers_dataset",
            (
                "customer_id",
                "customer_unique_id",
                "customer_zip_code_prefix",
                "customer_city",
                "customer_state",
            ),
        ),
        Feed(
            "geolocation",
            "geolocation_dataset",
            (
                "geolocation_zip_code_prefix",
                "geolocation_lat",
                "geolocation_lng",
                "geolocation_city",
                "geolocation_state",
            ),
        ),
        Feed(
            "orders",
            "orders_dataset",
            (
                "order_id",
                "customer_id",
                "order_status",
                "order_purchase_timestamp",
                "order_approved_at",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ),
        ),
        Feed(
            "order_items",
            "order_items_dataset",
            (
                "order_id",
                "order_item_id",
                "product_id",
                "seller_id",
                "shipping_limit_date",
                "price",
                "freight_value",
            ),
        ),
        Feed(
            "order_payments",
            "order_payments_dataset",
            (
                "order_id",
                "payment_sequential",
                "payment_type",
                "payment_installments",
                "payment_value",
            ),
        ),
        Feed(
            "order_reviews",
            "order_reviews_dataset",
            (
                "review_id",
                "order_id",
                "review_score",
                "review_comment_title",
                "review_comment_message",
                "review_creation_date",
                "review_answer_timestamp",
            ),
        ),
        Feed(
            "products",
            "products_dataset",
            (
                "product_id",
                "product_category_name",
                "product_name_lenght",
                "product_description_lenght",
                "product_photos_qty",
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
            ),
        ),
        Feed(
            "sellers",
            "sellers_dataset",
            ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        ),
        Feed(
            "category_translation",
            "category_translation_dataset",
            ("product_category_name", "product_category_name_english"),
        ),
    )
}
