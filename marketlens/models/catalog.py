"""Data dictionary for the marts: grain, column order and column descriptions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MartSpec:
    """Descriptions of a mart's grain and each of its columns."""

    description: str
    columns: dict[str, str]


# Column descriptions shared by multiple marts.
_CUSTOMER_UNIQUE_ID_DOC = (
    "The person who bought. Use it for customer counts, cohorts and retention."
)
_CUSTOMER_ID_DOC = "The address record of the order. It is new for each order, so it does not count people."
_ORDER_ID_DOC = "The order that the row belongs to; joins to fct_orders."
_STATUS_DOC = (
    "The order's status exactly as exported. The canceled status is spelt with one L."
)
_IS_COMPLETED_DOC = (
    "True if the order is delivered, shipped, processing, invoiced or approved. Filter on it "
    "for revenue. Null if the order or its status is unknown."
)
_PURCHASED_AT_DOC = "When the order was placed, in UTC."
_PURCHASED_AT_LOCAL_DOC = (
    "When the order was placed, on the Sao Paulo clock. Cut periods on this column."
)
_DESTINATION_STATE_DOC = "Code of the state that the order was sent to."
_DESTINATION_REGION_DOC = (
    "Region that the order was sent to; Unknown for an unlisted state."
)
_SELLER_STATE_DOC = "Code of the state that the seller ships from."
_SELLER_REGION_DOC = "Region that the seller ships from; Unknown for an unlisted state."
_CATEGORY_DOC = (
    "The product's category in English; uncategorized if it has no English name."
)
_DEPARTMENT_DOC = (
    "The department of the English category; Other if it is assigned to none."
)

MARTS = {
    "fct_orders": MartSpec(
        "One row per order, of any status. Use it for order counts and delivery performance.",
        {
            "order_id": "The order's key.",
            "customer_id": _CUSTOMER_ID_DOC,
            "customer_unique_id": _CUSTOMER_UNIQUE_ID_DOC,
            "customer_state": _DESTINATION_STATE_DOC,
            "customer_region": _DESTINATION_REGION_DOC,
            "order_status": _STATUS_DOC,
            "is_completed": _IS_COMPLETED_DOC,
            "is_delivered": "True if the status is delivered.",
            "is_canceled": "True if the status is canceled.",
            "purchased_at": _PURCHASED_AT_DOC,
            "purchased_at_sao_paulo": _PURCHASED_AT_LOCAL_DOC,
            "approved_at": "When the payment was approved, in UTC.",
            "delivered_to_carrier_at": "When the seller handed the parcel to the carrier, in UTC.",
            "delivered_to_customer_at": "When the parcel reached the customer, in UTC.",
            "estimated_delivery_at": "The delivery time promised at purchase, in UTC.",
            "delivery_time_days": "UTC calendar days from purchase to delivery, if delivered.",
            "carrier_handoff_days": "UTC calendar days from approval to carrier, for any status.",
            "is_on_time": "True if it arrived by the estimate; null unless delivered and dated.",
            "is_late": "True if it arrived after the estimate; null unless delivered and dated.",
            "days_late": "UTC calendar days past the estimate, for late orders only; may be 0.",
        },
    ),
    "fct_order_items": MartSpec(
        "One row per unit sold, of any order status. Use it for revenue, products and sellers.",
        {
            "order_item_pk": "Hash key of order_id and order_item_id.",
            "order_id": _ORDER_ID_DOC,
            "order_item_id": "The item's number within its order, from 1.",
            "product_id": "The product sold; joins to dim_products.",
            "seller_id": "The seller who earns this item's revenue; joins to dim_sellers.",
            "customer_id": _CUSTOMER_ID_DOC,
            "customer_unique_id": _CUSTOMER_UNIQUE_ID_DOC,
            "order_status": _STATUS_DOC,
            "is_completed": _IS_COMPLETED_DOC,
            "purchased_at": _PURCHASED_AT_DOC,
            "purchased_at_sao_paulo": _PURCHASED_AT_LOCAL_DOC,
            "customer_state": _DESTINATION_STATE_DOC,
            "customer_region": _DESTINATION_REGION_DOC,
            "seller_state": _SELLER_STATE_DOC,
            "seller_region": _SELLER_REGION_DOC,
            "is_intra_state": "True if seller and customer share a state; null if one is unknown.",
            "product_category_name": _CATEGORY_DOC,
            "product_department": _DEPARTMENT_DOC,
            "gmv_amount": "The item's price in BRL. Its sum over completed orders is GMV.",
            "freight_amount": "The shipping charged for the item in BRL; not part of GMV.",
            "tov_amount": "Price plus freight in BRL; null if either is missing.",
        },
    ),
    "fct_order_payments": MartSpec(
        "One row per payment record. An order may be paid in several records.",
        {
            "order_payment_pk": "Hash key of order_id and payment_sequential.",
            "order_id": _ORDER_ID_DOC,
            "payment_sequential": "The payment's number within its order, from 1.",
            "payment_type": "credit_card, boleto, voucher, debit_card or not_defined.",
            "payment_installments": "Number of installments. Average it over credit cards only.",
            "payment_value": "The amount paid in BRL. An order's payments should cover its TOV.",
            "purchased_at": _PURCHASED_AT_DOC,
            "is_completed": _IS_COMPLETED_DOC,
        },
    ),
    "fct_order_reviews": MartSpec(
        "One row per review and order: the earliest record where several were submitted.",
        {
            "review_pk": "Hash key of review_id and order_id.",
            "review_id": "The review. One review may cover several orders.",
            "order_id": _ORDER_ID_DOC,
            "purchased_at": _PURCHASED_AT_DOC,
            "is_completed": _IS_COMPLETED_DOC,
            "review_score": "The rating, from 1 (worst) to 5 (best).",
            "is_positive_review": "True for a score of 4 or more. Its share of reviews is CSAT.",
            "is_negative_review": "True for a score of 2 or less; gives the dissatisfaction rate.",
            "review_created_at": "When the review was requested, in UTC.",
            "review_answered_at": "When the customer answered, in UTC.",
        },
    ),
    "dim_customers": MartSpec(
        "One row per person, with the address of their latest order.",
        {
            "customer_unique_id": "The person's key, the same across all their orders.",
            "customer_state": "State code of the latest address.",
            "customer_region": "Region of the latest address; Unknown for an unlisted state.",
            "customer_city": "City of the latest address.",
            "customer_zip_code_prefix": "First five digits of the latest postal code.",
            "first_purchased_at": "The person's first order of any status, in UTC.",
            "last_purchased_at": "The person's latest order of any status, in UTC.",
            "completed_order_count": "The person's address records that have a completed order.",
            "is_repeat_buyer": "True if completed_order_count is 2 or more.",
        },
    ),
    "dim_products": MartSpec(
        "One row per product, sold or not.",
        {
            "product_id": "The product's key.",
            "product_category_name": _CATEGORY_DOC,
            "product_category_name_pt": "The category as exported, in Portuguese.",
            "product_department": _DEPARTMENT_DOC,
            "product_weight_g": "Weight in grams.",
            "product_length_cm": "Length in centimetres.",
            "product_height_cm": "Height in centimetres.",
            "product_width_cm": "Width in centimetres.",
            "product_photos_qty": "Number of photos in the listing.",
        },
    ),
    "dim_sellers": MartSpec(
        "One row per seller, active or not.",
        {
            "seller_id": "The seller's key.",
            "seller_state": _SELLER_STATE_DOC,
            "seller_region": _SELLER_REGION_DOC,
            "seller_city": "City that the seller ships from.",
            "seller_zip_code_prefix": "First five digits of the seller's postal code.",
        },
    ),
    "dim_dates": MartSpec(
        "One row per calendar day. Join facts to it for series without gaps.",
        {
            "date_day": "The day.",
            "year": "Calendar year.",
            "quarter": "Calendar quarter, 1 to 4.",
            "month": "Month, 1 to 12.",
            "iso_week": "ISO week number. It may belong to another year; group by week_start_date.",
            "day_of_month": "Day of the month, from 1.",
            "day_of_week": "0 for Sunday to 6 for Saturday.",
            "week_start_date": "The Monday of the day's week.",
            "month_start_date": "First day of the month.",
            "quarter_start_date": "First day of the quarter.",
            "year_start_date": "First day of the year.",
            "year_quarter": "The quarter written like 2017-Q1.",
            "year_month": "The month written like 2017-01.",
        },
    ),
}

FACTS = tuple(name for name in MARTS if name.startswith("fct_"))
