"""Explicit schemas for all input tables. Schema inference is never used."""

# Marketplace exports. Timestamps are UTC; the two "lenght" columns are misspelled in the source.
MARKETPLACE_SCHEMAS = {
    "raw_orders": """
        order_id string, customer_id string, order_status string,
        order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
        order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
        order_estimated_delivery_date timestamp_ntz""",
    "raw_order_items": """
        order_id string, order_item_id int, product_id string, seller_id string,
        shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)""",
    "raw_order_payments": """
        order_id string, payment_sequential int, payment_type string, payment_installments int,
        payment_value decimal(12,2)""",
    "raw_order_reviews": """
        review_id string, order_id string, review_score int, review_comment_title string,
        review_comment_message string, review_creation_date timestamp_ntz,
        review_answer_timestamp timestamp_ntz""",
    "raw_customers": """
        customer_id string, customer_unique_id string, customer_zip_code_prefix int,
        customer_city string, customer_state string""",
    "raw_products": """
        product_id string, product_category_name string, product_name_lenght int,
        product_description_lenght int, product_photos_qty int, product_weight_g int,
        product_length_cm int, product_height_cm int, product_width_cm int""",
    "raw_sellers": """
        seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string""",
    "category_translation": "product_category_name string, product_category_name_english string",
    "category_departments": "product_category_name_english string, product_department string",
}

# Evaluation records for the analytics agent under test.
EVALUATION_SCHEMAS = {
    "golden_questions": """
        question_id string, question string, expected_sql string, category string,
        difficulty string, business_rule_tested string, expected_result string""",
    "agent_runs": """
        run_id bigint, question_id string, question string, model string,
        recorded_at timestamp_ntz, agent_response string, agent_sql string, agent_result string,
        tool_calls array<struct<tool:string, tool_input:string, tool_output:string>>,
        n_turns int, metric_queried string, declined_or_clarified boolean, tokens bigint,
        cost double, duration_ms bigint, error string, error_type string""",
    "judge_verdicts": """
        judgement_id bigint, run_id bigint, question_id string, verdict string,
        justification string, judged_at timestamp_ntz""",
}

SCHEMAS = MARKETPLACE_SCHEMAS | EVALUATION_SCHEMAS
