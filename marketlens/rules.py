"""Business rules shared by all models, metrics and data tests."""

from datetime import date

from marketlens.period import Period

# Timestamps are stored in UTC; day, week and month boundaries use this time zone.
BUSINESS_TIME_ZONE = "America/Sao_Paulo"

# Order statuses. Only completed statuses count towards revenue.
COMPLETED_STATUSES = ("delivered", "shipped", "processing", "invoiced", "approved")
ORDER_STATUSES = (*COMPLETED_STATUSES, "canceled", "unavailable", "created")

# Valid payment types.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Brazil's 27 state codes by region.
REGION_STATES = {
    "Southeast": ("SP", "RJ", "MG", "ES"),
    "South": ("PR", "SC", "RS"),
    "Northeast": ("BA", "CE", "PE", "MA", "PB", "PI", "RN", "AL", "SE"),
    "Central-West": ("DF", "GO", "MT", "MS"),
    "North": ("AM", "PA", "AC", "RO", "RR", "AP", "TO"),
}
STATES = tuple(state for states in REGION_STATES.values() for state in states)

# English categories by department, used when an export has no department table. Spellings match
# the marketplace's source data.
DEFAULT_DEPARTMENTS = {
    "Auto & Industry": ("auto", "industry_commerce_and_business"),
    "Baby & Toys": ("baby", "toys"),
    "Books & Media": (
        "arts_and_craftmanship",
        "books_general_interest",
        "books_imported",
        "books_technical",
        "cds_dvds_musicals",
        "dvds_blu_ray",
        "music",
    ),
    "Electronics": (
        "computers",
        "computers_accessories",
        "consoles_games",
        "electronics",
        "fixed_telephony",
        "signaling_and_security",
        "tablets_printing_image",
        "telephony",
    ),
    "Fashion & Accessories": (
        "cool_stuff",
        "fashion_bags_accessories",
        "fashion_childrens_clothes",
        "fashion_male_clothing",
        "fashion_shoes",
        "fashion_underwear_beach",
        "luggage_accessories",
        "watches_gifts",
    ),
    "Food & Drink": ("drinks", "food", "food_drink"),
    "Health & Beauty": ("diapers_and_hygiene", "health_beauty", "perfumery"),
    "Home & Living": (
        "bathroom_items",
        "bed_bath_table",
        "furniture_bedroom",
        "furniture_decor",
        "furniture_living_room",
        "furniture_mattress_and_upholstery",
        "garden_tools",
        "home_comfort_2",
        "home_confort",
        "home_construction",
        "housewares",
        "kitchen_dining_laundry_garden_furniture",
        "office_furniture",
    ),
    "Pet": ("pet_shop",),
    "Sports & Leisure": ("fashion_sport", "sports_leisure"),
    "Stationery & Party": ("party_supplies", "stationery"),
    "Tools & Construction": (
        "construction_tools_construction",
        "construction_tools_garden",
        "construction_tools_lights",
        "construction_tools_safety",
    ),
}

# Fallback labels for values with no lookup match.
UNKNOWN_REGION = "Unknown"
UNCATEGORIZED = "uncategorized"
OTHER_DEPARTMENT = "Other"

# Review score labels and the thresholds for positive and negative reviews.
SCORE_LABELS = {5: "Excellent", 4: "Good", 3: "Neutral", 2: "Poor", 1: "Terrible"}
LOWEST_POSITIVE_SCORE = 4
HIGHEST_NEGATIVE_SCORE = 2

ZIP_PREFIX_LENGTH = 5
REPEAT_BUYER_ORDERS = 2
OUTLIER_DELIVERY_DAYS = 60
LARGE_ORDER_AMOUNT = 500

# The range of the date dimension, and the months that are complete enough for trend analysis.
CALENDAR = Period(date(2016, 1, 1), date(2019, 1, 1))
REPORTING_WINDOW = Period(date(2017, 1, 1), date(2018, 9, 1))

# The category of test questions that an agent is expected to decline.
OUT_OF_SCOPE = "Out of Scope"
