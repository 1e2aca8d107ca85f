"""Labels and thresholds shared by stored sales data, reports and dashboards."""

# Placeholders for a missing category, comment or purchase date.
MISSING_CATEGORY = "Nan"
MISSING_COMMENT = "No Comment"
UNDATED_QUARTER = "Q<NA>-<NA>"

# Documented values for each category, in canonical spelling.
CONFIGURATIONS = ("3BHK", "4BHK", "5BHK+")
BOOKING_STATUSES = ("Primary", "Secondary")
POSSESSION_STATUSES = ("Launch", "Under Construction", "Ready To Move")
SALES_CHANNELS = ("Broker", "Direct", "Nri Desk", "Online")
BUYER_TYPES = ("Hni", "Nri", "Cxo", "Startup Founder", "Other")

# Amenity tiers keyed by minimum score, plus the default tier.
TOP_AMENITY_TIER = "Premium"
AMENITY_TIERS = {8: TOP_AMENITY_TIER, 5: "Standard"}
LOWEST_AMENITY_TIER = "Basic"

# Price segments keyed by minimum price in crore, plus the default segment.
PRICE_SEGMENTS = {
    15: "Ultra Luxury (15Cr+)",
    10: "Luxury (10-15Cr)",
    5: "Premium (5-10Cr)",
}
LOWEST_PRICE_SEGMENT = "Affordable (<5Cr)"

LAKH_PER_CRORE = 100
