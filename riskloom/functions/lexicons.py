"""Word lists and weights used by the text scorers.

These values define the features; changing one changes every score built
on it, so they are kept together here, in their natural order.
"""

# News articles: positive and negative sentiment terms.
NEWS_POSITIVE = (
    "growth", "increase", "positive", "strong", "good", "excellent", "up", "rise", "gain", "success",
    "improve", "better", "optimistic", "boost", "expand", "profit", "revenue", "efficient", "stable", "recovery",
)
NEWS_NEGATIVE = (
    "decline", "decrease", "negative", "weak", "bad", "poor", "down", "fall", "loss", "failure",
    "worse", "concern", "risk", "problem", "shortage", "disruption", "delay", "crisis", "challenge", "cut",
)

# News articles: supply-chain relevance terms (0.2 per term present, capped at 1).
NEWS_SUPPLY_CHAIN = (
    "supply chain", "supplier", "logistics", "shipping", "manufacturing", "inventory", "procurement",
    "distribution", "warehouse", "factory", "production", "delivery", "transportation", "raw materials", "components",
)

# Streamed news messages: sentiment terms.
STREAM_POSITIVE = ("good", "great", "positive", "growth", "success", "strong", "improve")
STREAM_NEGATIVE = ("bad", "negative", "decline", "loss", "weak", "concern", "risk", "problem")

# Streamed news messages: supply-chain relevance terms (0.2 per term present, capped at 1).
STREAM_SUPPLY_CHAIN = (
    "supply chain", "supplier", "manufacturing", "logistics", "inventory", "shortage", "disruption",
    "procurement", "raw materials",
)

# Filings: supply-chain mention terms (total occurrences).
FILING_SUPPLY_CHAIN = (
    "supply chain", "supplier", "shortage", "disruption", "inventory", "raw materials", "manufacturing",
    "logistics", "procurement",
)

# Filings: sentiment terms scored inside sentences that mention inventory.
FILING_INVENTORY_POSITIVE = ("increase", "growth", "improve", "strong", "stable", "adequate")
FILING_INVENTORY_NEGATIVE = ("decrease", "decline", "shortage", "problem", "risk", "challenge", "difficult")

# Filings: supplier-dependency phrases (0.2 per phrase present, capped at 1).
FILING_DEPENDENCY = (
    "single supplier", "limited suppliers", "key supplier", "sole source", "supplier concentration",
    "depend on", "reliance on",
)

# Filings: region weights for the geographic risk score (summed, capped at 1).
FILING_REGION_WEIGHTS = (
    ("china", 0.3),
    ("southeast asia", 0.2),
    ("eastern europe", 0.15),
    ("middle east", 0.1),
)

# Supplier event types and their fixed risk scores; other types score 0.5.
SUPPLIER_EVENT_RISK = (
    ("supplier_bankruptcy", 0.9),
    ("factory_closure", 0.8),
    ("natural_disaster", 0.7),
    ("trade_restriction", 0.6),
    ("quality_issue", 0.5),
    ("delivery_delay", 0.4),
    ("price_increase", 0.3),
    ("new_supplier_contract", 0.1),
)
SUPPLIER_EVENT_DEFAULT = 0.5

# Supplier regions counted as high geographic risk.
HIGH_RISK_REGIONS = ("china", "southeast asia", "eastern europe")
