"""Constants of the aid study: filter strings, variable names and lookup tables."""

from __future__ import annotations

# The eight country controls, in model order.
CONTROLS = (
    "corruption",
    "effectiveness",
    "stability",
    "regulation",
    "gdppc",
    "infant",
    "population",
    "freedom",
)

# Region kept from the project records.
AFRICA = "Africa"

# Price basis kept from both donor-reported tables.
CONSTANT_PRICES = "Constant Prices"

# The three donor flow measures kept, one per published extract.
US_TOTAL = "Total Official, Gross"
US_ODA = "Memo: ODA Total, Gross disbursements"
US_GRANTS = "Grants, Total"
US_FLOW_TYPES = (US_TOTAL, US_ODA, US_GRANTS)

# Project record classes used by the panels.
CHINA_ODA_CLASS = "ODA-like"
CHINA_GRANT_TYPE = "Grant"

# Trade policy code that the donor side folds into its parent code.
US_SECTOR_FOLD = {331: 330}

# Governance indicator names and the control each one feeds.
GOVERNANCE_INDICATORS = {
    "Control of Corruption": "corruption",
    "Government Effectiveness": "effectiveness",
    "Political Stability and Absence of Violence/Terrorism": "stability",
    "Regulatory Quality": "regulation",
}

# Development indicator codes and the control each one feeds.
DEVELOPMENT_INDICATORS = {
    "NY.GDP.PCAP.KD": "gdppc",
    "SP.DYN.IMRT.IN": "infant",
    "SP.POP.TOTL": "population",
}

# Year columns of the wide indicator tables: y2013 ... y2022.
INDICATOR_YEARS = tuple(range(2013, 2023))

# The five broad sector groups and the exact three-digit codes in each; any other code is unclassified.
SECTOR_GROUPS = {
    "Social Services": (110, 120, 130, 140, 150, 160),
    "Infrastructure": (210, 220, 230, 240, 250),
    "Economy": (310, 320, 330),
    "Environment": (410, 430),
    "Humanitarian": (510, 520, 600, 720, 730, 740, 998),
}

# Labels for the two donors in long yearly tables.
DONOR_LABELS = {"usaid": "United States", "chinaaid": "China"}

# Years of the early cross-section used as a subsample check.
EARLY_YEARS = (2013, 2017)

# Model labels.
MODEL_H1 = "h1"
MODEL_H1_EARLY = "h1_early"
MODEL_ODA_LAG = "oda_lag"
MODEL_GRANT_LAG = "grant_lag"
MODEL_TOTAL_LAG = "total_lag"
